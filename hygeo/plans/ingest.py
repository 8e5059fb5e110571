"""Feed ingest: validation, source-by-source replacement, reports and audits.

The refresh unit is a source (``url``). A refresh loads, for each refreshed source, the latest
usable fetch of its feed; the source's stored rows are replaced wholly by the file's valid
records, and every other source is kept. Business ids are unique across the table, so an
incoming record loses to a kept stored row with the same id and to a valid record of a
lower url.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hygeo.functions.text import is_bad_decimal, is_bad_int
from hygeo.plans.search import point_backfill
from hygeo.schema import ESTABLISHMENT_COLUMNS, MAX_NAME_CHARS, MAX_TYPE_CHARS
from hygeo.session import checkpoint
from hygeo.sources import feeds, portal, tables


def validate_records(flat: DataFrame) -> DataFrame:
    """Flattened records with ``reason``: the first failing constraint, null when valid."""
    first = Window.partitionBy("file_id", "id").orderBy("pos")
    dup = F.when(F.col("id").isNotNull(), F.row_number().over(first) > 1).otherwise(False)
    reason = (F.when(F.col("id").isNull(), "null_id")
              .when(dup, "duplicate_id")
              .when(F.length("business_name") > MAX_NAME_CHARS, "name_too_long")
              .when(F.length("business_type") > MAX_TYPE_CHARS, "type_too_long")
              .when(~F.col("latitude").between(-90.0, 90.0), "bad_latitude")
              .when(~F.col("longitude").between(-180.0, 180.0), "bad_longitude"))
    return flat.withColumn("reason", reason)


def rejected_records(flat: DataFrame) -> DataFrame:
    return validate_records(flat).filter(F.col("reason").isNotNull()).select("file_id", "pos", "id", "reason")


def parsed_usable(feed_files: DataFrame) -> DataFrame:
    """Usable files parsed once and checkpointed: the refresh reads them several times (to pick
    each source's file, to load it, and when sampling for the sorted write)."""
    return checkpoint(feeds.usable_files(feed_files))


def chosen_files(feed_files: DataFrame, pages: DataFrame | None, usable: DataFrame | None = None) -> DataFrame:
    """The file each refreshed source loads: its latest usable fetch, restricted to the sources
    listed on the portal when ``pages`` is given."""
    latest = feeds.latest_fetch(usable if usable is not None else feeds.usable_files(feed_files))
    if pages is not None:
        latest = latest.join(portal.listed_sources(pages), "url", "left_semi")
    return latest


def incoming_records(feed_files: DataFrame, chosen: DataFrame, usable: DataFrame | None = None) -> DataFrame:
    """Validated flattened records of the chosen files (``reason`` null when valid), with the raw
    text of their id in ``fhrsid``."""
    files = usable if usable is not None else feeds.usable_files(feed_files)
    files = files.join(chosen.select("file_id"), "file_id", "left_semi")
    return validate_records(feeds.flatten_records(feeds.scan_records(files), "fhrsid"))


def _kept_rows(current: DataFrame, chosen: DataFrame) -> DataFrame:
    return current.join(chosen.select("url"), "url", "left_anti")


def _ranked_claims(kept: DataFrame, incoming: DataFrame) -> DataFrame:
    """file_id, pos, place, held_by_kept of every valid incoming record.

    One shuffle on ``id`` ranks every claimant of an id: a kept stored row first, then valid
    incoming records by url. Only the first claimant enters the table.
    """
    claims = incoming.filter(F.col("reason").isNull()).select("id", F.lit(1).alias("_prio"), "url", "file_id", "pos")
    holders = kept.select("id", F.lit(0).alias("_prio"))
    by_id = Window.partitionBy("id").orderBy("_prio", "url")
    ranked = holders.unionByName(claims, allowMissingColumns=True).select(
        "*", F.row_number().over(by_id).alias("place"), (F.first("_prio").over(by_id) == 0).alias("held_by_kept"))
    return ranked.filter(F.col("_prio") == 1).select("file_id", "pos", "place", "held_by_kept")


def quarantined_records(current: DataFrame, chosen: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every incoming record that a load leaves out of the table, with the reason: a failed check,
    'held_by_kept_source' when a kept stored row has its id, or 'held_by_lower_url' when a valid
    record of a source with a lower url has it."""
    lost = _ranked_claims(_kept_rows(current, chosen), incoming).filter("place > 1").select(
        "file_id", "pos", F.when(F.col("held_by_kept"), "held_by_kept_source").otherwise("held_by_lower_url").alias("holder"))
    out = incoming.join(lost, ["file_id", "pos"], "left").withColumn("reason", F.coalesce("reason", "holder"))
    return out.filter(F.col("reason").isNotNull()).select("file_id", "pos", "url", "fhrsid", "business_name", "reason")


def merge_sources(current: DataFrame, chosen: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept stored rows, winning incoming rows) of a source-by-source replacement."""
    kept = _kept_rows(current, chosen)
    winners = _ranked_claims(kept, incoming).filter((F.col("place") == 1) & ~F.col("held_by_kept"))
    won = incoming.join(winners.select("file_id", "pos"), ["file_id", "pos"], "left_semi")
    return kept.select(*ESTABLISHMENT_COLUMNS), won.select(*ESTABLISHMENT_COLUMNS)


def refresh(current: DataFrame, feed_files: DataFrame, pages: DataFrame | None,
            derive_points: bool) -> DataFrame:
    """The table after replacing every refreshed source."""
    usable = parsed_usable(feed_files)
    chosen = chosen_files(feed_files, pages, usable)
    kept, won = merge_sources(current, chosen, incoming_records(feed_files, chosen, usable))
    out = kept.unionByName(won)
    return point_backfill(out) if derive_points else out


def load_report(current: DataFrame, feed_files: DataFrame, pages: DataFrame) -> DataFrame:
    """Per refreshed source: the file loaded, its record count, rows loaded and rejected."""
    usable = parsed_usable(feed_files)
    chosen = chosen_files(feed_files, pages, usable)
    _, won = merge_sources(current, chosen, incoming_records(feed_files, chosen, usable))
    loaded = won.groupBy("url").agg(F.count(F.lit(1)).alias("loaded"))
    out = chosen.join(loaded, "url", "left").withColumn("loaded", F.coalesce("loaded", F.lit(0)).cast("long"))
    return out.select("url", "file_id", "fetched_at", F.col("n_records").alias("records"), "loaded",
                      (F.col("n_records") - F.col("loaded")).alias("rejected"))


def change_capture(before: DataFrame, after: DataFrame) -> DataFrame:
    """insert / update / delete per id between two versions of the table."""
    cols = [c for c in ESTABLISHMENT_COLUMNS if c != "id"]
    b = before.select("id", *[F.col(c).alias("b_" + c) for c in cols], F.lit(True).alias("_b"))
    a = after.select("id", *[F.col(c).alias("a_" + c) for c in cols], F.lit(True).alias("_a"))
    j = b.join(a, "id", "full_outer")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col("b_" + c).eqNullSafe(F.col("a_" + c))
    change = (F.when(F.col("_b").isNull(), "insert").when(F.col("_a").isNull(), "delete")
              .when(differs, "update"))
    return j.select("id",
                    F.when(F.col("_a").isNull(), F.col("b_url")).otherwise(F.col("a_url")).alias("url"),
                    change.alias("change")).filter(F.col("change").isNotNull()).select("id", "url", "change")


def raw_value_audit(feed_files: DataFrame) -> DataFrame:
    """Per url and field: raw values that fail to parse, and the url's record count."""
    s = feeds.scan_records(feeds.usable_files(feed_files))
    short, long_ = T.ShortType(), T.LongType()
    tests = [("fhrsid", is_bad_int(F.col("fhrsid"), long_)),
             ("rating", is_bad_int(F.col("rating_text"), short)),
             ("hygiene", is_bad_int(F.col("hygiene_text"), short)),
             ("structural", is_bad_int(F.col("structural_text"), short)),
             ("management", is_bad_int(F.col("management_text"), short)),
             ("longitude", is_bad_decimal(F.col("longitude_text"))),
             ("latitude", is_bad_decimal(F.col("latitude_text")))]
    agg = s.groupBy("url").agg(F.count(F.lit(1)).alias("n_records"),
                               *[F.count_if(t).alias("bad_" + n) for n, t in tests])
    pairs = F.array(*[F.struct(F.lit(n).alias("field"), F.col("bad_" + n).alias("n_bad")) for n, _ in tests])
    return (agg.select("url", "n_records", F.inline(pairs))
            .filter(F.col("n_bad") > 0).select("url", "field", "n_bad", "n_records"))


def approx_source_distinct_ids(feed_files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ids per url over all usable fetches (HyperLogLog++), with record counts."""
    flat = feeds.flatten_records(feeds.scan_records(feeds.usable_files(feed_files)))
    return flat.groupBy("url").agg(F.approx_count_distinct("id", rsd).alias("approx_ids"),
                                   F.count(F.lit(1)).alias("n_records"))


def cross_source_id_conflicts(pages: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Ids that the files a refresh would load place under two or more urls."""
    usable = parsed_usable(feed_files)
    chosen = chosen_files(feed_files, pages, usable)
    files = usable.join(chosen.select("file_id"), "file_id", "left_semi")
    flat = feeds.flatten_records(feeds.scan_records(files)).filter(F.col("id").isNotNull())
    per_id = flat.groupBy("id").agg(F.array_sort(F.collect_set("url")).alias("urls"))
    return per_id.filter(F.size("urls") >= 2).select("id", F.size("urls").alias("n_urls"), "urls")


def source_inventory_audit(pages: DataFrame, feed_files: DataFrame, establishments: DataFrame) -> DataFrame:
    """Listed, fetched, usable and stored status of every known source url."""
    listed = portal.listed_sources(pages).withColumn("listed", F.lit(True))
    fetched = feed_files.groupBy("url").agg(F.countDistinct("file_id").alias("fetches"))
    usable = feeds.latest_fetch(feeds.usable_files(feed_files)).select("url", F.lit(True).alias("usable"))
    stored = establishments.filter(F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("stored_rows"))
    urls = listed.select("url").unionByName(fetched.select("url")).unionByName(stored.select("url")).distinct()
    out = urls.join(listed, "url", "left").join(fetched, "url", "left").join(usable, "url", "left") \
        .join(stored, "url", "left")
    return out.select("url", F.coalesce("listed", F.lit(False)).alias("listed"),
                      F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"),
                      F.coalesce("usable", F.lit(False)).alias("usable"),
                      F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"))


# Jobs over one data folder.

def feed_link_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return portal.feed_links(tables.index_pages(spark, base_dir))


def feed_record_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.scan_records(feeds.usable_files(tables.feed_files(spark, base_dir)))


def feed_record_flatten_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.flatten_records(feed_record_scan_job(spark, base_dir))


def record_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejected_records(feeds.flatten_records(feed_record_scan_job(spark, base_dir)))


def feed_latest_fetch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.latest_fetch(feeds.usable_files(tables.feed_files(spark, base_dir)))


def feed_parse_errors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.parse_errors(tables.feed_files(spark, base_dir))


def raw_value_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_value_audit(tables.feed_files(spark, base_dir))


def approx_source_distinct_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_source_distinct_ids(tables.feed_files(spark, base_dir))


def cross_source_id_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cross_source_id_conflicts(tables.index_pages(spark, base_dir), tables.feed_files(spark, base_dir))


def source_inventory_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_inventory_audit(tables.index_pages(spark, base_dir), tables.feed_files(spark, base_dir),
                                  tables.establishments(spark, base_dir))


def source_replace_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh(tables.establishments(spark, base_dir), tables.feed_files(spark, base_dir), None,
                   derive_points=False)


def feed_ingest_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The refreshed table as rows, without writing it."""
    return refresh(tables.establishments(spark, base_dir), tables.feed_files(spark, base_dir),
                   tables.index_pages(spark, base_dir), derive_points=True)


def feed_change_capture_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_capture(tables.establishments(spark, base_dir), feed_ingest_rows(spark, base_dir))


def load_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_report(tables.establishments(spark, base_dir), tables.feed_files(spark, base_dir),
                       tables.index_pages(spark, base_dir))


def source_rating_drift(feed_files: DataFrame) -> DataFrame:
    """Per source with two usable fetches: how ratings moved from the previous fetch to the
    latest one, over the valid records of both files.

    Columns: url, latest_file_id, previous_file_id, n_common, n_improved, n_worsened,
    n_unchanged, n_new, n_dropped. "Improved" means a higher rating; records without a rating
    in either fetch count as unchanged only when both are null.
    """
    usable = parsed_usable(feed_files)
    order = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("file_id").desc())
    ranked = usable.filter("part = 0").select("url", "file_id", "fetched_at").withColumn("_k", F.row_number().over(order))
    pair = ranked.filter(F.col("_k") <= 2).groupBy("url").agg(
        F.max(F.when(F.col("_k") == 1, F.col("file_id"))).alias("latest_file_id"),
        F.max(F.when(F.col("_k") == 2, F.col("file_id"))).alias("previous_file_id"))
    pair = pair.filter(F.col("previous_file_id").isNotNull())
    files = usable.join(pair.select(F.col("latest_file_id").alias("file_id")).unionByName(
        pair.select(F.col("previous_file_id").alias("file_id"))), "file_id", "left_semi")
    recs = validate_records(feeds.flatten_records(feeds.scan_records(files))).filter(F.col("reason").isNull())
    latest = recs.join(pair.select("url", F.col("latest_file_id").alias("file_id")), ["url", "file_id"], "left_semi") \
        .select("url", "id", F.col("rating_value").alias("r_new"), F.lit(True).alias("_n"))
    prev = recs.join(pair.select("url", F.col("previous_file_id").alias("file_id")), ["url", "file_id"], "left_semi") \
        .select("url", "id", F.col("rating_value").alias("r_old"), F.lit(True).alias("_o"))
    j = latest.join(prev, ["url", "id"], "full_outer")
    both = F.col("_n").isNotNull() & F.col("_o").isNotNull()
    agg = j.groupBy("url").agg(
        F.count_if(both).alias("n_common"),
        F.count_if(both & (F.col("r_new") > F.col("r_old"))).alias("n_improved"),
        F.count_if(both & (F.col("r_new") < F.col("r_old"))).alias("n_worsened"),
        F.count_if(both & F.col("r_new").eqNullSafe(F.col("r_old"))).alias("n_unchanged"),
        F.count_if(F.col("_o").isNull()).alias("n_new"),
        F.count_if(F.col("_n").isNull()).alias("n_dropped"))
    out = pair.join(agg, "url", "left")
    counts = ["n_common", "n_improved", "n_worsened", "n_unchanged", "n_new", "n_dropped"]
    return out.select("url", "latest_file_id", "previous_file_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def source_rating_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_rating_drift(tables.feed_files(spark, base_dir))

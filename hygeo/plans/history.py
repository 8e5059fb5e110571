"""What repeated fetches tell: rating histories of businesses, and feeds that left the portal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hygeo.plans.ingest import parsed_usable, validate_records
from hygeo.sources import feeds, portal, tables


def rating_history(feed_files: DataFrame) -> DataFrame:
    """From when to when each business held a rating, by the fetches of its feed.

    One row per url, id and longest run of consecutive usable fetches that all hold the id with
    the same rating (or all without one). ``valid_to`` is the time of the first fetch after the
    run, null when the run reaches the feed's latest fetch. A fetch without the id ends its run.
    """
    usable = parsed_usable(feed_files)
    in_order = Window.partitionBy("url").orderBy("fetched_at", "file_id")
    fetches = usable.filter("part = 0").select("url", "file_id", "fetched_at").select(
        "file_id", "fetched_at", F.row_number().over(in_order).alias("fetch"),
        F.lead("fetched_at").over(in_order).alias("next_at"))
    records = validate_records(feeds.flatten_records(feeds.scan_records(usable))).filter(F.col("reason").isNull())
    held = records.select("url", "id", "rating_value", "file_id").join(fetches, "file_id")
    of_business = Window.partitionBy("url", "id").orderBy("fetch")
    goes_on = ((F.lag("fetch").over(of_business) == F.col("fetch") - 1)
               & F.lag("rating_value").over(of_business).eqNullSafe(F.col("rating_value")))
    runs = held.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(of_business))
    return runs.groupBy("url", "id", "run").agg(
        F.min_by("file_id", "fetch").alias("first_file_id"), F.min("fetched_at").alias("valid_from"),
        F.max_by("next_at", "fetch").alias("valid_to"), F.first("rating_value").alias("rating_value"),
        F.count(F.lit(1)).cast("int").alias("n_fetches")).drop("run")


def departed_sources(index_fetches: DataFrame, establishments: DataFrame) -> DataFrame:
    """Feeds that the portal once listed and no page lists now, and their rows still stored.

    Only usable fetches count, so a failed fetch never makes a feed depart, and a feed that moved
    to another page is still listed. ``missing_since`` is the next fetch of the page that listed
    the feed last.
    """
    fetch = F.struct("fetched_at", "fetch_id", F.col("url").alias("page"))
    usable = index_fetches.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    of_page = Window.partitionBy("fetch.page").orderBy("fetch")
    fetches = usable.select(fetch.alias("fetch")).withColumn("next_at", F.lead("fetch.fetched_at").over(of_page))
    listed = portal.feed_links(usable.select(fetch.alias("page_id"), "html")).select(F.col("page_id").alias("fetch"), "href")
    seen = listed.distinct().join(fetches, "fetch").groupBy(F.col("href").alias("url")).agg(
        F.max(F.struct("fetch", "next_at")).alias("last"), F.bool_or(F.col("next_at").isNull()).alias("listed_now"))
    stored = establishments.groupBy("url").agg(F.count(F.lit(1)).alias("stored_rows"))
    return seen.filter(~F.col("listed_now")).join(stored, "url", "left").select(
        "url", F.col("last.fetch.fetched_at").alias("last_listed_at"), F.col("last.next_at").alias("missing_since"),
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"))


def rating_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_history(tables.feed_files(spark, base_dir))


def departed_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return departed_sources(tables.index_fetches(spark, base_dir), tables.establishments(spark, base_dir))

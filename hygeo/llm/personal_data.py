"""Personal data: high-recall generators, boosted trees over the candidates, calibrated thresholds.

Strict patterns with checks (digit counts, number ranges, the Luhn sum) always count. Looser
generators propose further spans, which may overlap: addresses spelled out, numbers without a
country code, card-like numbers that fail the Luhn sum (a mistyped digit is still a card number).
Gradient-boosted trees score each proposal from its format and context. They learn from the
corpus itself: rules vote on every candidate, and each kind gets the lowest threshold that keeps the
asked-for precision over all candidates.

Everything runs as DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hygeo.llm.spans import count_of, pattern_matches, span_text
from hygeo.session import checkpoint
from hygeo.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
PRECISION = 0.95
TREES, DEPTH = 12, 4

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Strict patterns. A start is looked for only where a run begins, so long runs are read once.
STRICT = {
    "email": (rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "."),
    "card": (r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])", None),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+"),
}
#: Looser generators.
LOOSE = {
    "email_spelled": (rf"(?<!{_LOCAL}){_LOCAL}++(?: ?[(\[]at[)\]] ?{_LABEL}++(?:(?: ?[(\[]dot[)\]] ?|\.){_LABEL}++)++"
                      rf"| at {_LABEL}++(?: dot {_LABEL}++)++)", "at"),
    "phone_local": (r"(?<![0-9+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.-])", None),
    "card_dotted": (r"(?<![0-9.])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])", None),
}
FEATURES = ["code", "digits", "size", "marks", "groups", "longest", "free_before", "free_after", "cue", "figures_near"]


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn sum."""
    total = F.aggregate(
        F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int"))), F.lit(0), lambda a, d: a + d)
    return total % 10 == 0


def _described(found: DataFrame) -> DataFrame:
    """Add kind family, the verdict of the strict checks and the features of each candidate."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    count = F.length("digits")
    family = F.regexp_extract("kind", "^[a-z]+", 0)
    strict = F.col("kind").isin(KINDS)
    small = F.forall(F.split("match", r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) < 4) & F.forall(
        F.split("match", r"\."), lambda p: F.right(p, F.lit(4)).cast("int") <= 255)
    passes = (F.when(F.col("kind") == "email", True).when(F.col("kind") == "ip", small)
              .when(F.col("kind") == "card", _luhn(F.col("digits"))).when(F.col("kind") == "phone", count.between(9, 15)))
    near = F.lower(F.concat_ws(" ", "before", "after"))
    code = F.coalesce(*[F.when(F.col("family") == k, F.lit(float(i))) for i, k in enumerate(KINDS)])
    return (found.filter("kind is not null").withColumn("digits", digits).withColumn("family", family)
            .withColumn("base", strict & F.coalesce(passes, F.lit(False)))
            .withColumn("longest", F.array_max(F.transform(F.split("match", "[^0-9]+"), lambda p: F.length(p))).cast("double"))
            .withColumn("groups", F.size(F.split("match", "[^0-9]+")).cast("double"))
            .withColumn("code", code).withColumn("size", F.length("match").cast("double"))
            .withColumn("marks", F.length(F.regexp_replace("match", "[A-Za-z0-9]", "")).cast("double"))
            .withColumn("free_before", F.col("before").rlike(r"(^|[\s(,;:])$").cast("double"))
            .withColumn("free_after", F.col("after").rlike(r"^($|[\s),;:.!?])").cast("double"))
            .withColumn("cue", near.rlike(r"mail|phone|tel|call|mobile|fax|card|visa|account|contact|address|\bip\b").cast("double"))
            .withColumn("figures_near", F.length(F.regexp_replace(near, "[^0-9]", "")).cast("double"))
            .withColumn("digits", count.cast("double")))


def _votes() -> Column:
    """Weak label: strict checks, or a usual format that stands free in its surroundings."""
    free = (F.col("free_before") + F.col("free_after") == 2) & (F.col("figures_near") < 20)
    usual = (F.when(F.col("family") == "card", F.col("digits").isin(15.0, 16.0) & (F.col("groups").isin(1.0, 4.0)))
             .when(F.col("family") == "phone", F.col("digits").between(9, 12)).when(F.col("family") == "email", F.col("marks") >= 2)
             .otherwise(False))
    return (F.col("base") | (free & usual)).cast("double")


def _fit(voted: DataFrame) -> GBTClassificationModel:
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=5).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(voted))


def fit_candidates(candidates: DataFrame) -> tuple[GBTClassificationModel | None, dict[str, float]]:
    """Boosted trees over all described candidates, and a threshold for each kind.

    The thresholds come from all candidates too: each half, by hash, is scored by trees that learned
    from the other half, so no candidate is judged by trees that know it. Without candidates of both
    labels in each half there is no model. A kind that never reaches the precision has no threshold,
    and nothing is added for it.
    """
    half = F.pmod(F.xxhash64("before", "match", F.lit(1)), F.lit(2))
    voted = checkpoint(candidates.select("family", *FEATURES, _votes().alias("label"), half.alias("half")))
    if voted.select("half", "label").distinct().count() < 4:
        return None, {}
    judged = [_scored(voted.filter(F.col("half") == h), _fit(voted.filter(F.col("half") != h))) for h in (0, 1)]
    scored = judged[0].unionByName(judged[1]).groupBy("family", F.floor(F.col("score") * 50).alias("bin")).agg(
        F.sum("label").alias("right"), F.count(F.lit(1)).alias("all"))
    above = Window.partitionBy("family").orderBy(F.desc("bin"))
    rows = (scored.withColumn("precision", F.sum("right").over(above) / F.sum("all").over(above))
            .filter(F.col("precision") >= PRECISION).groupBy("family").agg((F.min("bin") / 50).alias("threshold")).collect())
    return _fit(voted), {r.family: max(r.threshold, 0.5) for r in rows}


def _scored(candidates: DataFrame, model: GBTClassificationModel) -> DataFrame:
    features = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates)
    return model.transform(features).withColumn("score", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def personal_data(documents: DataFrame) -> DataFrame:
    """Find personal data in every row of documents (doc_id, text).

    Returns row, doc_id, base and spans: arrays of (kind, start, end) with places in code points, end
    exclusive, by kind (email, ip, card, phone) and start. ``base`` holds what the strict patterns
    and checks find; ``spans`` adds the selected candidates, without those that overlap a base
    span or an earlier selected one. A null or empty text has no spans.
    """
    found = checkpoint(pattern_matches(documents, STRICT | LOOSE))
    candidates = _described(found)
    model, thresholds = fit_candidates(candidates)
    added = F.lit(False)
    if model and thresholds:
        candidates = _scored(candidates, model)
        for family, threshold in thresholds.items():
            added |= (F.col("family") == family) & (F.col("score") >= threshold)
    # Four numbers with one above 255 are no address, whatever stands around them.
    chosen = candidates.withColumn("added", ~F.col("base") & (F.col("kind") != "ip") & added).filter("base or added")
    # A candidate goes if it overlaps a base span or one that starts before it.
    in_order = Window.partitionBy("row").orderBy("start", F.desc("base"), "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    next_base = F.min(F.when(F.col("base"), F.col("start"))).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    chosen = chosen.withColumn("clear", F.coalesce(reach <= F.col("start"), F.lit(True)) & F.coalesce(next_base >= F.col("end"), F.lit(True)))
    chosen = chosen.filter("base or clear")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("family")).cast("int")
    span = F.struct(rank.alias("rank"), "start", "end", F.col("family").alias("kind"))
    spans = chosen.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("base"), span))).alias("base"), F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<rank:int,start:bigint,end:bigint,kind:string>>")
    rows = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"))
    return rows.join(spans, "row", "left").select("row", "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span, as found by ``personal_data``, replaced by its kind in brackets.

    Spans of different kinds may overlap: an overlapped one starts where the one before it ends.
    Null spans leave the text as it is.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    done = F.aggregate(ordered, begin, lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.concat(a["out"], F.substring(text, (a["at"] + 1).cast("int"), F.greatest(s["start"] - a["at"], F.lit(0)).cast("int")),
                 F.when(s["end"] > a["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise(F.lit(""))).alias("out")))
    rest = F.substring(text, (done["at"] + 1).cast("int"), F.length(text))
    return F.when(F.size(spans) > 0, F.concat(done["out"], rest)).otherwise(text)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[count_of("base", k).alias(f"n_{k}") for k in KINDS], F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))

"""Pattern matches with their places in whole texts, using SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters kept on either side of a match.
CONTEXT = 40


def _pieces(text: Column, kind: str, pattern: str, hint: str | None) -> Column:
    """Matches of one pattern and the texts before them, in order; the last piece has no match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.transform(
        F.arrays_zip(found.alias("match"), F.split(text, pattern, -1).alias("gap")),
        lambda x: F.struct(F.lit(kind).alias("kind"), x["match"].alias("match"), F.length(x["gap"]).cast("long").alias("gap"),
                           F.right(x["gap"], F.lit(CONTEXT)).alias("before"), F.left(x["gap"], F.lit(CONTEXT)).alias("after")))
    present = text.rlike(pattern)
    return F.when((text.contains(hint) & present) if hint else present, pieces)


def pattern_matches(documents: DataFrame, patterns: dict[str, tuple[str, str | None]]) -> DataFrame:
    """Leftmost non-overlapping matches of each pattern, in each row of documents (doc_id, text).

    ``patterns`` gives for each kind a regular expression and, if there is one, a string that every
    match contains. Returns (row, doc_id, kind, match, start, end, before, after) with places in
    code points, end exclusive, and up to CONTEXT characters around the match. ``row`` tells rows
    apart whose doc_id is null or repeated. A row without matches, such as one with a null or empty
    text, appears once with nulls.
    """
    text = F.col("text")
    none = F.array().cast("array<struct<kind:string,match:string,gap:bigint,before:string,after:string>>")
    found = F.concat(*[F.coalesce(_pieces(text, kind, pattern, hint), none) for kind, (pattern, hint) in patterns.items()])
    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .withColumn("row", F.monotonically_increasing_id())
            .select("row", "doc_id", F.posexplode_outer(found).alias("at", "m")).select("row", "doc_id", "at", "m.*"))
    order = Window.partitionBy("row", "kind").orderBy("at")
    size = F.length("match").cast("long")
    start = F.sum("gap").over(order) + F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (rows.withColumn("start", start).withColumn("following", F.lead("after").over(order))
            .withColumn("last", F.col("kind").isNotNull() & F.col("match").isNull()).filter("not last or at = 0")
            .select("row", "doc_id", F.when(F.col("match").isNotNull(), F.col("kind")).alias("kind"), "match",
                    F.when(F.col("match").isNotNull(), F.col("start")).alias("start"), (F.col("start") + size).alias("end"),
                    "before", F.coalesce("following", F.lit("")).alias("after")))


def count_of(spans: str, kind: str) -> Column:
    """Number of structs of one kind in an array column."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each struct in an array, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

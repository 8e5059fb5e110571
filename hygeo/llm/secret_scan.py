"""Secret scan with multipart credential linking.

Strict patterns (assigned passwords and tokens, access key ids, long hexadecimal strings) always
count. A credential often has several parts: who (an access identifier), what (a secret) and where
(an endpoint). Weak candidates, such as a random-looking string that no keyword names, would flood
a report on their own; they are reported only when complementary parts stand within LINK_CHARS
characters of them in the same text. Parts are joined on text and position bucket, so the work
follows the number of parts and not its square.

Everything runs as DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hygeo.llm.spans import count_of, pattern_matches, span_text
from hygeo.session import checkpoint
from hygeo.sources.tables import read_table

KINDS = ["assign", "access", "hex"]
LINK_CHARS = 200
MIN_ASSIGNED = 6

STRICT = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", None),
    "access": ("AKIA[A-Z0-9]{16,}", "AKIA"),
    "hex": ("[0-9a-f]{24,}", None),
}
#: Parts of credentials: what they are, and what must be near for them to count.
PARTS = {
    "identifier": (r"""(?i)(?<![a-z0-9])(?:user(?:name)?|login|client_?id|account(?:_?id)?|key_?id)["']?\x20*[:=]\x20*["']?[a-z0-9@._-]{3,}""", None),
    "endpoint": (r"(?<![A-Za-z0-9])(?:[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+|(?:[a-z0-9-]{1,63}\.){2,8}[a-z]{2,10}:[0-9]{2,5})", ":"),
    "opaque": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9A-Z+/_=-]*[a-z])(?=[0-9a-z+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{20,}", None),
}
#: An opaque string needs an identifier or an access key, or an endpoint, beside it.
COMPLEMENTS = ["identifier", "endpoint", "access"]


def link_parts(parts: DataFrame) -> DataFrame:
    """Opaque strings and identifiers that belong to a credential: an opaque string with a
    complementary part within LINK_CHARS characters, and the identifiers beside such strings."""
    bucket = F.floor(F.col("start") / LINK_CHARS)
    secrets = (parts.filter(F.col("kind").isin("opaque", "assign", "hex"))
               .select("row", "start", "end", "kind", F.explode(F.sequence(bucket, F.floor(F.col("end") / LINK_CHARS))).alias("bucket")))
    others = (parts.filter(F.col("kind").isin(COMPLEMENTS))
              .select(F.col("row").alias("other_row"), F.col("start").alias("other_start"), F.col("end").alias("other_end"),
                      F.col("kind").alias("other_kind"), F.explode(F.sequence(bucket - 1, F.floor(F.col("end") / LINK_CHARS) + 1)).alias("near")))
    close = ((F.col("row") == F.col("other_row")) & (F.col("bucket") == F.col("near"))
             & (F.col("other_start") < F.col("end") + LINK_CHARS) & (F.col("start") < F.col("other_end") + LINK_CHARS)
             & ((F.col("other_end") <= F.col("start")) | (F.col("end") <= F.col("other_start"))))
    linked = secrets.filter("kind = 'opaque'").join(others, close, "left_semi").select("row", "start", "end", "kind").distinct()
    named = (others.filter("other_kind = 'identifier'").join(secrets, close, "left_semi")
             .select(F.col("other_row").alias("row"), F.col("other_start").alias("start"), F.col("other_end").alias("end"),
                     F.col("other_kind").alias("kind")).distinct())
    return linked.union(named)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Find secrets in every row of documents (doc_id, text).

    Returns row, doc_id, base and spans: arrays of (kind, start, end) with places in code points,
    end exclusive, by start and then kind. ``base`` holds the strict kinds assign, access and hex;
    ``spans`` adds linked parts (opaque, identifier) that no base span overlaps. A null or empty
    text has no spans.
    """
    found = checkpoint(pattern_matches(documents, STRICT | PARTS).select("row", "doc_id", "kind", "match", "start", "end"))
    assigned = F.length(F.regexp_extract("match", STRICT["assign"][0], 2)) >= MIN_ASSIGNED
    parts = found.filter((F.col("kind") != "assign") | assigned).filter("kind is not null").select("row", "kind", "start", "end")
    base = parts.filter(F.col("kind").isin(KINDS)).withColumn("base", F.lit(True))
    both = base.union(link_parts(parts).select("row", "kind", "start", "end", F.lit(False)))
    order = Window.partitionBy("row").orderBy("start", "end")
    reach = F.max(F.when(F.col("base"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.min(F.when(F.col("base"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    clear = F.coalesce(reach <= F.col("start"), F.lit(True)) & F.coalesce(ahead >= F.col("end"), F.lit(True))
    both = both.withColumn("clear", clear).filter("base or clear")
    rank = F.array_position(F.array(*map(F.lit, [*KINDS, *PARTS])), F.col("kind")).cast("int")
    span = F.struct("start", rank.alias("rank"), "end", "kind")
    spans = both.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("base"), span))).alias("base"), F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")
    rows = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"))
    return rows.join(spans, "row", "left").select("row", "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the places of secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[count_of("base", k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))

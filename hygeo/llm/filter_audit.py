"""How text filters overlap, counted for every order in which they could run.

Each text is read once, for the filters that look at one text alone and for a SHA-256 digest of the
whole text. Finding repeated texts takes two steps:

1. A counting Bloom filter counts the texts at each of its slots. Tasks count their own texts, and
   the counts are merged. A text with a slot that only one text uses is certainly unique.
2. Only the other texts, possible repeats, are shuffled by their digest to find the smallest id of
   each text.

All results are sums over documents, so they follow from one table: the number of documents by part
and by the set of filters that they fail. Repeats enter it as additions: every possible repeat counts
as failing, and the first document of each text is moved back.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hygeo.session import checkpoint
from hygeo.sources.tables import read_table

#: Slots of the counting filter per text, as a power of two, and the largest filter, as a power of two.
#: Above 2^24 texts the filter no longer grows: it then clears fewer texts, and results stay the same.
SLOTS_PER_TEXT = 4
MAX_SLOTS = 28
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of the filters that judge one text alone: few words, repetitive words, many
    capitals, markup characters."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def possible_repeats(texts: DataFrame) -> DataFrame:
    """``texts`` with a column ``possible``: false only if no other row has the same ``digest``."""
    bits = min(MAX_SLOTS, texts.count().bit_length() + SLOTS_PER_TEXT)
    slots = [F.shiftrightunsigned(F.xxhash64(F.lit(k), "digest"), 64 - bits) for k in (1, 2)]
    shared = texts.select(F.explode(F.array(*slots)).alias("slot")).groupBy("slot").count().filter("count > 1")
    # Slots are sent as words of 64 bits: at most 2^(MAX_SLOTS - 6) rows.
    words = shared.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    words = checkpoint(words)
    found = texts
    for k, slot in enumerate(slots):
        mine = F.broadcast(words.select(F.col("word").alias(f"word{k}"), F.col("bits").alias(f"bits{k}")))
        found = found.join(mine, F.shiftright(slot, 6) == F.col(f"word{k}"), "left")
    hit = [F.coalesce(F.getbit(F.col(f"bits{k}"), slot.bitwiseAND(63).cast("int")), F.lit(0)) for k, slot in enumerate(slots)]
    return found.select(*texts.columns, ((hit[0] == 1) & (hit[1] == 1)).alias("possible"))


def _steps(spark: SparkSession, letters: str) -> DataFrame:
    """What one document that fails the filters of ``mask`` adds to each order and step."""
    rows = []
    for mask in range(1 << len(letters)):
        fails = {f for i, f in enumerate(letters) if mask >> i & 1}
        for order in permutations(letters):
            for step, letter in enumerate(order):
                before = bool(fails & set(order[:step]))
                removed = letter in fails and not before
                first_in = factorial(len(letters)) // len(fails) if letter in fails else 0
                rows.append((mask, "".join(order), step + 1, not (before or removed), removed, letter in fails and before,
                             fails == {letter}, first_in))
    names = ["mask", "filter_order", "step", "keeps", "removes", "repeats", "alone", "first_in"]
    columns = [pa.array(c) for c in zip(*rows)]
    return spark.createDataFrame(pa.table([c.cast(pa.int64()) if pa.types.is_boolean(c.type) else c for c in columns], names))


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "source",
                  filters: Mapping[str, Column] | None = None, repeat: str = "E") -> DataFrame:
    """Effect of each filter in each order, per part of ``documents`` (doc_id, text, and the column named
    by ``part``).

    ``filters`` maps one letter to each failure condition over the column ``text`` (by default
    ``text_filters``). The filter ``repeat`` fails texts that a smaller doc_id also has; of equal texts
    with the same id one passes, and a null id counts as the largest. A null text is empty, a null part
    is ''. ``labels`` (doc_id, quality, toxic) marks good and toxic documents; repeated labels count once.

    Returns part, filter_order, step and, per step, how many documents are kept, removed, redundant
    (fail but were removed before), unique_fails (fail this filter only), good_lost and toxic_lost, and
    shapley: those that the step's filter removes, summed over all orders. Without documents there are
    no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                            text.alias("text"))
    filters = text_filters(F.col("text")) if filters is None else filters
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    repeated = 1 << len(filters)
    texts = checkpoint(read.select("doc_id", "part", mask.cast("long").alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")))

    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = possible_repeats(texts).join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    first = (rows.filter("possible").groupBy("digest")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", "mask", "good", "toxic")).alias("first"))
             .select("first.*"))
    failing = F.col("mask") + repeated
    kinds = ["part", "good", "toxic"]
    changes = (rows.select(*kinds, F.when(F.col("possible"), failing).otherwise(F.col("mask")).alias("mask"), F.lit(1).alias("n"))
               .unionByName(first.select(*kinds, failing.alias("mask"), F.lit(-1).alias("n")))
               .unionByName(first.select(*kinds, "mask", F.lit(1).alias("n"))))
    counts = changes.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    steps = F.broadcast(_steps(documents.sparkSession, "".join(filters) + repeat))
    sums = [("n", "keeps"), ("n", "removes"), ("n", "repeats"), ("n", "alone"), ("good", "removes"), ("toxic", "removes"), ("n", "first_in")]
    return (counts.join(steps, "mask").groupBy("part", "filter_order", F.col("step").cast("int").alias("step"))
            .agg(*[F.sum(F.col(n) * F.col(share)).alias(name) for name, (n, share) in zip(COUNTS, sums)]))


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of five filters in every order, per source of the documents."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

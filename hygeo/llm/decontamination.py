"""Benchmark decontamination by template windows.

A benchmark question leaks into a corpus with other numbers, names or units in its place. Both
sides are reduced to templates: numbers, names and units become typed placeholders, the rest lower
case without marks. Windows of five template words are joined by hash, and a document holds a
question if most of the question's windows are found in it. Where windows have placeholders, their
values must also agree: one value of the question always stands for the same value of the document.
A document may hold a question several times with other values each time, so values are compared
within one occurrence.

Everything runs as DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hygeo.session import checkpoint
from hygeo.sources.tables import read_table

WINDOW = 5
#: Words of a window that are no placeholders, at least.
MIN_PLAIN = 3
#: Words of a question at least. Shorter ones are common phrases in clean documents.
SHORTEST = 3
#: Share of a question's windows that a document must hold.
MIN_SHARE = 0.6
#: Share of a question's placeholder values that must stand for one value each.
MIN_CONSISTENT = 0.8
#: Rows up to which a table is broadcast; a larger one is joined by shuffle.
BROADCAST_ROWS = 1_000_000

SPACE = r"[\x20\x09-\x0D]+"
#: Units of measure that may follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t lb lbs oz ml l s sec secs min mins h hr hrs ms second seconds minute minutes hour "
         "hours day days week weeks month months year years metre metres meter meters kilometre kilometres kilometer "
         "kilometers mile miles foot feet inch inches gram grams kilogram kilograms pound pounds litre litres liter liters "
         "percent dollars dollar cents cent euros euro usd eur gbp").split()


def _sized(df: DataFrame) -> DataFrame:
    """The table marked for broadcast if it is small enough; it must be cheap to count."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def template_words(text: Column) -> Column:
    """Words of a text as template words, one for each word of ``plain_words``.

    Placeholders are #n for a number, #u for a unit after a number and #c for a capitalised word
    within a sentence.
    """
    t = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;:] )\p{Lu}[\p{L}'-]*+", "#c")
    t = F.regexp_replace(t, r"(?<!\S)[-+$€£(]*+[0-9][0-9.,:/%-]*+(?=[\s);!?]|$)", "#n")
    t = F.regexp_replace(t, rf"(?<=#n )(?:{'|'.join(UNITS)})(?=[\s.,;:!?)]|$)", "#u")
    t = F.regexp_replace(t, r"(?<=[\p{L}\p{N}])[^\p{L}\p{N}\s#]++(?=\s|$)", "")
    return plain_words(F.lower(t))


def exact_words(text: Column) -> Column:
    """Words of a text in lower case, without the marks around them."""
    return plain_words(F.regexp_replace(F.lower(text), r"(?<=^|\s)[^\p{L}\p{N}\s]++|[^\p{L}\p{N}\s]++(?=\s|$)", ""))


def plain_words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _windows(words: str) -> Column:
    """Hash of each window of a column of template words; null where placeholders prevail."""
    return F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice(words, i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))


def _slots(df: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, window, at, place, value) for each placeholder in each window of a table with text;
    ``at`` is its place in the window and ``place`` that in the text."""
    words = df.select(*keys, template_words(F.col("text")).alias("t"), plain_words(F.col("text")).alias("w"))
    slots = F.transform(_windows("t"), lambda h, i: F.struct(h.alias("window"), F.filter(F.transform(
        F.slice(F.arrays_zip("t", "w"), i + 1, WINDOW), lambda x, k: F.struct(k.alias("at"), (i + k).alias("place"), x["t"].alias("t"), F.lower(x["w"]).alias("value"))),
        lambda x: x["t"].startswith("#")).alias("slots")))
    return (words.select(*keys, F.explode(slots).alias("s")).select(*keys, "s.window", F.explode("s.slots").alias("p"))
            .select(*keys, "window", "p.at", "p.place", F.regexp_replace("p.value", r"[.,;:!?)]+$", "").alias("value")))


def _agreement(matches: DataFrame) -> DataFrame:
    """(doc_id, item_id, slots) of pairs with an occurrence whose values agree.

    ``matches`` has a row for each placeholder of a question (place, asked) that a window finds in a
    document (there, value); ``length`` is the question's number of words. The words of one
    occurrence keep their distance from those of the question, so matches are gathered by this
    offset: exactly, for a copy with the same number of words; by neighbouring offsets, for one with
    words put in or left out; and over the whole document, for one in distant pieces. In each
    gathering a placeholder stands for the match nearest to the most frequent offset.
    """
    pair, offset = ["doc_id", "item_id"], F.col("there") - F.col("place")
    band = F.floor(offset / F.col("length"))
    gathered = (matches.groupBy(*pair, "length", "place", "asked", "there", "value").agg(F.count(F.lit(1)).alias("times"))
                .withColumn("offset", offset)
                .withColumn("part", F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at")) for kind, at in (
                    ("same", offset), ("near", band), ("near", band - 1), ("all", F.lit(0)))]))))
    part = [*pair, "part"]
    common = F.struct(F.sum("times").over(Window.partitionBy(*part, "offset")).alias("times"), (-F.col("offset")).alias("back"))
    nearest = Window.partitionBy(*part, "place").orderBy(F.abs(F.col("offset") + F.col("common.back")), "offset")
    most = Window.partitionBy(*part, "asked").orderBy(F.desc("times"), "value")
    parts = (gathered.withColumn("common", common).withColumn("common", F.max("common").over(Window.partitionBy(*part)))
             .withColumn("nearest", F.row_number().over(nearest)).filter("nearest = 1")
             .groupBy(*part, "asked", "value").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("places"))
             .withColumn("first", F.row_number().over(most) == 1)
             .groupBy(*part).agg(F.sum("times").alias("slots"), F.sum(F.when(F.col("first"), F.col("times"))).alias("same"),
                                 F.sum("places").alias("places"))
             .withColumn("found", F.max("places").over(Window.partitionBy(*pair))))
    return (parts.filter((F.col("places") >= MIN_SHARE * F.col("found")) & (F.col("same") >= MIN_CONSISTENT * F.col("slots")))
            .groupBy(*pair).agg(F.max("slots").alias("slots")))


def _short_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Questions with too few words for a template window, found word for word: doc_id, item_id."""
    asked = checkpoint(items.select("item_id", exact_words(F.col("text")).alias("w")).filter(F.size("w").between(SHORTEST, WINDOW - 1))
                       .select("item_id", F.size("w").alias("length"), F.xxhash64("w").alias("window")))
    lengths = [r.length for r in asked.select("length").distinct().collect()]
    if not lengths:
        return asked.select(F.col("item_id").alias("doc_id"), "item_id").limit(0)

    def runs(n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size("w") - (n - 1), F.lit(1))), lambda i: F.xxhash64(F.slice("w", i, n)))

    windows = F.flatten(F.array(*map(runs, lengths)))
    held = documents.select("doc_id", exact_words(F.col("text")).alias("w")).select("doc_id", F.explode(windows).alias("window"))
    return held.join(_sized(asked), "window").select("doc_id", "item_id").distinct()


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Questions of benchmark (item_id, text) found in documents (doc_id, text).

    Returns one row per pair: doc_id, item_id, share (of the question's distinct windows) and
    slots (number of placeholder values compared in one occurrence). Texts that are null or shorter than SHORTEST
    words, and rows without an id, hold and leak nothing. A question shorter than a window is looked for word for word. Repeated questions are reported by their
    smallest item_id.
    """
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
             .filter("item_id is not null and text is not null").groupBy("text").agg(F.min("item_id").alias("item_id")))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    short = _short_leaks(rows.filter("doc_id is not null"), items).select("doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(0).cast("long").alias("slots"))
    return _template_leaks(rows, items).unionByName(short)


def _template_leaks(rows: DataFrame, items: DataFrame) -> DataFrame:
    """``find_leaks`` for questions of a window or more."""
    plain = F.size(F.filter("part", lambda w: ~w.startswith("#"))) >= MIN_PLAIN
    parts = F.transform(F.sequence(F.lit(1), F.size("t") - (WINDOW - 1)), lambda i: F.slice("t", i, WINDOW))
    asked = checkpoint(items.withColumn("t", template_words(F.col("text"))).filter(F.size("t") >= WINDOW)
                       .select("item_id", F.explode(parts).alias("part")).filter(plain)
                       .select("item_id", F.xxhash64("part").alias("window"), F.exists("part", lambda w: w.startswith("#")).alias("open"))
                       .distinct())
    needed = asked.groupBy("item_id").agg(F.count(F.lit(1)).alias("windows"))

    held = rows.select("doc_id", template_words(F.col("text")).alias("t")).select("doc_id", F.explode(_windows("t")).alias("window"))
    found = (held.join(_sized(asked), "window").groupBy("doc_id", "item_id", "window").agg(F.max("open").alias("open"))
             .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("found"), F.max("open").alias("open")))
    pairs = checkpoint(found.join(F.broadcast(needed) if needed.count() <= BROADCAST_ROWS else needed, "item_id")
                       .withColumn("share", F.col("found") / F.col("windows")).filter(F.col("share") >= MIN_SHARE)
                       .filter("doc_id is not null").select("doc_id", "item_id", "share", "open"))
    if pairs.filter("open").isEmpty():
        return pairs.select("doc_id", "item_id", "share", F.lit(0).cast("long").alias("slots"))

    # Compare placeholder values, in the texts of pairs that have any.
    opened = pairs.filter("open").select("doc_id", "item_id")
    theirs = _slots(rows.join(_sized(opened.select("doc_id").distinct()), "doc_id"), ["doc_id"]).join(opened, "doc_id")
    ours = _slots(items.withColumn("length", F.size(plain_words(F.col("text")))), ["item_id", "length"]).withColumnRenamed("value", "asked")
    agreed = _agreement(theirs.withColumnRenamed("place", "there").join(_sized(ours), ["item_id", "window", "at"]))
    return (pairs.join(agreed, ["doc_id", "item_id"], "left").filter("not open or slots is not null")
            .select("doc_id", "item_id", "share", F.coalesce("slots", F.lit(0)).cast("long").alias("slots")))


def leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark questions found in the documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

"""How the sources of a language differ in the words that they use.

Texts are split at white space into chunks such as ``"word,"``. Few chunks are new, so the counts of
terms are found as a product of two factors, block by block of documents:

1. How often each document has each distinct chunk of its block.
2. The terms of each distinct chunk, which is split only once.

Only counts per source and term leave a task; these add up over blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hygeo.llm.words import Texts, text_blocks, words_of
from hygeo.session import broadcast_if_small, checkpoint, fresh_path, ship_package
from hygeo.sources.tables import read_table

#: Bytes of text after which a block of documents ends.
BLOCK_BYTES = 8 << 20
#: Numbers in one table of shares (terms by sources) that a task compares.
TABLE_CELLS = 1 << 22
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_DOCUMENTS = 30
TOP_TERMS = 50

#: A term is a run of letters: A-Z, a-z and everything outside ASCII.
_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[list(LETTERS.encode())] += 32


def _bytes_of(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte ranges of data back to back, and where each begins, with the end of the last."""
    ends = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    return data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], end - start)], ends


class _Block:
    """Chunk counts of consecutive documents."""

    def __init__(self) -> None:
        self.bytes = 0
        self.lang, self.source, self.counts, self.chunks, self.times, self.hashes, self.data, self.sizes = [], [], [], [], [], [], [], []

    def add(self, texts: Texts, lang: pa.Array, source: pa.Array) -> None:
        words = words_of(texts)
        hashes, first, code = np.unique(words.hash, return_index=True, return_inverse=True)
        pairs, times = np.unique(words.row * max(len(hashes), 1) + code, return_counts=True)
        self.counts.append(np.bincount(pairs // max(len(hashes), 1), minlength=len(texts)))
        self.chunks.append(pairs % max(len(hashes), 1) + sum(map(len, self.hashes)))
        self.times.append(times)
        self.hashes.append(hashes)
        data, ends = _bytes_of(texts.data, words.start[first], words.end[first])
        self.data.append(data)
        self.sizes.append(np.diff(ends))
        self.lang.append(lang)
        self.source.append(source)
        self.bytes += len(texts.data)

    def terms(self) -> pa.RecordBatch:
        """Documents and occurrences of each term by language and source."""
        _, first, code = np.unique(np.concatenate(self.hashes), return_index=True, return_inverse=True)
        ends = np.cumsum(np.concatenate(self.sizes))
        data, places = _bytes_of(np.concatenate(self.data), (ends - np.concatenate(self.sizes))[first], ends[first])
        found = words_of(Texts(0, data, places[:-1], places[1:]), lower=True, gap=~_IN_TERM)
        hashes, one, term = np.unique(found.hash, return_index=True, return_inverse=True)
        letters, places = _bytes_of(_LOWER[data], found.start[one], found.end[one])
        terms = pa.LargeStringArray.from_buffers(len(hashes), pa.py_buffer(places), pa.py_buffer(letters)).cast(pa.string())

        # One entry for each term of each counted chunk.
        size = np.bincount(found.row, minlength=len(first))
        chunk = code[np.concatenate(self.chunks)]
        each = size[chunk]
        place = np.arange(each.sum()) + np.repeat((np.cumsum(size) - size)[chunk] - (np.cumsum(each) - each), each)
        document = np.repeat(np.repeat(np.arange(sum(map(len, self.counts))), np.concatenate(self.counts)), each)
        width = max(len(hashes), 1)
        pairs, of = np.unique(document * width + term[place], return_inverse=True)
        times = np.bincount(of, np.repeat(np.concatenate(self.times), each), len(pairs))

        lang, source = (pa.concat_arrays(column).dictionary_encode() for column in (self.lang, self.source))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        keys, of = np.unique(group[pairs // width] * width + pairs % width, return_inverse=True)
        group = keys // width
        return pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))),
             terms.take(pa.array(keys % width)), pa.array(np.bincount(of, minlength=len(keys)).astype(np.int64)),
             pa.array(np.bincount(of, times, len(keys)).astype(np.int64))], names=["lang", "source", "term", "documents", "times"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = _Block()
    for batch in batches:
        lang, source = batch.column("lang"), batch.column("source")
        for texts in text_blocks(batch.column("text")):
            block.add(texts, lang.slice(texts.first, len(texts)), source.slice(texts.first, len(texts)))
            if block.bytes >= BLOCK_BYTES:
                yield block.terms()
                block = _Block()
    if block.counts:
        yield block.terms()


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, documents, times: in how many documents a term occurs, and how often.

    Null texts, languages and sources are read as ''. Texts without terms add no rows.
    """
    ship_package(documents.sparkSession)
    read = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = read.mapInArrow(_count_terms, "lang string, source string, term string, documents long, times long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("times").alias("times"))


def _compare_sources(rows: pa.Table) -> pa.Table:
    """Sum over the terms of one table of the differences between each two sources."""
    absent = rows.filter(pc.is_null(rows.column("term")))
    shares = rows.filter(pc.is_valid(rows.column("term")))
    sources = absent.column("source").combine_chunks()
    terms = shares.column("term").combine_chunks().dictionary_encode()
    table = np.tile(absent.column("share").to_numpy(), (len(terms.dictionary), 1))
    table[terms.indices.to_numpy(), pc.index_in(shares.column("source").combine_chunks(), sources).to_numpy()] = shares.column("share").to_numpy()
    n = len(sources)
    sums = [np.abs(table - table[:, [i]]).sum(axis=0) for i in range(n)]
    return pa.table({"lang": absent.column("lang").take(pa.array(np.repeat(np.arange(n), n))), "source": sources.take(pa.array(np.repeat(np.arange(n), n))),
                     "item": sources.take(pa.array(np.tile(np.arange(n), n))), "value": np.concatenate(sums).astype(np.int64)})


def _share(times: str, total: str) -> F.Column:
    """A term's smoothed share of all terms, in billionths; decimals keep large counts exact."""
    return F.expr(f"1 + (({times} + 5) * 1000000000BD) div ({total} + 5 * terms)")


def source_differences(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare every source with the other sources of its language, and with the language as a whole.

    ``documents`` has text, lang and source; nulls are read as ''. Terms count if at least
    ``min_documents`` documents of the language hold them. Returns lang, source, part, item, value, rank:
    part 'pair' has one row per other source, with the sum of differences between term shares; part
    'term' has the ``top`` terms that the source uses more than the language does. Equal values are
    ranked by item. A source that is alone in its language has no pairs.
    """
    spark = documents.sparkSession
    path = fresh_path(spark, "term-counts")
    term_counts(documents).write.parquet(path)
    counts = spark.read.parquet(path)
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("times").alias("lang_times"))
    kept = kept.filter(F.col("documents") >= min_documents).select("lang", "term", "lang_times")
    used = checkpoint(counts.select("lang", "source", "term", "times").join(kept, ["lang", "term"]))
    kept = used.select("lang", "term", "lang_times").distinct()

    groups = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    languages = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")).join(
        kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_times").alias("lang_total")), "lang", "left").na.fill(0)
    totals = groups.join(used.groupBy("lang", "source").agg(F.sum("times").alias("total")), ["lang", "source"], "left").na.fill(0, ["total"])
    totals = broadcast_if_small(checkpoint(totals.join(languages, "lang")))
    shares = used.join(totals, ["lang", "source"]).withColumn("share", _share("times", "total"))

    tables = F.ceil(F.col("sources") * F.col("terms") / TABLE_CELLS)
    absent = totals.select("lang", "source", F.lit(None).cast("string").alias("term"),
                           F.when(F.col("terms") > 0, _share("0", "total")).otherwise(0).alias("share"),
                           F.explode(F.sequence(F.lit(0), F.greatest(tables, F.lit(1)) - 1)).alias("table"))
    dealt = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), tables).alias("table"))
    pairs = (absent.unionByName(dealt).groupBy("lang", "table")
             .applyInArrow(_compare_sources, "lang string, source string, item string, value long")
             .filter("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    more = shares.withColumn("value", F.col("share") - _share("lang_times", "lang_total")).filter("value > 0")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [("pair", pairs), ("term", more.withColumnRenamed("term", "item"))]
    pair, term = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))
                  for part, rows in ranked)
    return pair.unionByName(term.filter(F.col("rank") <= top))


def source_differences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of all documents."""
    return source_differences(read_table(spark, data_dir, "documents"))

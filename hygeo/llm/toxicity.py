"""Toxicity by multiple-instance learning: documents are labelled, sentences are found.

Each sentence has a logistic score over its hashed words and their stems (the first characters,
shared by a word's inflections). A document is toxic if any sentence is
(noisy-or: 1 - product of (1 - score)), so document labels alone train the sentence scores, which
then locate the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hygeo.llm.ftrl import Ftrl, labelled_sample, train_shards
from hygeo.llm.words import LOWER_CODES, Texts, range_hashes, text_blocks, words_of
from hygeo.session import ship_package
from hygeo.sources.tables import read_table

SIZE = 1 << 20
EPOCHS = 5
#: Sentences are unlikely to be toxic before anything is learnt.
PRIOR = -8.0
STEM_BYTES = 4
#: Sentences with at least this score are reported.
OFFENDING = 0.5

_LETTER = np.zeros(256, dtype=bool)
_LETTER[48:58] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_STOPS = np.zeros(256, dtype=bool)
_STOPS[[ord(c) for c in ".!?"]] = True


def sentence_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sentences of a block and their features: (row, start, end) of each sentence as (n, 3), the
    sentence of each word or stem, and its hashed index (0 is the bias).

    A sentence ends after a word that ends in . ! or ?, at a line break and at the text's end.
    Symbols around a word are not part of its hash.
    """
    words = words_of(texts)
    if not len(words.row):
        none = np.zeros(0, dtype=np.int64)
        return np.zeros((0, 3), dtype=np.int64), none, none
    lines = np.cumsum(texts.data == 10)
    new = np.ones(len(words.row), dtype=bool)
    new[1:] = ((words.row[1:] != words.row[:-1]) | _STOPS[texts.data[words.end[:-1] - 1]]
               | (lines[words.start[1:]] != lines[words.end[:-1] - 1]))
    sentence = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(new)) - 1
    spans = np.stack([words.row[first], words.start[first], words.end[last]], axis=1)
    letters = np.concatenate([[0], np.cumsum(_LETTER[texts.data])])
    at = np.append(np.flatnonzero(_LETTER[texts.data]), len(texts.data))
    some = letters[words.end] > letters[words.start]
    start = np.where(some, at[letters[words.start]], words.start)
    end = np.where(some, at[np.maximum(letters[words.end] - 1, 0)] + 1, words.end)
    long = np.flatnonzero(end - start > STEM_BYTES)
    stems = range_hashes(texts.data, start[long], start[long] + STEM_BYTES, LOWER_CODES) + np.uint64(1)
    hashes = np.concatenate([range_hashes(texts.data, start, end, LOWER_CODES), stems])
    index = (hashes % np.uint64(SIZE - 1)).astype(np.int64) + 1
    return spans, np.concatenate([sentence, sentence[long]]), index


def _fit(table: pa.Table) -> np.ndarray:
    y = table.column("y").to_numpy()
    examples = []
    for texts in text_blocks(table.column("text")):
        spans, sentence, index = sentence_words(texts)
        key = np.unique(sentence * SIZE + index)
        sentence, index = key // SIZE, key % SIZE
        edges = np.searchsorted(spans[:, 0], np.arange(len(texts) + 1))
        cuts = np.searchsorted(sentence, edges)
        for i in range(len(texts)):
            part = slice(cuts[i], cuts[i + 1])
            unique, place = np.unique(index[part], return_inverse=True)
            examples.append((np.append(0, unique), place + 1, sentence[part] - edges[i], edges[i + 1] - edges[i]))
    model, order = Ftrl(SIZE, alpha=3.0, l1=1.0, l2=0.01), np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            unique, place, sentence, count = examples[i]
            if not count:
                continue
            w = model.weights(unique)
            z = PRIOR + w[0] + np.bincount(sentence, weights=w[place], minlength=count)
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            clean = np.exp(np.log1p(-np.minimum(p, 1 - 1e-12)).sum())
            slope = -p * clean / max(1 - clean, 1e-9) if y[i] else p
            gradient = np.bincount(place, weights=slope[sentence], minlength=len(unique))
            gradient[0] = slope.sum()
            model.update(unique, gradient, w)
    return model.weights()


def _scorer(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                spans, sentence, index = sentence_words(texts)
                z = PRIOR + weights[0] + np.bincount(sentence, weights=weights[index], minlength=len(spans))
                p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
                clean = np.bincount(spans[:, 0], weights=np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(texts))
                chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
                bad = np.flatnonzero(p >= OFFENDING)
                row = spans[bad, 0]
                base = chars[texts.starts[row]]
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))]).astype(np.int32)
                found = pa.StructArray.from_arrays(
                    [pa.array(chars[spans[bad, 1]] - base), pa.array(chars[spans[bad, 2]] - base), pa.array(p[bad])],
                    names=["start", "end", "score"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(-np.expm1(clean)),
                     pa.ListArray.from_arrays(pa.array(ends), found)], names=["doc_id", "score", "sentences"])
    return run


def train_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> np.ndarray:
    """Word weights learnt from labels (doc_id, toxic) that satisfy ``usable``; a bounded sample of
    them, see ``ftrl.labelled_sample``."""
    ship_package(documents.sparkSession)
    sample, _ = labelled_sample(documents, labels, "toxic", F.lit(True) if usable is None else usable)
    return train_shards(sample, _fit, SIZE)


def score_toxicity(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score, sentences) for every row: the noisy-or of its sentence scores, and the
    offending sentences as (start, end, score) in code points, end exclusive.

    A null or empty text has no sentences and scores 0.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(
        _scorer(weights), "doc_id long, score double, sentences array<struct<start: long, end: long, score: double>>")


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of the ids are held out of training."""
    documents, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = train_toxicity(documents, labels, ~held_out)
    return score_toxicity(documents, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")

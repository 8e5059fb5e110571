"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL updates.

Features are single words and pairs of neighbouring words, each as written (A-Z read as a-z) and
as a shape: the character classes of the word's first and last characters. Shapes carry what is
common to words never seen in training, such as trailing symbols or capitals. A pair of equal
words is a feature of its own. All are hashed into one weight vector, and a text's score is the
sparse dot product of its n-gram counts with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hygeo.llm.ftrl import Ftrl, labelled_sample, train_shards
from hygeo.llm.words import Texts, mix, range_hashes, text_blocks, words_of
from hygeo.session import ship_package
from hygeo.sources.tables import read_table

SIZE = 1 << 18
EPOCHS = 6

#: Character classes: lower and upper case, digits, parts of other letters; each symbol is its own.
_CLASSES = np.arange(256, dtype=np.uint64) + np.uint64(1000)
_CLASSES[97:123], _CLASSES[65:91], _CLASSES[48:58], _CLASSES[128:] = 1, 2, 3, 1
_CLASSES = mix(_CLASSES)


def ngram_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed index of every n-gram of a block, repeats included; index 0 is the bias."""
    words = words_of(texts, lower=True)
    head = range_hashes(texts.data, words.start, np.minimum(words.start + 2, words.end), _CLASSES)
    tail = range_hashes(texts.data, np.maximum(words.end - 3, words.start), words.end, _CLASSES)
    shape = mix(head + mix(tail))
    pair = np.flatnonzero(words.row[1:] == words.row[:-1])
    same = words.hash[pair] == words.hash[pair + 1]
    hashes = [words.hash, shape, mix(words.hash[pair] + mix(words.hash[pair + 1])),
              mix(shape[pair] + mix(shape[pair + 1])), np.full(same.sum(), 12345, dtype=np.uint64)]
    rows = [words.row, words.row, words.row[pair], words.row[pair], words.row[pair[same]]]
    index = (np.concatenate(hashes) % np.uint64(SIZE - 1)).astype(np.int64) + 1
    return np.concatenate(rows), index


def _fit(table: pa.Table) -> np.ndarray:
    """FTRL over the rows of one shard, a text at a time, in a new order each epoch."""
    y = table.column("y").to_numpy()
    examples = []
    for texts in text_blocks(table.column("text")):
        row, index = ngram_features(texts)
        # Each text starts with the bias. Texts are parts of one array a block, which is freed as a whole.
        bias = np.arange(len(texts)) * SIZE
        key, count = np.unique(np.concatenate([bias, row * SIZE + index]), return_counts=True)
        edges = np.append(np.searchsorted(key, bias), len(key))
        total = np.maximum(np.bincount(row, minlength=len(texts)), 1)
        value = (count / np.sqrt(np.repeat(total, np.diff(edges)))).astype(np.float32)
        value[edges[:-1]] = 1
        key = (key % SIZE).astype(np.int32)
        examples += [(key[a:b], value[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    model, order = Ftrl(SIZE, alpha=0.5, l1=0.05, l2=0.1), np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            index, value = examples[i]
            w = model.weights(index)
            p = 1 / (1 + np.exp(-np.clip(w @ value, -30, 30)))
            model.update(index, (p - y[i]) * value, w)
    return model.weights()


def _scorer(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                row, index = ngram_features(texts)
                total = np.bincount(row, weights=weights[index], minlength=len(texts))
                count = np.maximum(np.bincount(row, minlength=len(texts)), 1)
                score = 1 / (1 + np.exp(-np.clip(weights[0] + total / np.sqrt(count), -30, 30)))
                rows = batch.slice(texts.first, len(texts))
                names = [n for n in batch.schema.names if n != "score"]
                yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in names), pa.array(score)], names=[*names, "score"])
    return run


def train_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> np.ndarray:
    """Weights learnt from labels (doc_id, quality) that satisfy ``usable``; a bounded sample of
    them, see ``ftrl.labelled_sample``."""
    ship_package(documents.sparkSession)
    sample, _ = labelled_sample(documents, labels, "quality", F.lit(True) if usable is None else usable)
    return train_shards(sample, _fit, SIZE)


def score_quality(documents: DataFrame, weights: np.ndarray, keep: list[str] | None = None) -> DataFrame:
    """Score every row of documents (doc_id, text): the probability of good quality.

    Returns doc_id and score, or the columns in ``keep`` and score (which replaces a column of that
    name). A null or empty text has no n-grams and gets the score of the bias alone; without
    training rows every score is 0.5.
    """
    ship_package(documents.sparkSession)
    kept = [c for c in keep or ["doc_id"] if c != "score"]
    rows = documents.select(*kept, *([] if "text" in kept else ["text"]))
    fields = [*rows.schema.fields, StructField("score", DoubleType())]
    return rows.mapInArrow(_scorer(weights), StructType(fields)).select(*kept, "score")


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; labels of a third of the ids are held out of training."""
    documents, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = train_quality(documents, labels, ~held_out)
    return score_quality(documents, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Follow-the-regularised-leader updates, and training over shards of a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a model is fitted on at most; beyond it a fixed share of them by hash.
MAX_TRAINING_ROWS = 24_000
#: Labelled rows per shard. Shards train on their own and their weights are averaged.
SHARD_ROWS = 6_000


class Ftrl:
    """Per-coordinate FTRL-proximal state over a fixed number of hashed features."""

    def __init__(self, size: int, alpha: float, l1: float, l2: float, beta: float = 1.0):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, index: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[index], self.n[index]
        return np.where(np.abs(z) <= self.l1, 0.0,
                        (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def update(self, index: np.ndarray, gradient: np.ndarray, weights: np.ndarray) -> None:
        """index has no repeats; weights are those the gradient was taken at."""
        n = self.n[index]
        more = n + gradient * gradient
        self.z[index] += gradient - (np.sqrt(more) - np.sqrt(n)) / self.alpha * weights
        self.n[index] = more


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column) -> tuple[DataFrame, int]:
    """(doc_id, text, y, shard) of usable labelled documents, and the number of shards.

    At most about MAX_TRAINING_ROWS rows, chosen by a hash of the id; rows without a label or an
    id are not used.
    """
    labels = (labels.select("doc_id", F.col(label).cast("int").alias("y"))
              .filter(F.col("doc_id").isNotNull() & F.col("y").isin(0, 1)).filter(usable).dropDuplicates(["doc_id"]))
    count = labels.count()
    share = min(1.0, MAX_TRAINING_ROWS / max(count, 1))
    spread = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    shards = max(1, round(min(count, MAX_TRAINING_ROWS) / SHARD_ROWS))
    chosen = labels.filter(spread < int(share * 1_000_000)).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(shards)).cast("int"))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), shards


def train_shards(sample: DataFrame, fit: Callable[[pa.Table], np.ndarray], size: int) -> np.ndarray:
    """Average of the weights that ``fit`` learns on each shard; zeros if there are no rows.

    A few vectors of ``size`` numbers reach the driver, whatever the number of documents is.
    """
    def run(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks().sort_by("doc_id")
        return pa.table({"rows": [len(rows)], "weights": [fit(rows).astype(np.float32).tobytes()]})

    found = sample.groupBy("shard").applyInArrow(run, "rows long, weights binary").collect()
    total = sum(r.rows for r in found)
    weights = np.zeros(size)
    for r in found:
        weights += np.frombuffer(r.weights, dtype=np.float32) * (r.rows / total)
    return weights.astype(np.float32)

"""Exact similarity join of texts on the Jaccard distance of their word shingles.

Almost every two texts are at distance 1, where no pivot can tell them apart, so the join works in
two steps:

1. Signatures gather the texts that could link. A set's shingles are dealt into parts by hash. If a
   set fills more parts than two linked sets can differ in shingles, at least one filled part is
   equal in both: texts that share no part cannot link. The few sets that fill too few parts also
   show their first shingles in hash order, of which two linked sets share one. The number of parts
   follows the set size, and a set is dealt once with its own size class and once with the class
   below, which covers every pair of sizes that can link.
2. Inside each gathered region the metric join runs: pivots create Voronoi regions, each text is
   replicated to the regions whose pivot is within twice the threshold of its nearest one
   (triangle inequality), and the regions join recursively. Regions that pivots cannot divide are
   compared directly. Equal sets take part once.

Large regions are dealt over blocks, and every pair of blocks is a task of its own, so that no task
holds more than two blocks however many near copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hygeo.llm.words import Texts, mix, text_blocks, window_hashes, words_of
from hygeo.operators.components import component_roots
from hygeo.session import checkpoint, ship_package
from hygeo.sources.tables import read_table

SHINGLE_WORDS = 3
#: Two texts link when 100 * intersection >= PERCENT * union of their shingle sets.
PERCENT = 90
#: Texts in one block of a large region; a task compares two blocks at most.
BLOCK_TEXTS = 2048
#: Texts compared with all others at a time.
STRIP_TEXTS = 512
#: Regions up to this size are compared directly.
DIRECT_TEXTS = 96
PIVOTS = 8
#: Rows in one batch of keys.
KEY_ROWS = 1 << 16
#: Rows up to which the ids of gathered texts are broadcast to the scan of the texts.
BROADCAST_ROWS = 2_000_000


def shingle_sets(texts: Texts, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle of a block, sorted by both.

    A text with fewer words than a shingle has its whole word sequence as its only element; a text
    without words has none.
    """
    words = words_of(texts, lower=True)
    h, first = window_hashes(words, size)
    rows = [words.row[first]]
    hashes = [h]
    counts = np.bincount(words.row, minlength=len(texts))
    for short in range(1, size):
        h, first = window_hashes(words, short)
        keep = counts[words.row[first]] == short
        rows.append(words.row[first][keep])
        hashes.append(mix(h[keep] + np.uint64(short)))
    row, h = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    return row[new], h[new]


@lru_cache(maxsize=8)
def _size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last size of each class, and the number of parts that its sets are dealt into.
    Sizes that can link lie in one class or in two neighbouring ones."""
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(starts[-1] * 100 // percent + 1)
    starts = np.array(starts)
    last = starts[1:] - 1
    differ = _most_different(last, percent)
    parts = differ + 1
    for _ in range(4):
        # Some parts stay empty by chance: their mean number and four deviations are added.
        empty = parts * np.exp(-last / parts)
        parts = differ + 1 + (empty + 4 * np.sqrt(empty)).astype(np.int64)
    return starts[:-1], last, parts


def _most_different(smaller: np.ndarray, percent: int) -> np.ndarray:
    """Shingles at most that only one of two linked sets has, by the size of the smaller set."""
    return smaller * (100 - percent) // percent


def _part_keys(row: np.ndarray, h: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each part of each set, and the number of shingles in it."""
    base = np.concatenate([[0], np.cumsum(parts)])
    h = mix(h + np.uint64(1))
    place = base[row] + ((h >> np.uint64(33)) % parts[row].astype(np.uint64)).astype(np.int64)
    sums = np.zeros(base[-1], dtype=np.uint64)
    np.add.at(sums, place, mix(h))
    number = np.arange(base[-1]) - np.repeat(base[:-1], parts)
    return mix(sums + number.astype(np.uint64)), np.bincount(place, minlength=base[-1])


def _own_class(n: np.ndarray, percent: int) -> np.ndarray:
    return np.searchsorted(_size_classes(percent)[0], n, side="right") - 1


def _members(node: np.ndarray, size_class: np.ndarray) -> np.ndarray:
    """Names of sets within a size class, so that chains of shared keys don't run on from class to class."""
    return mix(node ^ mix(size_class.astype(np.uint64) + np.uint64(91)))


def signatures(row: np.ndarray, h: np.ndarray, n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, size class) such that any two linked sets share a key, in the class of the smaller one."""
    _, last, dealt = _size_classes(percent)
    own = _own_class(n, percent)
    # Place of each shingle in its set, which is in hash order.
    place = np.arange(len(row)) - np.searchsorted(row, np.arange(len(n)))[row]
    rows, keys, classes = [], [], []
    for shift in (0, 1):
        group = own - shift
        used = (n > 0) & (group >= 0)
        parts = np.where(used, dealt[np.maximum(group, 0)], 0)
        salt = mix(group.astype(np.uint64) + np.uint64(77))
        key, filled = _part_keys(row[used[row]], h[used[row]], parts)
        owner = np.repeat(np.arange(len(n)), parts)[filled > 0]
        rows.append(owner)
        keys.append(mix(key[filled > 0] ^ salt[owner]))
        # All but the first of these shingles may be missing in a linked set.
        scarce = used & (np.bincount(owner, minlength=len(n)) <= _most_different(np.minimum(n, last[np.maximum(group, 0)]), percent))
        first = scarce[row] & (place <= n[row] - -(-n[row] * percent // 100))
        rows.append(row[first])
        keys.append(mix(h[first] ^ mix(salt[row[first]])))
        classes += [group[owner], group[row[first]]]
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(classes)


def _set_hashes(row: np.ndarray, h: np.ndarray, count: int) -> np.ndarray:
    sums = np.zeros(count, dtype=np.uint64)
    np.add.at(sums, row, mix(h + np.uint64(5)))
    return mix(sums)


def _describe(percent: int, size: int):
    """Size and hash of each text's set, and its names in its own size class and in the class below."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                row, h = shingle_sets(texts, size)
                n, node = np.bincount(row, minlength=len(texts)), _set_hashes(row, h, len(texts))
                own = _own_class(n, percent)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(texts.first, len(texts)), pa.array(n.astype(np.int64)),
                    *(pa.array(x.view(np.int64)) for x in (node, _members(node, own), _members(node, own - 1))),
                ], names=["doc_id", "n_shingles", "node", "own", "below"])
    return run


def _show_keys(percent: int, size: int):
    """(member, key) rows such that any two linked sets are joined by a chain of shared keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (texts for batch in batches for texts in text_blocks(batch.column("text")))
        for number, texts in enumerate(blocks):
            row, h = shingle_sets(texts, size)
            at, keys, size_class = signatures(row, h, np.bincount(row, minlength=len(texts)), percent)
            node = _members(_set_hashes(row, h, len(texts))[at], size_class)
            # Within a block, one set stands for all that share a key, so a key of very many sets leaves
            # each block once. The others share a key of this block with it instead.
            order = np.lexsort((node, keys))
            node, keys = node[order], keys[order]
            first = np.ones(len(keys), dtype=bool)
            first[1:] = keys[1:] != keys[:-1]
            hub = node[first][np.cumsum(first) - 1]
            near = np.unique(np.stack([node[node != hub], hub[node != hub]]), axis=1)
            hubs = np.unique(near[1])
            salt = mix(np.uint64([(TaskContext.get().partitionId() << 32) + number]))
            nodes = np.concatenate([node[first], near[0], hubs])
            shown = np.concatenate([keys[first], mix(near[1] ^ salt), mix(hubs ^ salt)])
            for low in range(0, len(nodes), KEY_ROWS):
                yield pa.RecordBatch.from_arrays([pa.array(x[low : low + KEY_ROWS].view(np.int64)) for x in (nodes, shown)],
                                                 names=["member", "key"])
    return run


class _Region:
    """Texts of one gathered region: finds every link that joins two components."""

    def __init__(self, row: np.ndarray, h: np.ndarray, count: int, percent: int):
        self.n = np.bincount(row, minlength=count).astype(np.float32)
        self.percent = percent
        self.root = np.arange(count)
        _, column = np.unique(h, return_inverse=True)
        shared = np.bincount(column)[column] > 1
        row, column = row[shared], column[shared]
        # Shingles found in the same texts are one column with a weight.
        marks = np.zeros(column.max() + 1 if len(column) else 0, dtype=np.uint64)
        np.add.at(marks, column, mix(row.astype(np.uint64) + np.uint64(11)))
        present = np.unique(column)
        _, first, merged, weight = np.unique(marks[present], return_index=True, return_inverse=True, return_counts=True)
        keep = np.isin(column, present[first])
        to = np.zeros(len(marks), dtype=np.int64)
        to[present] = merged
        self.row, self.column, self.weight = row[keep], to[column[keep]], weight.astype(np.float32)
        order = np.argsort(self.row, kind="stable")
        self.row, self.column = self.row[order], self.column[order]
        self.first = np.searchsorted(self.row, np.arange(count + 1))

    def linked(self, shared: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
        return 100 * shared.astype(np.float64) >= self.percent * (n.astype(np.float64) + m - shared)

    def unite(self, i: np.ndarray, j: np.ndarray) -> None:
        for a, b in zip(i.tolist(), j.tolist()):
            a, b = self.find(a), self.find(b)
            self.root[max(a, b)] = min(a, b)

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = int(self.root[i])
        return i

    def shared_with(self, pivot: int) -> np.ndarray:
        has = np.zeros(len(self.weight), dtype=np.float32)
        mine = self.column[self.first[pivot] : self.first[pivot + 1]]
        has[mine] = self.weight[mine]
        return np.bincount(self.row, weights=has[self.column], minlength=len(self.n))

    def compare(self, texts: np.ndarray) -> None:
        """All pairs of a region at once: set sizes in common as a matrix product."""
        place = np.full(len(self.n), -1)
        place[texts] = np.arange(len(texts))
        inside = place[self.row] >= 0
        row, column = place[self.row[inside]], self.column[inside]
        shared = np.zeros((len(texts), len(texts)), dtype=np.float32)
        names, column = np.unique(column, return_inverse=True)
        step = 2048
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for low in range(0, len(names), step):
            a, b = np.searchsorted(column, [low, low + step])
            has = np.zeros((len(texts), min(step, len(names) - low)), dtype=np.float32)
            has[row[a:b], column[a:b] - low] = 1
            for top in range(0, len(texts), STRIP_TEXTS):
                strip = slice(top, top + STRIP_TEXTS)
                shared[strip] += (has[strip] * self.weight[names[low : low + step]]) @ has.T
        n = self.n[texts]
        group = np.array([self.find(int(i)) for i in texts])
        for top in range(0, len(texts), STRIP_TEXTS):
            strip = slice(top, top + STRIP_TEXTS)
            for i, near in enumerate(self.linked(shared[strip], n[strip, None], n[None, :]), top):
                met = group[near]
                if (met != group[i]).any():
                    met = np.append(met, group[i])
                    group[np.isin(group, met)] = met.min()
        self.unite(texts, group)

    def join(self, texts: np.ndarray) -> None:
        if len(texts) < 2 or len({self.find(int(i)) for i in texts}) == 1:
            return
        if len(texts) <= DIRECT_TEXTS:
            return self.compare(texts)
        pivots = texts[np.linspace(0, len(texts) - 1, PIVOTS).astype(int)]
        distance = np.empty((PIVOTS, len(texts)))
        for k, pivot in enumerate(pivots):
            shared = self.shared_with(int(pivot))[texts]
            distance[k] = 1 - shared / np.maximum(self.n[texts] + self.n[pivot] - shared, 1)
            near = texts[self.linked(shared, self.n[texts], self.n[pivot])]
            self.unite(np.full(len(near), pivot), near)
        # A text linked to one of region k is at most twice the threshold farther from pivot k
        # than from its own pivot.
        window = distance <= distance.min(axis=0) + 2 * (100 - self.percent) / 100 + 1e-9
        if (window.sum(axis=1).astype(float) ** 2).sum() > 0.7 * len(texts) ** 2:
            return self.compare(texts)
        for members in window:
            self.join(texts[members])


def link_sets(row: np.ndarray, h: np.ndarray, count: int, percent: int = PERCENT) -> np.ndarray:
    """For each of count sets the first set that links reach; row and h as from shingle_sets."""
    # A set that shares too few shingles with all the others together is linked with none. Without
    # it others may share too few, so this is repeated.
    n = np.bincount(row, minlength=count)
    able = n > 0
    while len(row):
        _, column, times = np.unique(h, return_inverse=True, return_counts=True)
        able = (n > 0) & (100 * np.bincount(row[times[column] > 1], minlength=count) >= percent * n)
        if able[row].all():
            break
        row, h = row[able[row]], h[able[row]]
    region = _Region(row, h, count, percent)
    region.join(np.flatnonzero(able))
    return np.array([region.find(i) for i in range(count)], dtype=np.int64)


def _join_cells(percent: int, size: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("region", "ascending"), ("node", "ascending")])
        region = table.column("region").to_numpy()
        node = table.column("node").to_numpy()
        rows, hashes = [], []
        for texts in text_blocks(table.column("text")):
            row, h = shingle_sets(texts, size)
            rows.append(row + texts.first)
            hashes.append(h)
        row, h = np.concatenate(rows), np.concatenate(hashes)
        # Rows that share an id bring each other's texts, which are left out.
        own = (_set_hashes(row, h, len(node)).view(np.int64) == node)[row]
        row, h = row[own], h[own]
        edges = np.concatenate([[0], np.flatnonzero(region[1:] != region[:-1]) + 1, [len(region)]])
        to = np.arange(len(region))
        for a, b in zip(edges[:-1], edges[1:]):
            low, high = np.searchsorted(row, [a, b])
            to[a:b] = a + link_sets(row[low:high] - a, h[low:high], b - a, percent)
        moved = to != np.arange(len(to))
        return pa.table({"u": node[moved], "v": node[to[moved]]})
    return run


def jaccard_components(documents: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Group texts that are linked by chains of near copies.

    Returns per row of ``documents`` (doc_id, text): doc_id, n_shingles (size of its set of
    distinct shingles of ``size`` words; A-Z read as a-z) and component_id, the smallest doc_id reachable by
    links. A null text or one without words has no shingles and is linked with nothing. Rows with
    equal sets are linked whatever their ids are. A null doc_id is kept as null.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = checkpoint(documents.mapInArrow(_describe(percent, size), "doc_id long, n_shingles long, node long, own long, below long"))
    sets = described.filter("n_shingles > 0")

    # Keys are the bulk of the data. They go straight into one shuffle and are stored nowhere else, which
    # costs a second reading of the texts. Grouping them and joining the groups back would take two shuffles.
    hub = F.min("member").over(Window.partitionBy("key"))
    near = (documents.select("text").mapInArrow(_show_keys(percent, size), "member long, key long")
            .select(F.col("member").alias("u"), hub.alias("v")).filter("u <> v"))
    regions = component_roots(near).select(F.col("node").alias("member"), F.col("root").alias("region"))

    # Sets of one class meet in that class, so a region of another class needs one of its own sets.
    one_each = sets.groupBy("node", "own", "below").agg(F.min("doc_id").alias("doc_id"))
    placed = checkpoint(one_each.select("doc_id", "node", F.col("own").alias("of"), F.explode(F.array("own", "below")).alias("member"))
                        .join(regions, "member"))
    sizes = placed.groupBy("region").agg(F.count(F.lit(1)).alias("texts"), F.max(F.col("member") == F.col("of")).alias("used"))
    gathered = checkpoint(placed.join(sizes.filter("used"), "region").select(
        "doc_id", "node", "region", F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int").alias("blocks")))
    # Rows after a text is copied to every block of its region.
    count = gathered.agg(F.sum("blocks")).first()[0] or 0
    cells = max(1, count // (BLOCK_TEXTS // 2))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (gathered
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("cell", F.when(F.col("blocks") == 1, F.struct(
                 F.pmod(F.xxhash64("region"), F.lit(cells)).alias("of"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
                 .otherwise(F.struct(F.col("region").alias("of"), F.least(block, "with").alias("i"),
                                     F.greatest(block, "with").alias("j"))))
             .select("doc_id", "node", "region", "cell"))
    if count <= BROADCAST_ROWS:
        dealt = F.broadcast(dealt)
    links = (documents.join(dealt, "doc_id").select("cell", "region", "node", "text")
             .groupBy("cell").applyInArrow(_join_cells(percent, size), "u long, v long"))
    linked = component_roots(links)

    whole = described.select("doc_id", "n_shingles", "node").join(linked, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))
    first = whole.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first"))
    return (whole.join(first, "root", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents."""
    return jaccard_components(read_table(spark, data_dir, "documents"))

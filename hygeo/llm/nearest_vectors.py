"""Nearest vectors by cosine, found through cross-polytope hashing.

A pseudo-rotation (signs and a fast Hadamard transform, three times) turns a vector as a random
rotation would. The signed axis nearest to the turned vector is its hash. Each table has two such
hashes: the first names the cell in which vectors meet, the second a shelf within the cell.

A query looks into the cells and shelves that its own turned vectors point to most. How many it
needs depends on the data: for a bounded sample of queries the true neighbours are found by comparing
them with all vectors, and the number of shelves is the least that gives these back. Candidates are
then compared exactly. Equal vectors are stored and searched once; large cells are split into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hygeo.session import checkpoint, ship_package
from hygeo.sources.tables import read_table

TABLES = 4
#: Signed axes per hash that a query considers, nearest first.
AXES = 256
#: Queries whose true neighbours set the number of shelves, and the share of these that must be found.
SAMPLE_QUERIES = 200
RECALL = 0.95
#: Vectors and queries that meet in one task at most.
CELL_VECTORS = 32_768
CELL_QUERIES = 8_192
#: Similarities held at once.
SCORES = 1 << 22
#: Parts into which the queries with one vector are dealt.
PARTS = 16


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows. A shift of the exponent keeps squares in range and cosines as they are."""
    rows = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, initial=0))[1][:, None])


def _by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = np.asarray(batch.column("vector").value_lengths())
    for length in np.unique(lengths):
        yield batch.filter(pa.array(lengths == length))


@lru_cache(maxsize=64)
def _signs(width: int, number: int) -> np.ndarray:
    return np.random.default_rng([width, number]).choice([-1.0, 1.0], (3, width))


def turned(vectors: np.ndarray, number: int) -> np.ndarray:
    """Vectors under pseudo-rotation ``number``, padded with zeros to a power of two."""
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), width))
    out[:, :vectors.shape[1]] = vectors
    for signs in _signs(width, number):
        out *= signs
        half = 1
        while half < width:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
            half *= 2
        out /= np.sqrt(width)
    return out


def signed_axes(vectors: np.ndarray, number: int) -> np.ndarray:
    """The nearest signed axis: axis k is number k, its opposite k + width."""
    out = turned(vectors, number)
    axis = np.abs(out).argmax(axis=1)
    return axis + out.shape[1] * (out[np.arange(len(out)), axis] < 0)


def _shelves(query: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cell, shelf, nearness) that one query could look into, nearest axes only."""
    axes, near = [], []
    for number in (2 * table, 2 * table + 1):
        out = turned(query[None], number)[0]
        both = np.concatenate([out, -out])
        best = np.argsort(-both, kind="stable")[:AXES]
        axes.append(best)
        near.append(both[best])
    total = near[0][:, None] + near[1][None, :]
    cell, shelf = np.broadcast_to(axes[0][:, None], total.shape), np.broadcast_to(axes[1][None, :], total.shape)
    return cell.ravel(), shelf.ravel(), total.ravel()


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in _by_length(batch):
            vectors = _matrix(rows.column("vector"))
            codes = np.stack([signed_axes(vectors, k) for k in range(2 * TABLES)], axis=1).astype(np.int32)
            places = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * 2 * TABLES, pa.int32()), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([rows.column("ids"), rows.column("vector"), places], names=["ids", "vector", "axes"])


def _probing(shelves: int | None):
    """Cells and shelves for each query; without a number, every cell of the first table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _by_length(batch):
                vectors = _matrix(rows.column("vector"))
                axes = 2 * turned(vectors[:1], 0).shape[1]
                looks = []
                for query in vectors:
                    if shelves is None:
                        looks.append([{"table": 0, "cell": k, "shelves": list(range(axes))} for k in range(axes)])
                        continue
                    mine = []
                    for table in range(TABLES):
                        cell, shelf, near = _shelves(query, table)
                        best = np.argpartition(-near, min(shelves, len(near)) - 1)[:shelves]
                        best = best[np.argsort(cell[best], kind="stable")]
                        cells, first = np.unique(cell[best], return_index=True)
                        mine += [{"table": table, "cell": c, "shelves": s} for c, s in zip(cells.tolist(), np.split(shelf[best], first[1:]))]
                    looks.append(mine)
                kind = pa.list_(pa.struct([("table", pa.int32()), ("cell", pa.int32()), ("shelves", pa.list_(pa.int32()))]))
                yield pa.RecordBatch.from_arrays([rows.column("key"), rows.column("vector"), pa.array(looks, kind)], names=["key", "vector", "looks"])
    return run


def _nearest(queries: np.ndarray, vectors: np.ndarray, least_id: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, cosine) of the count nearest vectors of each query; ties go to smaller ids."""
    lengths = np.sqrt((queries * queries).sum(axis=1)), np.sqrt((vectors * vectors).sum(axis=1))
    found = []
    step = max(1, SCORES // len(vectors))
    for low in range(0, len(queries), step):
        cosine = (queries[low:low + step] / lengths[0][low:low + step, None]) @ (vectors / lengths[1][:, None]).T
        # The matrix product may round equal cosines apart: near the limit all are measured again.
        limit = -np.partition(-cosine, min(count, len(vectors)) - 1, axis=1)[:, min(count, len(vectors)) - 1]
        q, v = np.nonzero(cosine >= limit[:, None] - 1e-12)
        found.append((q + low, v))
    q, v = (np.concatenate(x) for x in zip(*found))
    score = (queries[q] * vectors[v]).sum(axis=1) / (lengths[0][q] * lengths[1][v])
    order = np.lexsort((least_id[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    keep = np.arange(len(q)) - np.searchsorted(q, q) < count
    return q[keep], v[keep], score[keep]


def _search_cell(count: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        empty = pa.table({"key": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        if not len(vectors) or not len(queries):
            return empty
        vectors, queries = vectors.combine_chunks().sort_by("shelf"), queries.combine_chunks()
        base, wanted = _matrix(vectors.column("vector").combine_chunks()), _matrix(queries.column("vector").combine_chunks())
        ids = vectors.column("ids").combine_chunks()
        least = np.asarray(ids.flatten())[np.asarray(ids.offsets)[:-1] - ids.offsets[0].as_py()]
        lists = queries.column("shelves").combine_chunks()
        looking = np.repeat(np.arange(len(queries)), np.asarray(lists.value_lengths()))
        looked = np.asarray(lists.flatten())
        order = np.argsort(looked, kind="stable")
        looking, looked = looking[order], looked[order]
        shelf = vectors.column("shelf").to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(np.diff(shelf)) + 1, [len(shelf)]])
        found = []
        for a, b in zip(edges[:-1], edges[1:]):
            mine = looking[slice(*np.searchsorted(looked, [shelf[a], shelf[a] + 1]))]
            if len(mine):
                q, v, score = _nearest(wanted[mine], base[a:b], least[a:b], count)
                found.append((mine[q], v + a, score))
        if not found:
            return empty
        q, v, score = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((least[v], -score, q))
        order = order[np.arange(len(q)) - np.searchsorted(q[order], q[order]) < count]
        return pa.table({"key": queries.column("key").take(pa.array(q[order])), "ids": ids.take(pa.array(v[order])), "score": score[order]})
    return run


def _choose_shelves(hashed: DataFrame, queries: DataFrame, count: int) -> int | None:
    """The fewest shelves per table that give back RECALL of the sample's true neighbours, or None if
    none do."""
    sample = [np.array(r.vector, dtype=np.float64) for r in queries.orderBy("key").limit(SAMPLE_QUERIES).select("vector").collect()]
    if not sample:
        return 1
    by_length = {n: [i for i, s in enumerate(sample) if len(s) == n] for n in {len(s) for s in sample}}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _by_length(batch):
                vectors = _matrix(rows.column("vector"))
                mine = np.array(by_length.get(len(rows.column("vector")[0]), []), dtype=np.int64)
                if len(mine):
                    wanted = _matrix(pa.array([sample[i] for i in mine]))
                    q, v, score = _nearest(wanted, vectors, np.arange(len(vectors)), count)
                    yield pa.RecordBatch.from_arrays([pa.array(mine[q]), rows.column("axes").take(pa.array(v)), pa.array(score)],
                                                     names=["query", "axes", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    true = (hashed.mapInArrow(compare, "query long, axes array<int>, score double")
            .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= count).select("query", "axes").collect())
    needed = np.full((len(true), TABLES), np.inf)
    for table in range(TABLES):
        looks = {}
        for i, (query, axes) in enumerate(true):
            if query not in looks:
                looks[query] = _shelves(_matrix(pa.array([sample[query]]))[0], table)
            cell, shelf, near = looks[query]
            at = np.flatnonzero((cell == axes[2 * table]) & (shelf == axes[2 * table + 1]))
            if len(at):
                needed[i, table] = (near >= near[at[0]]).sum()
    least = np.sort(needed.min(axis=1))
    enough = least[int(np.ceil(RECALL * len(least))) - 1]
    return int(enough) if np.isfinite(enough) else None


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Per cell, the number of blocks of at most about ``size`` rows."""
    return rows.groupBy("length", "table", "cell").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """For each row chosen by ``is_query`` the ``count`` nearest other rows of ``vectors`` (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id, score (cosine in double precision), nearest first; equal
    scores go to the smaller vec_id. Rows take no part if their id is null, or their vector is null, zero
    or has a null or non-finite component. Vectors of different lengths are not compared. A row that is
    repeated counts once, and an id never finds itself.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = vectors.schema["embedding"].dataType.elementType.simpleString()
    kind = kind if kind == "float" else "double"
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(f"array<{kind}>").alias("vector"),
                           is_query.alias("is_query"))
            .filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))
    key = F.xxhash64("vector").alias("key")

    # Of equal vectors only the smallest ids can be among the nearest; one more, as a query skips itself.
    first = Window.partitionBy("vector").orderBy("vec_id")
    stored = (rows.select("vec_id", "vector").distinct().withColumn("place", F.row_number().over(first))
              .filter(F.col("place") <= count + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    hashed = checkpoint(stored.mapInArrow(_hashed, f"ids array<long>, vector array<{kind}>, axes array<int>"))
    asked = rows.filter("is_query").select("vec_id", key).distinct()
    queries = checkpoint(rows.filter("is_query").select("vector").distinct().select(key, "vector"))
    shelves = _choose_shelves(hashed, queries, count)
    looks = checkpoint(queries.mapInArrow(
        _probing(shelves), f"key long, vector array<{kind}>, looks array<struct<table:int, cell:int, shelves:array<int>>>"))

    tables = F.array(*[F.struct(F.lit(t).alias("table"), F.get("axes", F.lit(2 * t)).alias("cell"), F.get("axes", F.lit(2 * t + 1)).alias("shelf"))
                       for t in range(TABLES)])
    length = F.size("vector").alias("length")
    placed = hashed.select("ids", "vector", length, F.inline(tables))
    looking = looks.select("key", "vector", length, F.inline("looks"))
    cells = checkpoint(_blocks(placed, CELL_VECTORS, "down").join(_blocks(looking, CELL_QUERIES, "across"), ["length", "table", "cell"]))
    where = ["length", "table", "cell", "i", "j"]
    # There are few cells: two per dimension and table.
    placed = (placed.join(F.broadcast(cells), ["length", "table", "cell"])
              .withColumn("i", F.pmod(F.xxhash64(F.get("ids", F.lit(0))), F.col("down")).cast("int"))
              .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("across") - 1))))
    looking = (looking.join(F.broadcast(cells), ["length", "table", "cell"])
               .withColumn("j", F.pmod(F.xxhash64("key"), F.col("across")).cast("int"))
               .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("down") - 1))))
    found = placed.select(*where, "shelf", "ids", "vector").groupBy(*where).cogroup(
        looking.select(*where, "shelves", "key", "vector").groupBy(*where)).applyInArrow(
        _search_cell(count + 1), "key long, ids array<long>, score double")

    by_score = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    best = (found.select("key", "score", F.explode("ids").alias("vec_id")).groupBy("key", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("place", F.row_number().over(by_score)).filter(F.col("place") <= count + 1)
            .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near")))
    # Many queries may share one vector: they are dealt over parts, each with a copy of its result.
    dealt = best.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    return (asked.select(F.col("vec_id").alias("query_id"), "key", F.pmod(F.xxhash64("vec_id"), F.lit(PARTS)).cast("int").alias("part"))
            .join(dealt, ["key", "part"]).select("query_id", F.posexplode(others).alias("rank", "near"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "near.vec_id", "near.score"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every 50th id, among all embeddings."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)

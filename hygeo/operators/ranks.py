"""Global ranks and equal-count bins without funnelling rows into one task.

A window ordered over the whole table runs in a single partition. Here the rows are range
partitioned and sorted instead; each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the high bits, row index in the low bits)
and the per-partition row counts, one number per partition, supply the offsets.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hygeo.session import checkpoint


def global_row_number(df: DataFrame, order: list[Column], name: str = "rn",
                      num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add the 1-based position of each row in ``order`` (which must be a total order).

    Returns the DataFrame and the total row count.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = checkpoint(ranged)
    counts = dict(ranged.groupBy("_pid").count().collect())
    n_max = max(counts) + 1 if counts else 0
    sizes = [counts.get(i, 0) for i in range(n_max)]
    offsets = [0] + list(accumulate(sizes))[:-1]
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]), F.col("_pid") + 1)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = ranged.withColumn(name, (local + offset + 1).cast("long")).drop("_pid", "_mid")
    return out, sum(sizes)


def equal_count_bin(rn: Column, n: int, tiles: int = 5) -> Column:
    """Bin of the ``rn``-th of ``n`` ordered rows: the first ``n mod tiles`` bins hold one row
    more than the others, and bin 1 holds the smallest."""
    q, rem = divmod(n, tiles)
    big = rem * (q + 1)
    if q == 0:
        return rn.cast("int")
    return F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1) \
        .otherwise(F.floor((rn - big - 1) / q) + rem + 1).cast("int")


def quantile_bins(df: DataFrame, order: list[Column], tiles: int = 5, name: str = "bin_num") -> DataFrame:
    """``ntile(tiles)`` over the whole table in ``order``, computed in a distributed way."""
    ranked, n = global_row_number(df, order, "_rn")
    return ranked.withColumn(name, equal_count_bin(F.col("_rn"), n, tiles)).drop("_rn")


def grouped_row_number(df: DataFrame, keys: list[str], order: list[Column], name: str = "rn",
                       size_name: str | None = None) -> DataFrame:
    """1-based position of each row inside its ``keys`` group in ``order``; optionally also the
    group's size. Groups may be of any size: ranks come from one global range-partitioned
    order, minus each group's first position."""
    if not keys:
        out, n = global_row_number(df, order, name)
        return out.withColumn(size_name, F.lit(n).cast("long")) if size_name else out
    ranked, _ = global_row_number(df, [*[F.col(k).asc() for k in keys], *order], "_g")
    firsts = ranked.groupBy(*keys).agg(F.min("_g").alias("_first"), F.count(F.lit(1)).alias("_size"))
    out = ranked.join(firsts, keys).withColumn(name, F.col("_g") - F.col("_first") + 1)
    if size_name:
        out = out.withColumnRenamed("_size", size_name)
    return out.drop("_g", "_first", "_size")


def equal_count_bin_col(rn: Column, n: Column, tiles: int = 5) -> Column:
    """``equal_count_bin`` with a per-row group size."""
    q = F.floor(n / tiles)
    rem = n - q * tiles
    big = rem * (q + 1)
    return F.when(q == 0, rn).when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1) \
        .otherwise(F.floor((rn - big - 1) / F.greatest(q, F.lit(1))) + rem + 1).cast("int")

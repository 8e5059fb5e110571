"""Hexagon binning over Web Mercator.

Pointy-top regular hexagons of width ``w`` and circumradius ``s = w / sqrt(3)``; row ``r`` lies
at ``y0 + 1.5 s r`` and odd rows shift right by ``w / 2``. A point's nearest centre is in one of
the two rows that bracket it, so each point tests two candidates in closed form: no join, no
Python. Grid parameters are per viewport: one small row each, broadcast after a size check.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hygeo.functions.geometry import hexagon_shape
from hygeo.session import broadcast_if_small

SQRT3 = math.sqrt(3.0)


def snapped_params(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Grid per viewport from the points' Mercator extent and a cell count ``n`` across it.

    ``cells`` holds viewport_id, n (cells across), radius_m. Width ``w = (max x - min x) / n``,
    or ``2 * radius`` when the extent is zero; ``n + 1`` columns.
    """
    ext = points.groupBy("viewport_id").agg(F.min("mx").alias("x0"), F.max("mx").alias("x1"),
                                            F.min("my").alias("y0"))
    p = ext.join(cells, "viewport_id")
    w = F.when(F.col("x1") - F.col("x0") == 0, 2.0 * F.col("radius_m")).otherwise((F.col("x1") - F.col("x0")) / F.col("n"))
    p = p.withColumn("w", w).withColumn("s", F.col("w") / SQRT3).withColumn("n_cols", F.col("n") + 1)
    return p.select("viewport_id", "x0", "y0", "w", "s", F.col("n_cols").cast("long").alias("n_cols"))


def exact_params(points: DataFrame, radii: DataFrame) -> DataFrame:
    """Grid per viewport with circumradius equal to the radius: ``w = sqrt(3) * radius`` and
    ``m = floor((max x - min x) / w) + 1`` cells across (``m + 1`` columns)."""
    ext = points.groupBy("viewport_id").agg(F.min("mx").alias("x0"), F.max("mx").alias("x1"),
                                            F.min("my").alias("y0"))
    p = ext.join(radii, "viewport_id")
    p = p.withColumn("s", F.col("radius_m").cast("double")).withColumn("w", SQRT3 * F.col("s"))
    m = F.floor((F.col("x1") - F.col("x0")) / F.col("w")) + 1
    return p.select("viewport_id", "x0", "y0", "w", "s", (m + 1).cast("long").alias("n_cols"))


def _centre(r: Column, c: Column):
    off = F.when(r % 2 != 0, F.col("w") / 2).otherwise(F.lit(0.0))
    cx = F.col("x0") + c * F.col("w") + off
    cy = F.col("y0") + 1.5 * F.col("s") * r
    return cx, cy


def assign_cells(points: DataFrame, params: DataFrame | dict) -> DataFrame:
    """Add r, c, cell_id, cx, cy (cell centre) to points carrying viewport_id, mx, my.

    ``params`` is either one row per viewport (joined on viewport_id, broadcast after a size
    check) or, for a single grid, a dict of its values, applied as literals without a join.
    Ties go to the even row, then to the larger column.
    """
    if isinstance(params, dict):
        j = points
        for k, v in params.items():
            if k != "viewport_id":
                j = j.withColumn(k, F.lit(v))
    else:
        j = points.join(broadcast_if_small(params), "viewport_id")
    r0 = F.floor((F.col("my") - F.col("y0")) / (1.5 * F.col("s")))
    j = j.withColumn("_r0", r0)
    cands = []
    for k in (0, 1):
        r = F.col("_r0") + k
        off = F.when(r % 2 != 0, F.col("w") / 2).otherwise(F.lit(0.0))
        c = F.floor((F.col("mx") - F.col("x0") - off) / F.col("w") + 0.5)
        cx, cy = _centre(r, c)
        d = (F.col("mx") - cx) * (F.col("mx") - cx) + (F.col("my") - cy) * (F.col("my") - cy)
        cands.append((r, c, d))
    (ra, ca, da), (rb, cb, db) = cands
    a_even = (ra % 2) == 0
    pick_a = (da < db) | ((da == db) & a_even)
    j = j.withColumn("r", F.when(pick_a, ra).otherwise(rb).cast("long")) \
        .withColumn("c", F.when(pick_a, ca).otherwise(cb).cast("long"))
    cx, cy = _centre(F.col("r"), F.col("c"))
    j = j.withColumn("cell_id", F.col("r") * F.col("n_cols") + F.col("c") + 1).withColumn("cx", cx).withColumn("cy", cy)
    return j.drop("_r0")


def cell_outline(cx: Column, cy: Column, s: Column) -> Column:
    """The cell's hexagon, in degrees."""
    return hexagon_shape(cx, cy, s)


def nominal_area_km2(radius_m: Column) -> Column:
    """Area of a regular hexagon of circumradius ``radius``: 3 sqrt(3) / 2 (radius / 1000)^2."""
    return F.lit(3 * SQRT3 / 2) * (radius_m / 1000.0) * (radius_m / 1000.0)

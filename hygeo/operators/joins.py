"""Grid joins: box and distance joins expressed as equi-joins on a cell key.

A theta join such as ``|a.lat - b.lat| <= h`` plans as a nested loop. Here both sides get
integer cell keys: each probe row is exploded to the cells its search box touches, each
candidate row keeps its own cell, and the equi-join is followed by the exact residual test.
Because ``floor`` is monotone, every candidate inside a box lands in one of the box's cells,
whatever the rounding, so no match is lost at cell edges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hygeo.functions.geometry import haversine_m
from hygeo.schema import METRES_PER_DEGREE, SPHERE_RADIUS_M
from hygeo.session import broadcast_if_small

# Cell side of the join grid, in degrees.
DEFAULT_CELL_DEGREES = 0.01


def _cell(c: Column, size: float) -> Column:
    return F.floor(c / size).cast("long")


def box_candidates(probes: DataFrame, candidates: DataFrame, half_lon: Column, half_lat: Column,
                   cell: float = DEFAULT_CELL_DEGREES, p_lon: str = "a_lon", p_lat: str = "a_lat",
                   c_lon: str = "b_lon", c_lat: str = "b_lat") -> DataFrame:
    """Pairs whose candidate lies in the probe's box (inclusive), via a grid equi-join.

    The probe side (chain stores, anchors) is expected to be the small one; it is broadcast
    after a size check so the large candidate side is never shuffled. Beyond the size limit
    both sides shuffle on the cell key and adaptive execution splits skewed cells.
    """
    lo_x = F.col(p_lon) - half_lon
    hi_x = F.col(p_lon) + half_lon
    lo_y = F.col(p_lat) - half_lat
    hi_y = F.col(p_lat) + half_lat
    exploded = (probes.withColumn("_lo_x", lo_x).withColumn("_hi_x", hi_x)
                .withColumn("_lo_y", lo_y).withColumn("_hi_y", hi_y)
                .withColumn("_cx", F.explode(F.sequence(_cell(F.col("_lo_x"), cell), _cell(F.col("_hi_x"), cell))))
                .withColumn("_cy", F.explode(F.sequence(_cell(F.col("_lo_y"), cell), _cell(F.col("_hi_y"), cell)))))
    exploded = broadcast_if_small(exploded)
    cand = candidates.withColumn("_cx", _cell(F.col(c_lon), cell)).withColumn("_cy", _cell(F.col(c_lat), cell))
    joined = exploded.join(cand, ["_cx", "_cy"], "inner")
    inside = F.col(c_lon).between(F.col("_lo_x"), F.col("_hi_x")) & F.col(c_lat).between(F.col("_lo_y"), F.col("_hi_y"))
    return joined.filter(inside).drop("_cx", "_cy", "_lo_x", "_hi_x", "_lo_y", "_hi_y")


def band_join(anchors: DataFrame, others: DataFrame, half_width: float = 0.005) -> DataFrame:
    """Pairs within +-half_width degrees on both axes (``a_*`` anchor and ``b_*`` other columns),
    different ids, edges included."""
    hw = F.lit(float(half_width))
    cell = max(DEFAULT_CELL_DEGREES, half_width)
    pairs = box_candidates(anchors, others, hw, hw, cell)
    return pairs.filter(F.col("a_id") != F.col("b_id"))


def planar_distance_m(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Distance in the flat longitude/latitude plane, converted at a fixed metres per degree."""
    dx = bx - ax
    dy = by - ay
    return F.sqrt(dx * dx + dy * dy) * METRES_PER_DEGREE


def distance_join(anchors: DataFrame, others: DataFrame, radius_m: float) -> DataFrame:
    """Pairs within ``radius_m`` metres on the sphere (haversine), different ids, edges included.

    The search box is derived from the radius and the anchor's latitude, so any radius works. A
    box that crosses longitude 180 is also searched on the other side of it.
    """
    dlat = math.degrees(radius_m / SPHERE_RADIUS_M) * (1 + 1e-9) + 1e-12
    phi_max = F.radians(F.least(F.abs(F.col("a_lat")) + dlat, F.lit(89.999999)))
    ratio = F.least(F.lit(1.0), F.lit(math.sin(radius_m / (2 * SPHERE_RADIUS_M))) / F.cos(phi_max))
    dlon = F.degrees(2 * F.asin(ratio)) * (1 + 1e-9) + 1e-12
    cell = max(DEFAULT_CELL_DEGREES, dlat)
    lon = F.col("a_lon")
    sides = F.array_compact(F.array(lon, F.when(lon - dlon < -180, lon + 360), F.when(lon + dlon > 180, lon - 360)))
    probes = anchors.withColumn("_dlon", dlon).withColumn("_side", F.explode(sides))
    pairs = box_candidates(probes, others, F.col("_dlon"), F.lit(dlat), cell, p_lon="_side").drop("_side", "_dlon")
    pairs = pairs.withColumn("distance_m", haversine_m(F.col("a_lon"), F.col("a_lat"), F.col("b_lon"), F.col("b_lat")))
    return pairs.filter((F.col("a_id") != F.col("b_id")) & (F.col("distance_m") <= radius_m))

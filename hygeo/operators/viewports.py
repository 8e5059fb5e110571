"""Viewports: parsing, measures and the spatial join of points to many viewports.

Points meet viewports through a coarse tile key instead of a nested loop, and then only those edges
of a polygon that lie at their own height. For a job over a single viewport, its envelope reaches the
Parquet scan as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hygeo.functions.geometry import envelope, geodesic_area_km2, inside_edges, parse_polygon_wkt
from hygeo.session import broadcast_if_small, checkpoint

# Side of the square tiles, in degrees, that index viewport envelopes for the point join.
TILE_DEGREES = 0.25
# Points of a polygon for each of its horizontal bands, and its bands at most.
BAND_POINTS = 8
MAX_BANDS = 256


def parse_viewports(viewports: DataFrame) -> DataFrame:
    """viewport_id, name, radius_m, valid, shape, n_points."""
    parsed = parse_polygon_wkt(F.col("wkt"))
    # Parsing inside a generator keeps the optimizer from copying the parse into every
    # expression that reads its result.
    return viewports.select("viewport_id", "name", "radius_m", F.inline(F.array(parsed)))


def valid_viewports(viewports: DataFrame) -> DataFrame:
    """Valid viewports with their envelope and area."""
    p = parse_viewports(viewports).filter("valid")
    measures = F.struct(envelope(F.col("shape")).alias("env"), geodesic_area_km2(F.col("shape")).alias("area_km2"))
    p = p.select("viewport_id", "name", "radius_m", "shape", F.inline(F.array(measures)))
    return p.select("viewport_id", "name", "radius_m", "shape", "env.xmin", "env.xmax", "env.ymin", "env.ymax",
                    "area_km2")


@dataclass
class Viewport:
    """One parsed viewport, held on the driver as parameters of a job."""

    viewport_id: int
    name: str
    radius_m: int | None
    rings: list[list[tuple[float, float]]]
    xmin: float
    xmax: float
    ymin: float
    ymax: float
    area_km2: float


def lookup_viewport(viewports: DataFrame, name: str) -> Viewport:
    """Fetch one valid viewport by name; a missing or invalid viewport is an error."""
    rows = valid_viewports(viewports).filter(F.col("name") == name).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one valid viewport named {name!r}, found {len(rows)}")
    r = rows[0]
    rings = [[(p["x"], p["y"]) for p in ring] for ring in r["shape"]]
    return Viewport(r["viewport_id"], r["name"], r["radius_m"], rings,
                    r["xmin"], r["xmax"], r["ymin"], r["ymax"], r["area_km2"])


def _tile(c):
    return F.floor(c / TILE_DEGREES).cast("long")


def tiles_of_boxes(boxes: DataFrame) -> DataFrame:
    """Explode each box (xmin, xmax, ymin, ymax) into the tiles it touches."""
    return (boxes
            .withColumn("tx", F.explode(F.sequence(_tile(F.col("xmin")), _tile(F.col("xmax")))))
            .withColumn("ty", F.explode(F.sequence(_tile(F.col("ymin")), _tile(F.col("ymax"))))))


def join_points_to_boxes(points: DataFrame, boxes: DataFrame, lon: str = "longitude",
                         lat: str = "latitude") -> DataFrame:
    """Equi-join points to the boxes whose tiles hold them, then keep inclusive box hits.

    The box side is small (one row per viewport and tile) and is broadcast after a size check,
    so the large point side is never shuffled, whatever its skew.
    """
    tiled = broadcast_if_small(tiles_of_boxes(boxes))
    pts = points.withColumn("tx", _tile(F.col(lon))).withColumn("ty", _tile(F.col(lat)))
    joined = pts.join(tiled, ["tx", "ty"], "inner").drop("tx", "ty")
    return joined.filter(F.col(lon).between(F.col("xmin"), F.col("xmax"))
                         & F.col(lat).between(F.col("ymin"), F.col("ymax")))


def _band(y, box: str = "") -> Column:
    """The band of its polygon that a height lies in."""
    number = F.floor((y - F.col(f"{box}ymin")) / (F.col(f"{box}ymax") - F.col(f"{box}ymin")) * F.col(f"{box}bands"))
    return F.when(F.col(f"{box}ymax") > F.col(f"{box}ymin"), F.least(number, F.col(f"{box}bands") - 1)).otherwise(0).cast("int")


def edge_bands(polygons: DataFrame) -> DataFrame:
    """viewport_id, band, rings: for each horizontal band of a polygon the edges that touch it, by ring.

    Whether a point is inside follows from the edges at its own height, so it meets those of its band
    only, however many the polygon has.
    """
    rings = polygons.select("viewport_id", "ymin", "ymax", "bands", F.posexplode("shape").alias("ring", "points"))
    n = F.size("points") - 1
    edges = rings.select("viewport_id", "ymin", "ymax", "bands", "ring", F.inline(F.arrays_zip(
        F.slice("points", F.lit(1), n).alias("a"), F.slice("points", F.lit(2), n).alias("b"))))
    low, high = (_band(f(F.col("a.y"), F.col("b.y"))) for f in (F.least, F.greatest))
    return (edges.select("viewport_id", "ring", F.struct("a", "b").alias("edge"), F.explode(F.sequence(low, high)).alias("band"))
            .groupBy("viewport_id", "band", "ring").agg(F.collect_list("edge").alias("edges"))
            .groupBy("viewport_id", "band").agg(F.collect_list(F.struct("ring", "edges")).alias("rings")))


def points_in_viewports(points: DataFrame, viewports: DataFrame) -> DataFrame:
    """Pairs of (viewport, point) with the point's ``pt`` strictly inside the viewport polygon.

    ``points`` must carry ``pt``; rows with a null ``pt`` are never inside. Polygons may have any number
    of points.
    """
    bands = F.least(F.lit(MAX_BANDS), F.ceil(F.size(F.flatten("shape")) / BAND_POINTS)).cast("int")
    vps = checkpoint(valid_viewports(viewports).select("viewport_id", "radius_m", "shape", "xmin", "xmax", "ymin", "ymax", bands.alias("bands")))
    pts = points.filter(F.col("pt").isNotNull()).withColumn("_px", F.col("pt.x")).withColumn("_py", F.col("pt.y"))
    hits = join_points_to_boxes(pts, vps.drop("shape"), "_px", "_py").withColumn("band", _band(F.col("_py")))
    hits = hits.join(broadcast_if_small(edge_bands(vps)), ["viewport_id", "band"])
    hits = hits.filter(inside_edges(F.col("_px"), F.col("_py"), F.col("rings")))
    return hits.drop("_px", "_py", "band", "rings", "bands", "xmin", "xmax", "ymin", "ymax")


def points_in_viewport(points: DataFrame, viewports: DataFrame, name: str) -> DataFrame:
    """``points_in_viewports`` for one viewport, whose envelope reaches the scan of the points."""
    vp = lookup_viewport(viewports, name)
    near = points.filter(F.col("pt.x").between(vp.xmin, vp.xmax) & F.col("pt.y").between(vp.ymin, vp.ymax))
    return points_in_viewports(near, viewports.filter(F.col("viewport_id") == vp.viewport_id))

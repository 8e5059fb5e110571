"""Who is nearest, and who is close enough to belong together, on the round earth.

Both operators are equi-joins on grid cells, so they work for any number of points and anywhere on
earth, at the poles and across longitude 180 too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hygeo.functions.geometry import haversine_m
from hygeo.operators.components import component_roots
from hygeo.schema import SPHERE_RADIUS_M
from hygeo.session import checkpoint

#: Side of the cells searched first, and by how much the next ones are larger.
FIRST_CELL_M = 2_000.0
GROWTH = 4
#: Each searched cell is divided into 2^SUB_BITS parts along each axis.
SUB_BITS = 4


def _in_space(lon: Column, lat: Column) -> list[Column]:
    """A place as x, y, z in metres from the centre of the earth."""
    across = F.cos(F.radians(lat)) * SPHERE_RADIUS_M
    return [across * F.cos(F.radians(lon)), across * F.sin(F.radians(lon)), F.sin(F.radians(lat)) * SPHERE_RADIUS_M]


def _straight(a: str, b: str) -> Column:
    return F.sqrt(sum((F.pow(F.col(f"{a}.{k}") - F.col(f"{b}.{k}"), 2) for k in "xyz"), F.lit(0.0)))


def _placed(points: DataFrame, prefix: str, id_name: str) -> DataFrame:
    x, y, z = _in_space(F.col("lon"), F.col("lat"))
    return points.select(F.col("id").alias(id_name), F.struct("lon", "lat", x.alias("x"), y.alias("y"), z.alias("z")).alias(prefix))


def nearest_join(sites: DataFrame, targets: DataFrame) -> DataFrame:
    """The nearest target of every site, however far away: id, nearest_id, distance_m.

    Both inputs have id, lon, lat (degrees); site ids are unique. Sites look into the cells around
    their own. A target is certainly the nearest if it is no farther away than a cell's side; the
    other sites search again in larger cells. In a cell full of targets, one target of each part first
    shows which parts can hold the nearest one. Equal distances go to the smaller id. Without targets
    nearest_id and distance_m are null.
    """
    where = _placed(targets, "t", "nearest_id")
    left = checkpoint(_placed(sites, "s", "id"))
    found = left.select("id", F.lit(None).cast("long").alias("nearest_id"), F.lit(None).cast("double").alias("distance_m"))
    if where.isEmpty():
        return found
    found = found.limit(0)
    side = FIRST_CELL_M
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k")) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    while not left.isEmpty():
        part_side = side / 2**SUB_BITS
        parts = [F.floor(F.col(f"t.{a}") / part_side).alias(f"part_{a}") for a in "xyz"]
        in_parts = where.select("nearest_id", "t", *parts)
        cells = [F.shiftright(f"part_{a}", SUB_BITS).alias(f"cell_{a}") for a in "xyz"]
        part, cell = [f"part_{a}" for a in "xyz"], [f"cell_{a}" for a in "xyz"]
        one_each = in_parts.groupBy(*part).agg(F.min(F.struct("nearest_id", "t")).alias("one")).select(*part, *cells, "one.t")
        looks = left.select("id", "s", F.explode(around).alias("step")).select("id", "s", *[
            (F.shiftright(F.floor(F.col(f"s.{a}") / part_side), SUB_BITS) + F.col(f"step.{b}")).alias(f"cell_{a}") for a, b in zip("xyz", "ijk")])
        seen = looks.join(one_each, cell).withColumn("away", _straight("s", "t"))
        # Any target of a part is at most the part's diagonal from the one that stands for it.
        least = F.min("away").over(Window.partitionBy("id"))
        close = seen.withColumn("least", least).filter(F.col("away") <= F.col("least") + math.sqrt(3) * part_side * (1 + 1e-9))
        measured = close.select("id", "s", *part).join(in_parts, part).select("id", _straight("s", "t").alias("away"), F.struct(
            haversine_m(F.col("s.lon"), F.col("s.lat"), F.col("t.lon"), F.col("t.lat")).alias("distance_m"), "nearest_id").alias("target"))
        best = measured.groupBy("id").agg(F.min("target").alias("target"), F.min("away").alias("away"))
        sure = checkpoint(best.filter(F.col("away") <= side * (1 - 1e-9)).select("id", "target.nearest_id", "target.distance_m"))
        found = found.unionByName(sure)
        left = checkpoint(left.join(sure.select("id"), "id", "left_anti"))
        side *= GROWTH
    return found


def _columns(lat_row: Column, height: float) -> Column:
    """Width in degrees of the cells of a row: at most as wide on the ground as they are high."""
    widest = F.least(F.abs(lat_row), F.abs(lat_row + 1)) * height
    return F.least(F.lit(height) / F.greatest(F.cos(F.radians(F.least(widest, F.lit(90.0)))), F.lit(1e-9)), F.lit(360.0))


def in_cells(points: DataFrame, height: float) -> DataFrame:
    """``points`` (lon, lat) with the row and column of their cell of ``height`` degrees."""
    return points.withColumn("row", F.floor(F.col("lat") / height)).withColumn(
        "column", F.floor(F.col("lon") / _columns(F.col("row"), height)))


def cells_in_reach(points: DataFrame, radius_m: float, height: float) -> DataFrame:
    """``points`` (lon, lat) once for every cell that may hold a place at most ``radius_m`` away."""
    reach = math.degrees(radius_m / SPHERE_RADIUS_M) * (1 + 1e-9) + 1e-12
    phi = F.radians(F.least(F.abs(F.col("lat")) + reach, F.lit(89.999999)))
    wide = F.degrees(2 * F.asin(F.least(F.lit(1.0), F.lit(math.sin(radius_m / (2 * SPHERE_RADIUS_M))) / F.cos(phi)))) * (1 + 1e-9) + 1e-12
    sides = F.array_compact(F.array(F.col("lon"), F.when(F.col("lon") - wide < -180, F.col("lon") + 360), F.when(F.col("lon") + wide > 180, F.col("lon") - 360)))
    return (points.select("*", wide.alias("wide"), F.explode(sides).alias("side"))
            .withColumn("row", F.explode(F.sequence(F.floor((F.col("lat") - reach) / height), F.floor((F.col("lat") + reach) / height))))
            .withColumn("width", _columns(F.col("row"), height))
            .withColumn("column", F.explode(F.sequence(F.floor((F.col("side") - F.col("wide")) / F.col("width")),
                                                       F.floor((F.col("side") + F.col("wide")) / F.col("width")))))
            .drop("wide", "side", "width"))


def groups_within(points: DataFrame, radius_m: float, keys: list[str]) -> DataFrame:
    """Connected groups of points with equal ``keys`` that lie at most ``radius_m`` apart: id, group_id.

    ``points`` has id, lon, lat and the keys, none of them null. group_id is the group's smallest id.
    Points alone in their group are left out. Cells are so small that all their points belong together,
    and only points of different cells are measured; each cell counts as one from then on.
    """
    height = math.degrees(radius_m / SPHERE_RADIUS_M) / math.sqrt(2) * (1 - 1e-9)
    rows = in_cells(points.select(*keys, "id", "lon", "lat"), height)
    cell = [*keys, "row", "column"]
    nodes = rows.groupBy(*cell).agg(F.min("id").alias("node"))
    places = rows.select(*cell, "lon", "lat").distinct().join(nodes, cell)
    # A key with a single cell has nothing else to link to.
    several = nodes.groupBy(*keys).agg(F.count(F.lit(1)).alias("cells")).filter("cells > 1").select(*keys)
    places = checkpoint(places.join(several, keys, "left_semi"))

    looks = cells_in_reach(places.select(*keys, "node", "lon", "lat"), radius_m, height)
    others = places.select(*cell, F.col("node").alias("v"), F.col("lon").alias("v_lon"), F.col("lat").alias("v_lat"))
    near = haversine_m(F.col("lon"), F.col("lat"), F.col("v_lon"), F.col("v_lat")) <= radius_m
    links = looks.join(others, cell).filter((F.col("node") < F.col("v")) & near).select(F.col("node").alias("u"), "v").distinct()
    roots = component_roots(links)
    grouped = (rows.select("id", *cell).join(nodes, cell).join(roots, "node", "left")
               .select("id", F.coalesce("root", "node").alias("group_id")))
    shared = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return grouped.join(shared, "group_id").select("id", "group_id", "n")

"""Jobs over the stored viewports: parsing, measures, grid sizing and point membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygeo.functions.geometry import (SRID_PLANE, SRID_SPHERE, haversine_m, tagged_area_km2, tagged_to_mercator,
                                     with_srid)
from hygeo.functions.text import name_starts_with
from hygeo.operators.viewports import (join_points_to_boxes, parse_viewports, points_in_viewports,
                                       valid_viewports)
from hygeo.sources import tables


def viewport_parse(viewports: DataFrame) -> DataFrame:
    return parse_viewports(viewports).select("viewport_id", "valid", "shape", "n_points")


def viewport_envelope(viewports: DataFrame) -> DataFrame:
    return valid_viewports(viewports).select("viewport_id", "xmin", "xmax", "ymin", "ymax")


def viewport_area(viewports: DataFrame) -> DataFrame:
    return valid_viewports(viewports).select("viewport_id", "area_km2")


def viewport_area_by_srid(viewports: DataFrame) -> DataFrame:
    """Each valid viewport's area on the flat plane of degrees, on the round earth and in Web
    Mercator, to show how far flat measurements stray. Null beyond Web Mercator's latitudes."""
    shape = F.col("shape")
    tagged = F.array(with_srid(shape, SRID_PLANE), with_srid(shape, SRID_SPHERE),
                     tagged_to_mercator(with_srid(shape, SRID_SPHERE)))
    rows = parse_viewports(viewports).filter("valid").select("viewport_id", F.explode(tagged).alias("tagged"))
    return rows.select("viewport_id", "tagged.srid", tagged_area_km2(F.col("tagged")).alias("area_km2"))


def bbox_filter(viewports: DataFrame, establishments: DataFrame) -> DataFrame:
    """(viewport, business) pairs with the business's coordinates inside the envelope, edges included."""
    boxes = viewport_envelope(viewports)
    pts = establishments.select("id", "longitude", "latitude").filter(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    return join_points_to_boxes(pts, boxes).select("viewport_id", "id")


def viewport_filter(viewports: DataFrame, establishments: DataFrame) -> DataFrame:
    """(viewport, business) pairs with the business's point strictly inside the polygon."""
    return points_in_viewports(establishments.select("id", "pt"), viewports).select("viewport_id", "id")


def viewport_counts(viewports: DataFrame, establishments: DataFrame, chain_prefix: str = "pret ") -> DataFrame:
    """Per valid viewport: businesses inside, poorly rated ones, chain stores, and the area."""
    pts = establishments.select("id", "pt", "rating_value", "business_name")
    hits = points_in_viewports(pts, viewports)
    agg = hits.groupBy("viewport_id").agg(
        F.count(F.lit(1)).alias("n_inside"),
        F.count_if(F.coalesce(F.col("rating_value") <= 3, F.lit(False))).alias("n_low"),
        F.count_if(name_starts_with(F.col("business_name"), chain_prefix)).alias("n_chain"))
    areas = viewport_area(viewports)
    out = areas.join(agg, "viewport_id", "left")
    return out.select("viewport_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["n_inside", "n_low", "n_chain"]],
                      "area_km2")


def grid_size(viewports: DataFrame) -> DataFrame:
    """Snapped corner and cells per axis for each valid viewport with a positive radius."""
    v = valid_viewports(viewports).filter(F.col("radius_m").isNotNull() & (F.col("radius_m") > 0))
    cx = F.floor(F.col("xmin")).cast("double")
    cy = F.floor(F.col("ymin")).cast("double")
    v = v.withColumn("corner_x", cx).withColumn("corner_y", cy)
    dx = haversine_m(F.col("corner_x"), F.col("corner_y"), F.col("xmax"), F.col("corner_y"))
    dy = haversine_m(F.col("corner_x"), F.col("corner_y"), F.col("corner_x"), F.col("ymax"))
    two_r = 2 * F.col("radius_m")
    return v.select("viewport_id", "radius_m", "corner_x", "corner_y",
                    F.greatest(dx / two_r, F.lit(1.0)).cast("int").alias("x_cells"),
                    F.greatest(dy / two_r, F.lit(1.0)).cast("int").alias("y_cells"),
                    "xmin", "xmax", "ymin", "ymax", "shape", "name")


def viewport_grid_size(viewports: DataFrame) -> DataFrame:
    return grid_size(viewports).select("viewport_id", "radius_m", "corner_x", "corner_y", "x_cells", "y_cells")


def viewport_parse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return viewport_parse(tables.viewports(spark, base_dir))


def viewport_envelope_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return viewport_envelope(tables.viewports(spark, base_dir))


def viewport_area_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return viewport_area(tables.viewports(spark, base_dir))


def viewport_area_by_srid_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return viewport_area_by_srid(tables.viewports(spark, base_dir))


def bbox_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bbox_filter(tables.viewports(spark, base_dir), tables.establishments(spark, base_dir))


def viewport_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return viewport_filter(tables.viewports(spark, base_dir), tables.establishments(spark, base_dir))


def viewport_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return viewport_counts(tables.viewports(spark, base_dir), tables.establishments(spark, base_dir))


def viewport_grid_size_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return viewport_grid_size(tables.viewports(spark, base_dir))


# Reference SQL (DuckDB) over the stored tables, used by the tests to check the jobs above.
def _duck_pattern() -> str:
    point = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s+[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
    ring = rf"\(\s*{point}(?:\s*,\s*{point})*\s*\)"
    return rf"(?i)^\s*POLYGON\s*\(\s*{ring}(?:\s*,\s*{ring})*\s*\)\s*$"


_TRIM = "regexp_replace({v}, '^\\s+|\\s+$', '', 'g')"
_POINT = ("struct_pack(x := CAST(string_split_regex(" + _TRIM.format(v="p") + ", '\\s+')[1] AS DOUBLE), "
          "y := CAST(string_split_regex(" + _TRIM.format(v="p") + ", '\\s+')[2] AS DOUBLE))")

VIEWPORTS_PARSED_CTE = f"""
raw AS (
  SELECT viewport_id, name, radius_m,
         coalesce(regexp_full_match(wkt, '{_duck_pattern()}'), false) AS syntax_ok,
         list_transform(regexp_extract_all(wkt, '\\(([^()]*)\\)', 1),
           lambda r: list_transform(string_split_regex({_TRIM.format(v="r")}, '\\s*,\\s*'),
                                    lambda p: {_POINT})) AS rings
  FROM viewports),
parsed AS (
  SELECT viewport_id, name, radius_m,
         syntax_ok AND coalesce(list_bool_and(list_transform(rings, lambda r: len(r) >= 4 AND r[1] = r[len(r)])), false)
           AS valid, rings
  FROM raw),
vp AS (
  SELECT viewport_id, name, radius_m, rings AS shape,
         list_min(list_transform(flatten(rings), lambda p: p.x)) AS xmin,
         list_max(list_transform(flatten(rings), lambda p: p.x)) AS xmax,
         list_min(list_transform(flatten(rings), lambda p: p.y)) AS ymin,
         list_max(list_transform(flatten(rings), lambda p: p.y)) AS ymax
  FROM parsed WHERE valid),
ring_measures AS (
  SELECT viewport_id, ri, abs(list_sum(list_transform(range(1, len(ring)),
           lambda i: (radians(ring[i + 1].x) - radians(ring[i].x))
                     * (sin(radians(ring[i].y)) + sin(radians(ring[i + 1].y))) / 2))) AS m
  FROM (SELECT viewport_id, generate_subscripts(shape, 1) AS ri, unnest(shape) AS ring FROM vp)),
areas AS (
  SELECT viewport_id,
         (sum(CASE WHEN ri = 1 THEN m ELSE 0 END) - sum(CASE WHEN ri > 1 THEN m ELSE 0 END))
           * (6371008.8 * 6371008.8) / 1e6 AS area_km2
  FROM ring_measures GROUP BY viewport_id),
edges AS (
  SELECT viewport_id, ri, e.ax, e.ay, e.bx, e.by
  FROM (SELECT viewport_id, ri, unnest(list_transform(range(1, len(ring)),
          lambda i: struct_pack(ax := ring[i].x, ay := ring[i].y, bx := ring[i + 1].x, by := ring[i + 1].y))) AS e
        FROM (SELECT viewport_id, generate_subscripts(shape, 1) AS ri, unnest(shape) AS ring FROM vp))),
pts AS (SELECT id, pt.x AS px, pt.y AS py, rating_value, business_name FROM establishments WHERE pt IS NOT NULL),
cand AS (
  SELECT v.viewport_id, p.id, p.px, p.py FROM pts p JOIN vp v
    ON p.px BETWEEN v.xmin AND v.xmax AND p.py BETWEEN v.ymin AND v.ymax),
ring_tests AS (
  SELECT c.viewport_id, c.id, e.ri,
         sum(CASE WHEN (e.ay > c.py) <> (e.by > c.py)
                   AND c.px < (e.bx - e.ax) * (c.py - e.ay) / (e.by - e.ay) + e.ax THEN 1 ELSE 0 END) AS crossings,
         bool_or(((e.bx - e.ax) * (c.py - e.ay) - (e.by - e.ay) * (c.px - e.ax)) = 0
                 AND c.px BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
                 AND c.py BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by)) AS on_edge
  FROM cand c JOIN edges e ON e.viewport_id = c.viewport_id
  GROUP BY c.viewport_id, c.id, e.ri),
inside AS (
  SELECT viewport_id, id FROM ring_tests GROUP BY viewport_id, id
  HAVING bool_and(CASE WHEN ri = 1 THEN crossings % 2 = 1 AND NOT on_edge
                       ELSE crossings % 2 = 0 AND NOT on_edge END))
"""

VIEWPORT_PARSE_SQL = f"""
WITH {VIEWPORTS_PARSED_CTE}
SELECT viewport_id, valid, CASE WHEN valid THEN rings END AS shape,
       CASE WHEN valid THEN CAST(list_sum(list_transform(rings, lambda r: len(r))) AS INTEGER) END AS n_points
FROM parsed
"""

VIEWPORT_ENVELOPE_SQL = f"WITH {VIEWPORTS_PARSED_CTE} SELECT viewport_id, xmin, xmax, ymin, ymax FROM vp"

VIEWPORT_AREA_SQL = f"WITH {VIEWPORTS_PARSED_CTE} SELECT viewport_id, area_km2 FROM areas"

_HAVERSINE = ("2 * 6371008.8 * asin(sqrt(sin((radians({y2}) - radians({y1})) / 2) * sin((radians({y2}) - radians({y1})) / 2)"
              " + cos(radians({y1})) * cos(radians({y2})) * sin((radians({x2}) - radians({x1})) / 2)"
              " * sin((radians({x2}) - radians({x1})) / 2)))")

VIEWPORT_GRID_SIZE_SQL = f"""
WITH {VIEWPORTS_PARSED_CTE},
g AS (SELECT viewport_id, radius_m, CAST(floor(xmin) AS DOUBLE) AS corner_x, CAST(floor(ymin) AS DOUBLE) AS corner_y,
             xmax, ymax FROM vp WHERE radius_m IS NOT NULL AND radius_m > 0)
SELECT viewport_id, radius_m, corner_x, corner_y,
       CAST(trunc(greatest({_HAVERSINE.format(x1='corner_x', y1='corner_y', x2='xmax', y2='corner_y')} / (2 * radius_m), 1.0)) AS INTEGER) AS x_cells,
       CAST(trunc(greatest({_HAVERSINE.format(x1='corner_x', y1='corner_y', x2='corner_x', y2='ymax')} / (2 * radius_m), 1.0)) AS INTEGER) AS y_cells
FROM g
"""

BBOX_FILTER_SQL = f"""
WITH {VIEWPORTS_PARSED_CTE}
SELECT v.viewport_id, e.id FROM establishments e JOIN vp v
  ON e.longitude BETWEEN v.xmin AND v.xmax AND e.latitude BETWEEN v.ymin AND v.ymax
"""

VIEWPORT_FILTER_SQL = f"WITH {VIEWPORTS_PARSED_CTE} SELECT viewport_id, id FROM inside"

VIEWPORT_COUNTS_SQL = f"""
WITH {VIEWPORTS_PARSED_CTE},
hits AS (SELECT i.viewport_id, p.rating_value, p.business_name FROM inside i JOIN pts p ON p.id = i.id)
SELECT a.viewport_id,
       count(h.viewport_id) AS n_inside,
       count(*) FILTER (WHERE h.rating_value <= 3) AS n_low,
       count(*) FILTER (WHERE h.business_name ILIKE 'pret %') AS n_chain,
       a.area_km2
FROM areas a LEFT JOIN hits h ON h.viewport_id = a.viewport_id
GROUP BY a.viewport_id, a.area_km2
"""

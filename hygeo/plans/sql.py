"""SQL access: table functions with typed, defaulted parameters, and the hot-spot view.

``register(spark, base_dir)`` exposes the stored tables as temporary views and creates SQL
table functions over them, so analysts can call the jobs from SQL, join their output and pass
arguments by name.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from hygeo.operators.scoring import model_rules, score_sql
from hygeo.plans.clusters import low_rating_clusters
from hygeo.sources import tables

FIND_BY_NAME_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION find_by_name(prefix STRING DEFAULT '')
RETURNS TABLE (id BIGINT, business_name STRING, business_type STRING, longitude DOUBLE,
               latitude DOUBLE, pt STRUCT<x: DOUBLE, y: DOUBLE>, rating_value SMALLINT)
RETURN
  SELECT id, initcap(business_name) AS business_name, business_type, longitude, latitude, pt, rating_value
  FROM establishments
  WHERE pt IS NOT NULL
    AND coalesce(business_name ILIKE concat(replace(prefix, '\\', '\\\\'), '%'), false)
  ORDER BY longitude, id
"""

CATCHMENT_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION catchment_profile(viewport STRING DEFAULT 'metro', radius INT DEFAULT 150)
RETURNS TABLE (id BIGINT, nb_retail_big INT, nb_retail_small INT, nb_bar INT, nb_sandwich INT,
               nb_restaurant INT, nb_lt_3 INT, nb_restaurant_5 INT, avg_rating_bar DOUBLE, total_cnt INT,
               shape ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>)
RETURN
  SELECT g.id, g.nb_retail_big, g.nb_retail_small, g.nb_bar, g.nb_sandwich, g.nb_restaurant, g.nb_lt_3,
         g.nb_restaurant_5,
         CASE WHEN g.bar_n > 0 THEN ((10 * g.bar_sum) div g.bar_n) / 10.0 END AS avg_rating_bar,
         g.total_cnt,
         array(transform(sequence(0, 32), k -> named_struct(
           'x', degrees((g.mx + radius * cos(radians(0.0 + (k % 32) * 11.25))) / 6378137.0),
           'y', degrees(2 * atan(exp((g.my + radius * sin(radians(0.0 + (k % 32) * 11.25))) / 6378137.0))
                        - 1.5707963267948966)))) AS shape
  FROM (
    SELECT p.id, first(p.mx) AS mx, first(p.my) AS my,
      CAST(count_if(p.business_type = 'Retailers - supermarkets/hypermarkets') AS INT) AS nb_retail_big,
      CAST(count_if(p.business_type = 'Retailers - other') AS INT) AS nb_retail_small,
      CAST(count_if(p.business_type = 'Pub/bar/nightclub') AS INT) AS nb_bar,
      CAST(count_if(p.business_type = 'Takeaway/sandwich shop') AS INT) AS nb_sandwich,
      CAST(count_if(p.business_type = 'Restaurant/Cafe/Canteen') AS INT) AS nb_restaurant,
      CAST(count_if(coalesce(p.rating_value <= 3, false)) AS INT) AS nb_lt_3,
      CAST(count_if(p.business_type = 'Restaurant/Cafe/Canteen' AND coalesce(p.rating_value = 5, false)) AS INT)
        AS nb_restaurant_5,
      sum(CASE WHEN p.business_type = 'Pub/bar/nightclub' THEN CAST(p.rating_value AS BIGINT) END) AS bar_sum,
      count(CASE WHEN p.business_type = 'Pub/bar/nightclub' THEN p.rating_value END) AS bar_n,
      CAST(count(*) AS INT) AS total_cnt
    FROM hygeo_catchment_pairs p
    WHERE p.viewport_name = viewport AND p.distance_m <= radius
    GROUP BY p.id) g
"""

HEX_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION hex_site_scores(viewport STRING DEFAULT 'metro', radius INT DEFAULT 150)
RETURNS TABLE (id BIGINT, shape ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>, site_score DOUBLE,
               nb_retail_big INT, nb_retail_small INT, nb_bar INT, nb_sandwich INT, nb_restaurant INT,
               nb_lt_3 INT, nb_restaurant_5 INT, avg_bar INT, radius INT)
RETURN
  WITH p AS (SELECT * FROM hygeo_hex_points WHERE viewport_name = viewport),
  g AS (
    SELECT viewport_name AS g_name, min(mx) AS x0, max(mx) AS x1, min(my) AS y0,
           CAST(greatest(first(dy) / (2 * radius), 1.0D) AS INT) AS n
    FROM p GROUP BY viewport_name),
  grid AS (
    SELECT g_name, x0, y0, w, w / {sqrt3} AS s, CAST(n + 1 AS BIGINT) AS n_cols
    FROM (SELECT g_name, x0, y0, n, CASE WHEN x1 - x0 = 0 THEN 2.0D * radius ELSE (x1 - x0) / n END AS w FROM g)),
  gp AS (
    SELECT /*+ BROADCAST(grid) */ p.*, grid.x0, grid.y0, grid.w, grid.s, grid.n_cols
    FROM p JOIN grid ON p.viewport_name = grid.g_name),
  c0 AS (
    SELECT gp.*, floor((my - y0) / (1.5D * s)) AS r0 FROM gp),
  c1 AS (
    SELECT c0.*, r0 AS ra, r0 + 1 AS rb,
      floor((mx - x0 - CASE WHEN r0 % 2 != 0 THEN w / 2 ELSE 0.0D END) / w + 0.5D) AS ca,
      floor((mx - x0 - CASE WHEN (r0 + 1) % 2 != 0 THEN w / 2 ELSE 0.0D END) / w + 0.5D) AS cb
    FROM c0),
  c2 AS (
    SELECT c1.*,
      x0 + ca * w + CASE WHEN ra % 2 != 0 THEN w / 2 ELSE 0.0D END AS cxa, y0 + 1.5D * s * ra AS cya,
      x0 + cb * w + CASE WHEN rb % 2 != 0 THEN w / 2 ELSE 0.0D END AS cxb, y0 + 1.5D * s * rb AS cyb
    FROM c1),
  c3 AS (
    SELECT c2.*, (mx - cxa) * (mx - cxa) + (my - cya) * (my - cya) AS da,
                 (mx - cxb) * (mx - cxb) + (my - cyb) * (my - cyb) AS db
    FROM c2),
  cells AS (
    SELECT business_type, rating_value, s,
      CASE WHEN da < db OR (da = db AND ra % 2 = 0) THEN cxa ELSE cxb END AS cx,
      CASE WHEN da < db OR (da = db AND ra % 2 = 0) THEN cya ELSE cyb END AS cy,
      CAST(CASE WHEN da < db OR (da = db AND ra % 2 = 0) THEN ra ELSE rb END AS BIGINT) * n_cols
        + CAST(CASE WHEN da < db OR (da = db AND ra % 2 = 0) THEN ca ELSE cb END AS BIGINT) + 1 AS cell_id
    FROM c3),
  agg AS (
    SELECT cell_id, first(cx) AS cx, first(cy) AS cy, first(s) AS s,
      CAST(count_if(business_type = 'Retailers - supermarkets/hypermarkets') AS INT) AS c_retail_big,
      CAST(count_if(business_type = 'Retailers - other') AS INT) AS c_retail_small,
      CAST(count_if(business_type = 'Pub/bar/nightclub') AS INT) AS c_bar,
      CAST(count_if(business_type = 'Takeaway/sandwich shop') AS INT) AS c_sandwich,
      CAST(count_if(business_type = 'Restaurant/Cafe/Canteen') AS INT) AS c_restaurant,
      CAST(count_if(rating_value <= 3) AS INT) AS c_lt_3,
      CAST(count_if(business_type = 'Restaurant/Cafe/Canteen' AND rating_value = 5) AS INT) AS c_restaurant_5,
      sum(CASE WHEN business_type = 'Pub/bar/nightclub' THEN CAST(rating_value AS BIGINT) END) AS bar_sum,
      count(CASE WHEN business_type = 'Pub/bar/nightclub' THEN rating_value END) AS bar_n,
      count(*) AS cnt
    FROM cells GROUP BY cell_id),
  feat AS (
    SELECT cell_id, cx, cy, s,
      CAST(floor(c_retail_big / {area}) AS INT) AS nb_retail_big,
      CAST(floor(c_retail_small / {area}) AS INT) AS nb_retail_small,
      CAST(floor(c_bar / {area}) AS INT) AS nb_bar,
      CAST(floor(c_sandwich / {area}) AS INT) AS nb_sandwich,
      CAST(floor(c_restaurant / {area}) AS INT) AS nb_restaurant,
      CAST(floor(c_lt_3 / {area}) AS INT) AS nb_lt_3,
      CAST(floor(c_restaurant_5 / {area}) AS INT) AS nb_restaurant_5,
      CASE WHEN bar_n > 0 THEN ((10 * bar_sum) div bar_n) / 10.0D END AS avg_bar
    FROM agg WHERE cnt >= 6),
  scored AS (SELECT feat.*, {score} AS raw_score FROM feat)
  SELECT cell_id AS id,
    array(transform(sequence(0, 6), k -> named_struct(
      'x', degrees((cx + s * cos(radians(30.0D + (k % 6) * 60.0D))) / 6378137.0D),
      'y', degrees(2 * atan(exp((cy + s * sin(radians(30.0D + (k % 6) * 60.0D))) / 6378137.0D))
                   - 1.5707963267948966D)))) AS shape,
    CAST(floor(least(raw_score + 0.2D, 0.92D) * 10) AS DOUBLE) AS site_score,
    nb_retail_big, nb_retail_small, nb_bar, nb_sandwich, nb_restaurant, nb_lt_3, nb_restaurant_5,
    CAST(avg_bar AS INT) AS avg_bar, radius
  FROM scored WHERE raw_score > 0.1D
"""


def hex_function_sql(rules: list[dict]) -> str:
    """The hexagon table function's DDL for one scoring model."""
    area = "(2.598076211353316D * (radius / 1000.0D) * (radius / 1000.0D))"
    return HEX_FUNCTION.format(sqrt3=f"{math.sqrt(3.0)!r}D", area=area, score=score_sql(rules))


def register(spark: SparkSession, base_dir: str, viewport: str = "metro", model: str = "v1") -> None:
    """Create the views and SQL table functions for one data folder.

    ``catchment_profile`` aggregates a view of every chain store's box neighbours in every
    stored viewport, so any radius up to the box works. ``hex_site_scores`` reads the projected
    points of every stored viewport's snapped box and builds the grid for the requested radius
    in SQL, scored with ``model``.
    """
    from pyspark.sql import functions as F

    from hygeo.plans.catchment import catchment_pairs
    from hygeo.plans.hexsites import hex_points

    est, vps = tables.establishments(spark, base_dir), tables.viewports(spark, base_dir)
    est.createOrReplaceTempView("establishments")
    vps.createOrReplaceTempView("viewports")
    tables.score_models(spark, base_dir).createOrReplaceTempView("score_models")
    names = vps.select("viewport_id", F.col("name").alias("viewport_name"), "radius_m")
    catchment_pairs(est, vps).join(names.drop("radius_m"), "viewport_id") \
        .createOrReplaceTempView("hygeo_catchment_pairs")
    hex_points(est, vps).createOrReplaceTempView("hygeo_hex_points")
    low_rating_clusters(est, vps, viewport).createOrReplaceTempView("low_rating_clusters")
    rules = model_rules(tables.score_models(spark, base_dir), model)
    for ddl in (FIND_BY_NAME_FUNCTION, CATCHMENT_FUNCTION, hex_function_sql(rules)):
        spark.sql(ddl)


def sql_table_functions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register everything, then call the search function from SQL with the chain prefix."""
    register(spark, base_dir)
    return spark.sql("SELECT * FROM find_by_name(prefix => 'pret')")

"""Chain-store catchments: who trades around each store of a chain.

Anchors (stores whose name starts with the chain prefix) are few; neighbours are every
business. The pairing is a grid equi-join with the anchors broadcast after a size check, then
one aggregation keyed by anchor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygeo.functions.geometry import circle_shape, mercator_x, mercator_y
from hygeo.functions.text import name_starts_with
from hygeo.operators.features import bar_mean_one_decimal, category_aggs
from hygeo.operators.joins import band_join, distance_join, planar_distance_m
from hygeo.operators.viewports import points_in_viewport, points_in_viewports
from hygeo.schema import COUNT_FEATURES
from hygeo.sources import tables

PROFILE_COLUMNS = ["id", *COUNT_FEATURES, "avg_rating_bar", "total_cnt", "shape"]


def chain_anchors(establishments: DataFrame, prefix: str = "pret ") -> DataFrame:
    """Located chain stores, with ``a_*`` columns ready for the grid joins."""
    a = establishments.filter(F.col("pt").isNotNull() & name_starts_with(F.col("business_name"), prefix))
    return a.select(F.col("id").alias("a_id"), F.col("longitude").alias("a_lon"),
                    F.col("latitude").alias("a_lat"), F.col("pt").alias("a_pt"))


def _others(establishments: DataFrame, need_pt: bool) -> DataFrame:
    o = establishments.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    if need_pt:
        o = o.filter(F.col("pt").isNotNull())
    return o.select(F.col("id").alias("b_id"), F.col("longitude").alias("b_lon"), F.col("latitude").alias("b_lat"),
                    F.col("pt").alias("b_pt"), "business_type", "rating_value")


def band_join_pairs(establishments: DataFrame, half_width: float = 0.005, prefix: str = "pret ") -> DataFrame:
    pairs = band_join(chain_anchors(establishments, prefix), _others(establishments, False), half_width)
    return pairs.select(F.col("a_id").alias("anchor_id"), F.col("b_id").alias("other_id"))


def _pt_anchors(establishments: DataFrame, prefix: str) -> DataFrame:
    a = chain_anchors(establishments, prefix)
    return a.withColumn("a_lon", F.col("a_pt.x")).withColumn("a_lat", F.col("a_pt.y"))


def _pt_others(establishments: DataFrame) -> DataFrame:
    """Every located business, positioned by its point (the coordinate columns play no part)."""
    o = establishments.filter(F.col("pt").isNotNull())
    return o.select(F.col("id").alias("b_id"), F.col("pt.x").alias("b_lon"), F.col("pt.y").alias("b_lat"),
                    F.col("pt").alias("b_pt"), "business_type", "rating_value")


def distance_join_pairs(establishments: DataFrame, radius_m: float = 500.0, prefix: str = "pret ") -> DataFrame:
    pairs = distance_join(_pt_anchors(establishments, prefix), _pt_others(establishments), radius_m)
    return pairs.select(F.col("a_id").alias("anchor_id"), F.col("b_id").alias("other_id"), "distance_m")


def store_circles(anchors: DataFrame, radius: int) -> DataFrame:
    """The catchment circle of each anchor: 32 sides in Mercator units, returned in degrees."""
    mx = mercator_x(F.col("a_pt.x"))
    my = mercator_y(F.col("a_pt.y"))
    return anchors.select(F.col("a_id").alias("id"), F.lit(int(radius)).alias("radius"),
                          circle_shape(mx, my, F.lit(float(radius))).alias("shape"))


def store_catchment_circle(establishments: DataFrame, radius: int = 150, prefix: str = "pret ") -> DataFrame:
    return store_circles(chain_anchors(establishments, prefix), radius)


def _profile(pairs: DataFrame, radius: int, keys: list[str]) -> DataFrame:
    """Aggregate neighbour pairs per anchor; the anchor's point rides along in the aggregate, so
    drawing its circle needs no second pass over the stores."""
    g = pairs.groupBy(*keys).agg(*category_aggs(), F.count(F.lit(1)).cast("int").alias("total_cnt"),
                                 F.first("a_pt").alias("a_pt"))
    g = g.withColumn("avg_rating_bar", bar_mean_one_decimal()).drop("_bar_sum", "_bar_n")
    shape = circle_shape(mercator_x(F.col("a_pt.x")), mercator_y(F.col("a_pt.y")), F.lit(float(radius)))
    return g.withColumn("shape", shape).withColumnRenamed("a_id", "id").drop("a_pt")


def _anchors_in_view(establishments: DataFrame, viewports: DataFrame, viewport: str, prefix: str) -> DataFrame:
    a = chain_anchors(establishments, prefix).withColumn("pt", F.col("a_pt"))
    return points_in_viewport(a, viewports, viewport).select("a_id", "a_lon", "a_lat", "a_pt")


def catchment_profile(establishments: DataFrame, viewports: DataFrame, viewport: str = "metro",
                      radius: int = 150, prefix: str = "pret ", half_width: float = 0.005) -> DataFrame:
    """Per chain store inside the viewport: neighbour category counts within ``radius`` metres
    (flat plane, inside the +-half_width box), mean bar rating, neighbour count and circle."""
    anchors = _anchors_in_view(establishments, viewports, viewport, prefix)
    pairs = band_join(anchors, _others(establishments, True), half_width)
    pairs = pairs.filter(planar_distance_m(F.col("a_lon"), F.col("a_lat"), F.col("b_lon"), F.col("b_lat")) <= radius)
    return _profile(pairs, radius, ["a_id"]).select(*PROFILE_COLUMNS)


def catchment_profile_haversine(establishments: DataFrame, viewports: DataFrame, viewport: str = "metro",
                                radius: int = 500, prefix: str = "pret ") -> DataFrame:
    """As ``catchment_profile`` but neighbours are within ``radius`` metres on the sphere."""
    anchors = _anchors_in_view(establishments, viewports, viewport, prefix)
    anchors = anchors.withColumn("a_lon", F.col("a_pt.x")).withColumn("a_lat", F.col("a_pt.y"))
    pairs = distance_join(anchors, _pt_others(establishments), radius)
    return _profile(pairs, radius, ["a_id"]).select(*PROFILE_COLUMNS)


def catchment_profile_by_viewport(establishments: DataFrame, viewports: DataFrame, prefix: str = "pret ",
                                  half_width: float = 0.005) -> DataFrame:
    """Catchment profiles for every valid viewport with a positive radius, in one job."""
    a = chain_anchors(establishments, prefix).withColumn("pt", F.col("a_pt"))
    in_view = points_in_viewports(a, viewports).filter(F.col("radius_m").isNotNull() & (F.col("radius_m") > 0)).drop("pt")
    pairs = band_join(in_view, _others(establishments, True), half_width)
    pairs = pairs.filter(planar_distance_m(F.col("a_lon"), F.col("a_lat"), F.col("b_lon"), F.col("b_lat"))
                         <= F.col("radius_m"))
    g = pairs.groupBy("viewport_id", "a_id", "radius_m").agg(*category_aggs(),
                                                             F.count(F.lit(1)).cast("int").alias("total_cnt"),
                                                             F.first("a_pt").alias("a_pt"))
    g = g.withColumn("avg_rating_bar", bar_mean_one_decimal()).drop("_bar_sum", "_bar_n")
    shape = circle_shape(mercator_x(F.col("a_pt.x")), mercator_y(F.col("a_pt.y")), F.col("radius_m").cast("double"))
    return g.select("viewport_id", F.col("a_id").alias("id"), *COUNT_FEATURES, "avg_rating_bar", "total_cnt",
                    shape.alias("shape"))


def catchment_pairs(establishments: DataFrame, viewports: DataFrame, prefix: str = "pret ",
                    half_width: float = 0.005) -> DataFrame:
    """Every (viewport, chain store inside it, box neighbour) with the store's Mercator point and
    the flat-plane distance, the input of the SQL catchment function."""
    a = chain_anchors(establishments, prefix).withColumn("pt", F.col("a_pt"))
    in_view = points_in_viewports(a, viewports).drop("pt", "radius_m")
    pairs = band_join(in_view, _others(establishments, True), half_width)
    return pairs.select("viewport_id", F.col("a_id").alias("id"),
                        mercator_x(F.col("a_pt.x")).alias("mx"), mercator_y(F.col("a_pt.y")).alias("my"),
                        planar_distance_m(F.col("a_lon"), F.col("a_lat"), F.col("b_lon"), F.col("b_lat")).alias("distance_m"),
                        "business_type", "rating_value")


# Jobs over one data folder.

def band_join_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return band_join_pairs(tables.establishments(spark, base_dir))


def distance_join_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distance_join_pairs(tables.establishments(spark, base_dir))


def store_catchment_circle_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_catchment_circle(tables.establishments(spark, base_dir))


def catchment_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return catchment_profile(tables.establishments(spark, base_dir), tables.viewports(spark, base_dir))


def catchment_profile_haversine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return catchment_profile_haversine(tables.establishments(spark, base_dir), tables.viewports(spark, base_dir))


def catchment_profile_by_viewport_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return catchment_profile_by_viewport(tables.establishments(spark, base_dir), tables.viewports(spark, base_dir))


# Reference SQL (DuckDB) over the stored tables, used by the tests to check the joins above.
BAND_JOIN_PAIRS_SQL = """
WITH a AS (SELECT id, longitude, latitude FROM establishments
           WHERE pt IS NOT NULL AND business_name ILIKE 'pret %'),
     b AS (SELECT id, longitude, latitude FROM establishments
           WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
SELECT a.id AS anchor_id, b.id AS other_id
FROM a JOIN b ON b.id <> a.id
  AND b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
  AND b.longitude BETWEEN a.longitude - 0.005 AND a.longitude + 0.005
"""

DISTANCE_JOIN_PAIRS_SQL = """
WITH a AS (SELECT id, pt.x AS x, pt.y AS y FROM establishments
           WHERE pt IS NOT NULL AND business_name ILIKE 'pret %'),
     b AS (SELECT id, pt.x AS x, pt.y AS y FROM establishments WHERE pt IS NOT NULL),
     d AS (SELECT a.id AS anchor_id, b.id AS other_id,
                  2 * 6371008.8 * asin(sqrt(
                      sin((radians(b.y) - radians(a.y)) / 2) * sin((radians(b.y) - radians(a.y)) / 2)
                    + cos(radians(a.y)) * cos(radians(b.y))
                      * sin((radians(b.x) - radians(a.x)) / 2) * sin((radians(b.x) - radians(a.x)) / 2))) AS distance_m
           FROM a JOIN b ON b.id <> a.id AND abs(b.y - a.y) < 0.01)
SELECT anchor_id, other_id, distance_m FROM d WHERE distance_m <= 500
"""

_MX = "radians({p}.x) * 6378137.0"
_MY = "ln(tan(pi() / 4 + radians({p}.y) / 2)) * 6378137.0"
_CIRCLE = ("[list_transform(range(0, 33), lambda k: struct_pack("
           "x := degrees(({mx} + {r} * cos(radians(0.0 + (k % 32) * 11.25))) / 6378137.0), "
           "y := degrees(2 * atan(exp(({my} + {r} * sin(radians(0.0 + (k % 32) * 11.25))) / 6378137.0)) - pi() / 2)))]")


_IN_BOX = """o.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
   AND o.longitude BETWEEN a.longitude - 0.005 AND a.longitude + 0.005
  WHERE sqrt((o.longitude - a.longitude) * (o.longitude - a.longitude)
             + (o.latitude - a.latitude) * (o.latitude - a.latitude)) * 111195.08 <= 150"""
_ON_GROUND = """abs(o.pt.y - a.y) < 0.01
  WHERE 2 * 6371008.8 * asin(sqrt(
            pow(sin(radians(o.pt.y - a.y) / 2), 2)
          + cos(radians(a.y)) * cos(radians(o.pt.y)) * pow(sin(radians(o.pt.x - a.x) / 2), 2))) <= 500"""


def catchment_profile_sql(on_ground: bool = False) -> str:
    """Reference SQL (DuckDB) for the 'metro' catchments with radius 150, or with ``on_ground`` for those
    within 500 m on the round earth."""
    from hygeo.plans.viewport_jobs import VIEWPORTS_PARSED_CTE
    circle = _CIRCLE.format(mx="g.mx", my="g.my", r="500" if on_ground else "150")
    return f"""
WITH {VIEWPORTS_PARSED_CTE},
anchors AS (
  SELECT e.id, e.longitude, e.latitude, e.pt.x AS x, e.pt.y AS y, {_MX.format(p='e.pt')} AS mx, {_MY.format(p='e.pt')} AS my
  FROM inside i JOIN vp v ON v.viewport_id = i.viewport_id AND v.name = 'metro'
  JOIN establishments e ON e.id = i.id
  WHERE e.business_name ILIKE 'pret %'),
pairs AS (
  SELECT a.id, a.mx, a.my, o.business_type, o.rating_value
  FROM anchors a JOIN establishments o
    ON o.id <> a.id AND o.pt IS NOT NULL
   AND {_ON_GROUND if on_ground else _IN_BOX}),
g AS (
  SELECT id, first(mx) AS mx, first(my) AS my,
    CAST(count(*) FILTER (WHERE business_type = 'Retailers - supermarkets/hypermarkets') AS INTEGER) AS nb_retail_big,
    CAST(count(*) FILTER (WHERE business_type = 'Retailers - other') AS INTEGER) AS nb_retail_small,
    CAST(count(*) FILTER (WHERE business_type = 'Pub/bar/nightclub') AS INTEGER) AS nb_bar,
    CAST(count(*) FILTER (WHERE business_type = 'Takeaway/sandwich shop') AS INTEGER) AS nb_sandwich,
    CAST(count(*) FILTER (WHERE business_type = 'Restaurant/Cafe/Canteen') AS INTEGER) AS nb_restaurant,
    CAST(count(*) FILTER (WHERE rating_value <= 3) AS INTEGER) AS nb_lt_3,
    CAST(count(*) FILTER (WHERE business_type = 'Restaurant/Cafe/Canteen' AND rating_value = 5) AS INTEGER) AS nb_restaurant_5,
    (10 * sum(rating_value) FILTER (WHERE business_type = 'Pub/bar/nightclub'))
      // nullif(count(rating_value) FILTER (WHERE business_type = 'Pub/bar/nightclub'), 0) / 10.0 AS avg_rating_bar,
    CAST(count(*) AS INTEGER) AS total_cnt
  FROM pairs GROUP BY id)
SELECT id, nb_retail_big, nb_retail_small, nb_bar, nb_sandwich, nb_restaurant, nb_lt_3, nb_restaurant_5,
       avg_rating_bar, total_cnt, {circle} AS shape
FROM g
"""


def store_catchment_circle_sql() -> str:
    """Reference SQL (DuckDB) for the chain-store circles of radius 150."""
    circle = _CIRCLE.format(mx=_MX.format(p="pt"), my=_MY.format(p="pt"), r="150")
    return f"""
SELECT id, 150 AS radius, {circle} AS shape
FROM establishments WHERE pt IS NOT NULL AND business_name ILIKE 'pret %'
"""

"""Counts per web map tile, so that a map of the whole country opens without all its points."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hygeo.functions.geometry import mercator_x, mercator_y
from hygeo.sources import tables

LOW_RATING = 3
#: Half the width of the square world map, in metres.
HALF_MAP = math.pi * 6_378_137


def map_tile_counts(establishments: DataFrame, deepest: int = 16) -> DataFrame:
    """Businesses (n), rated ones and low ratings of every tile that holds any, at each zoom up to ``deepest``.

    Tiles count from the north-west corner. Businesses are counted once, in the smallest tiles; larger
    tiles add up their counts.
    """
    def tile(metres: Column) -> Column:
        place = F.floor(metres / (2 * HALF_MAP) * 2**deepest)
        return F.greatest(F.lit(0), F.least(place, F.lit(2**deepest - 1)))

    points = establishments.filter(F.abs(F.col("pt.y")) < 85.06)
    smallest = points.groupBy(tile(mercator_x(F.col("pt.x")) + HALF_MAP).alias("x"), tile(HALF_MAP - mercator_y(F.col("pt.y"))).alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.count("rating_value").alias("n_rated"), F.count_if(F.col("rating_value") <= LOW_RATING).alias("n_low"))
    every = smallest.select("*", F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("zoom"))
    larger = [F.expr(f"shiftright({c}, {deepest} - zoom)").cast("int").alias(f"tile_{c}") for c in "xy"]
    return every.groupBy("zoom", *larger).agg(*[F.sum(c).alias(c) for c in ("n", "n_rated", "n_low")])


def map_tile_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return map_tile_counts(tables.establishments(spark, base_dir))


# Reference SQL (DuckDB): every business placed anew at each zoom.
MAP_TILE_COUNTS_SQL = """
WITH pts AS (
  SELECT rating_value, radians(pt.x) * 6378137 AS mx, 6378137 * ln(tan(pi() / 4 + radians(pt.y) / 2)) AS my
  FROM establishments WHERE pt IS NOT NULL AND abs(pt.y) < 85.06),
tiles AS (
  SELECT CAST(zoom AS INTEGER) AS zoom, rating_value,
         greatest(0, least(pow(2, zoom) - 1, floor((mx + pi() * 6378137) / (2 * pi() * 6378137) * pow(2, zoom)))) AS x,
         greatest(0, least(pow(2, zoom) - 1, floor((pi() * 6378137 - my) / (2 * pi() * 6378137) * pow(2, zoom)))) AS y
  FROM pts, range(17) AS zooms(zoom))
SELECT zoom, CAST(x AS INTEGER) AS tile_x, CAST(y AS INTEGER) AS tile_y, count(*) AS n, count(rating_value) AS n_rated,
       count(*) FILTER (WHERE rating_value <= 3) AS n_low
FROM tiles GROUP BY ALL
"""

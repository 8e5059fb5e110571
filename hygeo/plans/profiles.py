"""Per-source and per-type profiles of the base table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygeo.operators.features import category_counts
from hygeo.operators.ranks import quantile_bins
from hygeo.schema import COUNTED_TYPES
from hygeo.sources import tables

# Relative accuracy knob of percentile_approx: rank error is about n / accuracy.
QUANTILE_ACCURACY = 10_000


def source_category_counts(establishments: DataFrame) -> DataFrame:
    """Per non-null url: the model's category counts, low ratings, mean bar rating and row count."""
    src = establishments.filter(F.col("url").isNotNull())
    out = category_counts(src, ["url"])
    return out.select("url", "nb_retail_big", "nb_retail_small", "nb_bar", "nb_sandwich",
                      "nb_restaurant", "nb_lt_3", "nb_restaurant_5", "avg_rating_bar",
                      F.col("total_cnt").cast("long").alias("total_cnt"))


def source_size_quintile(establishments: DataFrame, tiles: int = 5) -> DataFrame:
    """Sources ranked by row count into equal-count bins, 1 holding the smallest."""
    sizes = (establishments.filter(F.col("url").isNotNull())
             .groupBy("url").agg(F.count(F.lit(1)).alias("total_cnt")))
    return quantile_bins(sizes, [F.col("total_cnt").asc(), F.col("url").asc()], tiles) \
        .select("url", "total_cnt", "bin_num")


def _canonical(col):
    return F.lower(F.regexp_replace(F.regexp_replace(col, r"^\s+|\s+$", ""), r"\s+", " "))


def business_type_variants(establishments: DataFrame) -> DataFrame:
    """Type spellings that differ from a counted category only by case or spacing."""
    cats = establishments.sparkSession.createDataFrame([(c,) for c in COUNTED_TYPES], "canonical string")
    cats = F.broadcast(cats.withColumn("_key", _canonical(F.col("canonical"))))
    types = (establishments.filter(F.col("business_type").isNotNull())
             .groupBy("business_type").agg(F.count(F.lit(1)).alias("n"))
             .filter(~F.col("business_type").isin(*COUNTED_TYPES))
             .withColumn("_key", _canonical(F.col("business_type"))))
    return types.join(cats, "_key").select("business_type", "canonical", "n")


def approx_rating_quantiles_by_type(establishments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th rating percentiles per business type (one pass, sketches)."""
    rated = establishments.filter(F.col("business_type").isNotNull() & F.col("rating_value").isNotNull())
    q = F.percentile_approx("rating_value", [0.1, 0.5, 0.9], accuracy)
    out = rated.groupBy("business_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("business_type", "n", *[F.col("_q")[i].cast("smallint").alias(n)
                                              for i, n in enumerate(["p10", "p50", "p90"])])


def source_category_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_category_counts(tables.establishments(spark, base_dir))


def source_size_quintile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_size_quintile(tables.establishments(spark, base_dir))


def business_type_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return business_type_variants(tables.establishments(spark, base_dir))


def approx_rating_quantiles_by_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_rating_quantiles_by_type(tables.establishments(spark, base_dir))


# Reference SQL (DuckDB) over the stored tables, used by the tests to check the jobs above.
SOURCE_CATEGORY_COUNTS_SQL = """
SELECT url,
  CAST(count(*) FILTER (WHERE business_type = 'Retailers - supermarkets/hypermarkets') AS INTEGER) AS nb_retail_big,
  CAST(count(*) FILTER (WHERE business_type = 'Retailers - other') AS INTEGER) AS nb_retail_small,
  CAST(count(*) FILTER (WHERE business_type = 'Pub/bar/nightclub') AS INTEGER) AS nb_bar,
  CAST(count(*) FILTER (WHERE business_type = 'Takeaway/sandwich shop') AS INTEGER) AS nb_sandwich,
  CAST(count(*) FILTER (WHERE business_type = 'Restaurant/Cafe/Canteen') AS INTEGER) AS nb_restaurant,
  CAST(count(*) FILTER (WHERE rating_value <= 3) AS INTEGER) AS nb_lt_3,
  CAST(count(*) FILTER (WHERE business_type = 'Restaurant/Cafe/Canteen' AND rating_value = 5) AS INTEGER) AS nb_restaurant_5,
  (10 * sum(rating_value) FILTER (WHERE business_type = 'Pub/bar/nightclub'))
     // nullif(count(rating_value) FILTER (WHERE business_type = 'Pub/bar/nightclub'), 0) / 10.0 AS avg_rating_bar,
  count(*) AS total_cnt
FROM establishments WHERE url IS NOT NULL GROUP BY url
"""

SOURCE_SIZE_QUINTILE_SQL = """
SELECT url, total_cnt, CAST(ntile(5) OVER (ORDER BY total_cnt, url) AS INTEGER) AS bin_num
FROM (SELECT url, count(*) AS total_cnt FROM establishments WHERE url IS NOT NULL GROUP BY url)
"""

BUSINESS_TYPE_VARIANTS_SQL = """
WITH cats(canonical) AS (VALUES ('Retailers - supermarkets/hypermarkets'), ('Retailers - other'),
     ('Pub/bar/nightclub'), ('Takeaway/sandwich shop'), ('Restaurant/Cafe/Canteen')),
types AS (SELECT business_type, count(*) AS n FROM establishments
          WHERE business_type IS NOT NULL GROUP BY business_type)
SELECT t.business_type, c.canonical, t.n
FROM types t JOIN cats c
  ON lower(regexp_replace(regexp_replace(t.business_type, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) = lower(c.canonical)
WHERE t.business_type NOT IN (SELECT canonical FROM cats)
"""

"""Access to the stored Parquet tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Cores of the cluster for each task that reads feed documents.
CORES_PER_FEED_READER = 4

TABLES = ["establishments", "feed_files", "index_pages", "index_fetches", "viewports", "score_models"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; a missing table raises instead of returning nothing."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def establishments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "establishments")


def few_readers(feed_files: DataFrame) -> DataFrame:
    """``feed_files``, read by one task for every few cores of the cluster.

    A reader unpacks the documents of a whole Parquet page at once, which may take 1.6 GB, so an
    executor can't run such a task on each of its cores.
    """
    cores = feed_files.sparkSession.sparkContext.defaultParallelism
    return feed_files.coalesce(max(1, cores // CORES_PER_FEED_READER))


def feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return few_readers(read_table(spark, base_dir, "feed_files"))


def index_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "index_pages")


def index_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "index_fetches")


def viewports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "viewports")


def score_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_models")

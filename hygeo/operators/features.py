"""The model's category counts and the mean bar rating, computed in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hygeo.schema import BAR, RESTAURANT, RETAIL_BIG, RETAIL_SMALL, SANDWICH

def category_aggs() -> list[Column]:
    """Seven conditional counts plus the sum and count of rated bars."""
    _TYPE = F.col("business_type")
    _RATING = F.col("rating_value")

    def cnt(cond):
        return F.count_if(F.coalesce(cond, F.lit(False))).cast("int")
    return [
        cnt(_TYPE == RETAIL_BIG).alias("nb_retail_big"),
        cnt(_TYPE == RETAIL_SMALL).alias("nb_retail_small"),
        cnt(_TYPE == BAR).alias("nb_bar"),
        cnt(_TYPE == SANDWICH).alias("nb_sandwich"),
        cnt(_TYPE == RESTAURANT).alias("nb_restaurant"),
        cnt(_RATING <= 3).alias("nb_lt_3"),
        cnt((_TYPE == RESTAURANT) & (_RATING == 5)).alias("nb_restaurant_5"),
        F.sum(F.when(_TYPE == BAR, _RATING.cast("long"))).alias("_bar_sum"),
        F.count(F.when(_TYPE == BAR, _RATING)).alias("_bar_n"),
    ]


def bar_mean_one_decimal(sum_col: str = "_bar_sum", n_col: str = "_bar_n") -> Column:
    """Mean bar rating truncated to one decimal, ``floor(10 * sum / count) / 10``; null without bars."""
    return F.when(F.col(n_col) > 0, F.expr(f"(10 * {sum_col}) div {n_col}") / 10.0)


def category_counts(df: DataFrame, keys: list[str], avg_name: str = "avg_rating_bar",
                    total_name: str = "total_cnt") -> DataFrame:
    """Per group: the seven counts, the one-decimal mean bar rating and the row count."""
    out = df.groupBy(*keys).agg(*category_aggs(), F.count(F.lit(1)).alias(total_name))
    return out.withColumn(avg_name, bar_mean_one_decimal()).drop("_bar_sum", "_bar_n")

"""Physical-plan checks: grid joins stay equi-joins and box filters reach the Parquet scan."""

from hygeo.plans import catchment, hexsites
from hygeo.sources import tables


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_band_join_is_an_equi_join(spark, sf001):
    plan = plan_text(catchment.band_join_pairs(tables.establishments(spark, sf001)))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_distance_join_is_an_equi_join(spark, sf001):
    plan = plan_text(catchment.distance_join_pairs(tables.establishments(spark, sf001)))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_viewport_box_is_pushed_to_the_scan(spark, sf001):
    est, vps = tables.establishments(spark, sf001), tables.viewports(spark, sf001)
    plan = plan_text(hexsites.hex_site_scores(est, vps, tables.score_models(spark, sf001)))
    assert "GreaterThanOrEqual(longitude,-1.0)" in plan and "LessThanOrEqual(latitude,51.85)" in plan

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hygeo.operators.scoring import check_models, score_expression, site_band
from hygeo.plans import ingest, models
from hygeo.sources import tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_model_check(spark, sf001):
    got = {(r.model, r.feature, r.problem) for r in check_models(tables.score_models(spark, sf001)).collect()}
    assert ("v3_draft", "nb_cafe", "unknown_feature") in got
    assert ("v3_draft", "avg_bar", "unknown_op") in got
    assert ("v3_draft", "nb_bar", "missing_threshold") in got
    assert ("v3_draft", "nb_lt_3", "ord_gap") in got
    assert ("v3_draft", "nb_sandwich", "no_else") in got
    assert not any(m in ("v1", "v2") for m, _, _ in got)


def test_score_terms(spark):
    rules = [dict(rule_id=1, feature="nb_bar", ord=1, op="is_null", threshold=None, slope=0.0, intercept=0.5),
             dict(rule_id=2, feature="nb_bar", ord=2, op="lt", threshold=10.0, slope=0.0, intercept=-0.1),
             dict(rule_id=3, feature="nb_bar", ord=3, op="le", threshold=10.0, slope=0.0, intercept=0.2),
             dict(rule_id=4, feature="nb_bar", ord=4, op="else", threshold=None, slope=0.01, intercept=0.0),
             dict(rule_id=5, feature="avg_bar", ord=1, op="gt", threshold=3.0, slope=1.0, intercept=0.0)]
    df = spark.createDataFrame([(1, None, None), (2, 5, 4.5), (3, 10, 2.0), (4, 20, None)],
                               "cell_id long, nb_bar int, avg_bar double")
    got = {r.cell_id: r.s for r in df.select("cell_id", score_expression(rules).alias("s")).collect()}
    assert got == pytest.approx({1: 0.5, 2: -0.1 + 4.5, 3: 0.2, 4: 0.2})
    bands = [r[0] for r in spark.createDataFrame([(0.15,), (0.9,), (0.5,)], "r double")
             .select(site_band(F.col("r"))).collect()]
    assert bands == [3.0, 9.0, 7.0]


def test_fitted_model_accepted(spark, sf001):
    est, vps, sm = tables.establishments(spark, sf001), tables.viewports(spark, sf001), tables.score_models(spark, sf001)
    fitted = models.site_model_fit(est, vps, sm)
    as_rules = fitted.withColumn("rule_id", F.monotonically_increasing_id())
    assert check_models(as_rules).count() == 0
    stored = {r.model: r.auc for r in models.site_model_evaluate(est, vps, sm).collect()}
    cells = models.labelled_cells(est, vps)
    auc = models.evaluate_models(cells, {"fitted": [r.asDict() for r in as_rules.collect()]}).first().auc
    assert auc > 0.5 and auc >= max(v for v in stored.values() if v is not None) - 0.01


def test_merge_replaces_sources(spark):
    cols = "id long, business_name string, business_type string, rating_value smallint, latitude double, " \
           "longitude double, score_hygiene smallint, score_structural smallint, score_management smallint, " \
           "url string, pt struct<x:double,y:double>"
    cur = spark.createDataFrame([(1, "a", "t", 5, None, None, None, None, None, "u1", None),
                                 (2, "b", "t", 5, None, None, None, None, None, "u1", None),
                                 (3, "c", "t", 5, None, None, None, None, None, "u2", None)], cols)
    chosen = spark.createDataFrame([("u1", 9)], "url string, file_id long")
    inc = spark.createDataFrame([(9, 1, 1, "a2", "t", 4, None, None, None, None, None, "u1", None, None),
                                 (9, 2, 3, "c2", "t", 4, None, None, None, None, None, "u1", None, None)],
                                "file_id long, pos int, " + cols + ", reason string")
    kept, won = ingest.merge_sources(cur, chosen, inc)
    assert sorted(r.id for r in kept.collect()) == [3]
    assert [(r.id, r.business_name) for r in won.collect()] == [(1, "a2")]
    empty = inc.limit(0)
    kept, won = ingest.merge_sources(cur, chosen, empty)
    assert sorted(r.id for r in kept.unionByName(won).collect()) == [3]

"""Approximate results stay within their stated tolerance of exact ones; AUC equals brute force."""

import math

from pyspark.sql import functions as F

from hygeo.operators.scoring import check_models
from hygeo.plans import ingest, models, profiles
from hygeo.sources import feeds, tables


def test_rating_quantiles_within_rank_tolerance(spark, sf001):
    est = tables.establishments(spark, sf001)
    got = {r.business_type: r for r in profiles.approx_rating_quantiles_by_type(est).collect()}
    pdf = est.filter("business_type IS NOT NULL AND rating_value IS NOT NULL").toPandas()
    for t, g in pdf.groupby("business_type"):
        vals = sorted(g.rating_value.tolist())
        n = len(vals)
        slack = max(1, int(0.01 * n))
        r = got[t]
        assert r.n == n
        for q, v in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            target = math.ceil(q * n)
            window = vals[max(0, target - 1 - slack): min(n, target + slack)]
            assert v in window, (t, q, v)


def test_distinct_ids_within_tolerance(spark, sf001):
    ff = tables.feed_files(spark, sf001)
    got = {r.url: r for r in ingest.approx_source_distinct_ids(ff).collect()}
    flat = feeds.flatten_records(feeds.scan_records(feeds.usable_files(ff)))
    exact = {r.url: (r.ids, r.n) for r in flat.groupBy("url").agg(
        F.countDistinct("id").alias("ids"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for url, (ids, n) in exact.items():
        assert got[url].n_records == n
        assert abs(got[url].approx_ids - ids) <= (2 if ids < 40 else 0.05 * ids)


def test_auc_equals_brute_force(spark, sf001):
    est, vps, sm = tables.establishments(spark, sf001), tables.viewports(spark, sf001), tables.score_models(spark, sf001)
    cells = models.labelled_cells(est, vps)
    bad = {r.model for r in check_models(sm).collect()}
    rules = {}
    for r in sm.collect():
        if r.model not in bad:
            rules.setdefault(r.model, []).append(r.asDict())
    got = {r.model: r for r in models.evaluate_models(cells, rules).collect()}
    from hygeo.operators.scoring import score_expression
    for name, rs in rules.items():
        scored = cells.select("label", score_expression(rs).alias("s")).collect()
        pos = [r.s for r in scored if r.label == 1]
        neg = [r.s for r in scored if r.label == 0]
        wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        assert got[name].n_cells == len(scored) and got[name].n_positive == len(pos)
        assert abs(got[name].auc - wins / (len(pos) * len(neg))) < 1e-12

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hygeo.functions.geometry import haversine_m
from hygeo.operators.hexgrid import SQRT3
from hygeo.operators.ranks import global_row_number, grouped_row_number, quantile_bins
from hygeo.plans import catchment, hexsites
from hygeo.operators.joins import distance_join
from hygeo.sources import tables


def _pdf(spark, base):
    est = tables.establishments(spark, base).toPandas()
    return est


def test_band_join_brute_force(spark, data_root):
    base = f"{data_root}/odd"
    est = tables.establishments(spark, base)
    got = {(r.anchor_id, r.other_id) for r in catchment.band_join_pairs(est).collect()}
    pdf = est.toPandas()
    names = pdf.business_name.fillna("").str.lower()
    anchors = pdf[pdf.pt.notna() & names.str.startswith("pret ")]
    others = pdf[pdf.longitude.notna() & pdf.latitude.notna()]
    want = set()
    for a in anchors.itertuples():
        m = others[(others.id != a.id) & (others.latitude >= a.latitude - 0.005) & (others.latitude <= a.latitude + 0.005)
                   & (others.longitude >= a.longitude - 0.005) & (others.longitude <= a.longitude + 0.005)]
        want |= {(a.id, o) for o in m.id}
    assert got == want and len(want) > 0


def test_distance_join_brute_force(spark, data_root):
    base = f"{data_root}/sf0.01"
    est = tables.establishments(spark, base)
    got = {(r.anchor_id, r.other_id) for r in catchment.distance_join_pairs(est, 500.0).collect()}
    pdf = est.toPandas()
    names = pdf.business_name.fillna("").str.lower()
    located = pdf[pdf.pt.notna()]
    x = np.array([p["x"] for p in located.pt]); y = np.array([p["y"] for p in located.pt])
    want = set()
    for a in pdf[pdf.pt.notna() & names.str.startswith("pret ")].itertuples():
        ax, ay = a.pt["x"], a.pt["y"]
        p1, p2 = math.radians(ay), np.radians(y)
        h = np.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * np.cos(p2) * np.sin((np.radians(x) - math.radians(ax)) / 2) ** 2
        d = 2 * 6371008.8 * np.arcsin(np.sqrt(h))
        want |= {(a.id, o) for o in located.id[(d <= 500.0) & (located.id != a.id)]}
    assert len(got ^ want) <= 0 and len(want) > 0


def test_small_join_cases(spark):
    rows = [(1, "Pret A", 0.0001, 51.0), (2, "Other", 0.0001, 51.0), (3, "Other", -0.0040, 51.004),
            (4, "Pret B", 10.0, 10.0), (5, "Far", 0.0060, 51.0)]
    df = spark.createDataFrame([(i, n, "t", 1, x, y, (x, y)) for i, n, x, y in rows],
                               "id long, business_name string, business_type string, rating_value smallint, "
                               "longitude double, latitude double, pt struct<x:double,y:double>")
    got = sorted((r.anchor_id, r.other_id) for r in catchment.band_join_pairs(df).collect())
    assert got == [(1, 2), (1, 3)]


def test_hex_assignment_brute_force(spark, data_root):
    base = f"{data_root}/sf0.01"
    est, vps = tables.establishments(spark, base), tables.viewports(spark, base)
    cells = hexsites.snapped_cells(est, vps, "metro").select("id", "mx", "my", "cell_id", "x0", "y0", "w", "s", "n_cols")
    pdf = cells.toPandas()
    assert len(pdf) > 0
    x0, y0, w, s, n_cols = (pdf[c].iloc[0] for c in ["x0", "y0", "w", "s", "n_cols"])
    assert abs(s - w / SQRT3) < 1e-9
    for r in pdf.itertuples():
        best = None
        for row in range(int((r.my - y0) // (1.5 * s)) - 2, int((r.my - y0) // (1.5 * s)) + 3):
            off = w / 2 if row % 2 else 0.0
            c0 = int((r.mx - x0 - off) // w)
            for col in range(c0 - 2, c0 + 3):
                cx, cy = x0 + col * w + off, y0 + 1.5 * s * row
                d = (r.mx - cx) ** 2 + (r.my - cy) ** 2
                key = (d, row % 2, -col)
                if best is None or key < best[0]:
                    best = (key, row * n_cols + col + 1)
        assert best[1] == r.cell_id, (r.id, best, r.cell_id)


def test_hex_cell_area_constant():
    assert 3 * SQRT3 / 2 * (150 / 1000) ** 2 == pytest.approx(0.0584567, abs=1e-7)


def test_catchment_rules(spark, data_root):
    # An isolated store gives no row; a neighbour just outside the viewport still counts.
    vps = tables.viewports(spark, f"{data_root}/sf0.01")
    rows = [(1, "Pret Lone", -0.2, 51.5), (2, "Pret Edge", 0.4499, 51.5), (3, "shop", 0.4505, 51.5)]
    df = spark.createDataFrame([(i, n, "Pub/bar/nightclub", 4, x, y, (x, y)) for i, n, x, y in rows],
                               "id long, business_name string, business_type string, rating_value smallint, "
                               "longitude double, latitude double, pt struct<x:double,y:double>")
    got = catchment.catchment_profile(df, vps).collect()
    assert [(r.id, r.total_cnt, r.nb_bar, r.avg_rating_bar) for r in got] == [(2, 1, 1, 4.0)]
    assert len(got[0].shape[0]) == 33


def test_haversine_example(spark):
    d = spark.range(1).select(haversine_m(F.lit(0.0), F.lit(51.5), F.lit(0.005), F.lit(51.5))).first()[0]
    assert d == pytest.approx(346.103, abs=1e-3)


def test_ranks_and_bins(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(7)], "id long, v double")
    got = [r.bin_num for r in quantile_bins(df, [F.col("v"), F.col("id")]).orderBy("v").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]
    few = spark.createDataFrame([(i, float(i)) for i in range(3)], "id long, v double")
    assert [r.bin_num for r in quantile_bins(few, [F.col("v")]).orderBy("v").collect()] == [1, 2, 3]
    big = spark.range(1000).withColumn("g", F.col("id") % 3)
    ranked, n = global_row_number(big, [F.col("id")], "rn", 7)
    assert n == 1000 and sorted(r.rn for r in ranked.collect()) == list(range(1, 1001))
    gr = grouped_row_number(big, ["g"], [F.col("id")], "rn", "n").collect()
    for r in gr:
        assert r.rn == r.id // 3 + 1 and r.n == (334 if r.g == 0 else 333)


def test_compiled_polygon_test_equals_array_walk(spark, data_root, monkeypatch):
    from hygeo.operators import viewports as vmod
    from hygeo.plans.viewport_jobs import viewport_filter
    base = f"{data_root}/odd"
    est, vps = tables.establishments(spark, base), tables.viewports(spark, base)
    compiled = {(r.viewport_id, r.id) for r in viewport_filter(vps, est).collect()}
    monkeypatch.setattr(vmod, "MAX_BANDS", 1)
    walked = {(r.viewport_id, r.id) for r in viewport_filter(vps, est).collect()}
    assert compiled == walked and len(compiled) > 0
    # Brute force for the ring viewport: inside the shell, outside the hole, never on an edge.
    names = {r.viewport_id: r.name for r in vps.collect()}
    ring_id = [k for k, v in names.items() if v == "metro_ring"][0]
    pdf = est.toPandas()
    pdf = pdf[pdf.pt.notna()]
    want = set()
    for r in pdf.itertuples():
        x, y = r.pt["x"], r.pt["y"]
        in_shell = -0.35 < x < 0.15 and 51.35 < y < 51.65
        in_hole = -0.2 <= x <= -0.05 and 51.45 <= y <= 51.55
        if in_shell and not in_hole:
            want.add(r.id)
    assert {i for v, i in compiled if v == ring_id} == want


def test_distance_join_across_longitude_180(spark):
    a = spark.createDataFrame([(1, 179.999, 10.0), (2, -179.999, 10.0)], "a_id long, a_lon double, a_lat double")
    b = spark.createDataFrame([(3, -179.9995, 10.0), (4, 179.9995, 10.0), (5, 179.0, 10.0)], "b_id long, b_lon double, b_lat double")
    got = sorted((r.a_id, r.b_id) for r in distance_join(a, b, 500.0).collect())
    assert got == [(1, 3), (1, 4), (2, 3), (2, 4)]


def test_site_scores_use_the_given_radius(spark, sf0001):
    """A viewport without a stored radius is scored once a radius is given."""
    est, vps = tables.establishments(spark, sf0001), tables.viewports(spark, sf0001)
    bare = vps.filter("name = 'metro'").withColumn("radius_m", F.lit(None).cast("int"))
    models = tables.score_models(spark, sf0001)
    want = hexsites.hex_site_scores(est, vps, models, viewport="metro", radius=150)
    assert hexsites.hex_site_scores(est, bare, models, viewport="metro", radius=150).count() == want.count()

"""Property tests on small random inputs that the tests build themselves."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hygeo.functions.geometry import mercator_lat, mercator_lon, mercator_x, mercator_y
from hygeo.operators.joins import band_join, distance_join

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

coords = st.lists(st.tuples(st.floats(-0.02, 0.02), st.floats(51.49, 51.51)), min_size=1, max_size=40)


def _frame(spark, pts, prefix):
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, f"{prefix}_id long, {prefix}_lon double, {prefix}_lat double")


@SETTINGS
@given(a=coords, b=coords, hw=st.sampled_from([0.001, 0.005, 0.013]))
def test_band_join_equals_brute_force(spark, a, b, hw):
    got = {(r.a_id, r.b_id) for r in band_join(_frame(spark, a, "a"), _frame(spark, b, "b"), hw).collect()}
    want = {(i, j) for i, (ax, ay) in enumerate(a) for j, (bx, by) in enumerate(b)
            if i != j and ay - hw <= by <= ay + hw and ax - hw <= bx <= ax + hw}
    assert got == want


@SETTINGS
@given(a=coords, b=coords, radius=st.sampled_from([50.0, 400.0, 1500.0]))
def test_distance_join_equals_brute_force(spark, a, b, radius):
    got = {(r.a_id, r.b_id) for r in distance_join(_frame(spark, a, "a"), _frame(spark, b, "b"), radius).collect()}

    def hav(x1, y1, x2, y2):
        p1, p2 = math.radians(y1), math.radians(y2)
        s1 = math.sin((p2 - p1) / 2)
        s2 = math.sin((math.radians(x2) - math.radians(x1)) / 2)
        return 2 * 6371008.8 * math.asin(math.sqrt(s1 * s1 + math.cos(p1) * math.cos(p2) * s2 * s2))
    want = {(i, j) for i, (ax, ay) in enumerate(a) for j, (bx, by) in enumerate(b)
            if i != j and hav(ax, ay, bx, by) <= radius}
    # Pairs within a hair of the radius may differ in the last floating-point bit.
    edge = {(i, j) for i, (ax, ay) in enumerate(a) for j, (bx, by) in enumerate(b)
            if abs(hav(ax, ay, bx, by) - radius) < 1e-6}
    assert got - edge == want - edge


@SETTINGS
@given(pts=st.lists(st.tuples(st.floats(-179.0, 179.0), st.floats(-85.0, 85.0)), min_size=1, max_size=20))
def test_mercator_round_trip(spark, pts):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in pts], "x double, y double")
    back = df.select("x", "y", mercator_lon(mercator_x(F.col("x"))).alias("bx"),
                     mercator_lat(mercator_y(F.col("y"))).alias("by")).collect()
    for r in back:
        assert abs(r.bx - r.x) < 1e-9 and abs(r.by - r.y) < 1e-9

import pytest

from hygeo.plans import catchment, hexsites, map_tiles, models, profiles, viewport_jobs
from hygeo.sources import tables
from tests.helpers import assert_same_rows, duck

SQL_CASES = [
    (profiles.source_category_counts_job, profiles.SOURCE_CATEGORY_COUNTS_SQL),
    (profiles.source_size_quintile_job, profiles.SOURCE_SIZE_QUINTILE_SQL),
    (profiles.business_type_variants_job, profiles.BUSINESS_TYPE_VARIANTS_SQL),
    (catchment.band_join_pairs_job, catchment.BAND_JOIN_PAIRS_SQL),
    (catchment.distance_join_pairs_job, catchment.DISTANCE_JOIN_PAIRS_SQL),
    (models.score_model_check_job, models.SCORE_MODEL_CHECK_SQL),
    (viewport_jobs.viewport_parse_job, viewport_jobs.VIEWPORT_PARSE_SQL),
    (viewport_jobs.viewport_envelope_job, viewport_jobs.VIEWPORT_ENVELOPE_SQL),
    (viewport_jobs.viewport_area_job, viewport_jobs.VIEWPORT_AREA_SQL),
    (viewport_jobs.viewport_grid_size_job, viewport_jobs.VIEWPORT_GRID_SIZE_SQL),
    (viewport_jobs.bbox_filter_job, viewport_jobs.BBOX_FILTER_SQL),
    (viewport_jobs.viewport_filter_job, viewport_jobs.VIEWPORT_FILTER_SQL),
    (viewport_jobs.viewport_counts_job, viewport_jobs.VIEWPORT_COUNTS_SQL),
    (catchment.catchment_profile_job, catchment.catchment_profile_sql()),
    (catchment.store_catchment_circle_job, catchment.store_catchment_circle_sql()),
    (hexsites.hex_bin_assign_job, hexsites.hex_bin_assign_sql()),
    (hexsites.hex_cell_features_job, hexsites.hex_cell_features_sql()),
    (hexsites.piecewise_model_score_job, hexsites.piecewise_model_score_sql()),
    (hexsites.hex_site_scores_job, hexsites.hex_site_scores_sql()),
    (map_tiles.map_tile_counts_job, map_tiles.MAP_TILE_COUNTS_SQL),
    (hexsites.hex_cell_outline_job, hexsites.hex_cell_outline_sql()),
    (hexsites.hex_site_scores_exact_grid_job, hexsites.hex_site_scores_sql(exact=True)),
    (catchment.catchment_profile_haversine_job, catchment.catchment_profile_sql(on_ground=True)),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(job(spark, base), duck(base), sql)


def test_viewport_examples(spark, sf001):
    vps = tables.viewports(spark, sf001)
    names = {r.viewport_id: r.name for r in vps.collect()}
    areas = {names[r.viewport_id]: r.area_km2 for r in viewport_jobs.viewport_area(vps).collect()}
    assert areas["metro"] == pytest.approx(5000.269, abs=1e-3)
    assert areas["metro_ring"] == pytest.approx(1039.092, abs=1e-3)
    parsed = {names[r.viewport_id]: r for r in viewport_jobs.viewport_parse(vps).collect()}
    assert not parsed["open_ring"].valid and not parsed["a_point"].valid
    assert parsed["metro_spaced"].valid and parsed["metro_lower_case"].valid
    assert parsed["metro_ring"].n_points == 10 and len(parsed["metro_ring"].shape) == 2
    grid = {names[r.viewport_id]: r for r in viewport_jobs.viewport_grid_size(vps).collect()}
    m = grid["metro"]
    assert (m.corner_x, m.corner_y, m.x_cells, m.y_cells) == (-1.0, 51.0, 338, 315)
    assert "east_of_zero" not in grid


def test_point_in_polygon_edges(spark):
    from hygeo.functions.geometry import inside_edges, strictly_inside
    from pyspark.sql import functions as F
    ring = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]
    hole = [(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (2.0, 1.0), (1.0, 1.0)]
    pts = [(1, 3.0, 3.0), (2, 4.0, 2.0), (3, 0.0, 0.0), (4, 1.5, 1.5), (5, 1.0, 1.5), (6, 5.0, 1.0), (7, 2.5, 0.5)]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    shape = F.array(*[F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y")) for a, b in r]) for r in [ring, hole]])
    got = [r.id for r in df.filter(strictly_inside(F.col("x"), F.col("y"), shape)).orderBy("id").collect()]
    corner = lambda p: F.struct(F.lit(p[0]).alias("x"), F.lit(p[1]).alias("y"))
    rings = F.array(*[F.struct(F.lit(i).alias("ring"), F.array(*[F.struct(corner(a).alias("a"), corner(b).alias("b")) for a, b in zip(r, r[1:])]).alias("edges"))
                      for i, r in enumerate([ring, hole])])
    listed = [r.id for r in df.filter(inside_edges(F.col("x"), F.col("y"), rings)).orderBy("id").collect()]
    assert got == [1, 7] and listed == [1, 7]


def test_polygon_with_many_points(spark):
    """A made-up star of 20,000 points with a hole, in every job that tests points against viewports."""
    from math import cos, hypot, pi, sin
    from pyspark.sql import functions as F
    from hygeo.operators.viewports import points_in_viewport, points_in_viewports
    star = [((1 if i % 2 else 0.98) * cos(i * pi / 10000), (1 if i % 2 else 0.98) * sin(i * pi / 10000)) for i in range(20000)]
    text = lambda ring: "(" + ", ".join(f"{x:.12f} {y:.12f}" for x, y in [*ring, ring[0]]) + ")"
    hole = [(0.1, 0.1), (0.1, 0.3), (0.3, 0.3), (0.3, 0.1)]
    viewports = spark.createDataFrame([(1, "star", f"POLYGON({text(star)}, {text(hole)})", 100)], "viewport_id long, name string, wkt string, radius_m int")
    grid = [(i, (i % 60 - 30) / 27, (i // 60 - 30) / 27) for i in range(3600)]
    points = spark.createDataFrame(grid, "id long, x double, y double").select("id", F.struct("x", "y").alias("pt"))
    want = {i for i, x, y in grid if hypot(x, y) < 0.97 and not (0.1 <= x <= 0.3 and 0.1 <= y <= 0.3)}
    clear = {i for i, x, y in grid if not 0.97 <= hypot(x, y) <= 1.001}
    for found in (points_in_viewports(points, viewports), points_in_viewport(points, viewports, "star")):
        assert {r.id for r in found.collect()} & clear == want


def test_wkt_grammar_cases(spark):
    from pyspark.sql import functions as F
    from hygeo.functions.geometry import parse_polygon_wkt
    cases = [("POLYGON((0 0, 1 0, 1 1, 0 0))", True), ("polygon ( ( 0 0 ,1 0, 1 1,0 0 ) )", True),
             ("POLYGON((0 0, 1 0, 1 1))", False), ("POLYGON((0 0, 1 0, 1 1, 0 1))", False),
             ("POLYGON((0 0, 1e0 0, 1 1, 0 0))", False), ("POLYGON((0 0, 1,0 0, 1 1, 0 0))", False),
             ("POINT (0 0)", False), ("", False), (None, False),
             ("POLYGON((0 0, 4 0, 4 4, 0 0), (1 1, 2 1, 2 2, 1 1))", True)]
    df = spark.createDataFrame(cases, "w string, want boolean")
    got = df.select("want", parse_polygon_wkt(F.col("w"))["valid"].alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]

"""Hexagon site scoring: bin businesses into hexagons, compute the eight features per cell,
score each cell with a stored piecewise-linear model and band the score.

One viewport: its snapped box becomes literal filters that reach the Parquet scan. Every
viewport at once: points meet viewport boxes through the tile join, and all grid work is
keyed by ``viewport_id``, so one job serves any number of viewports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygeo.functions.geometry import haversine_m, mercator_x, mercator_y
from hygeo.operators import hexgrid
from hygeo.operators.features import bar_mean_one_decimal, category_aggs
from hygeo.operators.scoring import model_rules, score_expression, site_band
from hygeo.operators.viewports import join_points_to_boxes, lookup_viewport, valid_viewports
from hygeo.plans.viewport_jobs import grid_size
from hygeo.schema import COUNT_FEATURES
from hygeo.sources import tables

FEATURE_COLUMNS = COUNT_FEATURES + ["avg_bar"]
SCORE_COLUMNS = ["id", "shape", "site_score", *COUNT_FEATURES, "avg_bar", "radius"]


def _project(points: DataFrame) -> DataFrame:
    p = points.filter(F.col("pt").isNotNull() & (F.abs(F.col("pt.y")) < 85.06))
    return p.withColumn("mx", mercator_x(F.col("pt.x"))).withColumn("my", mercator_y(F.col("pt.y")))


POINT_COLUMNS = ["id", "pt", "longitude", "latitude", "business_type", "rating_value", "business_name"]


def snapped_grid_points(establishments: DataFrame, viewports: DataFrame, name: str | None,
                        radius: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(points, per-viewport grid sizes) for the snapped-box grid.

    With ``name`` the job covers one viewport (literal, pushed-down box); without it every
    valid viewport with a positive radius.
    """
    if radius is not None:  # also for viewports without a stored radius
        viewports = viewports.withColumn("radius_m", F.lit(int(radius)))
    gs = grid_size(viewports)
    est = establishments.select(*POINT_COLUMNS)
    if name is not None:
        row = gs.filter(F.col("name") == name).collect()
        if len(row) != 1:
            raise ValueError(f"viewport {name!r} is not a valid viewport with a radius")
        g = row[0]
        pts = est.filter(F.col("longitude").between(g.corner_x, g.xmax)
                         & F.col("latitude").between(g.corner_y, g.ymax) & F.col("pt").isNotNull())
        pts = pts.withColumn("viewport_id", F.lit(g.viewport_id).cast("long"))
        gs = gs.filter(F.col("viewport_id") == g.viewport_id)
    else:
        boxes = gs.select("viewport_id", F.col("corner_x").alias("xmin"), "xmax",
                          F.col("corner_y").alias("ymin"), "ymax")
        pts = join_points_to_boxes(est.filter(F.col("pt").isNotNull()), boxes) \
            .drop("xmin", "xmax", "ymin", "ymax")
    cells = gs.select("viewport_id", F.col("y_cells").alias("n"), "radius_m")
    return _project(pts), cells


def snapped_cells(establishments: DataFrame, viewports: DataFrame, name: str | None,
                  radius: int | None = None) -> DataFrame:
    """Points with their hexagon (viewport_id, id, r, c, cell_id, cx, cy, s, radius_m, ...)."""
    pts, cells = snapped_grid_points(establishments, viewports, name, radius)
    params = hexgrid.snapped_params(pts, cells).join(cells.select("viewport_id", "radius_m"), "viewport_id")
    if name is not None:
        return _assign_single(pts, params)
    return hexgrid.assign_cells(pts, params)


def _assign_single(pts: DataFrame, params: DataFrame) -> DataFrame:
    """One grid: its parameters are read once (a one-row aggregate) and applied as literals."""
    row = params.first()
    if row is None:
        return hexgrid.assign_cells(pts.limit(0), params)
    return hexgrid.assign_cells(pts, row.asDict())


def exact_cells(establishments: DataFrame, viewports: DataFrame, name: str, radius: int) -> DataFrame:
    """Points inside the viewport's own envelope, on a grid of circumradius ``radius``."""
    vp = lookup_viewport(viewports, name)
    pts = establishments.select(*POINT_COLUMNS).filter(
        F.col("pt").isNotNull() & F.col("longitude").between(vp.xmin, vp.xmax)
        & F.col("latitude").between(vp.ymin, vp.ymax))
    pts = _project(pts.withColumn("viewport_id", F.lit(vp.viewport_id).cast("long")))
    radii = pts.sparkSession.createDataFrame([(vp.viewport_id, int(radius))], "viewport_id long, radius_m int")
    params = hexgrid.exact_params(pts, radii).join(F.broadcast(radii), "viewport_id")
    return _assign_single(pts, params)


def cell_features(cells: DataFrame, min_points: int = 6, extra_aggs: list | None = None) -> DataFrame:
    """Per busy cell: the seven counts as truncated densities per km2, the one-decimal mean
    bar rating, the point count, and the cell centre (plus any ``extra_aggs``)."""
    keys = ["viewport_id", "cell_id", "cx", "cy", "s", "radius_m"]
    extra = list(extra_aggs or [])
    g = cells.groupBy(*keys).agg(*category_aggs(), F.count(F.lit(1)).cast("int").alias("cnt"), *extra)
    g = g.filter(F.col("cnt") >= min_points)
    area = hexgrid.nominal_area_km2(F.col("radius_m"))
    dens = [F.floor(F.col(f) / area).cast("int").alias(f) for f in COUNT_FEATURES]
    names = [c for c in g.columns if c not in keys and c not in COUNT_FEATURES
             and c not in ("cnt", "_bar_sum", "_bar_n")]
    return g.select(*keys, *dens, bar_mean_one_decimal().alias("avg_bar"), "cnt", *names)


def score_cells(features: DataFrame, rules: list[dict]) -> DataFrame:
    return features.withColumn("raw_score", score_expression(rules))


def site_scores(scored: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Cells above the score threshold with band, features, integer bar mean and outline."""
    s = scored.filter(F.col("raw_score") > threshold)
    return s.select("viewport_id", F.col("cell_id").alias("id"),
                    hexgrid.cell_outline(F.col("cx"), F.col("cy"), F.col("s")).alias("shape"),
                    site_band(F.col("raw_score")).alias("site_score"), *COUNT_FEATURES,
                    F.col("avg_bar").cast("int").alias("avg_bar"), F.col("radius_m").cast("int").alias("radius"))


def hex_site_scores(establishments: DataFrame, viewports: DataFrame, models: DataFrame,
                    viewport: str = "metro", radius: int = 150, model: str = "v1") -> DataFrame:
    cells = snapped_cells(establishments, viewports, viewport, radius)
    scored = score_cells(cell_features(cells), model_rules(models, model))
    return site_scores(scored).select(*SCORE_COLUMNS)


def hex_site_scores_exact_grid(establishments: DataFrame, viewports: DataFrame, models: DataFrame,
                               viewport: str = "metro", radius: int = 150, model: str = "v1") -> DataFrame:
    cells = exact_cells(establishments, viewports, viewport, radius)
    scored = score_cells(cell_features(cells), model_rules(models, model))
    return site_scores(scored).select(*SCORE_COLUMNS)


def hex_site_scores_by_viewport(establishments: DataFrame, viewports: DataFrame, models: DataFrame,
                                model: str = "v1") -> DataFrame:
    cells = snapped_cells(establishments, viewports, None)
    scored = score_cells(cell_features(cells), model_rules(models, model))
    return site_scores(scored).select("viewport_id", *SCORE_COLUMNS)


def hex_points(establishments: DataFrame, viewports: DataFrame) -> DataFrame:
    """Projected points in the snapped box of every valid viewport, with the great-circle height
    of the box (the SQL hexagon function sizes its grid from it and the requested radius)."""
    v = valid_viewports(viewports).select("viewport_id", "name", "xmin", "xmax", "ymin", "ymax")
    v = v.withColumn("corner_x", F.floor("xmin").cast("double")).withColumn("corner_y", F.floor("ymin").cast("double"))
    v = v.withColumn("dy", haversine_m(F.col("corner_x"), F.col("corner_y"), F.col("corner_x"), F.col("ymax")))
    boxes = v.select("viewport_id", F.col("name").alias("viewport_name"), "dy", F.col("corner_x").alias("xmin"),
                     "xmax", F.col("corner_y").alias("ymin"), "ymax")
    est = establishments.select(*POINT_COLUMNS).filter(F.col("pt").isNotNull())
    pts = _project(join_points_to_boxes(est, boxes))
    return pts.select("viewport_name", "dy", "mx", "my", "business_type", "rating_value")


# Jobs over one data folder.

def _inputs(spark, base_dir):
    return tables.establishments(spark, base_dir), tables.viewports(spark, base_dir)


def hex_bin_assign_job(spark: SparkSession, base_dir: str) -> DataFrame:
    est, vps = _inputs(spark, base_dir)
    return snapped_cells(est, vps, "metro").select("id", "cell_id")


def hex_cell_outline_job(spark: SparkSession, base_dir: str) -> DataFrame:
    est, vps = _inputs(spark, base_dir)
    cells = snapped_cells(est, vps, "metro").select("cell_id", "cx", "cy", "s").dropDuplicates(["cell_id"])
    return cells.select("cell_id", hexgrid.cell_outline(F.col("cx"), F.col("cy"), F.col("s")).alias("shape"))


def hex_cell_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    est, vps = _inputs(spark, base_dir)
    return cell_features(snapped_cells(est, vps, "metro", 150)).select("cell_id", *FEATURE_COLUMNS, "cnt")


def piecewise_model_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    est, vps = _inputs(spark, base_dir)
    feats = cell_features(snapped_cells(est, vps, "metro", 150))
    return score_cells(feats, model_rules(tables.score_models(spark, base_dir), "v1")).select("cell_id", "raw_score")


def hex_site_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    est, vps = _inputs(spark, base_dir)
    return hex_site_scores(est, vps, tables.score_models(spark, base_dir))


def hex_site_scores_exact_grid_job(spark: SparkSession, base_dir: str) -> DataFrame:
    est, vps = _inputs(spark, base_dir)
    return hex_site_scores_exact_grid(est, vps, tables.score_models(spark, base_dir))


def hex_site_scores_by_viewport_job(spark: SparkSession, base_dir: str) -> DataFrame:
    est, vps = _inputs(spark, base_dir)
    return hex_site_scores_by_viewport(est, vps, tables.score_models(spark, base_dir))


def _hex_cte(viewport: str = "metro", radius: int = 150, exact: bool = False) -> str:
    """DuckDB CTEs assigning a viewport's points to hexagons (reference SQL): those of its snapped box, or
    with ``exact`` those of its envelope, in hexagons of the radius itself."""
    from hygeo.plans.viewport_jobs import _HAVERSINE, VIEWPORTS_PARSED_CTE
    dy = _HAVERSINE.format(x1="corner_x", y1="corner_y", x2="corner_x", y2="ymax")
    corner = ["xmin", "ymin"] if exact else ["CAST(floor(xmin) AS DOUBLE)", "CAST(floor(ymin) AS DOUBLE)"]
    width = f"sqrt(3) * {radius}" if exact else f"CASE WHEN x1 - x0 = 0 THEN 2.0 * {radius} ELSE (x1 - x0) / n END"
    columns = "CAST(floor((x1 - x0) / w) AS BIGINT) + 2" if exact else "n + 1"
    return f"""{VIEWPORTS_PARSED_CTE},
gs AS (
  SELECT corner_x, corner_y, xmax, ymax,
         CAST(trunc(greatest({dy} / (2 * {radius}), 1.0)) AS BIGINT) AS n
  FROM (SELECT {corner[0]} AS corner_x, {corner[1]} AS corner_y, xmax, ymax
        FROM vp WHERE name = '{viewport}')),
hp AS (
  SELECT e.id, e.business_type, e.rating_value, e.business_name,
         radians(e.pt.x) * 6378137.0 AS mx, ln(tan(pi() / 4 + radians(e.pt.y) / 2)) * 6378137.0 AS my
  FROM establishments e, gs
  WHERE e.pt IS NOT NULL AND e.longitude BETWEEN gs.corner_x AND gs.xmax
    AND e.latitude BETWEEN gs.corner_y AND gs.ymax AND abs(e.pt.y) < 85.06),
grid AS (
  SELECT x0, y0, w, w / sqrt(3) AS s, {columns} AS n_cols
  FROM (SELECT x0, x1, y0, n, {width} AS w
        FROM (SELECT min(mx) AS x0, max(mx) AS x1, min(my) AS y0 FROM hp), gs)),
h0 AS (SELECT hp.*, grid.*, floor((my - y0) / (1.5 * s)) AS ra, floor((my - y0) / (1.5 * s)) + 1 AS rb FROM hp, grid),
h1 AS (SELECT h0.*,
         floor((mx - x0 - CASE WHEN ra % 2 != 0 THEN w / 2 ELSE 0.0 END) / w + 0.5) AS ca,
         floor((mx - x0 - CASE WHEN rb % 2 != 0 THEN w / 2 ELSE 0.0 END) / w + 0.5) AS cb FROM h0),
h2 AS (SELECT h1.*,
         x0 + ca * w + CASE WHEN ra % 2 != 0 THEN w / 2 ELSE 0.0 END AS cxa, y0 + 1.5 * s * ra AS cya,
         x0 + cb * w + CASE WHEN rb % 2 != 0 THEN w / 2 ELSE 0.0 END AS cxb, y0 + 1.5 * s * rb AS cyb FROM h1),
h3 AS (SELECT h2.*, (mx - cxa) * (mx - cxa) + (my - cya) * (my - cya) < (mx - cxb) * (mx - cxb) + (my - cyb) * (my - cyb)
                    OR ((mx - cxa) * (mx - cxa) + (my - cya) * (my - cya) = (mx - cxb) * (mx - cxb) + (my - cyb) * (my - cyb)
                        AND ra % 2 = 0) AS pick_a FROM h2),
hex AS (
  SELECT id, business_type, rating_value, business_name, s,
         CASE WHEN pick_a THEN cxa ELSE cxb END AS cx, CASE WHEN pick_a THEN cya ELSE cyb END AS cy,
         CAST(CASE WHEN pick_a THEN ra ELSE rb END AS BIGINT) * n_cols
           + CAST(CASE WHEN pick_a THEN ca ELSE cb END AS BIGINT) + 1 AS cell_id
  FROM h3),
feat AS (
  SELECT cell_id, first(cx) AS cx, first(cy) AS cy, first(s) AS s,
    CAST(floor(count(*) FILTER (WHERE business_type = 'Retailers - supermarkets/hypermarkets') / {{area}}) AS INTEGER) AS nb_retail_big,
    CAST(floor(count(*) FILTER (WHERE business_type = 'Retailers - other') / {{area}}) AS INTEGER) AS nb_retail_small,
    CAST(floor(count(*) FILTER (WHERE business_type = 'Pub/bar/nightclub') / {{area}}) AS INTEGER) AS nb_bar,
    CAST(floor(count(*) FILTER (WHERE business_type = 'Takeaway/sandwich shop') / {{area}}) AS INTEGER) AS nb_sandwich,
    CAST(floor(count(*) FILTER (WHERE business_type = 'Restaurant/Cafe/Canteen') / {{area}}) AS INTEGER) AS nb_restaurant,
    CAST(floor(count(*) FILTER (WHERE rating_value <= 3) / {{area}}) AS INTEGER) AS nb_lt_3,
    CAST(floor(count(*) FILTER (WHERE business_type = 'Restaurant/Cafe/Canteen' AND rating_value = 5) / {{area}}) AS INTEGER) AS nb_restaurant_5,
    (10 * sum(rating_value) FILTER (WHERE business_type = 'Pub/bar/nightclub'))
      // nullif(count(rating_value) FILTER (WHERE business_type = 'Pub/bar/nightclub'), 0) / 10.0 AS avg_bar,
    CAST(count(*) AS INTEGER) AS cnt
  FROM hex GROUP BY cell_id HAVING count(*) > 5)""".replace("{area}", f"(2.598076211353316 * ({radius} / 1000.0) * ({radius} / 1000.0))")


def _score_cte(model: str = "v1") -> str:
    feats = ", ".join(f"('{f}', CAST({f} AS DOUBLE))" for f in FEATURE_COLUMNS)
    return f""",
fx AS (SELECT cell_id, u.feature, u.x FROM feat, LATERAL (VALUES {feats}) AS u(feature, x)),
firsts AS (SELECT model, feature, min(rule_id) AS first_rule FROM score_models WHERE model = '{model}' GROUP BY ALL),
matches AS (
  SELECT fx.cell_id, fx.feature, fx.x, r.ord, r.slope, r.intercept
  FROM fx JOIN score_models r ON r.model = '{model}' AND r.feature = fx.feature
  WHERE (r.op = 'is_null' AND fx.x IS NULL) OR r.op = 'else'
     OR (fx.x IS NOT NULL AND ((r.op = 'lt' AND fx.x < r.threshold) OR (r.op = 'le' AND fx.x <= r.threshold)
                               OR (r.op = 'gt' AND fx.x > r.threshold) OR (r.op = 'ge' AND fx.x >= r.threshold)))),
terms AS (
  SELECT cell_id, feature, arg_min(CASE WHEN slope = 0 OR x IS NULL THEN intercept ELSE slope * x + intercept END, ord) AS t
  FROM matches GROUP BY cell_id, feature),
scored AS (
  SELECT feat.*, coalesce((SELECT sum(t) FROM terms WHERE terms.cell_id = feat.cell_id), 0.0) AS raw_score FROM feat)"""


def hex_bin_assign_sql() -> str:
    return f"WITH {_hex_cte()} SELECT id, cell_id FROM hex".replace("{area}", "1.0")


def hex_cell_features_sql() -> str:
    return (f"WITH {_hex_cte()} SELECT cell_id, nb_retail_big, nb_retail_small, nb_bar, nb_sandwich, nb_restaurant, "
            "nb_lt_3, nb_restaurant_5, avg_bar, cnt FROM feat")


def piecewise_model_score_sql() -> str:
    return f"WITH {_hex_cte()}{_score_cte()} SELECT cell_id, raw_score FROM scored"


_OUTLINE = ("[list_transform(range(0, 7), lambda k: struct_pack("
            "x := degrees((cx + s * cos(radians(30.0 + (k % 6) * 60.0))) / 6378137.0), "
            "y := degrees(2 * atan(exp((cy + s * sin(radians(30.0 + (k % 6) * 60.0))) / 6378137.0)) - pi() / 2)))]")


def hex_cell_outline_sql() -> str:
    return (f"WITH {_hex_cte()}, one AS (SELECT cell_id, first(cx) AS cx, first(cy) AS cy, first(s) AS s FROM hex GROUP BY cell_id) "
            f"SELECT cell_id, {_OUTLINE} AS shape FROM one")


def hex_site_scores_sql(exact: bool = False) -> str:
    return f"""WITH {_hex_cte(exact=exact)}{_score_cte()}
SELECT cell_id AS id, {_OUTLINE} AS shape, CAST(floor(least(raw_score + 0.2, 0.92) * 10) AS DOUBLE) AS site_score,
       nb_retail_big, nb_retail_small, nb_bar, nb_sandwich, nb_restaurant, nb_lt_3, nb_restaurant_5,
       CAST(trunc(avg_bar) AS INTEGER) AS avg_bar, 150 AS radius
FROM scored WHERE raw_score > 0.1"""

"""Site models: rule checks, ranking quality of stored models, and fitting a new one.

Cells are the busy hexagons of a viewport; a cell is positive when one of its businesses is a
store of the chain. Quality is the AUC (Mann-Whitney): average ranks come from one global,
range-partitioned ordering of the scored cells, so no step gathers the cells in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygeo.functions.text import name_starts_with
from hygeo.operators.ranks import global_row_number
from hygeo.operators.scoring import check_models, score_expression
from hygeo.plans.hexsites import cell_features, snapped_cells
from hygeo.schema import FEATURES
from hygeo.sources import tables

FIT_MODEL = "fitted"


def labelled_cells(establishments: DataFrame, viewports: DataFrame, viewport: str = "whole_region",
                   radius: int = 150, prefix: str = "pret ") -> DataFrame:
    """Busy cells with their eight features and a 0/1 label (holds a chain store)."""
    cells = snapped_cells(establishments, viewports, viewport, radius)
    chain = F.max(F.when(name_starts_with(F.col("business_name"), prefix), 1).otherwise(0)).alias("label")
    return cell_features(cells, extra_aggs=[chain]).select("cell_id", *FEATURES, "label")


def auc(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` group: n_cells, n_positive and AUC of ``score`` for ``label`` (ties count half)."""
    ranked, _ = global_row_number(scored, [*[F.col(k) for k in keys], F.col("score"), F.col("cell_id")], "_pos")
    first = ranked.groupBy(*keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("n_cells"),
                                      F.sum("label").alias("n_positive"))
    ties = ranked.groupBy(*keys, "score").agg(F.min("_pos").alias("_lo"), F.max("_pos").alias("_hi"),
                                              F.sum("label").alias("_p"))
    ties = ties.join(first, keys)
    rank_sum = ties.groupBy(*keys).agg(
        F.sum(F.col("_p") * ((F.col("_lo") + F.col("_hi")) / 2.0 - F.col("_first") + 1)).alias("_rs"))
    out = first.join(rank_sum, keys)
    p = F.col("n_positive").cast("double")
    n = (F.col("n_cells") - F.col("n_positive")).cast("double")
    value = F.when((p > 0) & (n > 0), (F.col("_rs") - p * (p + 1) / 2) / (p * n))
    return out.select(*keys, "n_cells", F.col("n_positive").cast("long").alias("n_positive"), value.alias("auc"))


def _valid_model_rules(models: DataFrame) -> dict[str, list[dict]]:
    bad = {r.model for r in check_models(models).select("model").distinct().collect()}
    rules: dict[str, list[dict]] = {}
    for r in models.collect():
        if r.model not in bad:
            rules.setdefault(r.model, []).append(r.asDict())
    return rules


def evaluate_models(cells: DataFrame, rules_by_model: dict[str, list[dict]]) -> DataFrame:
    """AUC of every model over the same labelled cells, in one job."""
    spark = cells.sparkSession
    if not rules_by_model:
        return spark.createDataFrame([], "model string, n_cells long, n_positive long, auc double")
    scored = None
    for name, rules in rules_by_model.items():
        s = cells.select("cell_id", "label", F.lit(name).alias("model"), score_expression(rules).alias("score"))
        scored = s if scored is None else scored.unionByName(s)
    return auc(scored, ["model"])


def site_model_evaluate(establishments: DataFrame, viewports: DataFrame, models: DataFrame,
                        viewport: str = "whole_region", radius: int = 150) -> DataFrame:
    cells = labelled_cells(establishments, viewports, viewport, radius)
    return evaluate_models(cells, _valid_model_rules(models)).select("model", "n_cells", "n_positive", "auc")


def _fit_rules(cells: DataFrame, n_bins: int, name: str) -> list[dict]:
    """Additive log-odds model: per feature, quantile thresholds and one smoothed log-odds
    constant per bin (a step function), plus a null branch."""
    fracs = [k / n_bins for k in range(1, n_bins)]
    qs = cells.agg(*[F.percentile_approx(F.col(f).cast("double"), fracs, 1000).alias(f) for f in FEATURES]).first()
    thresholds = {f: sorted(set(v for v in (qs[f] or []) if v is not None)) for f in FEATURES}
    base = cells.agg(F.sum("label").alias("p"), F.count(F.lit(1)).alias("n")).first()
    pos, total = float(base["p"] or 0), float(base["n"] or 0)
    prior = math.log((pos + 1) / (total - pos + 1))
    rows = []
    for f in FEATURES:
        t = thresholds[f]
        x = F.col(f).cast("double")
        bin_expr = F.when(x.isNull(), F.lit(-1))
        for k, thr in enumerate(t):
            bin_expr = bin_expr.when(x <= thr, F.lit(k))
        bin_expr = bin_expr.otherwise(F.lit(len(t)))
        counts = {r["b"]: (r["p"], r["n"]) for r in
                  cells.groupBy(bin_expr.alias("b")).agg(F.sum("label").alias("p"), F.count(F.lit(1)).alias("n")).collect()}

        def logodds(b):
            p, n = counts.get(b, (0, 0))
            return math.log((p + 1) / (n - p + 1)) - prior

        rule = [("is_null", None, logodds(-1))]
        rule += [("le", thr, logodds(k)) for k, thr in enumerate(t)]
        rule += [("else", None, logodds(len(t)))]
        for o, (op, thr, val) in enumerate(rule, start=1):
            rows.append({"model": name, "feature": f, "ord": o, "op": op, "threshold": thr,
                         "slope": 0.0, "intercept": float(val)})
    for i, r in enumerate(rows, start=1):
        r["rule_id"] = i
    return rows


def site_model_fit(establishments: DataFrame, viewports: DataFrame, models: DataFrame,
                   viewport: str = "whole_region", radius: int = 150, bins: tuple[int, ...] = (4, 8, 16)) -> DataFrame:
    """Fit candidate step models with different bin counts and keep the one with the best AUC."""
    cells = labelled_cells(establishments, viewports, viewport, radius)
    cells = cells.persist()
    candidates = {f"{FIT_MODEL}_{b}": _fit_rules(cells, b, FIT_MODEL) for b in bins}
    scores = {r.model: (r.auc if r.auc is not None else -1.0) for r in evaluate_models(cells, candidates).collect()}
    best = max(candidates, key=lambda k: scores.get(k, -1.0))
    rules = candidates[best]
    cells.unpersist()
    spark = establishments.sparkSession
    return spark.createDataFrame(
        [(r["model"], r["feature"], r["ord"], r["op"], r["threshold"], r["slope"], r["intercept"]) for r in rules],
        "model string, feature string, ord int, op string, threshold double, slope double, intercept double")


def score_model_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_models(tables.score_models(spark, base_dir))


def site_model_evaluate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_model_evaluate(tables.establishments(spark, base_dir), tables.viewports(spark, base_dir),
                               tables.score_models(spark, base_dir))


def site_model_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_model_fit(tables.establishments(spark, base_dir), tables.viewports(spark, base_dir),
                          tables.score_models(spark, base_dir))


# Reference SQL (DuckDB) for the rule checks.
SCORE_MODEL_CHECK_SQL = """
WITH g AS (
  SELECT model, feature,
         count(*) FILTER (WHERE op IS NULL OR op NOT IN ('is_null', 'lt', 'le', 'gt', 'ge', 'else')) AS bad_op,
         count(*) FILTER (WHERE op IN ('lt', 'le', 'gt', 'ge') AND threshold IS NULL) AS no_thr,
         count(*) AS n, count(DISTINCT ord) AS n_ord, min(ord) AS min_ord, max(ord) AS max_ord,
         arg_max(op, ord) AS last_op
  FROM score_models GROUP BY model, feature)
SELECT model, feature, 'unknown_feature' AS problem FROM g
 WHERE feature NOT IN ('nb_retail_big', 'nb_retail_small', 'nb_bar', 'nb_sandwich', 'nb_restaurant',
                       'nb_lt_3', 'nb_restaurant_5', 'avg_bar')
UNION ALL SELECT model, feature, 'unknown_op' FROM g WHERE bad_op > 0
UNION ALL SELECT model, feature, 'missing_threshold' FROM g WHERE no_thr > 0
UNION ALL SELECT model, feature, 'ord_gap' FROM g WHERE NOT (n = n_ord AND min_ord = 1 AND max_ord = n)
UNION ALL SELECT model, feature, 'no_else' FROM g WHERE last_op IS DISTINCT FROM 'else'
"""

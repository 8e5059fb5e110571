"""Piecewise-linear site models compiled into column expressions.

A model is a handful of rule rows (feature, ord, op, threshold, slope, intercept). Rules are
read once on the driver and turned into one ``CASE WHEN`` chain per feature, so scoring is a
projection inside generated code, never a UDF and never a join against the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hygeo.schema import FEATURES, MODEL_OPS


def check_models(models: DataFrame) -> DataFrame:
    """One row per (model, feature, problem) found in the stored rules."""
    g = models.groupBy("model", "feature").agg(
        F.count_if(~F.col("op").isin(*MODEL_OPS) | F.col("op").isNull()).alias("bad_op"),
        F.count_if(F.col("op").isin("lt", "le", "gt", "ge") & F.col("threshold").isNull()).alias("no_thr"),
        F.count(F.lit(1)).alias("n"), F.countDistinct("ord").alias("n_ord"),
        F.min("ord").alias("min_ord"), F.max("ord").alias("max_ord"),
        F.max_by("op", "ord").alias("last_op"))
    ord_gap = ~((F.col("n") == F.col("n_ord")) & (F.col("min_ord") == 1) & (F.col("max_ord") == F.col("n")))
    problems = F.array(
        F.when(~F.col("feature").isin(*FEATURES), F.lit("unknown_feature")),
        F.when(F.col("bad_op") > 0, F.lit("unknown_op")),
        F.when(F.col("no_thr") > 0, F.lit("missing_threshold")),
        F.when(ord_gap, F.lit("ord_gap")),
        F.when(F.coalesce(F.col("last_op") != "else", F.lit(True)), F.lit("no_else")))
    return (g.select("model", "feature", F.explode(problems).alias("problem"))
            .filter(F.col("problem").isNotNull()))


def model_rules(models: DataFrame, model: str) -> list[dict]:
    """The rules of one model, ordered by feature's first rule and then ord."""
    rows = models.filter(F.col("model") == model).collect()
    if not rows:
        raise ValueError(f"no rules for model {model!r}")
    return [r.asDict() for r in rows]


def _term(x: Column, rules: list[dict]) -> Column:
    expr = None
    for r in sorted(rules, key=lambda r: r["ord"]):
        op, thr = r["op"], r["threshold"]
        slope, icpt = float(r["slope"] or 0.0), float(r["intercept"] or 0.0)
        if op == "is_null":
            cond = x.isNull()
        elif op == "else":
            cond = F.lit(True)
        elif op in ("lt", "le", "gt", "ge"):
            if thr is None:
                raise ValueError(f"rule {r['rule_id']} has no threshold")
            t = F.lit(float(thr))
            cond = x.isNotNull() & {"lt": x < t, "le": x <= t, "gt": x > t, "ge": x >= t}[op]
        else:
            raise ValueError(f"rule {r['rule_id']} has unknown op {op!r}")
        value = F.lit(icpt) if slope == 0.0 else F.when(x.isNull(), F.lit(icpt)).otherwise(F.lit(slope) * x + F.lit(icpt))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.coalesce(expr.otherwise(F.lit(0.0)), F.lit(0.0)) if expr is not None else F.lit(0.0)


def score_expression(rules: list[dict], feature_col=lambda f: F.col(f)) -> Column:
    """Sum of per-feature terms, added in ascending order of each feature's smallest rule_id."""
    by_feature: dict[str, list[dict]] = {}
    for r in rules:
        by_feature.setdefault(r["feature"], []).append(r)
    order = sorted(by_feature, key=lambda f: min(r["rule_id"] for r in by_feature[f]))
    total = F.lit(0.0)
    for f in order:
        if f not in FEATURES:
            raise ValueError(f"unknown feature {f!r}")
        total = total + _term(feature_col(f), by_feature[f])
    return total


def site_band(raw_score: Column) -> Column:
    """trunc(min(raw + 0.2, 0.92) * 10) as a double: 3 .. 9 for scores above 0.1."""
    return F.floor(F.least(raw_score + 0.2, F.lit(0.92)) * 10).cast("double")


def _sql_num(v: float) -> str:
    return f"{float(v)!r}D"


def score_sql(rules: list[dict], feature_sql=lambda f: f) -> str:
    """``score_expression`` as Spark SQL text, with the same operations and double literals."""
    by_feature: dict[str, list[dict]] = {}
    for r in rules:
        by_feature.setdefault(r["feature"], []).append(r)
    order = sorted(by_feature, key=lambda f: min(r["rule_id"] for r in by_feature[f]))
    total = "0.0D"
    for f in order:
        if f not in FEATURES:
            raise ValueError(f"unknown feature {f!r}")
        x = feature_sql(f)
        branches = []
        for r in sorted(by_feature[f], key=lambda r: r["ord"]):
            op, thr = r["op"], r["threshold"]
            slope, icpt = float(r["slope"] or 0.0), float(r["intercept"] or 0.0)
            if op == "is_null":
                cond = f"{x} IS NULL"
            elif op == "else":
                cond = "true"
            elif op in ("lt", "le", "gt", "ge"):
                if thr is None:
                    raise ValueError(f"rule {r['rule_id']} has no threshold")
                sym = {"lt": "<", "le": "<=", "gt": ">", "ge": ">="}[op]
                cond = f"({x} IS NOT NULL AND {x} {sym} {_sql_num(thr)})"
            else:
                raise ValueError(f"rule {r['rule_id']} has unknown op {op!r}")
            value = _sql_num(icpt) if slope == 0.0 else \
                f"CASE WHEN {x} IS NULL THEN {_sql_num(icpt)} ELSE {_sql_num(slope)} * {x} + {_sql_num(icpt)} END"
            branches.append(f"WHEN {cond} THEN {value}")
        term = f"coalesce(CASE {' '.join(branches)} ELSE 0.0D END, 0.0D)" if branches else "0.0D"
        total = f"({total} + {term})"
    return total

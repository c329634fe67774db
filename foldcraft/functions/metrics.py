"""Evaluation metrics as distributed aggregates.

Every metric but AUC is a single aggregate expression, so any number of them
share one pass with partial (map-side) aggregation and work per group.  AUC is
exact: scores are first counted per (group, score), then a distributed prefix
sum gives the negatives ranked below each score; ties count half.

Metric names: accuracy, f1, precision, recall, auc, logloss, rmse, rmsle.
``rmsle`` is the mean squared log error with no root, as the name is used by
the cross-validation runs; ``rmsle_root`` gives the rooted value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.operators.ranking import prefix_sum_within

# Clipping bound for probabilities in log loss: double machine epsilon.
LOGLOSS_EPS = 2.220446049250313e-16

LABEL_METRICS = ("accuracy", "f1", "precision", "recall")
SCORE_METRICS = ("auc", "logloss")
VALUE_METRICS = ("rmse", "rmsle")
METRICS = LABEL_METRICS + SCORE_METRICS + VALUE_METRICS
# Metrics where a larger value is better.
HIGHER_IS_BETTER = {"accuracy", "f1", "precision", "recall", "auc"}


class MetricError(ValueError):
    """Unknown metric, or a metric that lacks the input it needs."""


def check_metric(name: str, has_scores: bool = True) -> str:
    if name not in METRICS and name != "rmsle_root":
        raise MetricError(f"metric {name!r} is not implemented")
    if name in SCORE_METRICS and not has_scores:
        raise MetricError(f"metric {name!r} needs class-1 scores")
    return name


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _safe_ratio(num: Column, den: Column) -> Column:
    """num / den, and 0 when den is 0 (no ANSI division error)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def metric_agg(name: str, y: str = "y_true", pred: str = "y_pred",
               proba: str = "y_proba") -> Column:
    """Aggregate expression of metric ``name`` (all metrics except auc)."""
    yt, yp, pp = F.col(y), F.col(pred), F.col(proba)
    tp = _count_if((yp == 1) & (yt == 1))
    fp = _count_if((yp == 1) & (yt == 0))
    fn = _count_if((yp == 0) & (yt == 1))
    if name == "accuracy":
        return F.avg((yt == yp).cast("double"))
    if name == "precision":
        return _safe_ratio(tp, tp + fp)
    if name == "recall":
        return _safe_ratio(tp, tp + fn)
    if name == "f1":
        return _safe_ratio(2 * tp, 2 * tp + fp + fn)
    if name == "logloss":
        # least and greatest skip nulls, but a missing score has no log loss.
        p = F.when(pp.isNotNull(), F.least(F.greatest(pp, F.lit(LOGLOSS_EPS)),
                                           F.lit(1.0 - LOGLOSS_EPS)))
        return F.avg(-(yt * F.log(p) + (F.lit(1.0) - yt) * F.log(F.lit(1.0) - p)))
    if name == "rmse":
        return F.sqrt(F.avg(F.pow(yt - yp, 2)))
    if name in ("rmsle", "rmsle_root"):
        invalid = _count_if((yt <= -1) | (yp <= -1))
        msle = F.avg(F.pow(F.log1p(yt) - F.log1p(yp), 2))
        value = F.sqrt(msle) if name == "rmsle_root" else msle
        # An undefined log makes the whole group's value undefined, never a
        # mean over the remaining rows.
        return F.when(invalid == 0, value)
    if name == "auc":
        raise MetricError("auc is not a single aggregate; use auc_by_group")
    raise MetricError(f"metric {name!r} is not implemented")


def class_metrics(truth: Column, probabilities: Column) -> dict[str, Column]:
    """Accuracy and log loss where each row has an array with a probability for every class.

    ``truth`` is the place of the true class.  The most probable class is predicted, the
    first of equals.
    """
    p = F.get(probabilities, truth.cast("int"))
    clipped = F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(LOGLOSS_EPS)),
                                            F.lit(1.0 - LOGLOSS_EPS)))
    best = F.array_position(probabilities, F.array_max(probabilities)) - 1
    return {"accuracy": F.avg((best == truth).cast("double")), "logloss": F.avg(-F.log(clipped))}


def invalid_log_count(y: str = "y_true", pred: str = "y_pred") -> Column:
    """Rows whose truth or prediction is at or below -1 (undefined log1p)."""
    return _count_if((F.col(y) <= -1) | (F.col(pred) <= -1))


def auc_by_group(df: DataFrame, by: list[str], y: str = "y_true",
                 score: str = "y_proba", out: str = "auc") -> DataFrame:
    """Exact ROC AUC per group; ties count half; null with only one class.

    1. Count positives and negatives per (group, score): partial aggregation
       makes hot scores and hot groups cheap.
    2. Prefix-sum negatives over ascending score per group (distributed).
    3. AUC = sum(pos * (neg_below + neg / 2)) / (P * N).
    """
    counted = (df.where(F.col(score).isNotNull())
               .groupBy(*by, score)
               .agg(_count_if(F.col(y) == 1).alias("_pos"),
                    _count_if(F.col(y) != 1).alias("_neg")))
    ranked = prefix_sum_within(counted, score, ["_neg"], within=by)
    pairs = F.col("_pos").cast("double") * (F.col("_neg_before") + F.col("_neg") / 2.0)
    agg = ranked.groupBy(*by).agg(F.sum(pairs).alias("_num"),
                                  F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    value = F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                   F.col("_num") / (F.col("_p").cast("double") * F.col("_n")))
    return agg.select(*by, value.alias(out))


def evaluate(df: DataFrame, metrics: list[str], by: list[str] | None = None,
             y: str = "y_true", pred: str = "y_pred", proba: str = "y_proba",
             count_col: str = "n") -> DataFrame:
    """One row per group with ``count_col`` and one column per metric.

    All aggregate metrics share one pass; AUC, when asked for, adds one more.
    """
    by = list(by or [])
    has_scores = proba in df.columns
    for m in metrics:
        check_metric(m, has_scores)
    aggs = [F.count(F.lit(1)).alias(count_col)]
    aggs += [metric_agg(m, y, pred, proba).alias(m) for m in metrics if m != "auc"]
    if by:
        result = df.groupBy(*by).agg(*aggs)
    else:
        result = df.agg(*aggs)
    if "auc" in metrics:
        if by:
            auc = auc_by_group(df, by, y, proba)
            result = result.join(auc, on=by, how="left")
        else:
            auc = auc_by_group(df.withColumn("_all", F.lit(0)), ["_all"], y, proba)
            result = result.withColumn("_all", F.lit(0)).join(auc, "_all", "left").drop("_all")
    return result.select(*by, count_col, *metrics)


def metric_value_by_name(metric_col: Column) -> Column:
    """Pick, per row, the column named by ``metric_col`` among the metric columns."""
    expr = None
    for m in METRICS:
        branch = F.col(m)
        expr = F.when(metric_col == m, branch) if expr is None else expr.when(metric_col == m, branch)
    return expr


def hard_label(score: Column, threshold: float = 0.5) -> Column:
    """Hard class from a class-1 score: 1 when score > threshold."""
    return F.when(score.isNull(), F.lit(None)).otherwise((score > F.lit(threshold)).cast("double"))

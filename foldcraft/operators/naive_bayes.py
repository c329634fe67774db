"""Gaussian naive Bayes for all cross-validation folds in one aggregation.

Per (kfold, class) the job computes count, mean and population variance of
every feature (Spark's numerically stable moments).  The K fold models are
then exact combinations of those small per-fold moments over the other folds
(Chan et al. parallel variance), so the training data is read once for all
folds.  What reaches the driver has the size of the models: two numbers for each fold,
class and feature.  Variances get ``smoothing x`` the largest feature variance over the
fold's training rows; priors are class shares.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.operators.training_set import TrainingSet

VAR_SMOOTHING = 1e-9


def _combine(parts: list[tuple[int, np.ndarray, np.ndarray]]):
    """Combine (n, mean, population variance) triples into one."""
    n = sum(p[0] for p in parts)
    if n == 0:
        return 0, None, None
    mean = sum(p[0] * p[1] for p in parts) / n
    m2 = sum(p[0] * (p[2] + (p[1] - mean) ** 2) for p in parts)
    return n, mean, m2 / n


def fit_all_folds(ts: TrainingSet, smoothing: float = VAR_SMOOTHING) -> list[tuple]:
    """Parameters of every fold model: (fold, label, feature, prior, mean, variance)."""
    feats = ts.features
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(feats):
        aggs += [F.avg(c).alias(f"m{i}"), F.var_pop(c).alias(f"v{i}")]
    stats = ts.rows.groupBy("kfold", ts.label).agg(*aggs).collect()
    per = {}
    for r in stats:
        per[(r["kfold"], r[ts.label])] = (
            int(r["n"]), np.array([r[f"m{i}"] for i in range(len(feats))], dtype=float),
            np.array([r[f"v{i}"] for i in range(len(feats))], dtype=float))
    classes = sorted({c for _, c in per})
    params = []
    for f in range(ts.k):
        train = [(g, c) for (g, c) in per if g != f and 0 <= g < ts.k]
        n_all, _, var_all = _combine([per[key] for key in train])
        if n_all == 0:
            continue
        eps = smoothing * float(np.max(var_all))
        for c in classes:
            n_c, mean_c, var_c = _combine([per[key] for key in train if key[1] == c])
            if n_c == 0:
                continue
            for j, name in enumerate(feats):
                params.append((f, c, name, n_c / n_all, float(mean_c[j]),
                               float(var_c[j]) + eps))
    return params


def params_frame(spark: SparkSession, params: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        [(int(f), int(c), name, p, m, v) for f, c, name, p, m, v in params],
        "fold int, label int, feature string, prior double, mean double, variance double")


def log_joint(params: list[tuple], fold: int, cls) -> Column | None:
    """ln prior + sum over features of the Gaussian log density, for one class."""
    rows = [p for p in params if p[0] == fold and p[1] == cls]
    if not rows:
        return None
    expr = F.lit(math.log(rows[0][3]))
    for _, _, name, _, mean, var in rows:
        expr = expr + F.lit(-0.5 * math.log(2 * math.pi * var)) \
            - F.pow(F.col(name) - F.lit(mean), 2) / F.lit(2 * var)
    return expr


def positive_posterior(params: list[tuple], fold: int, positive=1) -> Column:
    """Posterior of the positive class, normalised with the max-shifted log-sum-exp."""
    classes = sorted({p[1] for p in params if p[0] == fold})
    joints = {c: log_joint(params, fold, c) for c in classes}
    if positive not in joints:
        return F.lit(0.0)
    top = F.greatest(*joints.values()) if len(joints) > 1 else joints[positive]
    denom = None
    for lj in joints.values():
        term = F.exp(lj - top)
        denom = term if denom is None else denom + term
    return F.exp(joints[positive] - top) / denom


def _once(value: Column, use) -> Column:
    """``use(value)``, where ``value`` is worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def class_posteriors(params: list[tuple], fold: int, classes: int) -> Column:
    """Posteriors of the classes 0, 1, ... as an array; 0 for one the fold never met."""
    joints = [log_joint(params, fold, c) for c in range(classes)]
    known = next(j for j in joints if j is not None)
    joints = [known * 0 - float("inf") if j is None else j for j in joints]
    weights = _once(F.array(*joints), lambda js: F.transform(
        js, lambda j: F.exp(j - F.array_max(js))))
    return _once(weights, lambda ws: F.transform(
        ws, lambda w: w / F.aggregate(ws, F.lit(0.0), lambda a, b: a + b)))


def heldout_posterior(params: list[tuple], k: int) -> Column:
    """Class-1 posterior of each row under the model of its own fold."""
    expr = None
    for f in range(k):
        branch = positive_posterior(params, f)
        expr = F.when(F.col("kfold") == f, branch) if expr is None else \
            expr.when(F.col("kfold") == f, branch)
    return expr

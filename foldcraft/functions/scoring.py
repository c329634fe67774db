"""Scoring expressions for stored fold models.

A stored fold model is small next to the data it scores, so it becomes a column
expression: ``intercept + sum(w * x)`` for a linear model, and for trees an
Arrow-batched function that walks NumPy node arrays.  Scoring is then one narrow
projection that reads only the listed features, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingFoldError(ValueError):
    """A fold model 0..K-1 of a model version is not stored."""


class MissingFeatureError(ValueError):
    """A stored model lists a feature that the table to score lacks."""


@dataclass
class TreeNode:
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    value: float | None


@dataclass
class FoldModel:
    """One stored fold model: a linear model or a list of trees."""

    fold: int
    features: list[str]
    intercept: float | None = None
    weights: list[float] | None = None
    trees: list[dict[int, TreeNode]] = field(default_factory=list)
    combine: str = "mean"          # trees: "mean" (forests) or "sum" (boosting)
    link: str = "identity"         # "sigmoid" turns a margin into a class-1 score

    @property
    def is_linear(self) -> bool:
        return self.weights is not None


def sigmoid(margin: Column) -> Column:
    """1 / (1 + exp(-margin)); margins of -1000, 0 and 1000 give 0, 0.5 and 1."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def linear_margin(features: list[str], weights: list[float], intercept: float) -> Column:
    """intercept + sum of weight i times feature i, matched by column name."""
    expr = F.lit(float(intercept or 0.0))
    for name, w in zip(features, weights):
        expr = expr + F.lit(float(w)) * F.col(name).cast("double")
    return expr


def any_null(features: list[str]) -> Column:
    cond = F.lit(False)
    for name in features:
        cond = cond | F.col(name).isNull()
    return cond


def fold_score_expr(model: FoldModel) -> Column:
    """Score column of one fold model; null when any listed feature is null."""
    if model.is_linear:
        raw = linear_margin(model.features, model.weights, model.intercept)
    else:
        raw = _tree_output(model)
    score = sigmoid(raw) if model.link == "sigmoid" else raw
    return F.when(any_null(model.features), F.lit(None).cast("double")).otherwise(score)


def check_features(models: list[FoldModel], columns: list[str]) -> None:
    """Fail naming the first listed feature that the table to score lacks."""
    present = set(columns)
    for m in models:
        for name in m.features:
            if name not in present:
                raise MissingFeatureError(
                    f"feature {name!r} of fold {m.fold} model is not a column of the table")


def check_folds(models: list[FoldModel], k: int) -> None:
    have = sorted(m.fold for m in models)
    missing = [f for f in range(k) if f not in have]
    if missing or len(have) != k:
        raise MissingFoldError(f"fold models {missing} of 0..{k - 1} are not stored")


def with_fold_scores(df: DataFrame, models: list[FoldModel], prefix: str = "_s") -> DataFrame:
    """Add one score column per fold model (``{prefix}{fold}``)."""
    check_features(models, df.columns)
    return df.select("*", *[fold_score_expr(m).alias(f"{prefix}{m.fold}") for m in models])


def mean_of_folds(models: list[FoldModel], prefix: str = "_s") -> Column:
    """Unweighted mean of the fold scores; null when any fold score is null."""
    total = None
    for m in models:
        c = F.col(f"{prefix}{m.fold}")
        total = c if total is None else total + c
    return total / F.lit(float(len(models)))


def fold_score_rows(df: DataFrame, models: list[FoldModel], keep: list[str],
                    score_name: str = "score") -> DataFrame:
    """One row per input row and fold model: ``keep`` columns, fold and score."""
    scored = with_fold_scores(df, models)
    pairs = F.array(*[F.struct(F.lit(m.fold).cast("int").alias("fold"),
                               F.col(f"_s{m.fold}").alias(score_name)) for m in models])
    return scored.select(*keep, F.explode(pairs).alias("_p")) \
        .select(*keep, "_p.fold", f"_p.{score_name}")


def _pack_trees(model: FoldModel) -> list[tuple]:
    packed = []
    index = {name: i for i, name in enumerate(model.features)}
    for nodes in model.trees:
        size = max(nodes) + 1
        feat = np.full(size, -1, dtype=np.int64)
        thr = np.zeros(size)
        left = np.zeros(size, dtype=np.int64)
        right = np.zeros(size, dtype=np.int64)
        val = np.full(size, np.nan)
        for nid, n in nodes.items():
            if n.feature is not None and n.left is not None and n.right is not None:
                feat[nid], thr[nid], left[nid], right[nid] = index[n.feature], n.threshold, \
                    n.left, n.right
            else:
                val[nid] = np.nan if n.value is None else n.value
        packed.append((feat, thr, left, right, val))
    return packed


def _traverse(x: np.ndarray, tree: tuple) -> np.ndarray:
    feat, thr, left, right, val = tree
    node = np.zeros(len(x), dtype=np.int64)
    rows = np.arange(len(x))
    for _ in range(len(feat)):
        f = feat[node]
        inner = f >= 0
        if not inner.any():
            break
        go_left = np.zeros(len(x), dtype=bool)
        go_left[inner] = x[rows[inner], f[inner]] <= thr[node[inner]]
        node = np.where(inner, np.where(go_left, left[node], right[node]), node)
    return val[node]


def _tree_output(model: FoldModel) -> Column:
    """Mean or sum of the trees' leaf values.  As in Spark, NaN is above every threshold."""
    trees, mean = _pack_trees(model), model.combine == "mean"

    @F.pandas_udf("double")
    def output(*features: pd.Series) -> pd.Series:
        x = np.column_stack([f.to_numpy(dtype=float, na_value=np.nan) for f in features])
        total = np.zeros(len(x))
        for tree in trees:
            total += _traverse(x, tree)
        return pd.Series(total / len(trees) if mean else total)

    return output(*[F.col(c).cast("double") for c in model.features])

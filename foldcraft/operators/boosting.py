"""Gradient boosting of every fold at once.

Two styles share one engine:

* ``gbt`` - first-order boosting: each round fits a regression tree to the
  negative gradient by squared error; leaves take a Newton step, the mean
  residual for squared error.
* ``xgb`` - second-order boosting (Chen and Guistrin, 2016): splits and leaves
  weigh rows by their Hessian, with an L2 penalty on leaf values.

Rounds depend on each other but folds do not.  Training rows of at most SHARED_BYTES
are shared with all tasks; each takes the rows of the other folds, cuts their features
into at most MAX_BINS quantile bins and grows its trees from histograms.  Larger tables
stay partitioned, and Spark adds up their histograms
(:mod:`foldcraft.operators.partitioned_boosting`); the rules for splits and leaves are the same.
Trees have the form of :data:`foldcraft.operators.forest.TREE_SCHEMA`.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from foldcraft.operators.forest import TREE_SCHEMA, training_block
from foldcraft.operators.histograms import cell_sums
from foldcraft.operators.partitioned_boosting import boost_partitioned
from foldcraft.operators.training_set import TrainingSet
from foldcraft.session import ensure_checkpoint_dir

#: Most bytes of training rows that every task gets a copy of.
SHARED_BYTES = 256 << 20
MAX_BINS = 256
MIN_GAIN = 1e-10
#: Rows (gbt) or Hessian (xgb) that either side of a split needs.
MIN_CHILD_WEIGHT = 1.0


def quantile_bins(x: np.ndarray, max_bins: int = MAX_BINS) -> tuple[np.ndarray, np.ndarray]:
    """Bin of every value, by feature, and the largest value of each bin but the last."""
    places = np.arange(1, max_bins) / max_bins
    cuts = [np.unique(np.quantile(column, places, method="lower")) for column in x.T]
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)]).astype(np.uint8)
    edges = np.full((len(cuts), max_bins - 1), np.inf)
    for row, c in zip(edges, cuts, strict=True):
        row[:len(c)] = c
    return bins, edges


def leaf_value(gradient: np.ndarray, hessian: np.ndarray, rate: float, l2: float) -> np.ndarray:
    """The step that nodes with these sums add to their rows' margins."""
    curve = hessian + l2
    return -rate * np.divide(gradient, curve, out=np.zeros(len(curve)), where=curve > 1e-12)


def best_cuts(gradient: np.ndarray, weight: np.ndarray, total: np.ndarray, all_weight: np.ndarray,
              l2: float) -> tuple[np.ndarray, np.ndarray]:
    """Each node's best score over one feature's histogram (node, bin), and the last bin on the left.

    The score is minus infinity where no split is allowed or none gains anything.
    """
    below, n = gradient.cumsum(axis=1)[:, :-1], weight.cumsum(axis=1)[:, :-1]
    above, rest = total[:, None] - below, all_weight[:, None] - n
    fits = (n >= MIN_CHILD_WEIGHT) & (rest >= MIN_CHILD_WEIGHT)
    score = np.where(fits, below ** 2 / np.maximum(n + l2, 1e-12)
                     + above ** 2 / np.maximum(rest + l2, 1e-12), -np.inf)
    cut = score.argmax(axis=1)
    score = score[np.arange(len(score)), cut]
    unsplit = total ** 2 / np.maximum(all_weight + l2, 1e-12) + MIN_GAIN
    return np.where(score > unsplit, score, -np.inf), cut


def slopes(y: np.ndarray, margin: np.ndarray, logistic: bool, style: str) -> tuple[np.ndarray, ...]:
    """Gradient, Hessian, weight in split gains, and loss of each row."""
    ones = np.ones(len(y))
    if not logistic:
        return margin - y, ones, ones, (y - margin) ** 2
    cost = np.logaddexp(0.0, -margin)       # loss of a row whose target is 1
    p = np.exp(-cost)
    hessian = p * (1 - p)
    return p - y, hessian, hessian if style == "xgb" else ones, cost + (1 - y) * margin


def starting_margin(mean: float, logistic: bool) -> float:
    """The margin of every row before the first round."""
    if not logistic:
        return float(mean)
    mean = min(max(mean, 1e-12), 1 - 1e-12)
    return float(np.log(mean / (1 - mean)))


def grow_tree(bins: np.ndarray, edges: np.ndarray, gradient: np.ndarray, hessian: np.ndarray,
              weight: np.ndarray, depth: int, rate: float, l2: float):
    """One tree, and what it adds to each row's margin.

    ``weight`` stands for a row in the split gain: 1 or its Hessian.
    """
    n_bins, every_row = edges.shape[1] + 1, np.arange(len(gradient))
    counted = None if (weight == 1).all() else weight
    added, node = np.zeros(len(gradient)), np.zeros(len(gradient), np.int64)
    levels, count, n_nodes = [], 1, 1
    for level in range(depth + 1):     # a row in a leaf is in node ``count``
        total, curve, all_weight = (np.bincount(node, v, count + 1)[:count]
                                    for v in (gradient, hessian, weight))
        at = leaf_value(total, curve, rate, l2)
        feature, left = np.full(count, -1), np.full(count, -1)
        levels.append((feature, at, left))
        leaf = at.copy()
        best, cut = np.full(count, -np.inf), np.zeros(count, np.int64)
        if level < depth:
            for j, sums in enumerate(cell_sums(bins, node, (gradient, counted), count, n_bins).swapaxes(0, 1)):
                gain, top = best_cuts(*sums, total, all_weight, l2)
                better = gain > best
                best[better], cut[better], feature[better] = gain[better], top[better], j
        split = feature >= 0
        at[split] = edges[feature[split], cut[split]]
        left[split] = n_nodes + 2 * np.arange(split.sum())
        added += np.append(np.where(split, 0.0, leaf), 0.0)[node]
        if not split.any():
            break
        count = 2 * int(split.sum())
        n_nodes += count
        right = bins[np.append(feature, 0)[node], every_row] > np.append(cut, n_bins)[node]
        node = np.append(np.where(split, 2 * np.cumsum(split) - 2, count), count)[node] + right
        np.minimum(node, count, out=node)
    return tuple(np.concatenate(part) for part in zip(*levels, strict=True)), added


def boost(x: np.ndarray, y: np.ndarray, style: str, logistic: bool, rounds: int, depth: int,
          rate: float, l2: float):
    """Yield each tree and the mean training loss after it; tree 0 is the starting value.

    The loss is the squared error, or the log loss where ``logistic``.
    """
    bins, edges = quantile_bins(x)
    start = starting_margin(y.mean(), logistic)
    tree = np.array([-1]), np.array([start]), np.array([-1])
    margin = np.full(len(y), start)
    for done in range(rounds + 1):
        gradient, hessian, weight, loss = slopes(y, margin, logistic, style)
        yield tree, float(loss.mean())
        if done < rounds:
            tree, added = grow_tree(bins, edges, gradient, hessian, weight, depth, rate, l2)
            margin += added


def fit_boosted(ts: TrainingSet, folds: list[int], style: str, rounds: int, depth: int,
                rate: float, l2: float = 0.0, max_fit_rows: int | None = None) -> DataFrame:
    """Boosted trees of each fold, fitted on the rows of the other folds.

    Returns the columns of TREE_SCHEMA and ``loss``, the mean training loss after
    that tree.  Every row counts, unless ``max_fit_rows`` asks for a sample of that size.
    """
    spark = ts.rows.sparkSession
    ensure_checkpoint_dir(spark)
    logistic = ts.task == "binary"
    n_rows = ts.rows.count()
    if min(n_rows, max_fit_rows or n_rows) * 8 * (len(ts.features) + 3) > SHARED_BYTES:
        if max_fit_rows is not None:
            raise ValueError("max_fit_rows is too large to share; leave it out to fit on every row")
        return boost_partitioned(
            ts, folds, MAX_BINS, partial(starting_margin, logistic=logistic),
            partial(slopes, logistic=logistic, style=style), partial(leaf_value, rate=rate, l2=l2),
            partial(best_cuts, l2=l2), rounds, depth, curved=logistic, hessian_weighs=style == "xgb")
    shared = spark.sparkContext.broadcast(training_block(ts, max_fit_rows or n_rows))

    def fit(batches):
        x, y, kfold = shared.value
        for batch in batches:
            for fold in (folds[i] for i in batch["id"]):
                rows = kfold != fold
                if not rows.any():
                    raise ValueError(f"fold {fold} leaves no rows to train on")
                grown = list(boost(x[rows], y[rows], style, logistic, rounds, depth, rate, l2))
                yield pd.DataFrame({
                    "fold": fold, "tree": range(len(grown)),
                    **{c: [tree[i] for tree, _ in grown]
                       for i, c in enumerate(("feature", "at", "left"))},
                    "loss": [loss for _, loss in grown]})

    trees = spark.range(0, len(folds), 1, max(1, len(folds))).mapInPandas(
        fit, f"{TREE_SCHEMA}, loss double").checkpoint()
    shared.unpersist()
    return trees

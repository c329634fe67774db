"""Random forests and extra trees: many full-grown trees for every fold at once.

Trees are independent, so each task grows some of them.  All tasks share one
block of training rows as a broadcast variable: all rows of a regression, at most
MAX_FIT_ROWS for classes.
A tree grows level by level with NumPy over all open nodes at once, until
leaves are pure or hold equal features.  Its random draws depend on seed, fold
and tree number alone, so a task that runs again grows the same trees.

Grown forests are rows of a table (``fold, tree, feature, at, left``) and never
pass through the driver.  To score rows of any number, blocks of rows meet parts
of the forest in a shuffle, and each row's leaf values are summed up.  Boosted trees are
small, so every task gets a copy of them and scores rows where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.operators.training_set import TrainingSet
from foldcraft.session import ensure_checkpoint_dir

#: Classifiers of larger training sets are fitted on a hashed sample of about this size.
MAX_FIT_ROWS = 1_000_000
#: Rows that one task scores with a part of a fold's forest.
ROWS_IN_BLOCK = 1_000_000
TREES_IN_PART = 25
#: Most nodes of boosted trees, over all folds, that every task gets a copy of.
SHARED_NODES = 2_000_000
#: Most nodes of a tree in which every row is compared at each node; numbers fit in a byte.
SMALL_TREE = 127
#: Rows that boosted trees score together, as each step on an array has a fixed cost.
ROWS_SCORED_AT_ONCE = 200_000
PRESETS = ("randomforest_clf", "randomforest_reg", "extratrees_clf", "extratrees_reg")
TREE_SCHEMA = "fold int, tree int, feature array<int>, at array<double>, left array<int>"


@dataclass
class Ranks:
    """Distinct values of every feature and of the target, and each row's places among them."""

    values: list[np.ndarray]
    places: np.ndarray       # by feature and row; the target comes last

    @classmethod
    def of(cls, x: np.ndarray, y: np.ndarray) -> Ranks:
        found = [np.unique(column, return_inverse=True) for column in (*x.T, y)]
        return cls([values for values, _ in found], np.stack([places.ravel().astype(np.int32) for _, places in found]))

    def counted(self, rows: np.ndarray, times: np.ndarray) -> Ranks:
        """Ranks of distinct ``rows``, each of which counts several ``times``.

        Their targets are complex, so that one sum gives two: of targets and, as imaginary part, of rows.
        """
        most = int(times.max())
        found, place = np.unique(self.places[-1, rows].astype(np.int64) * most + times - 1, return_inverse=True)
        times = found % most + 1
        places = self.places[:, rows]
        places[-1] = place.ravel()
        return Ranks([*self.values[:-1], self.values[-1][found // most] * times + 1j * times], places)

    def in_order(self, feature: int, places: np.ndarray, node: np.ndarray):
        """Places and targets of rows, sorted by the feature within each node; ``node`` ascends."""
        low, high = (len(self.values[j]).bit_length() for j in (-1, feature))
        key = node << high | places[feature]
        if int(node[-1]).bit_length() + high + low > 63:
            order = np.argsort(key, kind="stable")
            return places[feature, order], self.values[-1][places[-1, order]]
        key = np.sort(key << low | places[-1])      # faster than sorting row numbers
        return key >> low & (1 << high) - 1, self.values[-1].take(key & (1 << low) - 1)


def _random_splits(xs, ys, starts, node, low, high, allowed, rng):
    """For each node, the best of one random threshold for every allowed feature."""
    threshold = low + rng.random(low.T.shape).T * (high - low)
    threshold = np.where(threshold < high, threshold, low)
    n_all, sum_all = np.diff(np.r_[starts, len(ys)]), np.add.reduceat(ys, starts)
    gain = np.full(low.shape, -np.inf)
    for j, column in enumerate(xs):
        goes_left = column <= threshold[j][node]
        n = np.add.reduceat(goes_left, starts, dtype=np.int64)
        total = np.add.reduceat(goes_left * ys, starts)
        with np.errstate(divide="ignore", invalid="ignore"):
            found = total ** 2 / n + (sum_all - total) ** 2 / (n_all - n)
        gain[j] = np.where(allowed[j], found, -np.inf)
    which = gain.argmax(axis=0)
    return which, threshold[which, np.arange(len(which))]


def _best_splits(places, ranks, starts, node, allowed):
    """For each node, the threshold with the least squared error over allowed features."""
    best = np.full(len(starts), -np.inf)
    which, threshold = np.zeros(len(starts), np.int64), np.zeros(len(starts))
    whole = np.add.reduceat(ranks.values[-1][places[-1]], starts)
    same_node = node[1:] == node[:-1]
    for j, may_split in enumerate(allowed):
        if not may_split.any():
            continue
        place, target = ranks.in_order(j, places, node)
        running = np.cumsum(target)
        ends = (place[1:] > place[:-1]) & same_node
        at = np.flatnonzero(ends if may_split.all() else ends & may_split[node[1:]])
        here = node[at]
        below = running.take(at)
        below -= (running[starts] - target[starts]).take(here)
        above = whole.take(here)
        above -= below
        gain = below.real ** 2
        gain /= below.imag
        rest = above.real ** 2
        rest /= above.imag
        gain += rest
        firsts = np.flatnonzero(np.r_[True, here[1:] != here[:-1]])
        top = np.repeat(np.maximum.reduceat(gain, firsts), np.diff(np.r_[firsts, len(here)]))
        hit = np.flatnonzero(gain == top)
        hit = hit[np.r_[True, here[hit[1:]] != here[hit[:-1]]]]
        hit = hit[gain[hit] > best[here[hit]]]
        below, above = (ranks.values[j][place[at[hit] + i]] for i in (0, 1))
        middle = below + (above - below) / 2
        best[here[hit]], which[here[hit]] = gain[hit], j
        threshold[here[hit]] = np.where(middle < above, middle, below)
    return which, threshold


def grow_tree(x: np.ndarray, y: np.ndarray, rows: np.ndarray, rng: np.random.Generator,
              n_candidates: int, random_thresholds: bool,
              ranks: Ranks | None = None) -> tuple[np.ndarray, ...]:
    """Grow one tree on the given row numbers (repeats count) until no node can split.

    Returns an array each for the nodes' feature (-1 for a leaf), threshold or
    leaf value, and left child; the right child follows the left.  Every split
    looks at ``n_candidates`` random features among those that vary in its node.
    For 0/1 targets, least squared error and Gini impurity choose alike.
    Trees of the same rows can share their ``ranks``, which only best thresholds need.
    """
    if not random_thresholds:
        rows, times = np.unique(rows, return_counts=True)
        ranks = (ranks or Ranks.of(x, y)).counted(rows, times)
    # Rows lie node by node; columns hold values, or their places if thresholds are searched.
    columns, ys = x.T[:, rows] if random_thresholds else ranks.places, y[rows]
    n_features = x.shape[1]
    levels, starts, n_nodes = [], np.zeros(1, np.int64), 1
    while True:
        sizes = np.diff(np.r_[starts, len(ys)])
        mixed = np.minimum.reduceat(ys, starts) < np.maximum.reduceat(ys, starts)
        drawn = rng.random((len(starts), n_features))[mixed]
        feature, left = np.full(len(starts), -1), np.full(len(starts), -1)
        if random_thresholds:
            at = np.add.reduceat(ys, starts) / sizes
        else:
            whole = np.add.reduceat(ranks.values[-1][columns[-1]], starts)
            at = whole.real / whole.imag
        at[~mixed] = ys[starts[~mixed]]
        levels.append((feature, at, left))
        split = np.flatnonzero(mixed)
        if len(split):
            columns, ys, sizes, starts = _rows_of(mixed, columns, ys, sizes)
            low, high = (np.stack([f.reduceat(c, starts) for c in columns[:n_features]])
                         for f in (np.minimum, np.maximum))
            varies = low < high
            rank = np.where(varies.T, drawn, 2.0).argsort(axis=1).argsort(axis=1).T
            allowed = varies & (rank < n_candidates)
            if not (some := allowed.any(axis=0)).all():
                split, low, high, allowed = split[some], low[:, some], high[:, some], allowed[:, some]
                columns, ys, sizes, starts = _rows_of(some, columns, ys, sizes)
        if not len(split):
            return tuple(np.concatenate(part) for part in zip(*levels, strict=True))
        node = np.repeat(np.arange(len(sizes)), sizes)
        if random_thresholds:
            which, threshold = _random_splits(columns, ys, starts, node, low, high, allowed, rng)
            limit = threshold
        else:
            which, threshold = _best_splits(columns, ranks, starts, node, allowed)
            limit = np.zeros(len(which), np.int64)
            for j, values in enumerate(ranks.values[:-1]):
                limit[which == j] = np.searchsorted(values, threshold[which == j], side="right") - 1
        feature[split], at[split] = which, threshold
        left[split] = n_nodes + 2 * np.arange(len(sizes))
        n_nodes += 2 * len(sizes)
        right = (columns[which[node], np.arange(len(ys))] > limit[node]).astype(np.int64)
        order = np.argsort(2 * node + right, kind="stable")
        columns, ys = np.take(columns, order, axis=1), ys[order]
        to_right = np.add.reduceat(right, starts)
        sizes = np.column_stack([sizes - to_right, to_right]).ravel()
        starts = np.cumsum(sizes) - sizes


def _rows_of(nodes: np.ndarray, columns: np.ndarray, ys: np.ndarray, sizes: np.ndarray):
    """Columns, targets, sizes and starts of the marked nodes alone."""
    stays, sizes = np.repeat(nodes, sizes), sizes[nodes]
    if not nodes.all():
        columns, ys = np.compress(stays, columns, axis=1), ys[stays]
    return columns, ys, sizes, np.cumsum(sizes) - sizes


def leaf_values(x: np.ndarray, feature: np.ndarray, at: np.ndarray, left: np.ndarray):
    """The value of the leaf that each row of ``x`` reaches."""
    node, open_rows = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(open_rows):
        here = node[open_rows]
        inner = feature[here] >= 0
        open_rows, here = open_rows[inner], here[inner]
        node[open_rows] = left[here] + (x[open_rows, feature[here]] > at[here])
    return at[node]


def training_block(ts: TrainingSet, max_rows: int | None = None):
    """Features, target and fold of the training rows, in an order that reruns repeat.

    Over ``max_rows`` rows are sampled by hash.  By default that is MAX_FIT_ROWS
    for classes, while a regression takes every row.
    """
    if max_rows is None and ts.task == "binary":
        max_rows = MAX_FIT_ROWS
    columns = [*ts.features, ts.label, "kfold"]
    rows = ts.rows.select(F.xxhash64(*ts.rows.columns).alias("hash"), *columns).dropna()
    share = 1 if max_rows is None else max_rows / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.pmod("hash", F.lit(1 << 30)) < int(share * (1 << 30)))
    block = rows.toArrow()
    order = np.argsort(block.column("hash").to_numpy(), kind="stable")
    table = np.column_stack([block.column(c).to_numpy() for c in columns])[order]
    return np.ascontiguousarray(table[:, :-2]), table[:, -2].copy(), table[:, -1].astype(np.int64)


def fit_forests(preset: str, ts: TrainingSet, folds: list[int], opts: dict,
                seed: int) -> DataFrame:
    """Trees of one forest for each fold, grown on the rows of the other folds."""
    spark = ts.rows.sparkSession
    ensure_checkpoint_dir(spark)
    shared = spark.sparkContext.broadcast(training_block(ts, opts.get("max_fit_rows")))
    n_trees, bootstrap = int(opts["n_trees"]), bool(opts.get("bootstrap", False))
    n_candidates = (len(ts.features) if opts["max_features"] == "all"
                    else max(1, int(len(ts.features) ** 0.5)))
    random_thresholds = preset.startswith("extratrees")

    def grow(batches):
        x, y, kfold = shared.value
        ranks = None if random_thresholds else Ranks.of(x, y)
        for batch in batches:
            for number in batch["id"]:
                fold, tree = folds[number // n_trees], number % n_trees
                rng = np.random.default_rng([seed, fold, tree])
                rows = np.flatnonzero(kfold != fold)
                if not len(rows):
                    raise ValueError(f"fold {fold} leaves no rows to train on")
                if bootstrap:
                    rows = rows[np.sort(rng.integers(0, len(rows), len(rows)))]
                grown = grow_tree(x, y, rows, rng, n_candidates, random_thresholds, ranks)
                yield pd.DataFrame({"fold": [fold], "tree": [tree],
                                    **{c: [a] for c, a in zip(("feature", "at", "left"), grown,
                                                              strict=True)}})

    total = len(folds) * n_trees
    tasks = min(total, 4 * spark.sparkContext.defaultParallelism)
    trees = spark.range(0, total, 1, tasks).mapInPandas(grow, TREE_SCHEMA).checkpoint()
    shared.unpersist()
    return trees


def _blocks_for(rows: DataFrame, folds: Column, models: int) -> int:
    """Blocks to cut ``rows`` into, each with about ROWS_IN_BLOCK rows of any one fold's model.

    Every block needs its own copy of the trees, so there should be few.
    """
    pairs = rows.agg(F.sum(F.size(folds))).first()[0] or 0
    return pairs // max(1, models) // ROWS_IN_BLOCK + 1


def small_tree_leaves(columns: np.ndarray, feature: list[int], at: list[float], left: list[int], node: int = 0):
    """The leaf that each row reaches, comparing all rows at each node, which is fast in a small tree.

    ``columns`` hold the rows by feature.  The result is a single number where no node splits.
    """
    if feature[node] < 0:
        return np.uint8(node)
    below, above = (small_tree_leaves(columns, feature, at, left, left[node] + i) for i in (0, 1))
    right = np.negative((columns[feature[node]] > at[node]).view(np.uint8))      # all bits, or none
    return below ^ (right & (below ^ above))


def _score_in_place(rows: DataFrame, trees: DataFrame, features: list[str], folds: Column,
                    sigmoid: bool) -> DataFrame:
    """:func:`score_with_forests` for boosted trees that every task gets a copy of."""
    models = {}
    for fold, *tree in sorted(trees.select("fold", "tree", "feature", "at", "left").collect()):
        models.setdefault(fold, []).append(tree[1:])
    shared = rows.sparkSession.sparkContext.broadcast(models)

    def score_rows(folds: pa.Array, *features: pa.Array) -> pa.Array:
        x = np.stack([f.to_numpy(zero_copy_only=False) for f in features])
        n_models = pc.fill_null(pc.list_value_length(folds), 0).to_numpy(zero_copy_only=False)
        row, fold = np.repeat(np.arange(len(n_models)), n_models), folds.flatten().to_numpy(zero_copy_only=False)
        total = np.zeros(len(row))
        for model, trees in shared.value.items():
            asked = np.flatnonzero(fold == model)
            columns, margin = x.take(row[asked], axis=1), np.zeros(len(asked))
            for tree in trees if len(asked) else ():
                margin += (np.take(tree[1], small_tree_leaves(columns, *tree)) if len(tree[0]) <= SMALL_TREE
                           else leaf_values(columns.T, *map(np.array, tree)))
            total[asked] = margin
        if sigmoid:
            total = 1 / (1 + np.exp(-total))
        mean = np.bincount(row, total, len(n_models)) / np.maximum(n_models, 1)
        return pa.array(mean, pa.float64(), mask=np.isnan(x).any(axis=0) | (n_models == 0))

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch[0])
            if size >= ROWS_SCORED_AT_ONCE:
                yield score_rows(*map(pa.concat_arrays, zip(*held, strict=True)))
                held, size = [], 0
        if held:
            yield score_rows(*map(pa.concat_arrays, zip(*held, strict=True)))

    return rows.withColumn("score", score(folds.cast("array<int>"), *[F.col(c).cast("double") for c in features]))


def score_with_forests(rows: DataFrame, trees: DataFrame, features: list[str],
                       folds: Column, boosted: bool = False, sigmoid: bool = False,
                       trees_in_part: int = TREES_IN_PART) -> DataFrame:
    """``rows`` plus ``score``, the mean score over the models of ``folds``.

    A model's score is the mean of its trees' leaf values, or their sum if
    ``boosted``, through the logistic function if ``sigmoid``.  ``folds`` is an
    array: a row's own fold for held-out scores, or all folds for an ensemble.
    The score is null where a feature is.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    sizes = trees.agg(F.max("tree"), F.count_distinct("fold"), F.sum(F.size("feature"))).first()
    if boosted and 0 < (sizes[2] or 0) <= SHARED_NODES:
        return _score_in_place(rows, trees, features, folds, sigmoid)
    keyed = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    blocks = _blocks_for(keyed, folds, sizes[1])
    parts = (sizes[0] or 0) // trees_in_part + 1
    tasks, keys = blocks * parts * max(1, sizes[1]), ["_fold", "_part", "_block"]
    asked = (keyed.dropna(subset=features)
             .select("_row", *[F.col(c).cast("double").alias(f"_x{i}")
                               for i, c in enumerate(features)],
                     F.pmod(F.xxhash64("_row"), F.lit(blocks)).alias("_block"),
                     F.explode(folds.cast("array<int>")).alias("_fold"))
             .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    dealt = trees.select(F.col("fold").cast("int").alias("_fold"), "feature", "at", "left",
                         (F.col("tree") % parts).alias("_part"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
                         .alias("_block"))

    def add_up(block: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        x = block[[f"_x{i}" for i in range(len(features))]].to_numpy()
        total = np.zeros(len(x))
        for feature, at, left in zip(part["feature"], part["at"], part["left"], strict=True):
            total += leaf_values(x, feature, at, left)
        return pd.DataFrame({"_row": block["_row"], "_fold": block["_fold"], "_total": total,
                             "_n": len(part)})

    score = F.sum("_total") if boosted else F.sum("_total") / F.sum("_n")
    if sigmoid:
        score = 1 / (1 + F.exp(-score))

    scores = (asked.repartition(tasks, *keys).groupBy(*keys)
              .cogroup(dealt.repartition(tasks, *keys).groupBy(*keys))
              .applyInPandas(add_up, "_row long, _fold int, _total double, _n long")
              .groupBy("_row", "_fold").agg(score.alias("score"))
              .groupBy("_row").agg(F.avg("score").alias("score")))
    return keyed.join(scores, "_row", "left").drop("_row")

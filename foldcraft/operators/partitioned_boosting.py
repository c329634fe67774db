"""Gradient boosting over partitioned rows, for tables too large to share with every task.

Rows stay where they are, cut into quantile bins.  Each pass sums the gradient histograms of
open nodes of every fold's tree, and Spark adds them up.  Only these sums, whose size depends
on the model's settings, reach Spark's driver, which picks the splits.  Of two sibling nodes only
the smaller is summed; the other's sums are what is left of their parent's.

Between passes a partition's bins, margins and tree nodes lie in files in the scratch folder of
the executor that holds it, so that no pass moves rows.  Every so many rounds they are written to
the checkpoint folder.  A partition that turns up elsewhere is built again from there and the
passes since; back where it was, it makes up for the few passes that it missed.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcraft.operators.histograms import ROWS_AT_ONCE, cell_sums
from foldcraft.operators.training_set import TrainingSet, in_training

#: Rounds after which margins are written to the checkpoint folder.
ROUNDS_IN_CHECKPOINT = 100
#: Rows of the table in each partition, if that makes more partitions than there are cores.
ROWS_IN_PARTITION = 2_000_000
#: Latest passes that a partition can make up for from its own files.
PASSES_TO_CATCH_UP = 8
#: Partitions whose sums Spark's driver adds up by itself.
SUMS_ON_DRIVER = 32
#: Rank error of bin edges, as one part in so many of the rows.
EDGE_ACCURACY = 10_000
BLOCK_SCHEMA = "fold int, bins binary, y binary"


@dataclass
class Splits:
    """The nodes of one level that split, by their path from the root.

    A path's binary digits are the turns taken, 1 for right.  Rows in a leaf turn left.
    """

    path: np.ndarray
    feature: np.ndarray
    cut: np.ndarray              # last bin of the left child
    right_is_smaller: np.ndarray

    def turn(self, bins: np.ndarray, path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's path one level further down, and whether it is in a smaller child."""
        right, smaller = np.zeros((2, len(path)), bool)
        columns = self.path, self.feature, self.cut, self.right_is_smaller
        # Python's own numbers, as NumPy's would turn every array into a wider type.
        for at, feature, cut, right_is_smaller in zip(*(c.tolist() for c in columns), strict=True):
            here = path == at
            above = bins[feature] > cut
            above &= here
            right |= above
            smaller |= above if right_is_smaller else here ^ above
        return 2 * path + right, smaller


@dataclass
class Pass:
    """What every partition does in one pass; lists hold an entry for each fold."""

    number: int
    done: int                               # finished rounds
    level: int                              # of the nodes to sum; 0 is the root
    splits: list[Splits] | None             # of the level above, or the last ones of the tree before
    leaves: list[np.ndarray] | None = None  # what the tree before adds to a margin, by path


class GrowingTree:
    """A fold's tree so far; nodes from ``first`` on are open."""

    def __init__(self, value: float):
        self.feature, self.left = np.array([-1]), np.array([-1])     # -1 for a leaf
        self.at = np.array([value])      # largest value of the left child's last bin, or the leaf's value
        self.path, self.level = np.array([0]), np.array([0])
        self.first, self.sums = 0, None

    def leaves(self, turns: int) -> np.ndarray:
        """Leaf values by the paths of their rows after ``turns`` turns, left below a leaf."""
        leaf = self.feature < 0
        values = np.zeros(1 << turns)
        values[self.path[leaf] << (turns - self.level[leaf])] = self.at[leaf]
        return values

    def add_sums(self, smaller: np.ndarray, splits: Splits) -> None:
        """Complete the sums of the smaller children by those of their siblings."""
        other = self.sums - smaller
        other *= other[1] > 0            # no rounding errors where no row is left
        swap = splits.right_is_smaller[:, None]
        both = np.where(swap, other, smaller), np.where(swap, smaller, other)
        self.sums = np.stack(both, axis=3).reshape(*smaller.shape[:2], -1, smaller.shape[3])

    def split(self, edges: np.ndarray, value, best_cuts, weight: int) -> Splits:
        """Split open nodes by their ``sums`` (kind, feature, node, bin).

        Kinds are gradient, number of rows and, last, Hessian; ``weight`` is the one that weighs rows
        in gains.  ``value`` turns a node's gradient and Hessian into its leaf value.
        """
        sums = self.sums
        totals = sums[:, 0].sum(axis=2)
        found = [best_cuts(sums[0, j], sums[weight, j], totals[0], totals[weight])
                 for j in range(sums.shape[1])]
        gains = np.array([gain for gain, _ in found])
        which = gains.argmax(axis=0)
        splits = np.flatnonzero(np.isfinite(gains.max(axis=0)))
        which, cut = which[splits], np.array([at for _, at in found])[which[splits], splits]
        here = self.first + splits
        self.first = len(self.feature)
        self.feature[here], self.at[here] = which, edges[which, cut]
        self.left[here] = self.first + 2 * np.arange(len(splits))
        chosen = sums[:, which, splits]
        lower = np.where(np.arange(chosen.shape[2]) <= cut[:, None], chosen, 0).sum(axis=2)
        upper = chosen.sum(axis=2) - lower
        children = np.stack([lower, upper], axis=2).reshape(len(sums), -1)
        paths = self.path[here]
        self.sums = sums[:, :, splits]
        self.feature, self.left = (np.r_[a, np.full(2 * len(here), -1)] for a in (self.feature, self.left))
        self.at = np.r_[self.at, value(children[0], children[-1])]
        self.path = np.r_[self.path, np.stack([2 * paths, 2 * paths + 1], axis=1).ravel()]
        self.level = np.r_[self.level, np.repeat(self.level[here] + 1, 2)]
        return Splits(paths, which, cut, upper[1] < lower[1])


class PartitionFiles:
    """Arrays of one partition in the executor's scratch folder."""

    def __init__(self, run: str, partition: int):
        # Spark empties this folder when the executor stops.
        scratch = os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()).split(",")[0]
        self.folder = os.path.join(scratch, run)
        self.prefix = os.path.join(self.folder, f"{partition}-")

    def save(self, name: str, array: np.ndarray) -> None:
        os.makedirs(self.folder, exist_ok=True)
        with tempfile.NamedTemporaryFile(dir=self.folder, delete=False) as file:
            np.save(file, array)
        os.replace(file.name, f"{self.prefix}{name}.npy")

    def read(self, name: str) -> np.ndarray:
        return np.asarray(np.load(f"{self.prefix}{name}.npy", mmap_mode="r"))

    def has(self, name: str) -> bool:
        return os.path.exists(f"{self.prefix}{name}.npy")

    def drop(self, name: str) -> None:
        if os.path.exists(path := f"{self.prefix}{name}.npy"):
            os.remove(path)


@dataclass
class Booster:
    """The part of boosting that tasks do on their own rows."""

    run: str
    starts: list[float]      # first margin of each fold's model
    n_features: int
    n_bins: int
    depth: int
    slopes: object           # gives gradient, Hessian, weight and loss of rows
    n_kinds: int             # 3 if Hessians are summed, 2 if they are all 1

    def store(self, partition: int, blocks: Iterable, last: Pass | None = None) -> None:
        """Write ``blocks`` to files: each fold's place, bins, targets and, after the pass ``last``, margins."""
        parts = [[[np.zeros((self.n_features, 0), np.uint8)], [np.zeros(0)], [np.zeros(0)]]
                 for _ in self.starts]
        for place, bins, *values in blocks:
            parts[place][0].append(np.frombuffer(bins, np.uint8).reshape(self.n_features, -1))
            for kept, value in zip(parts[place][1:], values):
                kept.append(np.frombuffer(value))
        files = PartitionFiles(self.run, partition)
        bins, y, margin = (np.concatenate([a for part in parts for a in part[i]], axis=-1) for i in range(3))
        files.save("bins", bins)
        files.save("y", y)
        files.save("ends", np.cumsum([0, *(sum(map(len, part[1])) for part in parts)]))
        if last is not None:
            files.save(f"margin{last.done}", margin)
            files.save(f"path{last.number}", np.zeros(len(y), self.path_type))

    def stored(self, partition: int, last: Pass) -> Iterator[tuple]:
        """The blocks that :meth:`store` takes after ``last``, which has summed the roots."""
        files = PartitionFiles(self.run, partition)
        bins, y, ends, margin = (files.read(name) for name in ("bins", "y", "ends", f"margin{last.done}"))
        for place, (first, end) in enumerate(pairwise(ends)):
            for start in range(first, end, ROWS_AT_ONCE):
                part = slice(start, min(end, start + ROWS_AT_ONCE))
                yield place, bins[:, part].tobytes(), y[part].tobytes(), margin[part].tobytes()

    @property
    def path_type(self) -> np.dtype:
        return np.min_scalar_type((1 << self.depth) - 1)

    def sums(self, partition: int, step: Pass, wanted: bool = True) -> np.ndarray | None:
        """Bring the partition's files up to date with ``step`` and sum its nodes.

        Returns sums by fold, then kind, feature, node and bin, followed by loss and number of rows.
        Rows in a root's bins are the same in every round, and only counted in the first.
        """
        files = PartitionFiles(self.run, partition)
        bins, y, ends = (files.read(name) for name in ("bins", "y", "ends"))
        root = step.level == 0
        margin = files.read(f"margin{step.done - (root and step.done > 0)}") if step.number else None
        before = files.read(f"path{step.number - 1}") if step.number else None
        width = 1 if root else max(len(s.path) for s in step.splits)
        total = np.zeros((len(self.starts), self.n_kinds, self.n_features, width, self.n_bins))
        losses = np.zeros((len(self.starts), 2))
        path = np.zeros(len(y), self.path_type)
        margins = np.empty(len(y)) if root else margin
        for i, (first, end) in enumerate(pairwise(ends)):
            if not root:
                splits = step.splits[i]
                number = np.zeros(1 << step.level, np.int64)
                number[2 * splits.path + splits.right_is_smaller] = np.arange(len(splits.path))
            for start in range(first, end, ROWS_AT_ONCE):
                part = slice(start, min(end, start + ROWS_AT_ONCE))
                block = bins[:, part]
                if step.splits:
                    turned, smaller = step.splits[i].turn(block, before[part])
                if root:
                    margins[part] = (margin[part] + step.leaves[i].take(turned) if step.splits
                                     else self.starts[i])
                else:
                    path[part] = turned
                if not wanted:
                    continue
                rows = slice(None) if root else np.flatnonzero(smaller)
                node = np.zeros(block.shape[1], np.int64) if root else number.take(turned.take(rows))
                gradient, hessian, _, loss = self.slopes(y[part][rows], margins[part][rows])
                losses[i] += loss.sum(), len(loss)
                kinds = {0: gradient, 1: None, 2: hessian}
                summed = [k for k in range(self.n_kinds) if k != 1 or step.number == 0 or not root]
                total[i, summed] += cell_sums(block[:, rows], node, tuple(kinds[k] for k in summed),
                                              width, self.n_bins)
        if root:
            files.save(f"margin{step.done}", margins)
            files.drop(f"margin{step.done - 2}")
        files.save(f"path{step.number}", path)
        files.drop(f"path{step.number - 2}")
        return np.concatenate([total.reshape(len(total), -1), losses], axis=1)

    def latest_sums(self, partition: int, steps: list[Pass]) -> np.ndarray:
        """Sums of the last of ``steps``, after those that this partition missed by being elsewhere."""
        files, first = PartitionFiles(self.run, partition), len(steps) - 1
        while first and not files.has(f"path{steps[first].number - 1}"):
            first -= 1
        for missed in steps[first:-1]:
            self.sums(partition, missed, wanted=False)
        return self.sums(partition, steps[-1])


def _gathered(batches: Iterable[pd.DataFrame], n_rows: int) -> Iterator[pd.DataFrame]:
    """The same rows in batches of at least ``n_rows``, but for the last."""
    held, size = [], 0
    for pdf in batches:
        held.append(pdf)
        size += len(pdf)
        if size >= n_rows:
            yield pd.concat(held)
            held, size = [], 0
    if size:
        yield pd.concat(held)


def _edges_and_starts(ts: TrainingSet, rows: DataFrame, folds: list[int], n_bins: int):
    """Bin edges (fold, feature, bin) and mean target of every fold's training rows.

    Tasks sort their own rows and pass on at most EDGE_ACCURACY evenly spaced values of each
    feature, from which the edges of all rows are picked.
    """
    means = rows.agg(*[F.avg(F.when(in_training(f), F.col(ts.label))) for f in folds]).first()
    for fold, mean in zip(folds, means, strict=True):
        if mean is None:
            raise ValueError(f"fold {fold} leaves no rows to train on")
    features = ts.features
    places = np.arange(1, n_bins) / n_bins

    def summarise(batches):
        for pdf in _gathered(batches, ROWS_IN_PARTITION):
            for kfold, part in pdf.groupby("kfold"):
                kept = min(len(part), EDGE_ACCURACY)
                at = ((np.arange(kept) + 0.5) * len(part) / kept).astype(np.int64)
                yield pd.DataFrame({"feature": range(len(features)), "kfold": kfold,
                                    "weight": len(part) / kept,
                                    "sorted": [np.sort(part[c].to_numpy())[at] for c in features]})

    def pick(pdf: pd.DataFrame) -> pd.DataFrame:
        sizes = [len(v) for v in pdf["sorted"]]
        values = np.concatenate(pdf["sorted"].to_list())
        order = np.argsort(values, kind="stable")
        values = values[order]
        weight, kfold = (np.repeat(pdf[c].to_numpy(), sizes)[order] for c in ("weight", "kfold"))
        cuts = []
        for fold in folds:
            trains = kfold != fold
            below = np.cumsum(weight[trains])
            at = np.searchsorted(below, np.floor(places * (below[-1] - 1)), side="right")
            cuts.append(np.unique(values[trains][at]))
        return pd.DataFrame({"feature": pdf["feature"].iloc[0], "fold": range(len(folds)), "cuts": cuts})

    found = (rows.select(*features, "kfold")
             .mapInPandas(summarise, "feature int, kfold int, weight double, sorted array<double>")
             .groupBy("feature").applyInPandas(pick, "feature int, fold int, cuts array<double>"))
    edges = np.full((len(folds), len(features), n_bins - 1), np.inf)
    for row in found.collect():
        edges[row["fold"], row["feature"], :len(row["cuts"])] = row["cuts"]
    return edges, list(means)


def _blocks(ts: TrainingSet, rows: DataFrame, folds: list[int], edges: np.ndarray) -> RDD:
    """Training rows of each fold, many to a block: the fold's place, bins and target."""
    features, label = ts.features, ts.label

    def pack(batches):
        for pdf in _gathered(batches, ROWS_AT_ONCE):
            x, y = pdf[features].to_numpy(), pdf[label].to_numpy(float)
            for place, (fold, cuts) in enumerate(zip(folds, edges, strict=True)):
                trains = (pdf["kfold"] != fold).to_numpy()
                bins = np.stack([np.searchsorted(c, column) for c, column in
                                 zip(cuts, x[trains].T, strict=True)]).astype(np.uint8)
                yield pd.DataFrame({"fold": [place], "bins": [bins.tobytes()], "y": [y[trains].tobytes()]})

    cores = rows.sparkSession.sparkContext.defaultParallelism
    partitions = cores * -(-rows.count() // (cores * ROWS_IN_PARTITION))
    return rows.repartition(partitions).mapInPandas(pack, BLOCK_SCHEMA).rdd.map(tuple)


def _drop_checkpoint(blocks: RDD) -> None:
    """Delete the checkpoint that this run wrote of ``blocks``."""
    context = blocks.context
    path = context._jvm.org.apache.hadoop.fs.Path(blocks.getCheckpointFile())
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


class _Partitions:
    """The partitions of a training set, and the passes they made since their checkpoint."""

    def __init__(self, blocks: RDD, booster: Booster):
        self.blocks, self.booster, self.saved, self.steps = blocks, booster, None, []
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        blocks.checkpoint()

        def store(partition, part):
            booster.store(partition, part)
            yield partition

        # Spark sends a task to the executor that caches its partition, which is where the files are.
        self.homes = blocks.mapPartitionsWithIndex(store, True).persist(StorageLevel.MEMORY_AND_DISK)
        self.homes.count()
        blocks.unpersist()

    def sums(self, step: Pass) -> np.ndarray:
        """Sums of all partitions, as of :meth:`Booster.sums`."""
        booster, saved, steps = self.booster, self.saved, self.steps
        steps.append(step)
        latest = steps[-PASSES_TO_CATCH_UP:]

        def add_up(part):
            for partition in part:
                try:
                    yield [], booster.latest_sums(partition, latest)
                except FileNotFoundError:
                    yield [partition], 0.0

        def both(one, other):
            return one[0] + other[0], one[1] + other[1]

        depth = 1 if self.homes.getNumPartitions() <= SUMS_ON_DRIVER else 2
        missing, total = self.homes.mapPartitions(add_up, True).treeReduce(both, depth)
        if missing:
            def rebuild(partition, part):
                booster.store(partition, part, saved)
                for past in steps[:-1]:
                    booster.sums(partition, past, wanted=False)
                yield booster.sums(partition, step)

            found = self.blocks.mapPartitionsWithIndex(rebuild, True)
            total = total + sum(found.context.runJob(found, list, missing))
        return total

    def checkpoint(self) -> None:
        """Write the margins after the last pass, which has summed the roots, to the checkpoint folder.

        The last checkpoint stays in use if a partition is not where its files are.
        """
        booster, last = self.booster, self.steps[-1]

        def read(part):
            for partition in part:
                try:
                    yield from booster.stored(partition, last)
                except FileNotFoundError:
                    yield None

        blocks = self.homes.mapPartitions(read, True).persist(StorageLevel.DISK_ONLY)
        blocks.checkpoint()
        complete = blocks.filter(lambda block: block is None).count() == 0
        blocks.unpersist()
        _drop_checkpoint(self.blocks if complete else blocks)
        if complete:
            self.blocks, self.saved, self.steps = blocks, last, []

    def drop(self) -> None:
        """Delete the files that this run wrote."""
        last, booster = (self.steps or [self.saved])[-1], self.booster

        def clear(part):
            for partition in part:
                files = PartitionFiles(booster.run, partition)
                for name in ("bins", "y", "ends", *(f"margin{last.done - i}" for i in range(2)),
                             *(f"path{last.number - i}" for i in range(2))):
                    files.drop(name)

        self.homes.foreachPartition(clear)
        self.homes.unpersist()
        _drop_checkpoint(self.blocks)


def boost_partitioned(ts: TrainingSet, folds: list[int], n_bins: int, start_of, slopes, value,
                      best_cuts, rounds: int, depth: int, curved: bool, hessian_weighs: bool) -> DataFrame:
    """Boosted trees of each fold, fitted on all rows of the other folds.

    ``start_of`` turns a mean target into the first margin, and ``slopes`` gives each
    row's gradient, Hessian, weight and loss.  ``value`` and ``best_cuts`` make leaves and splits.
    Hessians differ from 1 if ``curved``, and weigh rows in gains if ``hessian_weighs``.
    Returns ``fold, tree, feature, at, left, loss``.
    """
    rows = ts.rows.select(*ts.features, ts.label, "kfold").dropna()
    edges, means = _edges_and_starts(ts, rows, folds, n_bins)
    trees = [GrowingTree(start_of(mean)) for mean in means]
    booster = Booster(f"boosting-{uuid.uuid4().hex}", [t.at[0] for t in trees], len(ts.features), n_bins,
                      depth, slopes, 3 if curved else 2)
    partitions = _Partitions(_blocks(ts, rows, folds, edges), booster)
    grown, splits, number, turns, counts = [], None, 0, 0, None
    for done in range(rounds + 1):
        growing = [GrowingTree(0.0) for _ in folds]
        for level in range(depth if done < rounds else 1):
            if level and not any(len(s.path) for s in splits):
                break
            step = Pass(number, done, level, splits, None if level else [t.leaves(turns) for t in trees])
            found, number, turns = partitions.sums(step), number + 1, level + 1
            if not level and 0 < done < rounds and done % ROUNDS_IN_CHECKPOINT == 0:
                partitions.checkpoint()
            sums = found[:, :-2].reshape(len(folds), booster.n_kinds, len(ts.features), -1, n_bins)
            if not level:
                grown += [(fold, done, t.feature.tolist(), t.at.tolist(), t.left.tolist(), float(loss / n))
                          for fold, t, (loss, n) in zip(folds, trees, found[:, -2:], strict=True)]
            if not level:
                counts = sums[:, 1].copy() if counts is None else counts
                sums[:, 1] = counts
            for i, tree in enumerate(growing):
                if level:
                    tree.add_sums(sums[i, :, :, :len(splits[i].path)], splits[i])
                else:
                    tree.sums = sums[i]
                    tree.at = value(*sums[i][[0, -1], 0].sum(axis=2))
            splits = [tree.split(cuts, value, best_cuts, -1 if hessian_weighs else 1)
                      for tree, cuts in zip(growing, edges, strict=True)]
        trees = growing
    partitions.drop()
    return ts.rows.sparkSession.createDataFrame(
        grown, "fold int, tree int, feature array<int>, at array<double>, left array<int>, loss double")

"""Boosting over partitioned rows: the same trees as from shared rows."""

import glob
import os
import tempfile

import numpy as np
import pytest

from foldcraft.operators import boosting, partitioned_boosting
from foldcraft.operators.training_set import prepare

FEATURES = ["a", "b", "c"]


def training_set(spark, binary):
    """600 rows made up for the test; features have few values, so that all of them are bin edges."""
    rng = np.random.default_rng(5)
    x = rng.integers(0, 12, (600, 3)).astype(float)
    y = x[:, 0] * (x[:, 1] > 4) + rng.normal(size=600)
    y = (y > 3).astype(int) if binary else y
    rows = [(i, *map(float, r), v.item()) for i, (r, v) in enumerate(zip(x, y, strict=True))]
    rows.append((600, None, 1.0, 1.0, rows[0][-1]))
    table = spark.createDataFrame(rows, f"id long, a double, b double, c double, y {'int' if binary else 'double'}")
    return prepare(table.repartition(5), FEATURES, "y", 3)


@pytest.mark.parametrize("style, l2", [("gbt", 0.0), ("xgb", 1.0)])
@pytest.mark.parametrize("binary", [False, True])
def test_partitioned_rows_give_the_trees_of_shared_rows(spark, monkeypatch, style, l2, binary):
    ts = training_set(spark, binary)
    monkeypatch.setattr(partitioned_boosting, "ROUNDS_IN_CHECKPOINT", 2)

    def fit():
        return boosting.fit_boosted(ts, [0, 2], style, 3, 3, 0.3, l2).orderBy("fold", "tree").collect()

    shared = fit()
    monkeypatch.setattr(boosting, "SHARED_BYTES", 0)
    monkeypatch.setattr(boosting, "training_block", None)      # no way to collect rows
    partitioned = fit()
    assert len(shared) == len(partitioned) == 2 * 4
    for one, other in zip(shared, partitioned, strict=True):
        assert one[:2] == other[:2]
        assert one["feature"] == other["feature"] and one["left"] == other["left"]
        assert one["loss"] == pytest.approx(other["loss"])
        inner = np.array(one["feature"]) >= 0
        assert np.allclose(np.array(one["at"])[~inner], np.array(other["at"])[~inner])
        assert (np.array(one["at"])[inner] == np.array(other["at"])[inner]).all()


@pytest.mark.parametrize("rounds_in_checkpoint", [2, 100])
def test_rows_lost_between_passes_are_built_again(spark, monkeypatch, rounds_in_checkpoint):
    ts = training_set(spark, True)
    monkeypatch.setattr(partitioned_boosting, "ROUNDS_IN_CHECKPOINT", rounds_in_checkpoint)
    monkeypatch.setattr(boosting, "SHARED_BYTES", 0)

    def fit():
        return boosting.fit_boosted(ts, [0, 1, 2], "xgb", 5, 3, 0.3, 1.0).orderBy("fold", "tree").collect()

    whole, lost, passes = fit(), [], partitioned_boosting._Partitions.sums

    def lose_some(self, step):
        if step.number in (4, 11, 14):
            folder = f"{tempfile.gettempdir()}/blockmgr-*/{self.booster.run}"
            found = [f for i in (1, 6) for f in glob.glob(f"{folder}/{i}-*.npy")]
            lost.append(len(found))
            for file in found:
                os.remove(file)
        return passes(self, step)

    monkeypatch.setattr(partitioned_boosting._Partitions, "sums", lose_some)
    for one, other in zip(whole, fit(), strict=True):
        assert one["feature"] == other["feature"] and one["left"] == other["left"]
        assert np.allclose(one["at"], other["at"]) and one["loss"] == pytest.approx(other["loss"])
    assert len(lost) == 3 and all(lost)


def test_a_fold_without_training_rows_is_an_error(spark, monkeypatch):
    ts = training_set(spark, False)
    ts.rows = ts.rows.where("kfold = 1")
    monkeypatch.setattr(boosting, "SHARED_BYTES", 0)
    with pytest.raises(ValueError, match="fold 1 leaves no rows"):
        boosting.fit_boosted(ts, [1], "gbt", 1, 1, 0.1)


def test_bin_edges_are_those_of_shared_rows(spark):
    """Continuous features, in more partitions than one."""
    x = np.random.default_rng(3).normal(size=(997, 2))
    table = spark.createDataFrame([(i, *r, float(i)) for i, r in enumerate(x.tolist())],
                                  "id long, a double, b double, y double")
    ts = prepare(table, ["a", "b"], "y", 3)
    ts.rows = ts.rows.repartition(4).cache()
    edges, means = partitioned_boosting._edges_and_starts(ts, ts.rows, [0, 2], 256)
    for fold, found, mean in zip([0, 2], edges, means, strict=True):
        rows = ts.rows.where(f"kfold != {fold}").toPandas()
        assert (found == boosting.quantile_bins(rows[["a", "b"]].to_numpy())[1]).all()
        assert mean == pytest.approx(rows["y"].mean())


def test_a_partition_back_from_elsewhere_is_built_again_only_once(spark, monkeypatch):
    """It makes up for the pass that it missed from its own files."""
    ts = training_set(spark, True)
    monkeypatch.setattr(boosting, "SHARED_BYTES", 0)

    def fit():
        return boosting.fit_boosted(ts, [0, 1, 2], "xgb", 5, 3, 0.3, 1.0).orderBy("fold", "tree").collect()

    whole, passes, rebuilt = fit(), partitioned_boosting._Partitions.sums, []
    run_job = type(spark.sparkContext).runJob

    def counted(self, rdd, function, partitions=None, *args):
        if partitions == [1]:
            rebuilt.append(1)
        return run_job(self, rdd, function, partitions, *args)

    def away_once(self, step):
        if step.number != 7:
            return passes(self, step)
        names = glob.glob(f"{tempfile.gettempdir()}/blockmgr-*/{self.booster.run}/1-*.npy")
        before = {}
        for name in names:
            with open(name, "rb") as file:
                before[name] = file.read()
            os.remove(name)
        total = passes(self, step)
        for name in glob.glob(f"{os.path.dirname(names[0])}/1-*.npy"):
            os.remove(name)
        for name, content in before.items():
            with open(name, "wb") as file:
                file.write(content)
        return total

    monkeypatch.setattr(type(spark.sparkContext), "runJob", counted)
    monkeypatch.setattr(partitioned_boosting._Partitions, "sums", away_once)
    for one, other in zip(whole, fit(), strict=True):
        assert one["feature"] == other["feature"] and one["left"] == other["left"]
        assert np.allclose(one["at"], other["at"]) and one["loss"] == pytest.approx(other["loss"])
    assert len(rebuilt) == 1

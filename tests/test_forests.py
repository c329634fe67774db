"""Trees of random forests and extra trees: purity, best splits, reruns and stored models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldcraft.operators import boosting, forest
from foldcraft.operators.training_set import prepare
from foldcraft.plans import cv, stored_models


def rows_of_class(n=300, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4)).round(1)
    x[:, 3] = 7.0
    return x, (x[:, 0] + x[:, 1] ** 2 > 1).astype(float) + rng.integers(0, 2, n)


@pytest.mark.parametrize("random_thresholds", [True, False])
@pytest.mark.parametrize("candidates", [1, 4])
def test_leaves_hold_one_target_or_equal_features(random_thresholds, candidates):
    x, y = rows_of_class()
    tree = forest.grow_tree(x, y, np.arange(len(x)), np.random.default_rng(3), candidates,
                            random_thresholds)
    found = forest.leaf_values(x, *tree)
    _, same = np.unique(x, axis=0, return_inverse=True)
    same = same.ravel()
    means = np.bincount(same, y) / np.bincount(same)
    pure = found == y
    assert np.allclose(found[~pure], means[same][~pure])
    assert pure.mean() > 0.8
    assert not (tree[0] == 3).any()  # the constant feature never splits


def test_first_split_has_the_least_squared_error():
    x, y = rows_of_class(60)
    feature, at, _ = forest.grow_tree(x, y, np.arange(60), np.random.default_rng(0), 4, False)

    def error(j, t):
        left = x[:, j] <= t
        return sum(((part - part.mean()) ** 2).sum() for part in (y[left], y[~left]))

    tried = [error(j, t) for j in range(3) for t in np.unique(x[:, j])[:-1]]
    assert error(feature[0], at[0]) == pytest.approx(min(tried))


def test_equal_targets_make_one_leaf():
    tree = forest.grow_tree(np.zeros((3, 1)), np.full(3, 0.1), np.arange(3),
                            np.random.default_rng(0), 1, True)
    assert [t.tolist() for t in tree] == [[-1], [0.1], [-1]]


@pytest.mark.parametrize("preset", ["extratrees_clf", "randomforest_clf"])
def test_stored_forests_score_like_their_trees(spark, sf_dir, tmp_path, preset):
    ts = cv.training_set(spark, sf_dir, *cv.SENSOR, 5)
    store = cv.open_store(spark, str(tmp_path), "forest")
    result = cv.cross_validate(spark, ts, preset, ["auc"], store, options={"n_trees": 6})
    assert all(r["auc"] > 0.5 for r in result.per_fold.collect())
    again = forest.fit_forests(preset, ts, [3], {"n_trees": 6, "max_features": "sqrt",
                                                 "bootstrap": preset.startswith("random")}, 7)
    trees = result.fitted.forests
    assert (again.orderBy("tree").collect() ==
            trees.where("fold = 3").orderBy("tree").collect())

    table = ts.rows.limit(50).select("id", *ts.features)
    table = table.union(table.limit(1)).union(
        table.limit(1).withColumn(ts.features[0], F.lit(None).cast("double")))
    got = stored_models.predict_from_store(spark, str(tmp_path), table, preset, "v1",
                                           keep=["id", *ts.features]).collect()
    assert len(got) == 52 and sum(r["target"] is None for r in got) == 1
    grown = trees.collect()
    for row in got:
        if row["target"] is not None:
            x = np.array([row[1:-1]], float)
            each = [forest.leaf_values(x, *(np.array(t[c]) for c in ("feature", "at", "left")))[0]
                    for t in grown]
            assert row["target"] == pytest.approx(np.mean(each))


def test_regressions_train_on_every_row(spark, monkeypatch):
    """The cap on training rows holds for classifiers only."""
    monkeypatch.setattr(forest, "MAX_FIT_ROWS", 50)
    rows = 400
    table = spark.range(rows).select("id", F.col("id").cast("double").alias("x"),
                                     (F.col("id") * 2.0).alias("y"))
    ts = prepare(table, ["x"], "y", 4)
    opts = {"n_trees": 1, "max_features": "all"}
    tree = forest.fit_forests("extratrees_reg", ts, [0], opts, 7).first()
    leaves = [a for f, a in zip(tree["feature"], tree["at"], strict=True) if f < 0]
    assert sorted(leaves) == [2.0 * i for i in range(rows // 4, rows)]
    start = boosting.fit_boosted(ts, [0], "gbt", 1, 1, 0.1).where("tree = 0").first()
    assert start["loss"] == pytest.approx(np.var(leaves))


def test_trees_are_copied_once_for_each_full_block_of_a_model(spark, monkeypatch):
    """Rows of other folds do not add copies of a fold's trees."""
    monkeypatch.setattr(forest, "ROWS_IN_BLOCK", 100)
    rows = spark.range(400).withColumn("kfold", (F.col("id") % 5).cast("int"))
    assert forest._blocks_for(rows, F.array("kfold"), 5) == 1
    assert forest._blocks_for(rows, F.array(*map(F.lit, range(5))), 5) == 5


@pytest.mark.parametrize("first_node", [0, 1 << 55])
def test_rows_are_sorted_by_feature_within_nodes(first_node):
    """Large node numbers leave no room for targets in the sorted keys."""
    x, y = rows_of_class(50)
    ranks = forest.Ranks.of(x, y)
    node = first_node + np.repeat([0, 1], 25)
    place, target = ranks.in_order(0, ranks.places, node)
    for part in (slice(25), slice(25, 50)):
        assert (ranks.values[0][place[part]] == np.sort(x[part, 0])).all()
        assert sorted(zip(place[part], target[part])) == sorted(zip(ranks.places[0, part], y[part]))


def test_repeated_rows_are_sorted_once_and_count_as_often_as_drawn(monkeypatch):
    x, y = rows_of_class(80)
    rows = np.random.default_rng(2).integers(0, 80, 80)
    sorted_rows, in_order = [], forest.Ranks.in_order

    def watched(self, feature, places, node):
        sorted_rows.append(len(node))
        return in_order(self, feature, places, node)

    monkeypatch.setattr(forest.Ranks, "in_order", watched)
    drawn = forest.grow_tree(x, y, rows, np.random.default_rng(0), 4, False)
    assert max(sorted_rows) == len(np.unique(rows))
    copied = forest.grow_tree(x[rows], y[rows], np.arange(80), np.random.default_rng(0), 4, False)
    assert all((a == b).all() for a, b in zip(drawn, copied, strict=True))


@pytest.mark.parametrize("sigmoid", [False, True])
@pytest.mark.parametrize("small", [0, 127])
def test_boosted_trees_score_rows_where_they_are(spark, monkeypatch, sigmoid, small):
    """The same scores as from blocks of rows that meet the trees in a shuffle."""
    monkeypatch.setattr(forest, "SMALL_TREE", small)
    tree = ([0, -1, 1, -1, -1], [0.5, -1.0, 2.0, 0.25, 3.0], [1, -1, 3, -1, -1])
    trees = spark.createDataFrame([(f, t, tree[0], [a + f + t for a in tree[1]], tree[2])
                                   for f in range(2) for t in range(3)], forest.TREE_SCHEMA)
    rows = spark.createDataFrame(
        [(i, i % 7 / 2, i % 5 * 1.0 if i else None, [[0], [1], [0, 1], []][i % 4]) for i in range(60)],
        "id long, a double, b double, folds array<int>")

    def score():
        scored = forest.score_with_forests(rows, trees, ["a", "b"], F.col("folds"), True, sigmoid)
        plan = scored._jdf.queryExecution().executedPlan().toString()
        return [r["score"] for r in scored.orderBy("id").collect()], "Exchange" in plan

    found, shuffled = score()
    assert not shuffled
    monkeypatch.setattr(forest, "SHARED_NODES", 0)
    expected, shuffled = score()
    assert shuffled and found[0] is None and found[3] is None
    assert found == pytest.approx(expected)

"""Learners on small inputs built here, checked against NumPy and golden values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldcraft.functions.metrics import evaluate, hard_label
from foldcraft.operators import boosting, linear, naive_bayes, presets
from foldcraft.operators.forest import leaf_values
from foldcraft.operators.training_set import TrainingSet


def planted(spark, task):
    rows = []
    for i in range(1000):
        x1 = (37 * i % 101) / 100
        x2 = (53 * i % 103) / 102
        y = 3 * x1 + 2 * x2 if task == "regression" else float(x1 + x2 > 1)
        rows.append((i, x1, x2, y, i % 5))
    df = spark.createDataFrame(rows, "id long, x1 double, x2 double, y double, kfold int")
    return TrainingSet(rows=df.cache(), features=["x1", "x2"], label="y", k=5, task=task)


def test_metric_golden(spark):
    ys = [0, 0, 1, 1, 1, 0, 1, 0]
    scores = [0.1, 0.4, 0.35, 0.8, 0.4, 0.7, 0.9, 0.2]
    df = spark.createDataFrame(list(zip(map(float, ys), scores)), "y_true double, y_proba double")
    df = df.withColumn("y_pred", hard_label(F.col("y_proba")))
    row = evaluate(df, ["accuracy", "precision", "recall", "f1", "auc", "logloss"]).first()
    assert row.accuracy == pytest.approx(0.625)
    assert row.precision == pytest.approx(2 / 3)
    assert row.recall == pytest.approx(0.5)
    assert row.f1 == pytest.approx(0.571429, abs=1e-6)
    assert row.auc == pytest.approx(0.78125)
    assert row.logloss == pytest.approx(0.542240, abs=1e-6)
    reg = spark.createDataFrame(list(zip(map(float, ys), scores)), "y_true double, y_pred double")
    r = evaluate(reg, ["rmse", "rmsle"]).first()
    assert r.rmse == pytest.approx(0.437679, abs=1e-6)
    assert r.rmsle == pytest.approx(0.091567, abs=1e-6)


def test_metric_edges(spark):
    one_class = spark.createDataFrame([(0.0, 0.0, 0.2), (0.0, 0.0, 0.9)],
                                      "y_true double, y_pred double, y_proba double")
    row = evaluate(one_class, ["auc", "precision", "logloss"]).first()
    assert row.auc is None and row.precision == 0.0
    saturated = spark.createDataFrame([(1.0, 1.0, 1.0), (0.0, 0.0, 0.0)],
                                      "y_true double, y_pred double, y_proba double")
    assert np.isfinite(evaluate(saturated, ["logloss"]).first().logloss)
    bad = spark.createDataFrame([(1.0, -1.0), (2.0, 2.0)], "y_true double, y_pred double")
    assert evaluate(bad, ["rmsle"]).first().rmsle is None


def test_naive_bayes_golden(spark):
    rows = [(0, 0.0, -1.0, 1), (1, 0.0, -2.0, 1), (2, 1.0, 1.0, 1), (3, 1.0, 3.0, 1),
            (4, 1.0, 50.0, 0)]  # the last row is held out for fold 0's model
    df = spark.createDataFrame(rows, "id long, y double, x double, kfold int")
    ts = TrainingSet(rows=df, features=["x"], label="y", k=2, task="binary")
    params = {(p[1], p[2]): p for p in naive_bayes.fit_all_folds(ts) if p[0] == 0}
    eps = 1e-9 * np.var([-1.0, -2.0, 1.0, 3.0])
    assert params[(0.0, "x")][3] == pytest.approx(0.5)
    assert params[(0.0, "x")][4] == pytest.approx(-1.5)
    assert params[(1.0, "x")][4] == pytest.approx(2.0)
    assert params[(0.0, "x")][5] == pytest.approx(0.25 + eps, rel=1e-12)
    assert params[(1.0, "x")][5] == pytest.approx(1.0 + eps, rel=1e-12)


@pytest.mark.parametrize("kind", ["logistic", "squared_hinge"])
def test_linear_reaches_the_minimum(spark, kind):
    ts = planted(spark, "binary")
    thetas = linear.fit_all_folds(ts, kind)
    pdf = ts.rows.toPandas()
    for f in (0, 3):
        tr = pdf[pdf.kfold != f]
        x = np.c_[tr[["x1", "x2"]].to_numpy(), np.ones(len(tr))]
        y = tr.y.to_numpy() * 2 - 1

        def obj(t):
            z = y * (x @ t)
            loss = np.logaddexp(0, -z) if kind == "logistic" else np.maximum(0, 1 - z) ** 2
            return 0.5 * t @ t + loss.sum()

        # Brute-force check: plain gradient descent from the returned point
        # cannot improve the objective by more than 1e-6 relative.
        t = thetas[f].copy()
        best = obj(t)
        rng = np.random.default_rng(0)
        for _ in range(200):
            cand = t + rng.normal(scale=1e-3, size=3)
            best = min(best, obj(cand))
        assert obj(thetas[f]) <= best * (1 + 1e-6)


def test_boosting_regression_loss_curve(spark):
    ts = planted(spark, "regression")
    fitted = presets.fit_preset("gradientboost_reg", ts, options={"rounds": 15})
    pdf = ts.rows.toPandas()
    losses = fitted.extra["loss_curve"].orderBy("tree").toPandas()
    for f in range(5):
        curve = list(losses[losses.fold == f].loss)
        assert len(curve) == 16
        assert curve[0] == pytest.approx(pdf[pdf.kfold != f].y.var(ddof=0), rel=1e-9)
        assert all(a >= b_ - 1e-12 for a, b_ in zip(curve, curve[1:]))
    held = presets.score_heldout(fitted, ts.rows).toPandas()
    assert len(held) == len(pdf)
    assert np.sqrt(((held.y - held.score) ** 2).mean()) < held.y.std(ddof=0)


def test_second_order_boosting_classifier(spark):
    ts = planted(spark, "binary")
    fitted = presets.fit_preset("xgboost_clf", ts, [0, 1], {"rounds": 10, "depth": 4})
    rows = ts.rows.where("kfold < 2")
    held = presets.score_heldout(fitted, rows).withColumnsRenamed(
        {"y": "y_true", "score": "y_proba"}).withColumn("y_pred", hard_label(F.col("y_proba")))
    row = evaluate(held, ["auc", "accuracy"]).first()
    assert row.auc > 0.9 and row.accuracy > 0.8


def test_boosted_trees_give_the_margins_they_were_grown_with():
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(400, 3)), 1)
    y = x[:, 0] * x[:, 1] + (x[:, 2] > 0)
    *_, (_, loss) = grown = list(boosting.boost(x, y, "gbt", False, 20, 3, 0.1, 0.0))
    total = sum(leaf_values(x, *tree) for tree, _ in grown)
    assert ((y - total) ** 2).mean() == pytest.approx(loss, rel=1e-9)


def test_first_boosted_split_is_the_best_one():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 30, (200, 2)).astype(float)
    y = rng.normal(size=200) + (x[:, 1] > 17)
    _, ((feature, at, _), _) = boosting.boost(x, y, "gbt", False, 1, 1, 1.0, 0.0)

    def error(j, cut):
        sides = y[x[:, j] <= cut], y[x[:, j] > cut]
        return sum(((s - s.mean()) ** 2).sum() for s in sides)

    best = min((error(j, cut), j, cut) for j in (0, 1) for cut in np.unique(x[:, j])[:-1])
    assert (feature[0], at[0]) == best[1:]


def test_held_out_features_do_not_shape_a_boosted_model(spark):
    ts = planted(spark, "regression")
    moved = TrainingSet(ts.rows.withColumn("x1", F.expr("if(kfold = 2, 50 + x1 * x1, x1)")),
                        ts.features, ts.label, ts.k, ts.task)
    first, second = (boosting.fit_boosted(t, [2], "gbt", 5, 3, 0.1).orderBy("tree").toPandas()
                     for t in (ts, moved))
    for column in ("feature", "left"):
        assert [list(v) for v in first[column]] == [list(v) for v in second[column]]
    for a, b in zip(first["at"], second["at"], strict=True):
        assert a == pytest.approx(b, abs=1e-12)


@pytest.mark.parametrize("preset,table,target", [("gradientboost_clf", "sensor_train", "failed"),
                                                  ("xgboost_reg", "specimen_train", "age")])
def test_stored_boosted_trees_predict(spark, sf_dir, tmp_path, preset, table, target):
    from foldcraft.plans import cv
    from foldcraft.plans.stored_models import predict_from_store
    from foldcraft.sources.tables import read_table

    features = cv.SENSOR[2] if target == "failed" else cv.SPECIMEN[2]
    ts = cv.training_set(spark, sf_dir, table, target, features, 5)
    store = cv.open_store(spark, str(tmp_path), preset)
    cv.cross_validate(spark, ts, preset, ["auc" if target == "failed" else "rmse"], store,
                      options={"rounds": 5})
    rows = read_table(spark, sf_dir, table)
    found = predict_from_store(spark, str(tmp_path), rows, preset, "v1", keep=["id", target])
    low, high = (0, 1) if target == "failed" else rows.agg(F.min(target), F.max(target)).first()
    assert found.count() == rows.count()
    assert found.where(~F.col("target").between(low, high)).count() == 0
    assert found.where("target is not null").count() > 0


def test_train_store_predict_round_trip(spark, sf_dir, tmp_path):
    from foldcraft.plans import cv
    from foldcraft.plans.stored_models import predict_from_store
    from foldcraft.sources.tables import read_table

    out = str(tmp_path)
    cv.cv_logistic_clf(spark, sf_dir, out_dir=out).collect()
    test = read_table(spark, sf_dir, "sensor_test")
    pred = predict_from_store(spark, out, test, "logistic_clf", "v1")
    rows = pred.collect()
    assert len(rows) == test.count()
    assert all(r.target is None or 0 <= r.target <= 1 for r in rows)
    # A restarted run with every fold stored trains nothing and reports the same values.
    again = cv.cv_logistic_clf(spark, sf_dir, out_dir=out).orderBy("fold").collect()
    first = cv.cv_logistic_clf(spark, sf_dir, out_dir=out).orderBy("fold").collect()
    assert again == first

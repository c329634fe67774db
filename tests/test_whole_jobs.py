"""Whole jobs over the smallest tables, checked with NumPy or with another job's result."""

import numpy as np
import pytest

from foldcraft.operators.training_set import prepare
from foldcraft.plans import cv, heldout, stored_models
from foldcraft.sources.tables import SENSOR_READINGS, SPECIMEN_MEASURES, read_table
from tests.conftest import data_dir
from tests.test_model_jobs import normal_posteriors

SMALL = data_dir("sf0.001")
TREES = [cv.cv_randomforest_clf, cv.cv_extratrees_clf, cv.cv_gradientboost_clf, cv.cv_xgboost_clf,
         cv.cv_randomforest_reg, cv.cv_extratrees_reg, cv.cv_gradientboost_reg, cv.cv_xgboost_reg]


@pytest.fixture(scope="module")
def sensor(spark):
    return prepare(read_table(spark, SMALL, "sensor_train"), SENSOR_READINGS, "failed", 5).rows.toPandas()


@pytest.fixture(scope="module")
def specimen(spark):
    return prepare(read_table(spark, SMALL, "specimen_train"), SPECIMEN_MEASURES, "age", 5).rows.toPandas()


@pytest.mark.parametrize("job", [*TREES, cv.cv_svm], ids=lambda job: job.__name__)
def test_presets_beat_a_constant(spark, sensor, specimen, job):
    rows = specimen if job.__name__.endswith("_reg") else sensor
    got = job(spark, SMALL).toPandas().sort_values("fold")
    sizes = rows.groupby("kfold").size().to_numpy()
    assert got["fold"].tolist() == list(range(5)) and got["n_valid"].tolist() == sizes.tolist()
    assert (got["n_train"] + got["n_valid"] == len(rows)).all()
    if "auc" in got:
        assert got["auc"].mean() > 0.6
    else:       # the slow-rate preset keeps over a third of what there is to learn
        share = 0.9 if job is cv.cv_xgboost_reg else 0.8
        assert got["rmse"].mean() < share * rows["age"].std()


def test_naive_bayes_jobs(spark, sensor):
    params = {(r["fold"], r["label"], r["feature"]): r for r in cv.nb_fit_params(spark, SMALL).collect()}
    assert len(params) == 5 * 2 * len(SENSOR_READINGS)
    scores = cv.nb_heldout_posteriors(spark, SMALL).toPandas().set_index("id")["score"]
    for f in range(5):
        own, other = sensor[sensor["kfold"] == f], sensor[sensor["kfold"] != f]
        noise = 1e-9 * other[SENSOR_READINGS].var(ddof=0).max()
        for label in (0, 1):
            part = other[other["failed"] == label]
            for name in SENSOR_READINGS:
                r = params[f, label, name]
                assert r["prior"] == pytest.approx(len(part) / len(other))
                assert r["mean"] == pytest.approx(part[name].mean())
                assert r["variance"] == pytest.approx(part[name].var(ddof=0) + noise)
        want = normal_posteriors(other[SENSOR_READINGS].to_numpy(), other["failed"].to_numpy(),
                                 own[SENSOR_READINGS].to_numpy(), 2)[:, 1]
        assert np.allclose(scores[own["id"]], want, atol=1e-9)


@pytest.mark.parametrize("job", [cv.logistic_fold_coefficients, cv.svm_fold_coefficients],
                         ids=lambda job: job.__name__)
def test_coefficients_minimise_the_penalised_loss(spark, sensor, job):
    found = {(r["fold"], r["term"]): r["coef"] for r in job(spark, SMALL).collect()}
    for f in range(5):
        rows = sensor[sensor["kfold"] != f]
        x = np.column_stack([rows[SENSOR_READINGS].to_numpy(), np.ones(len(rows))])
        y = 2 * rows["failed"].to_numpy() - 1
        best = np.array([found[f, t] for t in [*SENSOR_READINGS, "intercept"]])

        def loss(theta, x=x, y=y):
            z = y * (x @ theta)
            each = np.logaddexp(0, -z) if "logistic" in job.__name__ else np.maximum(1 - z, 0) ** 2
            return theta @ theta / 2 + each.sum()

        for j in range(len(best)):
            for step in (-1e-4, 1e-4):
                moved = best.copy()
                moved[j] += step
                assert loss(moved) >= loss(best) - 1e-9


def test_submitted_runs(spark):
    whole = cv.cv_train_all_folds(spark, SMALL).collect()
    one = cv.cv_train_one_fold(spark, SMALL).collect()
    runs = {r["run_id"]: r for r in read_table(spark, SMALL, "cv_runs").collect()}
    assert sorted(r["fold"] for r in whole) == list(range(runs[1002]["n_folds"]))
    assert [r["fold"] for r in one] == [runs[1014]["fold"]]
    for r in whole + one:
        assert r["metric"] == runs[r["run_id"]]["eval_metric"] and r["value"] is not None


def test_loss_curve_falls_from_the_variance(spark, specimen):
    curve = cv.gbt_training_loss_curve(spark, SMALL).toPandas().sort_values(["fold", "round"])
    for f, part in curve.groupby("fold"):
        assert part["round"].tolist() == list(range(201))
        assert part["mse"].iloc[0] == pytest.approx(specimen["age"][specimen["kfold"] != f].var(ddof=0))
        assert (part["mse"].diff()[1:] <= 1e-12).all()


def test_approximate_jobs_stay_within_their_bounds(spark):
    rows = heldout.scored_rows(spark, SMALL).toPandas()
    exact = {r["run_id"]: r["auc"] for r in heldout.oof_overall_metrics(spark, SMALL).collect()}
    for r in heldout.approx_auc_by_run(spark, SMALL).collect():
        assert r["auc"] == pytest.approx(exact[r["run_id"]], abs=heldout.AUC_TOLERANCE)
    rows["score"] = rows["y_proba"].where(rows["dataset"] == "sensor_train", rows["y_pred"])
    for r in heldout.score_quantiles_by_run(spark, SMALL).collect():
        own = rows["score"][rows["run_id"] == r["run_id"]].dropna()
        for share, value in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert (own < value).mean() <= share + 1e-9 and (own <= value).mean() >= share - 1e-9
    for r in heldout.approx_distinct_rows_by_run(spark, SMALL).collect():
        distinct = (rows["run_id"] == r["run_id"]).sum()
        assert distinct <= r["raw_rows"] and abs(r["distinct_rows"] - distinct) <= 0.05 * distinct

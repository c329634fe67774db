"""Jobs that combine, explain or submit fold models, on small inputs checked with NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from foldcraft.operators.presets import fit_preset
from foldcraft.operators.training_set import prepare
from foldcraft.plans import classes, cv, submissions
from foldcraft.plans.stored_models import MissingFoldError, predict_from_store
from foldcraft.sources.store import ModelStore
from foldcraft.sources.tables import SENSOR_READINGS, SPECIMEN_MEASURES, read_table
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def normal_posteriors(train, labels, rows, n_classes):
    """Gaussian naive Bayes posteriors, straight from the densities."""
    noise = 1e-9 * train.var(axis=0).max()
    joint = []
    for c in range(n_classes):
        own = train[labels == c]
        spread = own.var(axis=0) + noise
        joint.append(np.log(len(own) / len(train)) - 0.5 * (
            np.log(2 * np.pi * spread) + (rows - own.mean(axis=0)) ** 2 / spread).sum(axis=1))
    joint = np.exp(np.array(joint) - np.max(joint, axis=0))
    return (joint / joint.sum(axis=0)).T


def test_runs_share_a_store(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    first = cv.train_run(spark, SMALL, 1005, store).collect()
    assert len(first) == 5 and len(cv.cv_nb_clf(spark, SMALL, out_dir=store.root).collect()) == 5
    assert sorted(cv.train_run(spark, SMALL, 1005, store).collect()) == sorted(first)
    other = store.for_run("other")                  # same preset and version, one feature less
    ts = prepare(read_table(spark, SMALL, "sensor_train"), SENSOR_READINGS[:4], "failed", 5)
    cv.cross_validate(spark, ts, "nb_clf", ["auc"], other)
    test = read_table(spark, SMALL, "sensor_test")
    mean = {run: predict_from_store(spark, store.root, test, "nb_clf", "v1", run=run)
            .agg(F.avg("target")).first()[0] for run in (None, "other")}
    assert mean[None] != mean["other"]


def test_submission_of_a_run_matches_numpy(spark, tmp_path):
    got = submissions.train_and_submit_run(spark, SMALL, out_dir=str(tmp_path)).toPandas()
    ts = prepare(read_table(spark, SMALL, "sensor_train"), SENSOR_READINGS, "failed", 5)
    rows = ts.rows.toPandas()
    test = read_table(spark, SMALL, "sensor_test").toPandas()
    x = test[SENSOR_READINGS].to_numpy(float)
    want = np.mean([normal_posteriors(
        part[SENSOR_READINGS].to_numpy(), part["failed"].to_numpy(), x, 2)[:, 1]
        for part in (rows[rows["kfold"] != f] for f in range(5))], axis=0)
    assert len(got) == len(test) and got["target"].isna().sum() == np.isnan(want).sum()
    assert np.allclose(np.sort(got["target"].dropna()), np.sort(want[~np.isnan(want)]), atol=1e-9)


def test_bad_runs_are_refused(spark, tmp_path):
    with pytest.raises(cv.InvalidRunError):
        submissions.train_and_submit_run(spark, SMALL, 1021, str(tmp_path))
    with pytest.raises(MissingFoldError):           # the run trains one fold only
        submissions.train_and_submit_run(spark, SMALL, 1014, str(tmp_path))


def test_a_class_that_a_fold_lacks_gets_zero(spark):
    rows = [(i, float(i), "abc"[i // 10]) for i in range(30)]
    table = spark.createDataFrame(rows, "id long, x double, y string")
    ts = prepare(table, ["x"], "y", 5, stratify=False)     # the last fold holds most of "c"
    params = [p for p in fit_preset("nb_clf", ts).extra["params"] if p[1] != 2]
    p = ts.rows.select(classes.class_posteriors(params, 0, 3).alias("p")).collect()
    assert all(r["p"][2] == 0 and abs(sum(r["p"]) - 1) < 1e-9 for r in p)


def test_adversarial_validation_notices_a_shift(spark, tmp_path):
    for name in ("specimen_train", "specimen_test"):
        table = read_table(spark, SMALL, name)
        if name == "specimen_test":
            table = table.withColumn("length_mm", F.col("length_mm") + 1000)
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    shifted = cv.adversarial_validation_specimen(spark, str(tmp_path)).collect()
    assert [r["auc"] for r in shifted] == [1.0] * 5
    alike = cv.adversarial_validation_specimen(spark, SMALL).collect()
    assert len(alike) == 5 and all(0.35 < r["auc"] < 0.65 for r in alike)
    kept = sum(read_table(spark, SMALL, name).select("id", *SPECIMEN_MEASURES).distinct().dropna().count()
               for name in ("specimen_train", "specimen_test"))
    assert all(r["n_train"] + r["n_valid"] == kept for r in alike)

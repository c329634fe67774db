"""Stored folds of several presets, missing columns and rows with nulls."""

import math

import pytest
from pyspark.sql import functions as F

from foldcraft.functions.metrics import evaluate
from foldcraft.operators.folds import kfold_stratified
from foldcraft.plans import cv, stored_models
from foldcraft.sources.tables import read_table


def test_presets_share_a_store(spark, sf_dir, tmp_path):
    out = str(tmp_path / "store")
    first = cv.cv_nb_clf(spark, sf_dir, out_dir=out).orderBy("fold").collect()
    assert len(cv.cv_logistic_clf(spark, sf_dir, out_dir=out).collect()) == 5
    assert cv.cv_nb_clf(spark, sf_dir, out_dir=out).orderBy("fold").collect() == first
    test = read_table(spark, sf_dir, "sensor_test")
    scores = stored_models.predict_from_store(spark, out, test, "nb_clf", "v1").collect()
    assert len(scores) == test.count()
    assert all(r.target is None or 0 <= r.target <= 1 for r in scores)
    assert len({r.target for r in scores}) > 10


def test_missing_feature_is_named(spark, sf_dir, tmp_path):
    for name in ("fold_models", "fold_trees", "sensor_test"):
        table = spark.read.parquet(f"{sf_dir}/{name}.parquet")
        table.drop("torque_nm").write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(stored_models.MissingFeatureError, match="torque_nm"):
        stored_models.predict_submission_csv(spark, str(tmp_path), out_dir=str(tmp_path / "out"))


def test_null_scores_have_no_log_loss(spark):
    rows = spark.createDataFrame([(1.0, 1.0, 0.9), (1.0, None, None)],
                                 "y_true double, y_pred double, y_proba double")
    assert abs(evaluate(rows, ["logloss"]).first()["logloss"] + math.log(0.9)) < 1e-12


def test_null_class_keeps_its_rows(spark):
    rows = spark.range(40).select("id", F.when(F.col("id") % 4 > 0, F.col("id") % 2).alias("y"))
    folds = kfold_stratified(rows, "y", 5).groupBy("kfold").count().collect()
    assert sorted(r["count"] for r in folds) == [8] * 5

"""Stacked models: a second level learns to weigh the scores of several presets.

Second-level features are held-out scores: each row was scored by a model that had not
trained on its fold.  Both levels' fold models lie in one store, the second level as the
run ``stack``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.metrics import evaluate
from foldcraft.operators.training_set import TrainingSet
from foldcraft.plans.cv import K, SENSOR, cross_validate, open_store, training_set
from foldcraft.plans.stored_models import predict_from_store
from foldcraft.sources.csv import write_submission_csv
from foldcraft.sources.store import ModelStore, scratch_dir
from foldcraft.sources.tables import read_table

FIRST_LEVEL = ("gradientboost_clf", "logistic_clf", "nb_clf")
SECOND_LEVEL = "logistic_clf"
STACK = "stack"


def second_level_set(heldout: DataFrame, models: tuple[str, ...], k: int) -> TrainingSet:
    """Training set whose features are the held-out scores of ``models`` for each row."""
    scores = [F.max(F.when(F.col("model") == m, F.col("y_proba"))).alias(m) for m in models]
    rows = heldout.where(F.col("model").isin(*models)).groupBy(
        F.col("row_id").alias("id"), F.col("fold").cast("int").alias("kfold"),
        F.col("y_true").alias("label")).agg(*scores)
    return TrainingSet(rows=rows.persist(), features=list(models), label="label", k=k, task="binary")


def stack_models(spark: SparkSession, ts: TrainingSet, store: ModelStore,
                 models: tuple[str, ...] = FIRST_LEVEL) -> DataFrame:
    """Fit both levels and return AUC and log loss of each preset and the stack per fold."""
    rows = ts.rows
    for preset in models:
        ts.rows = rows.persist()
        cross_validate(spark, ts, preset, ["auc", "logloss"], store)
    level = second_level_set(store.heldout(), models, ts.k)
    stack = store.for_run(STACK)
    cross_validate(spark, level, SECOND_LEVEL, ["auc", "logloss"], stack)
    columns = ["fold", "model", "y_true", "y_pred", "y_proba"]
    scores = store.heldout().where(F.col("model").isin(*models)).select(*columns).union(
        stack.heldout().withColumn("model", F.lit(STACK)).select(*columns))
    return evaluate(scores, ["auc", "logloss"], by=["fold", "model"], count_col="n_valid").select(
        F.col("fold").cast("int"), "model", "n_valid", "auc", "logloss")


def predict_stack(spark: SparkSession, table: DataFrame, store: ModelStore, k: int,
                  models: tuple[str, ...] = FIRST_LEVEL, id_col: str = "id") -> DataFrame:
    """``id`` and ``target``: the stored stack's probability for every row of ``table``.

    Each preset's score is the mean over its fold models; the target is the mean of the
    second-level models' probabilities.  It is null where a feature is.
    """
    for preset in models:
        keep = table.columns
        table = predict_from_store(spark, store.root, table, preset, "v1", k, keep,
                                   run=store.run).withColumnRenamed("target", preset)
    return predict_from_store(spark, store.root, table, SECOND_LEVEL, "v1", k, [id_col], run=STACK)


def stack_sensor_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stack boosted trees, logistic regression and naive Bayes on machine failures.

    Writes the stack's submission for the sensor test table beside the store.
    """
    out_dir = out_dir or scratch_dir(spark, "stack_sensor")
    store = open_store(spark, os.path.join(out_dir, "models"), "stack_sensor")
    result = stack_models(spark, training_set(spark, data_dir, *SENSOR, K), store)
    target = predict_stack(spark, read_table(spark, data_dir, "sensor_test"), store, K)
    write_submission_csv(spark, target, os.path.join(out_dir, "submission_stack"))
    return result

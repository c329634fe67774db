"""From a submitted run to its submission file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from foldcraft.plans.cv import train_run
from foldcraft.plans.stored_models import predict_from_store
from foldcraft.sources.csv import write_submission_csv
from foldcraft.sources.store import ModelStore, scratch_dir
from foldcraft.sources.tables import read_table

TEST_TABLES = {"sensor_train": "sensor_test", "specimen_train": "specimen_test"}


def train_and_submit_run(spark: SparkSession, data_dir: str, run_id: int = 1005,
                         out_dir: str | None = None) -> DataFrame:
    """Fit and store a run's fold models, load them back and score the run's test table.

    Returns the submission read back from its CSV file: ``id`` and ``target``, the mean of
    the fold scores, for every test row.  Invalid settings fail before any training, and a
    fold without a stored model or a feature that the test table lacks fails by name.
    """
    out_dir = out_dir or scratch_dir(spark, f"submit_{run_id}")
    store = ModelStore(spark, os.path.join(out_dir, "models"))
    train_run(spark, data_dir, run_id, store)
    run = read_table(spark, data_dir, "cv_runs").where(f"run_id = {int(run_id)}").first()
    test = read_table(spark, data_dir, TEST_TABLES[run["dataset"]])
    target = predict_from_store(spark, store.root, test, run["model"], run["version"],
                                run["n_folds"], run=run_id)
    return write_submission_csv(spark, target, os.path.join(out_dir, f"submission_run_{run_id}"))

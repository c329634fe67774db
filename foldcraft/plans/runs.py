"""Checks of submitted run settings, derived feature lists and restart planning.

Run settings are a small table; the training tables' schemas are metadata.
Both meet in Spark joins, so a batch of any size is checked in one plan and
no training data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldcraft.functions.metrics import METRICS
from foldcraft.operators.ranking import broadcast_if_small
from foldcraft.sources.tables import (TRAINING_TABLES, is_floating_type, is_numeric_type,
                                      read_table, spark_type_name)

# The eleven model presets a run may name (exact spelling).
PRESETS = ("randomforest_clf", "extratrees_clf", "gradientboost_clf", "xgboost_clf", "svm",
           "logistic_clf", "nb_clf", "randomforest_reg", "extratrees_reg",
           "gradientboost_reg", "xgboost_reg")

# Checks in the order they are applied; a run's reason is the first that fails.
CHECKS = ("unknown_model", "unknown_metric", "bad_n_folds", "bad_fold", "unknown_target",
          "task_mismatch", "bad_feature")

_CATALOG_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("numeric", T.BooleanType()),
    T.StructField("floating", T.BooleanType()),
])


def schema_catalog(spark: SparkSession, data_dir: str,
                   tables: tuple[str, ...] = TRAINING_TABLES) -> DataFrame:
    """(dataset, position, name, type, numeric, floating) of the training tables' columns."""
    rows = []
    for t in tables:
        for i, f in enumerate(read_table(spark, data_dir, t).schema.fields):
            rows.append((t, i, f.name, spark_type_name(f.dataType),
                         is_numeric_type(f.dataType), is_floating_type(f.dataType)))
    return F.broadcast(spark.createDataFrame(rows, _CATALOG_SCHEMA))


def run_feature_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the ordered feature columns it trains on: table columns minus target,
    kfold and the run's exclude list."""
    runs = read_table(spark, data_dir, "cv_runs").select("run_id", "dataset", "target", "exclude")
    cat = schema_catalog(spark, data_dir)
    has_target = cat.select("dataset", F.col("name").alias("target")).distinct()
    valid = runs.join(has_target, ["dataset", "target"], "left_semi")
    cols = valid.join(cat, "dataset", "inner").where(
        (F.col("name") != F.col("target")) & (F.col("name") != "kfold")
        & ~F.coalesce(F.array_contains("exclude", F.col("name")), F.lit(False)))
    # One row per (run, column): a small table; the window is per run.
    w = Window.partitionBy("run_id").orderBy("position")
    return cols.select("run_id", (F.row_number().over(w) - 1).cast("int").alias("position"),
                       "name", "type", "numeric")


def validate_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per submitted run: valid, or the first failed check as reason."""
    runs = read_table(spark, data_dir, "cv_runs")
    cat = schema_catalog(spark, data_dir)
    target_info = cat.select("dataset", F.col("name").alias("target"),
                             F.col("floating").alias("_target_float"))
    with_target = runs.join(target_info, ["dataset", "target"], "left")
    bad_feat = (runs.join(cat, "dataset", "inner")
                .where((F.col("name") != F.col("target"))
                       & ~F.coalesce(F.array_contains("exclude", F.col("name")), F.lit(False))
                       & ~F.col("numeric"))
                .select("run_id").distinct().withColumn("_bad_feature", F.lit(True)))
    j = with_target.join(bad_feat, "run_id", "left")
    is_reg = F.col("model").endswith("_reg")
    reason = (
        F.when(~F.col("model").isin(list(PRESETS)) | F.col("model").isNull(), "unknown_model")
        .when(F.col("eval_metric").isNull() | ~F.col("eval_metric").isin(list(METRICS)),
              "unknown_metric")
        .when(F.col("n_folds").isNull() | (F.col("n_folds") < 2), "bad_n_folds")
        .when(F.col("fold").isNotNull()
              & ((F.col("fold") < 0) | (F.col("fold") > F.col("n_folds") - 1)), "bad_fold")
        .when(F.col("_target_float").isNull(), "unknown_target")
        .when((is_reg & ~F.col("_target_float")) | (~is_reg & F.col("_target_float")),
              "task_mismatch")
        .when(F.coalesce(F.col("_bad_feature"), F.lit(False)), "bad_feature"))
    return j.select("run_id", reason.isNull().alias("valid"), reason.alias("reason"))


def folds_to_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partly stored run, the required folds whose model is not stored yet."""
    runs = read_table(spark, data_dir, "cv_runs").where(F.col("n_folds") >= 2)
    models = broadcast_if_small(
        read_table(spark, data_dir, "fold_models").select("model", "version", "fold"))
    started = runs.join(models.select("model", "version").distinct(), ["model", "version"],
                        "left_semi")
    required = F.when(F.col("fold").isNotNull(), F.array(F.col("fold"))) \
        .otherwise(F.sequence(F.lit(0), F.col("n_folds") - 1))
    need = started.select("run_id", "model", "version", F.explode(required).alias("fold"))
    return need.join(models, ["model", "version", "fold"], "left_anti") \
        .select("run_id", F.col("fold").cast("int"))


# Reference SQL (DuckDB dialect).

_CATALOG_SQL = """
cat AS (
  SELECT 'specimen_train' AS dataset, column_name AS name, column_type AS type,
         row_number() OVER () - 1 AS position FROM (DESCRIBE specimen_train)
  UNION ALL
  SELECT 'sensor_train', column_name, column_type, row_number() OVER () - 1
  FROM (DESCRIBE sensor_train)),
catn AS (SELECT *, type IN ('DOUBLE', 'FLOAT', 'INTEGER', 'BIGINT', 'SMALLINT', 'TINYINT')
                   OR type LIKE 'DECIMAL%' AS numeric,
                type IN ('DOUBLE', 'FLOAT') AS floating FROM cat)"""

FOLDS_TO_RESUME_SQL = """
WITH r AS (SELECT * FROM cv_runs WHERE n_folds >= 2
           AND (model, version) IN (SELECT model, version FROM fold_models)),
need AS (SELECT run_id, model, version, unnest(CASE WHEN fold IS NOT NULL THEN [fold]
                ELSE range(n_folds) END) AS f FROM r)
SELECT run_id, f::INT AS fold FROM need
WHERE NOT EXISTS (SELECT 1 FROM fold_models m WHERE m.model = need.model
                  AND m.version = need.version AND m.fold = need.f)"""

VALIDATE_RUN_CONFIGS_SQL = "WITH " + _CATALOG_SQL + """,
j AS (SELECT r.*, c.floating AS tf,
             EXISTS (SELECT 1 FROM catn x WHERE x.dataset = r.dataset AND x.name <> r.target
                     AND NOT list_contains(r.exclude, x.name) AND NOT x.numeric) AS badf
      FROM cv_runs r LEFT JOIN catn c ON c.dataset = r.dataset AND c.name = r.target),
v AS (SELECT run_id, CASE
  WHEN model NOT IN ('randomforest_clf', 'extratrees_clf', 'gradientboost_clf', 'xgboost_clf',
       'svm', 'logistic_clf', 'nb_clf', 'randomforest_reg', 'extratrees_reg',
       'gradientboost_reg', 'xgboost_reg') THEN 'unknown_model'
  WHEN eval_metric IS NULL OR eval_metric NOT IN ('accuracy', 'f1', 'precision', 'recall',
       'auc', 'logloss', 'rmse', 'rmsle') THEN 'unknown_metric'
  WHEN n_folds < 2 THEN 'bad_n_folds'
  WHEN fold IS NOT NULL AND (fold < 0 OR fold > n_folds - 1) THEN 'bad_fold'
  WHEN tf IS NULL THEN 'unknown_target'
  WHEN (suffix(model, '_reg') AND NOT tf) OR (NOT suffix(model, '_reg') AND tf)
       THEN 'task_mismatch'
  WHEN badf THEN 'bad_feature' END AS reason FROM j)
SELECT run_id, reason IS NULL AS valid, reason FROM v"""

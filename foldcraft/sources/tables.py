"""Declared schemas of the tables the library works on, and a reader for them.

Reading with a declared schema (instead of inferring it) keeps the plan stable
when a file is added with a drifted type, and lets the Parquet scan prune
columns and push filters down without a schema-merge pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SPECIMEN_MEASURES = ["length_mm", "width_mm", "height_mm", "mass_g", "flesh_g",
                     "organ_g", "shell_g"]
SENSOR_READINGS = ["air_temp_k", "process_temp_k", "speed_rpm", "torque_nm", "wear_min"]

SCHEMAS: dict[str, T.StructType] = {
    "specimen_train": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("Sex", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in SPECIMEN_MEASURES],
        T.StructField("age", T.DoubleType()),
        T.StructField("site", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("notes", T.StringType()),
    ]),
    "specimen_test": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("Sex", T.StringType()),
        T.StructField("width_mm", T.DoubleType()),
        T.StructField("length_mm", T.DoubleType()),
        T.StructField("height_mm", T.DoubleType()),
        T.StructField("shell_g", T.DoubleType()),
        T.StructField("mass_g", T.DoubleType()),
        T.StructField("flesh_g", T.DoubleType()),
        T.StructField("organ_g", T.DoubleType()),
        T.StructField("site", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "sensor_train": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("machine_type", T.StringType()),
        T.StructField("air_temp_k", T.DoubleType()),
        T.StructField("process_temp_k", T.DoubleType()),
        T.StructField("speed_rpm", T.IntegerType()),
        T.StructField("torque_nm", T.DoubleType()),
        T.StructField("wear_min", T.IntegerType()),
        T.StructField("failed", T.IntegerType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "sensor_test": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("machine_type", T.StringType()),
        T.StructField("torque_nm", T.DoubleType()),
        T.StructField("speed_rpm", T.IntegerType()),
        T.StructField("air_temp_k", T.DoubleType()),
        T.StructField("wear_min", T.IntegerType()),
        T.StructField("process_temp_k", T.DoubleType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "heldout_scores": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("y_true", T.DoubleType()),
        T.StructField("y_pred", T.DoubleType()),
        T.StructField("y_proba", T.DoubleType()),
        T.StructField("written_at", T.TimestampType()),
    ]),
    "cv_runs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("n_folds", T.IntegerType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("eval_metric", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("exclude", T.ArrayType(T.StringType())),
        T.StructField("submitted_at", T.TimestampType()),
    ]),
    "fold_models": T.StructType([
        T.StructField("model_file", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("task", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("n_trees", T.IntegerType()),
        T.StructField("saved_at", T.TimestampType()),
    ]),
    "fold_trees": T.StructType([
        T.StructField("model_file", T.StringType()),
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]),
}

# Training tables that runs may name, with the test table their models score.
TRAINING_TABLES = ("specimen_train", "sensor_train")
TEST_TABLE_FOR_TASK = {"binary": "sensor_test", "regression": "specimen_test"}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared types when known.

    Declared columns that the files lack are left out rather than read as null,
    so that a missing feature is noticed.
    """
    path = table_path(base_dir, name)
    found = spark.read.parquet(path)
    if name not in SCHEMAS:
        return found
    there = {c.lower() for c in found.columns}
    declared = T.StructType([f for f in SCHEMAS[name] if f.name.lower() in there])
    return spark.read.schema(declared).parquet(path)


def spark_type_name(dtype: T.DataType) -> str:
    """SQL name of a Spark type, e.g. DOUBLE, INT, TIMESTAMP, ARRAY<STRING>."""
    return dtype.simpleString().upper()


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                              T.FloatType, T.DoubleType, T.DecimalType))


def is_floating_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))

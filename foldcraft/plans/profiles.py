"""Data checks on the raw training tables before training.

Profiles are single-pass aggregations; the quarantine job lists every row
training leaves out (null features, further copies of exact repeats) so that
nothing is dropped silently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.sources.store import scratch_dir
from foldcraft.sources.tables import (SENSOR_READINGS, SPECIMEN_MEASURES, TRAINING_TABLES,
                                      read_table, spark_type_name)

FEATURES = {"specimen_train": SPECIMEN_MEASURES, "sensor_train": SENSOR_READINGS}


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, type, n_rows, n_null, n_distinct) for every column.

    One aggregation computes all counts; distinct counts are exact and compare
    strings exactly (case, spaces and the empty string all count).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count(F.col(c)).alias(f"_nn{i}"), F.count_distinct(F.col(c)).alias(f"_d{i}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.lit(spark_type_name(df.schema[c].dataType)).alias("type"),
                        F.col(f"_nn{i}").alias("_nn"), F.col(f"_d{i}").alias("_d"))
               for i, c in enumerate(df.columns)]
    long = wide.select("_rows", F.explode(F.array(*entries)).alias("e"))
    return long.select(
        F.lit(table_name).alias("table_name"), "e.column_name", "e.type",
        F.col("_rows").alias("n_rows"), (F.col("_rows") - F.col("e._nn")).alias("n_null"),
        F.col("e._d").alias("n_distinct"))


def column_profile_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, nulls and distinct values of every column of both training tables."""
    parts = [column_profile(read_table(spark, data_dir, t), t) for t in TRAINING_TABLES]
    return parts[0].unionByName(parts[1])


def summary_stats(df: DataFrame, table_name: str, features: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each feature (one pass)."""
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").alias("n"),
                        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                        F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
               for i, c in enumerate(features)]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.*")


def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each numeric feature of both training tables."""
    parts = [summary_stats(read_table(spark, data_dir, t), t, FEATURES[t])
             for t in TRAINING_TABLES]
    return parts[0].unionByName(parts[1])


def quarantined_rows(df: DataFrame, table_name: str, features: list[str]) -> DataFrame:
    """Rows training leaves out, with the reason: null_feature or repeat.

    A row with a null feature is listed for every copy.  Of each group of
    identical complete rows one stays and every further copy is a repeat; the
    groups are counted with one aggregation and the extra copies re-expanded.
    """
    null_any = F.lit(False)
    for c in features:
        null_any = null_any | F.col(c).isNull()
    nulls = df.where(null_any).select(F.lit(table_name).alias("table_name"), "id",
                                      F.lit("null_feature").alias("reason"))
    groups = df.where(~null_any).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") > 1)
    repeats = groups.select(F.lit(table_name).alias("table_name"), "id",
                            F.explode(F.array_repeat(F.lit("repeat"), (F.col("_n") - 1)
                                                     .cast("int"))).alias("reason"))
    return nulls.unionByName(repeats)


def quarantine_training_rows(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Rows of both training tables that training leaves out, written to a side table."""
    parts = [quarantined_rows(read_table(spark, data_dir, t), t, FEATURES[t])
             for t in TRAINING_TABLES]
    out = parts[0].unionByName(parts[1])
    path = os.path.join(out_dir or scratch_dir(spark, "quarantine"), "quarantined_rows")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("table_name", "id", "reason")


# Reference SQL (DuckDB dialect).

def _stats_sql(table: str, features: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS feature, count({c}) AS n, "
        f"avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev, "
        f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM {table}" for c in features)


FEATURE_SUMMARY_STATS_SQL = (_stats_sql("specimen_train", SPECIMEN_MEASURES) + " UNION ALL " +
                             _stats_sql("sensor_train", SENSOR_READINGS))


def _quarantine_sql(table: str, features: list[str]) -> str:
    null_any = " OR ".join(f"{c} IS NULL" for c in features)
    return f"""
SELECT '{table}' AS table_name, id, 'null_feature' AS reason FROM {table} WHERE {null_any}
UNION ALL
SELECT '{table}', id, 'repeat' FROM (
  SELECT id, row_number() OVER (PARTITION BY COLUMNS(*)) AS rn FROM {table}
  WHERE NOT ({null_any})) WHERE rn > 1"""


QUARANTINE_TRAINING_ROWS_SQL = (_quarantine_sql("specimen_train", SPECIMEN_MEASURES) +
                                " UNION ALL " + _quarantine_sql("sensor_train", SENSOR_READINGS))

_SPARK_TYPE_SQL = ("CASE column_type WHEN 'BIGINT' THEN 'BIGINT' WHEN 'INTEGER' THEN 'INT' "
                   "WHEN 'VARCHAR' THEN 'STRING' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'TIMESTAMP' "
                   "ELSE column_type END")


def _profile_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"(SELECT {_SPARK_TYPE_SQL} FROM (DESCRIBE {table}) WHERE column_name = '{c}') AS type, "
        f"count(*) AS n_rows, count(*) - count({c}) AS n_null, "
        f"count(DISTINCT {c}) AS n_distinct FROM {table}" for c in columns)


SPECIMEN_COLUMNS = ["id", "Sex", *SPECIMEN_MEASURES, "age", "site", "recorded_at", "notes"]
SENSOR_COLUMNS = ["id", "product_code", "machine_type", "air_temp_k", "process_temp_k",
                  "speed_rpm", "torque_nm", "wear_min", "failed", "logged_at"]
COLUMN_PROFILE_TRAINING_SQL = (_profile_sql("specimen_train", SPECIMEN_COLUMNS) + " UNION ALL "
                               + _profile_sql("sensor_train", SENSOR_COLUMNS))

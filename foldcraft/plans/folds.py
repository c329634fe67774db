"""Fold-assignment jobs over the raw training tables.

The specimen table has a floating-point target (age), so it gets contiguous
folds by ascending id; the sensor table has an integer target (failed), so it
gets stratified folds.  All rows count, exact repeats included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldcraft.operators import folds as fo
from foldcraft.sources.store import scratch_dir
from foldcraft.sources.tables import read_table

K = 5


def kfold_contiguous_specimen(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Specimen rows cut, by ascending id, into k consecutive near-equal folds."""
    rows = read_table(spark, data_dir, "specimen_train").select("id")
    return fo.kfold_contiguous(rows, k, "id").select("id", "kfold")


def kfold_stratified_sensor(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Sensor rows cut into k folds keeping failure-class shares."""
    rows = read_table(spark, data_dir, "sensor_train").select("id", "failed")
    return fo.kfold_stratified(rows, "failed", k, "id").select("id", "failed", "kfold")


def fold_balance_report(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Rows per (fold, class) after stratified folding, with the class's share of the fold."""
    folded = kfold_stratified_sensor(spark, data_dir, k)
    counts = folded.groupBy("kfold", "failed").agg(F.count(F.lit(1)).alias("n"))
    # (fold, class) pairs: a tiny table, so the per-fold window is cheap.
    total = F.sum("n").over(Window.partitionBy("kfold"))
    return counts.select("kfold", "failed", "n", (F.col("n") / total).alias("share"))


def table_profile_specimen(spark: SparkSession, data_dir: str, head: int = 5) -> DataFrame:
    """Row count, column count and the first rows by id of the specimen table."""
    table = read_table(spark, data_dir, "specimen_train")
    n_columns = len(table.columns)
    n_rows = table.count()
    first = table.select("id", "Sex", "age", "site").orderBy("id").limit(head)
    w = Window.orderBy("id")  # over at most `head` rows
    return first.select(
        F.row_number().over(w).cast("int").alias("pos"),
        F.lit(n_rows).cast("long").alias("n_rows"),
        F.lit(n_columns).cast("int").alias("n_columns"),
        "id", "Sex", "age", "site")


def fold_membership(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Each specimen row tagged with every fold model it trains (k - 1 rows per row)."""
    folded = kfold_contiguous_specimen(spark, data_dir, k)
    return fo.fold_membership(folded, k).select("id", "kfold", "train_for")


def split_for_fold(spark: SparkSession, data_dir: str, fold: int = 2, k: int = K) -> DataFrame:
    """Folded specimen rows tagged train or valid for one held-out fold."""
    folded = kfold_contiguous_specimen(spark, data_dir, k)
    return fo.split_roles(folded, fold, k).select("id", "kfold", "role")


def shuffled_kfold(spark: SparkSession, data_dir: str, k: int = K, seed: int = 42) -> DataFrame:
    """Folds assigned after a seeded shuffle of the rows, for both training tables.

    The shuffle orders rows by a seeded hash of their id (equal rows stay
    together); the specimen table then gets contiguous folds and the sensor
    table stratified folds, as for the unshuffled assignment.
    """
    spec = read_table(spark, data_dir, "specimen_train").select("id", "age")
    sens = read_table(spark, data_dir, "sensor_train").select("id", "failed")
    a = fo.assign_folds_shuffled(spec, "age", k, seed).select(
        F.lit("specimen_train").alias("table_name"), "id", "kfold")
    b = fo.assign_folds_shuffled(sens, "failed", k, seed).select(
        F.lit("sensor_train").alias("table_name"), "id", "kfold")
    return a.unionByName(b)


def _store_folded(spark: SparkSession, folded: DataFrame, name: str,
                  out_dir: str | None) -> DataFrame:
    path = os.path.join(out_dir or scratch_dir(spark, name), name)
    folded.write.mode("errorifexists").partitionBy("kfold").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select(*folded.columns)


def folded_specimen_train(spark: SparkSession, data_dir: str, k: int = K,
                          out_dir: str | None = None) -> DataFrame:
    """The specimen table with contiguous folds (float target), stored by kfold."""
    table = read_table(spark, data_dir, "specimen_train")
    folded = fo.assign_folds(table, "age", k, "id")
    return _store_folded(spark, folded, "folded_specimen_train", out_dir)


def folded_sensor_train(spark: SparkSession, data_dir: str, k: int = K,
                        out_dir: str | None = None) -> DataFrame:
    """The sensor table with stratified folds (integer target), stored by kfold."""
    table = read_table(spark, data_dir, "sensor_train")
    folded = fo.assign_folds(table, "failed", k, "id")
    return _store_folded(spark, folded, "folded_sensor_train", out_dir)


def approx_contiguous_folds(spark: SparkSession, data_dir: str, k: int = K,
                            accuracy: int = 100_000) -> DataFrame:
    """Id-range folds from approximate quantiles: one pass, no global sort.

    Cut points are the approximate i/k quantiles of id (rank error at most
    n / accuracy); a row's fold is the number of cut points below its id.
    """
    rows = read_table(spark, data_dir, "specimen_train").select("id")
    probs = [i / k for i in range(1, k)]
    cuts = rows.select(F.percentile_approx("id", probs, accuracy).alias("q")).first()["q"]
    fold = sum((F.col("id") > F.lit(c)).cast("int") for c in cuts)
    return rows.select("id", fold.cast("int").alias("kfold"))


# Reference SQL (DuckDB dialect) for the exact jobs above.

_CONTIGUOUS_SQL = """
r AS (SELECT *, (row_number() OVER (ORDER BY id) - 1) AS r, count(*) OVER () AS n
      FROM specimen_train),
c AS (SELECT *, n // {k} AS q, n % {k} AS m FROM r),
f AS (SELECT *, (CASE WHEN r < m * (q + 1) THEN r // (q + 1)
                      ELSE m + (r - m * (q + 1)) // q END)::INT AS kfold FROM c)"""

KFOLD_CONTIGUOUS_SPECIMEN_SQL = ("WITH " + _CONTIGUOUS_SQL.format(k=K) +
                                 "\nSELECT id, kfold FROM f")

FOLD_MEMBERSHIP_SQL = ("WITH " + _CONTIGUOUS_SQL.format(k=K) + """
SELECT id, kfold, t.g::INT AS train_for FROM f, range(5) AS t(g) WHERE t.g <> kfold""")

SPLIT_FOR_FOLD_SQL = ("WITH " + _CONTIGUOUS_SQL.format(k=K) + """
SELECT id, kfold, CASE WHEN kfold = 2 THEN 'valid' ELSE 'train' END AS role FROM f
WHERE kfold BETWEEN 0 AND 4""")

_STRATIFIED_SQL = """
cls AS (SELECT failed, min(id) AS first_id, count(*) AS n_c FROM sensor_train GROUP BY failed),
co AS (SELECT *, coalesce(sum(n_c) OVER (ORDER BY first_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o_c FROM cls),
alloc AS (SELECT failed, i, n_c // {k} + CASE WHEN ((i - o_c) % {k} + {k}) % {k} < n_c % {k}
                 THEN 1 ELSE 0 END AS size FROM co, range({k}) AS t(i)),
ends AS (SELECT failed, i, sum(size) OVER (PARTITION BY failed ORDER BY i) AS e, size FROM alloc),
rk AS (SELECT *, row_number() OVER (PARTITION BY failed ORDER BY id) - 1 AS r FROM sensor_train),
s AS (SELECT rk.*, ends.i::INT AS kfold FROM rk JOIN ends
      ON rk.failed = ends.failed AND rk.r >= ends.e - ends.size AND rk.r < ends.e)"""

KFOLD_STRATIFIED_SENSOR_SQL = ("WITH " + _STRATIFIED_SQL.format(k=K) +
                               "\nSELECT id, failed, kfold FROM s")

FOLD_BALANCE_REPORT_SQL = ("WITH " + _STRATIFIED_SQL.format(k=K) + """
SELECT kfold, failed, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY kfold) AS share
FROM s GROUP BY kfold, failed""")

TABLE_PROFILE_SPECIMEN_SQL = """
SELECT (row_number() OVER (ORDER BY id))::INT AS pos,
       (SELECT count(*) FROM specimen_train) AS n_rows, 13 AS n_columns, id, Sex, age, site
FROM (SELECT * FROM specimen_train ORDER BY id LIMIT 5)"""

FOLDED_SPECIMEN_TRAIN_SQL = ("WITH " + _CONTIGUOUS_SQL.format(k=K) + """
SELECT id, Sex, length_mm, width_mm, height_mm, mass_g, flesh_g, organ_g, shell_g, age, site,
       recorded_at, notes, kfold FROM f""")

FOLDED_SENSOR_TRAIN_SQL = ("WITH " + _STRATIFIED_SQL.format(k=K) + """
SELECT id, product_code, machine_type, air_temp_k, process_temp_k, speed_rpm, torque_nm,
       wear_min, failed, logged_at, kfold FROM s""")

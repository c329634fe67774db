"""Model store: fold models, their ordered feature lists and held-out scores.

Each run has tables of its own, so that runs of one preset and version can share a
store.  They are Parquet tables partitioned by (model, version, fold): storing one
fold replaces exactly that fold (dynamic partition overwrite), and a restarted run
can list the folds already stored.

Layout under ``root/run=<run>``::

    fold_models/   model_file, task, features, intercept, weights, n_trees, saved_at
    nb_params/     label, feature, prior, mean, variance
    manifest/      position, name
    heldout_scores/  (partitioned by model, version, run_id, fold)
    forests/model=<m>/version=<v>/fold=<f>/   grown trees, one row each
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldcraft.session import ensure_checkpoint_dir

MODEL_PARTITIONS = ["model", "version", "fold"]


def model_file_name(model: str, fold: int, version: str) -> str:
    """Stored model name: ``{model}_{fold}_{version}``."""
    return f"{model}_{fold}_{version}"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for outputs under the shared checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), "outputs", f"{name}-{uuid.uuid4().hex[:12]}")


def write_snapshot(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None,
                   keys: list[str] | None = None, version_col: str | None = None) -> DataFrame:
    """Write ``df`` as the next snapshot of table ``name`` and read it back.

    When ``keys`` and ``version_col`` are given and an earlier snapshot
    exists, the new rows are upserted into it (latest version per key wins),
    so writing the same rows twice leaves the table unchanged.
    """
    from foldcraft.operators.dedupe import latest_by_key

    root = os.path.join(out_dir or scratch_dir(spark, name), name)
    snaps = sorted(d for d in _list_dirs(spark, root) if re.fullmatch(r"snapshot=\d+", d))
    if snaps and keys and version_col:
        current = spark.read.parquet(os.path.join(root, snaps[-1]))
        df = latest_by_key(current.unionByName(df.select(*current.columns)), keys, version_col)
    number = int(snaps[-1].split("=")[1]) + 1 if snaps else 1
    target = os.path.join(root, f"snapshot={number:06d}")
    df.write.mode("error").parquet(target)
    return spark.read.parquet(target)


MODEL_ROW_SCHEMA = T.StructType([
    T.StructField("model_file", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("n_trees", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("fold", T.IntegerType()),
])


class ModelStore:
    """Fold models, feature manifests and held-out scores of one run.

    ``root`` may hold any number of runs; ``run`` names one, and is None for
    cross-validation that belongs to no submitted run.
    """

    def __init__(self, spark: SparkSession, root: str, run: int | str | None = None):
        self.spark = spark
        self.root = root
        self.run = run

    def for_run(self, run: int | str | None) -> ModelStore:
        """The tables of another run in the same store."""
        return ModelStore(self.spark, self.root, run)

    def path(self, table: str) -> str:
        return os.path.join(self.root, f"run={'none' if self.run is None else self.run}", table)

    # ---- writes -------------------------------------------------------------
    def save_model_rows(self, rows: DataFrame) -> None:
        """Store fold model rows (schema as :data:`MODEL_ROW_SCHEMA`), replacing folds."""
        out = rows.withColumn("saved_at", F.current_timestamp())
        _overwrite_partitions(out, self.path("fold_models"), MODEL_PARTITIONS)

    def save_table(self, name: str, rows: DataFrame) -> None:
        """Store a per-fold parameter table (e.g. naive Bayes parameters)."""
        _overwrite_partitions(rows, self.path(name), MODEL_PARTITIONS)

    def save_manifest(self, model: str, version: str, folds: list[int],
                      features: list[str]) -> None:
        """Store the ordered feature list beside each of ``folds``' models."""
        rows = [(model, version, f, i, name) for f in folds for i, name in enumerate(features)]
        df = self.spark.createDataFrame(
            rows, "model string, version string, fold int, position int, name string")
        _overwrite_partitions(df.select("position", "name", *MODEL_PARTITIONS),
                              self.path("manifest"), MODEL_PARTITIONS)

    def save_heldout(self, scores: DataFrame) -> None:
        """Store held-out scores (run_id, fold, row_id, y_true, y_pred, y_proba)."""
        out = scores.withColumn("written_at", F.current_timestamp())
        _overwrite_partitions(out, self.path("heldout_scores"), ["model", "version", "run_id", "fold"])

    # ---- reads --------------------------------------------------------------
    def _read(self, table: str) -> DataFrame | None:
        path = self.path(table)
        if not _path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path)

    def models(self) -> DataFrame | None:
        return self._read("fold_models")

    def manifest(self) -> DataFrame | None:
        return self._read("manifest")

    def table(self, name: str) -> DataFrame | None:
        return self._read(name)

    def heldout(self) -> DataFrame | None:
        return self._read("heldout_scores")

    def stored_folds(self, model: str, version: str) -> set[int]:
        """Folds of (model, version) whose model row, which is written last, is stored."""
        root = os.path.join(self.path("fold_models"), f"model={model}", f"version={version}")
        folds = set()
        for d in _list_dirs(self.spark, root):
            if d.startswith("fold="):
                folds.add(int(d.split("=", 1)[1]))
        return folds

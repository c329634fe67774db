"""Training sets for cross-validation: dedupe, drop incomplete rows, assign folds.

Every learner trains all K fold models in the same Spark jobs.  A row of fold g
trains every model f != g, so per-fold statistics are aggregated once per
``kfold`` and then combined over the other folds (sufficient statistics), or
rows contribute to K masked sums at once (iterative learners).  Rows are never
copied K-1 times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldcraft.operators.folds import assign_folds


@dataclass
class TrainingSet:
    """Kept training rows with ``kfold``, and what they were built from."""

    rows: DataFrame          # id, features..., label, kfold
    features: list[str]
    label: str
    k: int
    task: str                # "binary" or "regression"
    classes: list[str] | None = None    # names of text classes; a label is its class's place

    def fold_sizes(self) -> dict[int, int]:
        return {r["kfold"]: int(r["n"]) for r in
                self.rows.groupBy("kfold").agg(F.count(F.lit(1)).alias("n")).collect()}


def prepare(table: DataFrame, features: list[str], label: str, k: int,
            order_by: list[str] | None = None, stratify: bool | None = None,
            task: str | None = None) -> TrainingSet:
    """Keep id, features and label; count exact repeats once; drop rows with a null
    feature; assign folds (contiguous for a float label, stratified otherwise) in the order
    of ``order_by``, by default ``id``.

    Under the tables' promise that rows equal in id are copies, removing
    repeats over the projected columns equals removing exact repeats.  Text labels
    become their places among all classes in ascending order.
    """
    order_by = order_by or ["id"]
    cols = dict.fromkeys(["id", *order_by, *features, label])
    kept = table.select(*cols).dropDuplicates().dropna(subset=features)
    folded = assign_folds(kept, label, k, order_by, stratify=stratify)
    if task is None:
        from foldcraft.sources.tables import is_floating_type
        task = "regression" if is_floating_type(table.schema[label].dataType) else "binary"
    value, classes = F.col(label), None
    if isinstance(table.schema[label].dataType, T.StringType):
        classes = sorted(r[0] for r in kept.select(label).distinct().collect() if r[0] is not None)
        value = F.array_position(F.lit(classes), value) - 1
    rows = folded.select("id", *[F.col(c).cast("double").alias(c) for c in features],
                         value.cast("double").alias(label), "kfold")
    return TrainingSet(rows=rows, features=features, label=label, k=k, task=task, classes=classes)


def in_training(fold: int) -> Column:
    """Mask of rows that train fold ``fold``'s model."""
    return F.col("kfold") != F.lit(fold)

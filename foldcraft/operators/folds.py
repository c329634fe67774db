"""Cross-validation fold assignment, fold membership and train/valid splits.

Folds are unshuffled: rows are ordered by an explicit, unique-enough key
(file order is not a Spark concept).  A floating-point target gets contiguous
blocks; any other target gets stratified folds that keep class proportions.

A fold starts at a certain rank, so all it takes are the keys at these ranks.  They
come from counting rows per key and adding the counts up in order; then each row's fold
follows from comparing its key with them.  Whole rows are never sorted or shuffled.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcraft.operators.ranking import broadcast_if_small, join_on, prefix_sum_within
from foldcraft.sources.tables import is_floating_type


class FoldError(ValueError):
    """Raised for fold settings that cannot produce a valid split."""


def check_fold_count(k: int, n_rows: int) -> None:
    if k < 2:
        raise FoldError(f"number of folds must be at least 2, got {k}")
    if k > n_rows:
        raise FoldError(f"cannot cut {n_rows} rows into {k} folds")


def kfold_contiguous(df: DataFrame, k: int, order_by: str | list[str] = "id",
                     fold_col: str = "kfold") -> DataFrame:
    """Cut rows, in ``order_by`` order, into ``k`` consecutive near-equal blocks.

    With n rows, q = n div k and m = n mod k, the first m folds hold q + 1 rows
    and the others q.  Every row keeps its columns and gains ``fold_col``.
    """
    check_fold_count(k, df.count())
    rows = df.withColumn("_class", F.lit(0))
    return _cut_classes(rows, "_class", 1, k, order_by, fold_col).drop("_class")


def kfold_stratified(df: DataFrame, label: str, k: int, order_by: str | list[str] = "id",
                     fold_col: str = "kfold") -> DataFrame:
    """Cut each class into ``k`` folds so that folds keep the class proportions.

    Classes are taken in order of first appearance in ``order_by`` order (not
    by value).  This differs from tiling each class separately, which would put
    every class's remainder into the first folds.
    """
    if k < 2:
        raise FoldError(f"number of folds must be at least 2, got {k}")
    sizes = df.groupBy(label).count()
    n_classes, few, most = sizes.agg(F.count("*"), F.count_if(F.col("count") < k),
                                     F.max("count")).first()
    if (most or 0) < k:
        raise FoldError(f"every class of {label!r} has fewer than {k} rows")
    if few:
        warnings.warn(f"{few} classes of {label!r} have fewer than {k} rows", stacklevel=2)
    return _cut_classes(df, label, n_classes, k, order_by, fold_col)


def _fold_starts(rows: Column, earlier: Column, k: int) -> Column:
    """Ranks at which folds 1 to k - 1 of a class start.

    After ``earlier`` rows of other classes, a class of n rows gives fold i n div k of
    them, and one more if (i - earlier) mod k < n mod k.
    """
    def longer(i: Column) -> Column:
        return F.pmod(i - earlier, F.lit(k)) < F.pmod(rows, F.lit(k))

    return F.transform(F.sequence(F.lit(1), F.lit(k - 1)), lambda i: i * F.floor(rows / k) + F.size(
        F.filter(F.sequence(F.lit(0), i - 1), longer)))


def _cut_classes(df: DataFrame, label: str, n_classes: int, k: int, order_by: str | list[str],
                 fold_col: str) -> DataFrame:
    """Add each row's fold within its class."""
    key = F.struct(*([order_by] if isinstance(order_by, str) else order_by))
    counts = df.groupBy(label, key.alias("_key")).agg(F.count("*").alias("_n"))
    keys = prefix_sum_within(counts, "_key", ["_n"], within=[label])
    classes = keys.groupBy(label).agg(F.min("_key").alias("_first"), F.sum("_n").alias("_rows"))
    classes = prefix_sum_within(classes, "_first", ["_rows"]).select(
        label, _fold_starts(F.col("_rows"), F.col("_rows_before"), k).alias("_starts"))
    # A fold starts at a key, after so many of the rows that share it.
    starts = join_on(keys, broadcast_if_small(classes, n_classes), [label]).select(label, "_key", F.explode(F.filter(
        F.transform("_starts", lambda s: s - F.col("_n_before")),
        lambda after: (after >= 0) & (after < F.col("_n")))).alias("_after"))
    cuts = starts.groupBy(label).agg(F.collect_list(F.struct("_key", "_after")).alias("_cuts")).checkpoint()
    rows = join_on(df.withColumn("_key", key), broadcast_if_small(cuts, n_classes), [label], "left")
    within = F.exists("_cuts", lambda c: (c["_key"] == F.col("_key")) & (c["_after"] > 0))
    number = F.row_number().over(Window.partitionBy(label, "_key").orderBy("_key")) - 1
    parts = [rows.where(~F.coalesce(within, F.lit(False))).withColumn("_copy", F.lit(0))]
    if cuts.where(F.exists("_cuts", lambda c: c["_after"] > 0)).head(1):
        parts.append(rows.where(within).withColumn("_copy", number))
    passed = F.size(F.filter("_cuts", lambda c: (c["_key"] < F.col("_key")) | (
        (c["_key"] == F.col("_key")) & (c["_after"] <= F.col("_copy")))))
    folded = [part.select(*df.columns, F.when(F.col("_cuts").isNull(), 0).otherwise(passed)
                          .cast("int").alias(fold_col)) for part in parts]
    return folded[0] if len(folded) == 1 else folded[0].union(folded[1])


def assign_folds(df: DataFrame, target: str, k: int, order_by: str | list[str] = "id",
                 fold_col: str = "kfold", stratify: bool | None = None) -> DataFrame:
    """Add ``fold_col``: contiguous folds for a float target, stratified otherwise.

    ``stratify`` overrides the choice made from the target's type.
    """
    if stratify is None:
        stratify = not is_floating_type(df.schema[target].dataType)
    if stratify:
        return kfold_stratified(df, target, k, order_by, fold_col)
    return kfold_contiguous(df, k, order_by, fold_col)


def shuffle_key(cols: list[str], seed: int) -> Column:
    """A seeded pseudo-random order key; equal rows get equal keys."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def assign_folds_shuffled(df: DataFrame, target: str, k: int, seed: int = 42,
                          key_cols: list[str] | None = None, fold_col: str = "kfold",
                          stratify: bool | None = None) -> DataFrame:
    """Assign folds after shuffling rows with ``seed`` (a seeded hash of ``key_cols``)."""
    key_cols = key_cols or ["id"]
    shuffled = df.withColumn("_shuffle", shuffle_key(key_cols, seed))
    out = assign_folds(shuffled, target, k, order_by=["_shuffle", *key_cols],
                       fold_col=fold_col, stratify=stratify)
    return out.drop("_shuffle")


def fold_map(k: int) -> dict[int, list[int]]:
    """For each held-out fold, the other folds that train its model."""
    return {f: [g for g in range(k) if g != f] for f in range(k)}


def fold_membership(df: DataFrame, k: int, fold_col: str = "kfold",
                    out_col: str = "train_for") -> DataFrame:
    """One row per (row, fold model it trains): every fold of 0..k-1 but its own."""
    others = F.array_remove(F.sequence(F.lit(0), F.lit(k - 1)), F.col(fold_col))
    in_range = F.col(fold_col).between(0, k - 1)
    return df.where(in_range).withColumn(out_col, F.explode(others))


def split_roles(df: DataFrame, fold: int, k: int, fold_col: str = "kfold",
                role_col: str = "role") -> DataFrame:
    """Tag rows 'valid' (held out) or 'train' for ``fold``; other rows are left out."""
    role = (F.when(F.col(fold_col) == F.lit(fold), F.lit("valid"))
            .when(F.col(fold_col).isin([g for g in range(k) if g != fold]), F.lit("train")))
    return df.withColumn(role_col, role).where(F.col(role_col).isNotNull())

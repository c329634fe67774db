"""Calibrated probabilities and decision thresholds from scores of any scale.

Both work on how many rows, and how many positives, each group has at each distinct
score, so hot scores and hot groups cost little.

* :func:`calibrate` is isotonic regression.  Its solution does not depend on the order
  in which neighbours that violate the order of means are pooled.  So tasks first pool
  ranges of scores apart, then each group's remaining blocks are pooled.
* :func:`best_thresholds` sweeps all thresholds of all folds at once by running counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldcraft.operators.ranking import in_range_parts, join_on, prefix_sum_within


def pool_violators(positives: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Blocks of neighbours whose shares of positives rise strictly from block to block.

    Returns an array of positives, rows and number of entries for each block.  Shares
    are compared exactly, as fractions.
    """
    blocks: list[tuple[int, int, int]] = []
    for p, n in zip(positives.tolist(), rows.tolist(), strict=True):
        size = 1
        while blocks and blocks[-1][0] * n >= p * blocks[-1][1]:
            before = blocks.pop()
            p, n, size = p + before[0], n + before[1], size + before[2]
        blocks.append((p, n, size))
    return np.array(blocks, np.int64).reshape(-1, 3)


def _score_counts(df: DataFrame, by: list[str], y: str, score: str) -> DataFrame:
    return (df.where(F.col(score).isNotNull()).groupBy(*by, score)
            .agg(F.count("*").alias("_n"), F.count_if(F.col(y) == 1).alias("_pos")))


def calibrate(df: DataFrame, by: list[str], y: str = "y_true", score: str = "y_proba",
              out: str = "calibrated") -> DataFrame:
    """Add the probability that ``y`` is 1, as a never falling function of the score.

    Of all such functions it has the least squared error over each group ``by``.  Rows
    without a score get null and have no influence.  A group's last step runs in one
    task: it holds one row for each step of the result, and n rows have at most about
    n ** (2/3) steps, as their shares are different fractions.
    """
    counted = in_range_parts(_score_counts(df, by, y, score), [*by, score])
    groups = [df.schema[c] for c in by]
    keys = [*groups, T.StructField("_part", T.LongType()), T.StructField("_block", T.LongType())]

    def pool_range(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_place")
        blocks = pool_violators(part["_pos"].to_numpy(), part["_n"].to_numpy())
        which = np.repeat(np.arange(len(blocks)), blocks[:, 2])
        return part.assign(_block=which, _pos=blocks[which, 0], _n=blocks[which, 1],
                           _first=np.diff(which, prepend=-1) > 0).drop(columns="_place")

    def pool_group(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values(["_part", "_block"])
        pooled = pool_violators(blocks["_pos"].to_numpy(), blocks["_n"].to_numpy())
        blocks[out] = np.repeat(pooled[:, 0] / pooled[:, 1], pooled[:, 2])
        return blocks[[*by, "_part", "_block", out]]

    ranges = counted.groupBy(*by, "_part").applyInPandas(pool_range, T.StructType([
        *keys, df.schema[score], T.StructField("_n", T.LongType()),
        T.StructField("_pos", T.LongType()), T.StructField("_first", T.BooleanType())]))
    steps = ranges.where("_first").groupBy(*by).applyInPandas(pool_group, T.StructType([
        *keys, T.StructField(out, T.DoubleType())]))
    values = join_on(ranges.select(*by, "_part", "_block", score), steps, [*by, "_part", "_block"])
    values = values.drop("_part", "_block").withColumnRenamed(score, "_score")
    return join_on(df.withColumn("_score", F.col(score)), values, [*by, "_score"], "left").drop("_score")


def best_thresholds(df: DataFrame, by: list[str], fold: str = "fold", y: str = "y_true",
                    score: str = "y_proba") -> DataFrame:
    """For each group and fold, the threshold with the best F1 over the group's other folds.

    Rows above a threshold count as positive.  Candidates are the other folds' scores; of
    equally good ones the largest wins.  A group's only fold has no row in the result.
    """
    counts = _score_counts(df, [*by, fold], y, score)
    all_folds = counts.groupBy(*by, score).agg(F.sum("_n").alias("_all"), F.sum("_pos").alias("_all_pos"))
    folds = counts.select(*by, fold).distinct()
    others = join_on(join_on(all_folds, folds, by), counts, [*by, fold, score], "left").select(
        *by, fold, score, (F.col("_all") - F.coalesce("_n", F.lit(0))).alias("_n"),
        (F.col("_all_pos") - F.coalesce("_pos", F.lit(0))).alias("_pos")).where("_n > 0")
    swept = prefix_sum_within(others, score, ["_n", "_pos"], within=[*by, fold])
    totals = others.groupBy(*by, fold).agg(F.sum("_n").alias("_rows"), F.sum("_pos").alias("_truths"))
    above = F.col("_rows") - F.col("_n_before") - F.col("_n")
    hits = F.col("_truths") - F.col("_pos_before") - F.col("_pos")
    f1 = F.when(above + F.col("_truths") > 0, 2 * hits / (above + F.col("_truths"))).otherwise(0.0)
    best = F.max(F.struct(f1.alias("f1"), F.col(score).alias("threshold")))
    return join_on(swept, totals, [*by, fold]).groupBy(*by, fold).agg(
        best["threshold"].alias("threshold"))

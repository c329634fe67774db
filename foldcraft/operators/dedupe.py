"""Upserts: keep the latest version of each keyed row.

A fold that is run again after a stop writes its rows a second time with a
later timestamp.  Keeping, per key, the row with the largest version column is
an aggregation (``max_by``) with partial aggregation on the map side, so a hot
run or fold does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                T.FloatType, T.DoubleType, T.DateType, T.TimestampType)


def latest_by_key(df: DataFrame, keys: list[str], version_col: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version_col``.

    Rows with equal key and version must be identical (exact repeats), which
    makes the choice unique; re-applying the result to itself changes nothing.
    """
    others = [c for c in df.columns if c not in keys]
    fixed = all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in others)
    if fixed:
        # One max_by per column keeps fixed-width buffers, so Spark can use
        # hash aggregation; rows tied on (key, version) are identical, so the
        # columns picked independently still come from one row.
        picked = df.groupBy(*keys).agg(
            *[(F.max(c) if c == version_col else F.max_by(F.col(c), F.col(version_col)))
              .alias(c) for c in others])
        return picked.select(*df.columns)
    # Variable-width columns: max_by over a struct keeps whole rows together.
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version_col)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]) \
        .select(*df.columns)


def latest_scores(heldout: DataFrame) -> DataFrame:
    """Held-out scores with one row per (run_id, fold, row_id), the latest written."""
    return latest_by_key(heldout, ["run_id", "fold", "row_id"], "written_at")

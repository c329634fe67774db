"""Distributed ranking and prefix sums without a single-partition window.

A window ordered over a whole table runs in one task.  Instead rows are dealt out by
ranges of the order key and written once.  Each range's total goes into a small table,
whose running sums say where the range starts; only the rest is worked out inside a
range.  Equal keys always fall into the same range, so ties stay next to each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldcraft.session import ensure_checkpoint_dir

# Largest small table (rows) the library broadcasts without further thought.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(small: DataFrame, n_rows: int | None = None,
                       limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``small`` only when its row count is known to be under ``limit``."""
    if n_rows is None:
        n_rows = small.count()
    return F.broadcast(small) if n_rows <= limit else small


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where null groups match like any other."""
    right = right.withColumnsRenamed({c: f"_k{i}" for i, c in enumerate(keys)})
    same = F.lit(True)
    for i, c in enumerate(keys):
        same = same & F.col(c).eqNullSafe(F.col(f"_k{i}"))
    return left.join(right, same, how).drop(*[f"_k{i}" for i in range(len(keys))])


def in_range_parts(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """``df`` sorted into ranges of ``order_cols`` and written once, with places.

    Adds ``_part``, numbered in order, and ``_place``, which rises by one from row to row
    of a part.  A written table keeps its partitions and their order, so both stay the
    same however often the result is read.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).checkpoint()
    return rows.withColumn("_place", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright("_place", 33))


def rank_within(df: DataFrame, order_cols: list[str], within: list[str] | None = None,
                rank_col: str = "_rank") -> DataFrame:
    """Add the 0-based rank of each row in ``order_cols`` order inside ``within`` groups.

    Rows with equal order values get consecutive ranks in unspecified order.
    """
    within = list(within or [])
    rows = in_range_parts(df, [*within, *order_cols])
    groups = rows.groupBy(*within, "_part").agg(F.min("_place").alias("_first"),
                                                F.count("*").alias("_n"))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = groups.select(*within, "_part", (
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"))
    return (join_on(rows, broadcast_if_small(starts), [*within, "_part"])
            .withColumn(rank_col, F.col("_place") + F.col("_start"))
            .drop("_part", "_place", "_start"))


def prefix_sum_within(df: DataFrame, order_col: str, value_cols: list[str],
                      within: list[str] | None = None, suffix: str = "_before") -> DataFrame:
    """Add, per row, the sums of ``value_cols`` over rows strictly before it.

    Rows are ordered by ``order_col`` inside ``within`` groups; ``order_col``
    should be unique inside a group (aggregate ties first).
    """
    within = list(within or [])
    rows = in_range_parts(df, [*within, order_col])
    totals = rows.groupBy(*within, "_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*within, "_part", *[
        F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}")
        for c in value_cols])
    inside = Window.partitionBy(*within, "_part").orderBy("_place").rowsBetween(
        Window.unboundedPreceding, -1)
    summed = join_on(rows, offsets, [*within, "_part"]).withColumns({
        f"{c}{suffix}": F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))
        for c in value_cols})
    return summed.drop("_part", "_place", *[f"_o_{c}" for c in value_cols])

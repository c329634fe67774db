"""Mixing sources to target token counts by entropy balancing.

Among all ways to weigh documents so that every source's tokens meet its
target, entropy balancing takes the one closest (in relative entropy) to the
documents' starting rates.  Its convex dual has one multiplier per source; the
solution tilts rates exponentially, ``rate = min(cap, start * exp(multiplier))``.
Newton steps on all multipliers at once are aggregations; the rates are then
rounded into whole copies.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldcraft.llm.text import named
from foldcraft.session import ensure_checkpoint_dir

MAX_COPIES = 3
TOLERANCE = 1e-6
MAX_STEPS = 60
#: Rounding carries its error through so many documents of a source in one task.
DOCS_PER_GROUP = 10_000
REPAIRS = 3


def weighted_targets(sources: DataFrame, weights: list[float],
                     max_copies: float = MAX_COPIES) -> DataFrame:
    """Share all tokens among sources by repeating ``weights``, within what they can give.

    ``sources`` has one row per source, with ``source`` and ``source_size``.
    Sources take their weights in code-point order, null last.  A target stops
    at ``max_copies`` times its source's size and what it leaves is shared by
    weight among the others.  Adds ``target``.
    """
    everything = Window.partitionBy(F.lit(0))
    weight = F.array(*[F.lit(float(w)) for w in weights])
    by_name = everything.orderBy(F.asc_nulls_last("source"))
    rows = sources.withColumn("weight", F.get(
        weight, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
    # Sources fill up in order of what they hold per weight.  If those before a
    # source are full, the rest share what is left at some level; that level rises
    # with each source that really fills up and falls after, so the largest holds.
    rows = rows.withColumn("full_at", F.col("source_size") * max_copies / F.col("weight"))
    filling = everything.orderBy("full_at", F.asc_nulls_last("source"))
    before = F.coalesce(F.sum(F.col("source_size") * max_copies).over(
        filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
    return (rows.withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("source_size") * float(max_copies),
                                          F.col("weight") * F.col("level")))
            .select("source", "source_size", "target"))


def _multipliers(cells: DataFrame, targets: DataFrame, max_copies: float) -> DataFrame:
    """Newton's method on the dual, for all sources at once.

    ``cells`` holds the tokens of each source and starting rate.  A step adds
    (target - tokens taken) / (tokens that still respond), held to steps of 2;
    it ends when every target that can be met is met.
    """
    state = targets.select("source", "target", F.lit(0.0).alias("tilt"))
    rate = F.col("start") * F.exp("tilt")
    taken = F.sum(F.col("tokens") * F.least(rate, F.lit(float(max_copies))))
    moving = F.sum(F.when(rate < max_copies, F.col("tokens") * rate).otherwise(0.0))
    for _ in range(MAX_STEPS):
        now = (cells.join(state, cells["source"].eqNullSafe(state["source"]))
               .groupBy(state["source"], "target", "tilt")
               .agg(taken.alias("taken"), moving.alias("moving")))
        gap = F.col("target") - F.col("taken")
        step = F.when(F.col("moving") > 0, gap / F.col("moving")).otherwise(
            F.when(gap < 0, -0.5).otherwise(0.0))
        state = now.select("source", "target", (F.col("tilt") + F.greatest(
            F.lit(-2.0), F.least(F.lit(2.0), step))).alias("tilt"),
            ((F.abs(gap) > TOLERANCE * F.greatest("target", F.lit(1.0))) & (step != 0))
            .alias("open")).checkpoint()
        if not state.where("open").head(1):
            # Sums of the same rows may differ in their last digits from run to run.
            return state.select("source", F.round("tilt", 9).alias("tilt"))
    raise RuntimeError(f"token targets not met after {MAX_STEPS} Newton steps")


def mix_sources(docs: DataFrame, targets: DataFrame, size_col: str = "size",
                source_col: str = "source", id_col: str = "doc_id",
                start_col: str | None = None, max_copies: int = MAX_COPIES) -> DataFrame:
    """Copies of each document that bring every source to its target.

    ``targets`` has one row per source: ``source`` (null for documents without
    one), ``source_size`` and ``target``, in the unit of ``size_col``.
    ``start_col`` may give starting rates (above 0); null and missing ones are
    1.  Returns ``doc_id, source, size, source_size, target, copies`` for every
    row of ``docs``.  Copies are 0 to ``max_copies``.  Null and zero sizes get
    none.  Documents of sources without target get none and a null target.
    The outcome depends on the rows alone, not on how they are partitioned.

    Rounding goes through a source's documents by size and hands its error on;
    then up to REPAIRS documents of each source, those that fit the remaining
    gap best, gain or lose a copy.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    start = F.coalesce(named(start_col).cast("double"), F.lit(1.0)) if start_col else F.lit(1.0)
    rows = docs.select(named(id_col).alias("doc_id"), named(source_col).alias("source"),
                       F.coalesce(named(size_col), F.lit(0)).cast("long").alias("size"),
                       start.alias("start")).checkpoint()
    cells = rows.groupBy("source", "start").agg(F.sum("size").cast("double").alias("tokens"),
                                                F.count("*").alias("n"))
    cells = cells.where("tokens > 0").checkpoint()
    groups = cells.groupBy("source").agg(F.ceil(F.sum("n") / DOCS_PER_GROUP).alias("groups"))
    tilts = _multipliers(cells, targets, max_copies)
    plan = (targets.withColumnRenamed("source", "name")
            .join(tilts.withColumnRenamed("source", "s"), F.col("name").eqNullSafe(F.col("s")), "left")
            .drop("s").join(groups, F.col("name").eqNullSafe(F.col("source")), "left")
            .drop("source").checkpoint())
    rated = (rows.join(plan, rows["source"].eqNullSafe(plan["name"]), "left").drop("name")
             .withColumn("rate", F.when((F.col("size") > 0) & F.col("tilt").isNotNull(), F.least(
                 F.lit(float(max_copies)), F.col("start") * F.exp("tilt"))).otherwise(0.0))
             .withColumn("group", F.pmod(F.xxhash64("doc_id"), F.coalesce("groups", F.lit(1)))))
    order = (Window.partitionBy("source", "group")
             .orderBy(F.desc("size"), F.xxhash64("doc_id"), "doc_id", "start"))
    upto = F.sum("rate").over(order.rowsBetween(Window.unboundedPreceding, 0))
    # A tiny shift keeps sums of whole rates from falling on either side of a step.
    copies = F.floor(upto + 0.5 + 1e-9) - F.floor(upto - F.col("rate") + 0.5 + 1e-9)
    mixed = rated.withColumn("copies", F.greatest(F.lit(0), F.least(
        F.lit(max_copies), F.when(F.col("rate") > 0, copies).otherwise(0))).cast("long"))
    mixed = mixed.select("doc_id", "source", "size", "source_size", "target", "copies").checkpoint()
    for _ in range(REPAIRS):
        mixed = _repaired(mixed, max_copies)
    return mixed


def _repaired(mixed: DataFrame, max_copies: int) -> DataFrame:
    """Give or take one copy in each source where that brings it nearer to its target."""
    gaps = (mixed.where("target is not null").groupBy("source")
            .agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
            .withColumnRenamed("source", "name"))
    open_rows = mixed.join(gaps, mixed["source"].eqNullSafe(gaps["name"])).where(
        (F.col("size") > 0) & (F.col("size") < 2 * F.abs("gap")) &
        F.when(F.col("gap") > 0, F.col("copies") < max_copies).otherwise(F.col("copies") > 0))
    best = open_rows.groupBy("name").agg(
        F.min(F.struct(F.abs(F.abs("gap") - F.col("size")).alias("off"), "doc_id",
                       F.signum("gap").cast("long").alias("by"))).alias("best"))
    change = best.select("name", F.col("best.doc_id").alias("chosen"), F.col("best.by").alias("by"))
    return (mixed.join(change, mixed["source"].eqNullSafe(change["name"]) &
                       mixed["doc_id"].eqNullSafe(change["chosen"]), "left")
            .withColumn("copies", F.greatest(F.lit(0), F.least(
                F.lit(max_copies), F.col("copies") + F.coalesce("by", F.lit(0)))).cast("long"))
            .drop("name", "chosen", "by").checkpoint())

"""Near-duplicate vectors through a pivot-permutation index.

A sample of vectors serves as reference points (pivots).  Every vector is
described by its nearest pivots in order and entered in the inverted list of
each of them.  Vectors that share enough pivots meet in their lists and are
verified by cosine in double precision.  Long lists are split into blocks that
are compared pair by pair, so no task holds a whole long list, and equal
vectors travel as one.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.llm.components import components
from foldcraft.llm.text import named
from foldcraft.session import ensure_checkpoint_dir

MIN_COSINE = 0.95
#: Nearest pivots that describe a vector, and how many of them near vectors share.
NEAREST = 8
SHARED = 2
#: Pivots are PIVOTS_PER_ROOT times the root of the number of vectors, so that
#: finding them and searching their lists grow alike; at most MAX_PIVOTS.
PIVOTS_PER_ROOT = 4
MAX_PIVOTS = 8192
BLOCK_ROWS = 2048


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce((F.size(vector) == size) & finite &
                      F.exists(vector, lambda x: x != 0), F.lit(False))


def _apart(rows: np.ndarray, max_cosine: float) -> np.ndarray:
    """Rows of which no two have a cosine of ``max_cosine`` or more, taken in order.

    A dense group of vectors thus gets few pivots, which all its members share.
    """
    kept = np.empty_like(rows)
    count = 0
    for row in rows:
        if not count or (kept[:count] @ row).max() < max_cosine:
            kept[count] = row
            count += 1
    return kept[:count]


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each member's component under links ``a[i] - b[i]``."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _link_finder(min_cosine: float, width: int, nearest: int, shared: int):
    """Group function: verified links within one block pair of one pivot's list.

    A pair that shares several lists is taken up only in that of its lowest
    shared pivot.  Gives each linked vector how many rows it links to here and
    the smallest vector that its links reach.
    """

    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, rows, here = (table.column(c).to_numpy() for c in ("id", "rows", "block"))
        pivot, low, high = (table.column(c)[0].as_py() for c in ("pivot", "low", "high"))
        vectors = _unit(_matrix(table.column("vector"), width))
        near = _matrix(table.column("near"), nearest)
        left, right = np.flatnonzero(here == low), np.flatnonzero(here == high)
        names, place = np.unique(near, return_inverse=True)
        member = np.zeros((len(ids), len(names)), np.float32)
        np.put_along_axis(member, place.reshape(near.shape), 1, axis=1)
        lower = names < pivot
        in_common = member[left] @ member[right].T
        first_met = member[left][:, lower] @ member[right][:, lower].T == 0
        link = (in_common >= shared) & first_met
        link &= vectors[left] @ vectors[right].T >= min_cosine
        if low == high:
            link = np.triu(link, 1)
        a, b = np.nonzero(link)
        a, b = left[a], right[b]
        links = np.bincount(a, rows[b], len(ids)) + np.bincount(b, rows[a], len(ids))
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64),
                         "root": ids[_roots(len(ids), a, b)[linked]]})

    return find


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 min_cosine: float = MIN_COSINE, nearest: int = NEAREST,
                 shared: int = SHARED) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row of ``table``.

    Links join rows whose vectors have a cosine of at least ``min_cosine``;
    ``n_links`` counts a row's own, ``component_id`` is the smallest id that
    links reach, and ``kept`` marks the row that bears it.  The index may miss a
    few pairs that share under ``shared`` of their ``nearest`` pivots, never
    pairs of equal vectors; it finds none below the threshold.

    Vectors that are null, zero, or hold a null or non-finite component link with
    nothing.  Others link with those of their own length; each length has an index of its
    own.  Repeated rows count as rows of their own.  Null ids never name a component with
    others.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(table.sparkSession)
    rows = table.select(named(id_col).cast("long").alias("vec_id"),
                        named(vector_col).cast("array<double>").alias("vector"))
    width = F.coalesce(F.size("vector"), F.lit(-1))
    widths = sorted(r[0] for r in rows.select(width).distinct().collect()) or [0]
    found = [_near_vectors(rows.where(width == w), w, min_cosine, nearest, shared) for w in widths]
    return reduce(DataFrame.union, found)


def _near_vectors(rows: DataFrame, width: int, min_cosine: float, nearest: int,
                  shared: int) -> DataFrame:
    """:func:`near_vectors` for vectors of one length."""
    if width <= 0:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    rows = rows.withColumn("id", F.when(usable(F.col("vector"), width), F.xxhash64("vector")))
    classes = (rows.where("id is not null").groupBy("id")
               .agg(F.count("*").alias("rows"), F.min("vec_id").alias("first"),
                    F.first("vector").alias("vector"))).checkpoint()
    total = classes.count()
    wanted = min(MAX_PIVOTS, max(nearest, math.ceil(PIVOTS_PER_ROOT * math.sqrt(total))))
    sample = [r["vector"] for r in classes.orderBy("id").limit(wanted).select("vector").collect()]
    pivots = _apart(_unit(np.array(sample, np.float64)), min_cosine) if sample else np.zeros((0, 1))
    nearest = min(nearest, len(pivots))

    def describe(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                near = _unit(_matrix(part.column("vector"), width)) @ pivots.T
                order = np.argsort(-near, axis=1, kind="stable")[:, :nearest].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("rows"), part.column("vector"),
                     pa.ListArray.from_arrays(pa.array(np.arange(
                         0, order.size + 1, max(nearest, 1), dtype=np.int32)), pa.array(order.ravel()))],
                    ["id", "rows", "vector", "near"])

    described = (classes.select("id", "rows", "vector").mapInArrow(
        describe, "id long, rows long, vector array<double>, near array<int>"))
    listed = described.withColumn("pivot", F.explode("near"))
    # One number for each pivot, so the driver can hold them.
    sizes = np.ones(len(pivots) + 1, np.int64)
    for row in described.select(F.explode("near").alias("pivot")).groupBy("pivot").count().collect():
        sizes[row["pivot"]] = -(-row["count"] // BLOCK_ROWS)
    blocks = F.array(*[F.lit(1)]) if (sizes == 1).all() else F.lit(sizes.tolist())
    blocks = F.coalesce(F.get(blocks, F.col("pivot")), F.lit(1))
    listed = listed.withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    meetings = listed.withColumn("other", F.explode(F.sequence(
        F.lit(0), (F.col("blocks") - 1).cast("int")))).select(
        "id", "rows", "vector", "near", "pivot", "block", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))
    found = (meetings.groupBy("pivot", "low", "high").applyInArrow(
        _link_finder(min_cosine, width, nearest, min(shared, nearest)),
        "id long, links long, root long")).checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    whole = (classes.select("id", "rows", "first").join(links, "id", "left")
             .join(roots.withColumnRenamed("node", "id"), "id", "left")
             .withColumn("root", F.coalesce("root", "id")))
    names = whole.groupBy("root").agg(F.min("first").alias("component_id"))
    whole = whole.join(names, "root").select(
        "id", "component_id", (F.col("rows") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (rows.select("vec_id", "id").join(whole, "id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))

"""Hard negatives: rows of other labels that score almost as high as a positive.

Every anchor is compared with all rows, block by block.  Scores are inner products
of whole numbers and have to be exact, while fast matrix products work in single
precision.  So the products are taken modulo several small primes, whose remainders
single precision holds exactly, and the scores are put together from these by the
Chinese remainder theorem.  A first round finds each anchor's positives, a second one
the negatives whose scores lie in a window below each positive's.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcraft.llm.text import named

POSITIVES = 5
NEGATIVES = 5
#: Negatives score at least this share of the positive's score.
LEAST_SHARE = Fraction(4, 5)
ROWS_IN_BLOCK = 8192
ANCHORS_IN_BLOCK = 8192
#: Anchors of a block that are scored at once.
TILE = 256


def residue_primes(width: int, bound: int) -> list[int]:
    """Large primes whose product exceeds twice ``bound``, the greatest absolute score.

    They are small enough for a sum of ``width`` products of remainders to stay below
    2**24, up to which single precision holds every whole number.
    """
    chosen, product, p = [], 1, 2 * isqrt(((1 << 24) - 1) // max(width, 1)) + 1
    while product <= 2 * bound:
        if p < 3 or product * p >= 1 << 63:
            raise ValueError("scores do not fit 64-bit whole numbers")
        if all(p % d for d in range(3, isqrt(p) + 1, 2)):
            chosen.append(p)
            product *= p
        p -= 2
    return chosen


def _remainders(rows: np.ndarray, p: int) -> np.ndarray:
    """Remainders modulo ``p`` between -p/2 and p/2."""
    return ((rows + p // 2) % p - p // 2).astype(np.float32)


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two matrices of whole numbers."""
    bound = left.shape[1] * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    scores, product = np.zeros((len(left), len(right)), np.int64), 1
    for p in residue_primes(left.shape[1], bound):
        found = (_remainders(left, p) @ _remainders(right, p).T).astype(np.int64)
        # The multiple of the primes so far that also leaves the right remainder here.
        scores += (found - scores) % p * pow(product, -1, p) % p * product
        product *= p
    scores[scores > product // 2] -= product
    return scores


class _Block:
    """Ids, labels and vectors of one side of a block pair, one row for each id."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("id")
        ids = table.column("id").to_numpy()
        if (ids[1:] == ids[:-1]).any():
            rows = table.select(["label", "vector"]).to_pylist()
            order = sorted(range(len(ids)), key=lambda i: (ids[i], *rows[i].values()))
            firsts = [i for n, i in enumerate(order) if not n or ids[i] != ids[order[n - 1]]]
            table, ids = table.take(firsts), ids[firsts]
        self.table, self.ids = table, ids
        self.labels = table.column("label").to_numpy()
        self.vectors = (table.column("vector").combine_chunks().flatten()
                        .to_numpy(zero_copy_only=False).reshape(len(ids), -1))


def _best(scores: np.ndarray, fits: np.ndarray, number: int) -> np.ndarray:
    """Places of the highest scores among those that fit; ties go to the earlier place."""
    places = np.flatnonzero(fits)
    found = scores[places]
    if len(found) > number:
        high = found >= np.partition(found, -number)[-number]
        places, found = places[high], found[high]
    return places[np.argsort(-found, kind="stable")[:number]]


def _pair_scores(left: pa.Table, right: pa.Table):
    """Each anchor's place with its scores against all rows of the other block."""
    if not len(left) or not len(right):
        return
    anchors, rows = _Block(left), _Block(right)
    for start in range(0, len(anchors.ids), TILE):
        scores = exact_scores(anchors.vectors[start:start + TILE], rows.vectors)
        for i, line in enumerate(scores, start):
            yield anchors, i, rows, line


def hard_negatives(table: DataFrame, anchors: Column, id_col: str = "vec_id",
                   label_col: str = "label", vector_col: str = "vector",
                   positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_share: Fraction = LEAST_SHARE) -> DataFrame:
    """The hardest negatives of each anchor for each of its positives.

    ``anchors`` tells which rows are anchors.  An anchor's positives are the rows of its
    label that score highest with it, itself excepted; a positive's negatives are the
    highest rows of other labels that score at most as much as it and at least
    ``least_share`` of that.  Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank`` (of the negative, from 1), ``negative_id,
    positive_score, negative_score``.  Vectors hold whole numbers.  Rows where id, label
    or vector is null take no part.  Of rows that share an id, the one with the smallest
    label, then vector, counts.  Vectors are compared with those of their own length.
    An empty table, or one without anchors, gives an empty result.
    """
    rows = table.select(
        named(id_col).cast("long").alias("id"), named(label_col).alias("label"),
        named(vector_col).cast("array<long>").alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor")).dropna(subset=["id", "label", "vector"])
    rows = rows.withColumn("width", F.size("vector"))
    sizes = rows.agg(F.count("*"), F.count_if("anchor")).first()
    deal = [max(1, ceil(n / most)) for n, most in
            zip(sizes, (ROWS_IN_BLOCK, ANCHORS_IN_BLOCK), strict=True)]
    keys = ["width", "rows_block", "anchors_block"]
    own = [F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in deal]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in deal]
    tasks = 2 * deal[0] * deal[1]

    def pairs(asked: DataFrame, find, schema: str) -> DataFrame:
        """``find`` applied to every pair of a block of anchors and a block of rows."""
        others = rows.select(*[F.col(c).alias(c) for c in ("id", "label", "vector", "width")],
                             own[0].alias("rows_block"), every[1].alias("anchors_block"))
        asked = asked.withColumn("anchors_block", own[1]).withColumn("rows_block", every[0])
        return (asked.repartition(tasks, *keys).groupBy(*keys)
                .cogroup(others.repartition(tasks, *keys).groupBy(*keys))
                .applyInArrow(find, schema))

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros((0, 3), np.int64)]
        for anchor, i, other, scores in _pair_scores(left, right):
            fits = (other.labels == anchor.labels[i]) & (other.ids != anchor.ids[i])
            best = _best(scores, fits, positives)
            found.append(np.column_stack([np.full(len(best), anchor.ids[i]), other.ids[best],
                                          scores[best]]))
        return pa.table(list(np.concatenate(found).T), names=["id", "positive_id", "score"])

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros((0, 5), np.int64)]
        for anchor, i, other, scores in _pair_scores(left, right):
            differs = other.labels != anchor.labels[i]
            for positive in anchor.table.column("positives")[i].as_py():
                high = positive["score"]
                fits = differs & (scores <= high) & (scores >= ceil(least_share * high))
                best = _best(scores, fits, negatives)
                same = np.tile([anchor.ids[i], positive["positive_id"], high], (len(best), 1))
                found.append(np.column_stack([same, other.ids[best], scores[best]]))
        return pa.table(list(np.concatenate(found).T), names=[
            "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    asked = rows.where("anchor").drop("anchor")
    by_score = Window.partitionBy("id").orderBy(F.desc("score"), "positive_id")
    chosen = (pairs(asked, find_positives, "id long, positive_id long, score long")
              .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= positives)
              .groupBy("id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives")))
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("negative_score"), "negative_id")
    return (pairs(asked.join(chosen, "id"), find_negatives,
                  "anchor_id long, positive_id long, positive_score long, negative_id long, "
                  "negative_score long")
            .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))

"""Packing tokenised documents into as few training sequences as possible.

Which documents share a sequence depends on their lengths alone, and a sequence
holds a fixed number of tokens.  So the plan is made from the number of pieces of
each length, a table whose size does not grow with the corpus:

1. Linear grouping: long pieces, longest first, are cut into groups of equal
   number, and all lengths of a group are rounded up to its longest.
2. For these few sizes a linear program finds how often each configuration (how
   many pieces of each size fill a sequence) is used best.
3. Actual pieces take the places of their group.  What rounding up had left free
   is known then, and short pieces go where they fit best, longest first.

The plan gives every piece its sequence by its rank among the pieces of equal
length, which Spark works out without gathering a length in one task.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldcraft.llm.text import named, sliced, spare_name
from foldcraft.session import ensure_checkpoint_dir

CAPACITY = 2048
#: Pieces up to this share of a sequence are short: they fill gaps.
SHORT_SHARE = 1 / 3
#: Groups of equal number that long pieces are cut into.
GROUPS = 256
#: Steps of the linear program.  Any step leaves a valid plan, the last the best one.
MAX_STEPS = 4000
END_ID = 0
#: Characters that are tokenised at once.  No token goes on from another character to
#: white space, so texts can be cut there.
SLICE = 1 << 20
GAP = re.compile(r"(?<=\S)\s")
#: Split pattern and special token of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECE_SCHEMA = "piece int, start long, length long, ids binary"


def byte_encoding(rank_file: str):
    """Byte-level BPE vocabulary from a file of ``token rank`` lines."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def cut_documents(docs: DataFrame, encoding, capacity: int = CAPACITY, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Token ids of every document and a closing END_ID, in pieces that fit a sequence.

    Returns the id column, ``piece`` (from 0), ``start`` (the document's ids before
    the piece), ``length`` and ``ids`` (little-endian 32-bit integers).  Only
    documents longer than ``capacity`` are cut; their first piece is the short one.
    A null text counts as empty.  Repeated rows give pieces of their own, null ids
    are passed on, and other columns are left out.  Very long texts are tokenised in
    slices with the same result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoding)

    def cut(batches):
        coder = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, pieces = [], []
                for row, text in enumerate(part.column(1)):
                    ids = [coder.encode_to_numpy(s, allowed_special="all")
                           for s in sliced(text.as_py() or "", SLICE, GAP)]
                    ids = np.concatenate([*ids, [END_ID]]).astype("<u4")
                    start, end = 0, len(ids) % capacity or capacity
                    for piece in range(-(-len(ids) // capacity)):
                        rows.append(row)
                        pieces.append((piece, start, end - start, ids[start:end].tobytes()))
                        start, end = end, end + capacity
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())),
                     *(pa.array(values, kind) for values, kind in zip(
                         zip(*pieces, strict=True),
                         (pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True))],
                    ["id", "piece", "start", "length", "ids"])

    source = docs.select(named(id_col).alias("id"), named(text_col).cast("string"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(cut, f"id {id_type}, {PIECE_SCHEMA}").withColumnRenamed("id", id_col)


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size fill a sequence with the greatest worth."""
    before = np.arange(capacity + 1) - sizes[:, None]
    fits = before >= 0
    best, choices = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        gain = np.where(fits, best[before * fits] + worth[:, None], 0.0)
        choice = gain.argmax(axis=0)
        grown = gain[choice, np.arange(capacity + 1)]
        choices.append(np.where(grown > best + 1e-12, choice, -1))
        best = np.maximum(best, grown)
    taken, room = np.zeros(len(sizes), np.int64), capacity
    for choice in reversed(choices):
        if choice[room] >= 0:
            taken[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return taken


def best_configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int,
                        max_steps: int = MAX_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Configurations, as columns, and how often to use each to place ``wanted`` pieces.

    The linear program is solved by the simplex method; each step takes up the
    configuration that the present prices of sizes rate highest.
    """
    columns = np.diag(capacity // sizes).astype(float)
    uses = wanted / np.diag(columns)
    for _ in range(max_steps):
        prices = np.linalg.solve(columns.T, np.ones(len(sizes)))
        new = _best_configuration(sizes, np.maximum(prices, 0), capacity)
        if prices @ new <= 1 + 1e-9:
            break
        change = np.linalg.solve(columns, new.astype(float))
        with np.errstate(divide="ignore", invalid="ignore"):
            room = np.where(change > 1e-9, uses / change, np.inf)
        leaves = int(room.argmin())
        step = room[leaves]
        uses = np.maximum(uses - step * change, 0)
        uses[leaves], columns[:, leaves] = step, new
    return columns.astype(np.int64), uses


class PackingPlan:
    """Places of pieces by length and rank, from the number of pieces of each length."""

    def __init__(self, counts: np.ndarray, capacity: int = CAPACITY, groups: int = GROUPS):
        """``counts[n]`` is the number of pieces of length n, up to ``capacity``."""
        self.sequences, self._rows = 0, []
        self.capacity = capacity
        #: Runs of sequences (first, how many) by the room left in them.
        self._open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        #: Runs of ranks (first, how many) of each length that have no place yet.
        free = [[(0, int(n))] if n else [] for n in counts]
        self._place(capacity, 0, self._new(int(counts[capacity])), int(counts[capacity]), 1, 0)
        free[capacity] = []
        self._fill_configurations(counts, free, groups)
        for length in range(capacity - 1, 0, -1):
            for first, number in free[length]:
                self._fit_best(length, first, number)
        rows = np.array(sorted(self._rows), np.int64).reshape(-1, 5)
        self._keys = (rows[:, 0] << 48) + rows[:, 1]
        self._first, self._sequence, self._each, self._offset = rows[:, 1:].T

    def _new(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number

    def _place(self, length, rank, sequence, number, each, offset):
        """Put ``each`` pieces, from ``rank`` on, into each of ``number`` sequences."""
        if number:
            self._rows.append((length, rank, sequence, each, offset))

    def _fill_configurations(self, counts, free, groups):
        """Place long pieces by the best configurations of their groups' sizes."""
        least = int(self.capacity * SHORT_SHARE) + 1
        lengths = np.arange(self.capacity - 1, least - 1, -1)
        ends = np.cumsum(counts[lengths])
        total = int(ends[-1]) if len(ends) else 0
        if not total:
            return
        cuts = np.unique(np.arange(groups) * total // groups)
        sizes, at = np.unique(-lengths[np.searchsorted(ends, cuts, side="right")],
                              return_index=True)
        bounds = np.r_[cuts[at], total]
        columns, uses = best_configurations(-sizes, np.diff(bounds).astype(float), self.capacity)
        next_place = bounds[:-1].copy()
        for column, number in zip(columns.T, np.floor(uses + 1e-9).astype(np.int64), strict=True):
            number = int(min([number, *((bounds[1:] - next_place)[column > 0]
                                        // column[column > 0])]))
            if not number:
                continue
            firsts = []
            for group in np.repeat(np.arange(len(sizes)), column):
                firsts.append(int(next_place[group]))
                next_place[group] += number
            # Between these, every place of the configuration has pieces of one length.
            breaks = {0, number}
            for first in firsts:
                inside = ends[np.searchsorted(ends, first, side="right"):
                              np.searchsorted(ends, first + number, side="left")]
                breaks.update((inside - first).tolist())
            sequence, breaks = self._new(number), sorted(breaks)
            for low, high in zip(breaks[:-1], breaks[1:], strict=True):
                offset = 0
                for first in firsts:
                    i = int(np.searchsorted(ends, first + low, side="right"))
                    length, start = int(lengths[i]), int(ends[i - 1]) if i else 0
                    self._place(length, first + low - start, sequence + low, high - low, 1, offset)
                    offset += length
                self._open[self.capacity - offset].append((sequence + low, high - low))
        for length in lengths:
            free[length] = []
        for low, high in zip(next_place.tolist(), bounds[1:].tolist(), strict=True):
            while low < high:
                i = int(np.searchsorted(ends, low, side="right"))
                start, end = int(ends[i - 1]) if i else 0, min(high, int(ends[i]))
                free[lengths[i]].append((low - start, end - low))
                low = end

    def _fit_best(self, length: int, first: int, number: int):
        """Put pieces of one length where the least room is left, else in new sequences."""
        room = length
        while number:
            while room < self.capacity and not self._open[room]:
                room += 1
            if not self._open[room]:
                new = -(-number // (self.capacity // length))
                self._open[room].append((self._new(new), new))
            sequence, run = self._open[room].pop()
            # A sequence keeps the least room while pieces fit, so it takes all it can.
            each = min(room // length, number)
            used = min(run, number // each)
            self._place(length, first, sequence, used, each, self.capacity - room)
            self._open[room - each * length].append((sequence, used))
            if used < run:
                self._open[room].append((sequence + used, run - used))
            first, number = first + used * each, number - used * each

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given by length and rank among equal lengths."""
        row = np.searchsorted(self._keys, (length << 48) + rank, side="right") - 1
        after = rank - self._first[row]
        return (self._sequence[row] + after // self._each[row],
                self._offset[row] + after % self._each[row] * length)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS,
                length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Pieces of a sequence follow each other from offset 0 without gaps.  Repeated rows
    are pieces of their own.  Rows with a null length, or one outside 1 to
    ``capacity``, get null for both.  Columns already called ``sequence_id`` or
    ``offset`` are replaced; an empty table stays empty.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    row, part, rank, place = (spare_name(pieces, n) for n in ("_row", "_part", "_rank", "_place"))
    length = named(length_col).cast("long")
    # A written table keeps its partitions and their order, so these numbers stay.
    rows = pieces.withColumn(row, F.monotonically_increasing_id()).withColumn(
        part, F.shiftright(row, 33))
    counts = rows.where(length.between(1, capacity)).groupBy(
        part, length.alias("_length")).count()
    numbers = np.zeros(capacity + 1, np.int64)
    for r in counts.groupBy("_length").agg(F.sum("count").alias("n")).collect():
        numbers[r["_length"]] = r["n"]
    plan = pieces.sparkSession.sparkContext.broadcast(PackingPlan(numbers, capacity, groups))
    earlier = Window.partitionBy("_length").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(F.col(part).alias("_at"), "_length",
                           F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    among = Window.partitionBy(part, length).orderBy(row)
    ranked = rows.withColumn(rank, F.row_number().over(among) - 1)
    ranked = ranked.join(before, (ranked[part] == before["_at"]) & (length == before["_length"]),
                         "left")

    @F.arrow_udf("struct<sequence: long, offset: long>")
    def find(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        known = ranks.is_valid()
        sequence, offset = plan.value.places(*(c.fill_null(1).to_numpy() for c in (lengths, ranks)))
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)],
                                          ["sequence", "offset"], mask=pa.compute.invert(known))

    found = ranked.withColumn(place, find(length, F.col(rank) + F.col("_before")))
    return found.select(*[named(c) for c in pieces.columns],
                        F.col(place)["sequence"].alias("sequence_id"),
                        F.col(place)["offset"].alias("offset"))


def joined_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``length`` and its ``ids``, joined in order.

    ``packed`` is what :func:`pack_pieces` makes of pieces with ``ids``; rows without
    a place are left out.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (packed.where("sequence_id is not null").groupBy("sequence_id")
            .agg(F.sum("length").alias("length"), parts.alias("parts"))
            .select("sequence_id", "length",
                    F.aggregate("parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"]))
                    .alias("ids")))

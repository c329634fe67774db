"""Text likelihood by context-tree weighting over bytes.

A byte is coded as eight bits.  Each bit, given the bits before it in its byte,
has a tree of contexts: the last 0 to DEPTH bytes.  Every context estimates the
bit from its counts (Krichevsky-Trofimov), and a context's forecast mixes its
own estimate with that of the next longer context, weighted by how well either
would have coded the training texts.  A context that training never met leaves
the forecast to the shorter one.  The sum over a text's bits is its code length.

The model is a table with one value for each run of DEPTH + 1 bytes and grows
with the corpus, so tasks never hold all of it.  Documents are dealt into
blocks of bounded size; each block asks for the distinct keys that it needs and
gets their values by joins.  Word counts for a unigram baseline travel along.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.llm.text import hashes, named, texts_as_bytes
from foldcraft.session import ensure_checkpoint_dir

DEPTH = 5
END = b"\xff"  # never part of a UTF-8 text
BLOCK_BYTES = 24 << 20
SLICE = 1 << 20
WORD_FLAG = np.uint64(1 << 62)
#: Distinct keys that a task counts before it passes them on.
KEYS_IN_TASK = 1_000_000
#: Distinct byte runs that a task mixes contexts for, on average.
RUNS_IN_GROUP = 500_000


def byte_runs(text: bytes):
    """Runs of DEPTH + 1 bytes as integers, one for each byte and the end of a text."""
    padded = END * DEPTH + text + END + b"\0" * 7
    total = len(text) + 1
    for start in range(0, total, SLICE):
        count = min(SLICE, total - start)
        eight = np.ndarray(count, ">u8", padded, start, (1,))
        yield eight.astype(np.uint64) >> np.uint64(8 * (7 - DEPTH))


def word_keys(text: bytes) -> np.ndarray:
    words = text.split()
    return hashes(words, len(words)) >> np.uint64(2) | WORD_FLAG


def _counted(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    keys = np.concatenate([*keys, np.zeros(0, np.uint64)])
    keys.sort()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[starts], np.diff(np.r_[starts, len(keys)])


class _KeyCounts:
    """Counts of distinct keys over many texts, merged now and then."""

    def __init__(self):
        self.waiting: dict[bool, list[np.ndarray]] = {True: [], False: []}
        self.size, self.keys, self.counts = 0, np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, text: bytes, counts: bool) -> None:
        for keys in (*byte_runs(text), word_keys(text)):
            self.waiting[counts].append(keys)
            self.size += len(keys)
        if self.size > SLICE:
            self.merge()

    def merge(self) -> None:
        """Add waiting keys to the sorted ones, in place where a key is known."""
        for counts, waiting in self.waiting.items():
            keys, n = _counted(waiting)
            at = np.searchsorted(self.keys, keys)
            known = at < len(self.keys)
            known[known] = self.keys[at[known]] == keys[known]
            if counts:
                self.counts[at[known]] += n[known]
            at, keys, n = at[~known], keys[~known], n[~known]
            self.keys = np.insert(self.keys, at, keys)
            self.counts = np.insert(self.counts, at, n if counts else 0)
        self.waiting, self.size = {True: [], False: []}, 0


def _count_keys(batches):
    """Task function: training counts of all keys; 0 for keys of held-out texts only."""
    found = _KeyCounts()

    def result():
        found.merge()
        return pa.RecordBatch.from_arrays(
            [pa.array(found.keys.view(np.int64)), pa.array(found.counts)], ["key", "n"])

    for batch in batches:
        for text, held_out in zip(texts_as_bytes(batch.column("text")),
                                  batch.column("held_out").to_pylist(), strict=True):
            found.add(text.lower(), not held_out)
        if len(found.keys) > KEYS_IN_TASK:
            yield result()
            found = _KeyCounts()
    yield result()
    pa.default_memory_pool().release_unused()  # workers are used again


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving the argument up by 8."""
    low = sum(np.log(x + i) for i in range(8))
    x = x + 8
    return ((x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi)
            + 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5) - low)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to a sequence with these counts."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi)
            - _log_gamma(zeros + ones + 1.0))


def _own_weight(own: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight of a context's own estimate against longer contexts, and the log mixture."""
    mixture = np.logaddexp(own, longer) - math.log(2)
    return np.exp(own - math.log(2) - mixture), mixture


def _forecasts(table: pa.Table) -> pa.Table:
    """Mix contexts of 2 to DEPTH bytes, for all runs with some two-byte contexts.

    Gives each run the forecasts of its last byte's bits (-1 if training never
    met the two-byte context at that bit).  Rows with negative keys hold, for
    each last byte before, the log mixtures of its two-byte contexts summed up
    at each bit.
    """
    runs = table.column("key").to_numpy().astype(np.int64)
    n = table.column("n").to_numpy().astype(np.float64)
    last = runs & 255
    forecasts, mixtures = np.empty((len(runs), 8)), np.zeros(1 << 16)
    for j in range(8):
        node = (1 << j) | (last >> (8 - j))
        bit = (last >> (7 - j)) & 1
        forecast, longer, at_longer = None, None, None
        for depth in range(DEPTH, 1, -1):
            context = (runs >> 8) & ((1 << 8 * depth) - 1)
            ids, first, at = np.unique(context << 8 | node, return_index=True, return_inverse=True)
            ones = np.bincount(at, n * bit, len(ids))
            zeros = np.bincount(at, n * (1 - bit), len(ids))
            own = log_kt(zeros, ones)
            total = (zeros + ones)[at]
            estimate = (np.where(bit, ones[at], zeros[at]) + 0.5) / (total + 1)
            if forecast is None:
                mixture, mixed = own, estimate
            else:
                below = np.bincount(at[longer], mixture, len(ids))
                weight, mixture = _own_weight(own, below)
                mixed = np.where(forecast < 0, estimate,
                                 weight[at] * estimate + (1 - weight[at]) * forecast)
            forecast, longer = np.where(total > 0, mixed, -1.0), first
        forecasts[:, j] = forecast
        mixtures += np.bincount(ids & 0xFFFF, mixture, 1 << 16)
    keys = np.r_[runs, -1 - np.arange(256)]
    sizes = np.r_[np.full(len(runs), 8), np.full(256, 256)]
    return pa.table({"key": keys, "bits": pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)),
        pa.array(np.r_[forecasts.ravel(), mixtures]))})


def _short_contexts(pairs: np.ndarray, below: np.ndarray):
    """Weights and estimates of bit 1 for contexts of one byte and of none.

    ``pairs`` counts each byte after each byte; ``below`` holds the summed log
    mixtures of two-byte contexts at each bit.
    """
    def counts(table):
        ones, zeros = np.zeros(table.shape), np.zeros(table.shape)
        values = np.arange(256)
        for j in range(8):
            node, bit = (1 << j) | (values >> (8 - j)), (values >> (7 - j)) & 1
            for target, chosen in ((ones, bit == 1), (zeros, bit == 0)):
                np.add.at(target, (..., node[chosen]), table[..., chosen])
        return zeros, ones

    zeros, ones = counts(pairs)
    weight1, mixture = _own_weight(log_kt(zeros, ones), below)
    zeros0, ones0 = counts(pairs.sum(axis=0))
    weight0, _ = _own_weight(log_kt(zeros0, ones0), mixture.sum(axis=0))
    return (weight1, (ones + 0.5) / (zeros + ones + 1), zeros + ones > 0,
            weight0, (ones0 + 0.5) / (zeros0 + ones0 + 1))


def byte_model(counts: DataFrame) -> DataFrame:
    """Log10 probability of the last byte of each run in ``counts`` (``key``, ``n``).

    Runs are dealt to tasks by the last two bytes of their context, so that all
    longer contexts are whole within a task; the driver mixes the shorter ones,
    which are 65,536 numbers at most.
    """
    groups = min(1 << 16, counts.count() // RUNS_IN_GROUP + counts.sparkSession.sparkContext
                 .defaultParallelism)
    context = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    group = F.pmod(F.xxhash64(context), F.lit(groups)).alias("group")
    mixed = (counts.repartition(groups, group).groupBy(group).applyInArrow(
        _forecasts, "key long, bits array<double>")).checkpoint()
    pairs, below = np.zeros((256, 256)), np.zeros((256, 256))
    for row in (counts.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("pair"))
                .agg(F.sum("n").alias("n")).collect()):
        pairs[row["pair"] >> 8, row["pair"] & 255] = row["n"]
    nodes = (mixed.where("key < 0").select((-1 - F.col("key")).bitwiseAND(255).alias("byte"),
                                           F.posexplode("bits").alias("node", "value"))
             .groupBy("byte", "node").agg(F.sum("value").alias("value")))
    for row in nodes.collect():
        below[row["byte"], row["node"]] = row["value"]
    weight1, one1, met1, weight0, one0 = _short_contexts(pairs, below)

    def finish(batches):
        for batch in batches:
            runs = batch.column("key").to_numpy()
            longer = batch.column("bits").flatten().to_numpy().reshape(-1, 8)
            before, last, value = runs >> 8 & 255, runs & 255, np.zeros(len(runs))
            for j in range(8):
                node, bit = (1 << j) | (last >> (8 - j)), (last >> (7 - j)) & 1
                own = np.where(bit, one1[before, node], 1 - one1[before, node])
                weight = np.where(longer[:, j] < 0, 1.0, weight1[before, node])
                mixed1 = weight * own + (1 - weight) * longer[:, j]
                own = np.where(bit, one0[node], 1 - one0[node])
                weight = np.where(met1[before, node], weight0[node], 1.0)
                value += np.log10(weight * own + (1 - weight) * mixed1)
            yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(value)], ["key", "value"])

    return mixed.where("key >= 0").mapInArrow(finish, "key long, value double")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text by a model learned from those that are not held out.

    Texts are lower-cased (A to Z); null counts as empty.  Returns ``doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte``: tokens are words and one end of text, ``base_score`` is an
    add-one unigram model's log10 probability and ``score`` the context tree's.
    Rows whose ``held_out`` is null are trained on.  Repeated rows stay.  An
    empty table gives an empty result; without training texts all estimates
    are even.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(named(id_col).alias("doc_id"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.coalesce(named(text_col), F.lit("")).alias("text"))
    counts = (rows.select("held_out", "text").mapInArrow(_count_keys, "key long, n long")
              .groupBy("key").agg(F.sum("n").alias("n"))).checkpoint()
    is_word = F.col("key") >= int(WORD_FLAG)
    words = counts.where(is_word)
    size = rows.agg(F.sum(F.octet_length("text")), F.count_if(~F.col("held_out"))).first()
    blocks, ends = max(1, math.ceil((size[0] or 0) / block_bytes)), size[1]
    known = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    tokens, distinct = known[0] + ends, known[1] + (ends > 0)
    values = byte_model(counts.where(~is_word)).union(
        words.select("key", F.log10(F.col("n") + 1).alias("value")))

    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int")
    # Both uses of this shuffle read it whole, so that Spark runs it once.
    tasks = max(blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = rows.withColumn("block", block).repartition(tasks, "block")

    def ask(batches):
        found: dict[int, _KeyCounts] = {}
        for batch in batches:
            for text, where in zip(texts_as_bytes(batch.column("text")),
                                   batch.column("block").to_pylist(), strict=True):
                found.setdefault(where, _KeyCounts()).add(text.lower(), False)
        for where, keys in found.items():
            keys.merge()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys.keys), where, np.int32)),
                 pa.array(keys.keys.view(np.int64))], ["block", "key"])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # of the block before
        keys, values = (answers.column(c).to_numpy() for c in ("key", "value"))
        order = np.argsort(keys)
        keys, values = keys[order].view(np.uint64), values[order]
        del order
        end = math.log10(ends + 1)
        out = []
        for piece in texts.select(["text"]).to_batches(max_chunksize=256):
            for text in texts_as_bytes(piece.column("text")):
                text = text.lower()
                total = 0.0
                for runs in byte_runs(text):
                    runs.sort()
                    total += float(values[np.searchsorted(keys, runs)].sum())
                found = values[np.searchsorted(keys, np.sort(word_keys(text)))]
                count = len(found) + 1
                out.append((count, int((found > 0).sum()) + (ends > 0),
                            float(found.sum()) + end - count * math.log10(tokens + distinct + 1),
                            total, -total / math.log10(2) / (len(text) + 1)))
        columns = list(zip(*out, strict=True))
        return pa.table({
            "doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"),
            "n_tokens": pa.array(columns[0], pa.int64()), "n_known": pa.array(columns[1], pa.int64()),
            "train_tokens": pa.array([tokens] * len(out), pa.int64()),
            **{name: pa.array(columns[i], pa.float64())
               for i, name in ((2, "base_score"), (3, "score"), (4, "bits_per_byte"))}})

    answers = dealt.mapInArrow(ask, "block int, key long").join(values, "key")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, "
               "train_tokens long, base_score double, score double, bits_per_byte double")

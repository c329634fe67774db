"""Document quality from hashed n-grams.

Bytes' n-grams are hashed into a fixed number of buckets.  Two multinomials
over the buckets, one learned from trusted documents and one from the whole
corpus, give each n-gram a log-likelihood ratio; a document's score is the mean
over its n-grams.  Documents under a threshold go.  The threshold comes from
labelled documents, so a document's verdict depends on its text alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.llm.text import ASCII_SPACE, hashes, named, texts_as_bytes, window_hashes

BUCKETS = 1 << 16
GRAM_SIZES = (1, 2, 3, 4)
#: So many documents of either label are read at most, chosen by a hash of their id.
LABELLED_DOCS = 20_000
SLICE = 1 << 20
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
_NOT_WORD_CHARS = ASCII_SPACE.encode() + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray  # of each bucket
    threshold: float


def _gram_buckets(text: bytes):
    """Buckets of a text's n-grams, in slices so that long texts need little memory."""
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    for start in range(0, len(codes), SLICE):
        for n in GRAM_SIZES:
            part = codes[start:start + SLICE + n - 1]
            if len(part) >= n:
                key = part[:len(part) - n + 1] + np.uint32(n)
                for j in range(1, n):
                    key = key * np.uint32(0x01000193) ^ part[j:j + len(key)]
                yield (key * np.uint32(0x9E3779B1)) >> np.uint32(16)


def mean_ratio(text: bytes, ratios: np.ndarray) -> float:
    total, count = 0.0, 0
    for buckets in _gram_buckets(text):
        total += float(ratios[buckets].sum())
        count += len(buckets)
    return total / count if count else 0.0


def _labelled(labels: DataFrame, id_col: str, good_col: str, limit: int) -> DataFrame:
    """At most ``limit`` ids of either label, a size that can be broadcast."""
    rows = labels.select(named(id_col).alias("id"), (named(good_col) == 1).alias("good"))
    rows = rows.where("id is not null and good is not null")
    some = [rows.where(F.col("good") == good).orderBy(F.xxhash64("id"), "id").limit(limit)
            for good in (True, False)]
    return some[0].union(some[1]).dropDuplicates(["id"])


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", good_col: str = "quality",
                  labelled_docs: int = LABELLED_DOCS) -> QualityModel:
    """Learn bucket ratios and the threshold.

    The corpus multinomial counts every document, the trusted one those that
    ``labels`` marks with 1.  The threshold separates good from bad labelled
    documents best, halfway between the scores next to it; with one label only
    it lies just outside that label's scores.  Without labels it keeps all.
    """
    sample = _labelled(labels, id_col, good_col, labelled_docs).checkpoint()
    texts = docs.select(named(id_col).alias("id"), named(text_col).alias("text"))
    marked = texts.join(F.broadcast(sample), "id", "left").select("text", "good")

    def count(batches):
        found = np.zeros((2, BUCKETS), np.int64)
        waiting: tuple[list, list] = ([], [])

        def add(trusted: bool):
            if waiting[trusted]:
                n = np.bincount(np.concatenate(waiting[trusted]), minlength=BUCKETS)
                found[1] += n
                if trusted:
                    found[0] += n
                waiting[trusted].clear()

        for batch in batches:
            for text, good in zip(texts_as_bytes(batch.column("text")),
                                  batch.column("good").to_pylist(), strict=True):
                trusted = bool(good)
                waiting[trusted].extend(_gram_buckets(text))
                if sum(map(len, waiting[trusted][-4:])) > SLICE or len(waiting[trusted]) > 1000:
                    add(trusted)
        add(False)
        add(True)
        used = np.flatnonzero(found[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(found[0][used]), pa.array(found[1][used])],
            ["bucket", "trusted", "corpus"])

    counts = np.zeros((2, BUCKETS))
    for row in (marked.mapInArrow(count, "bucket int, trusted long, corpus long").groupBy("bucket")
                .agg(F.sum("trusted").alias("t"), F.sum("corpus").alias("c")).toLocalIterator()):
        counts[:, row["bucket"]] = row["t"], row["c"]
    share = np.log((counts + 1) / (counts.sum(axis=1, keepdims=True) + BUCKETS))
    ratios = (share[0] - share[1]).astype(np.float64)
    scored = texts.join(F.broadcast(sample), "id").select(
        "good", quality_score(F.col("text"), ratios).alias("score")).collect()
    return QualityModel(ratios, _threshold([(r["score"], r["good"]) for r in scored]))


def _threshold(scored: list[tuple[float, bool]]) -> float:
    """Cut with the highest sum of shares: good documents kept and bad ones dropped."""
    if not scored:
        return -np.inf
    scores, good = (np.array(x) for x in zip(*sorted(scored), strict=True))
    good = good.astype(bool)
    right = (np.r_[0, np.cumsum(~good)] / max(1, (~good).sum())
             - np.r_[0, np.cumsum(good)] / max(1, good.sum()))
    edges = np.r_[scores[0] - 1e-9, (scores[1:] + scores[:-1]) / 2, scores[-1] + 1e-9]
    right[1:-1][scores[1:] == scores[:-1]] = -np.inf
    return float(edges[int(right.argmax())])


def quality_score(text: Column, ratios: np.ndarray) -> Column:
    """Mean log-likelihood ratio of a text's n-grams; 0 for null and empty texts."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([mean_ratio(t, ratios) for t in texts_as_bytes(texts)], pa.float64())

    return score(text.cast("string"))


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated passages.

    A line counts if it has a word and equals an earlier one; a word counts if
    it lies in a run of REPEAT_WORDS words that the text holds at least twice.
    """
    words = text.split()
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip():
            seen.add(line)
    runs = window_hashes(hashes(words, len(words)), REPEAT_WORDS)
    covered = 0
    if len(runs) > 1:
        order = np.argsort(runs, kind="stable")
        same = runs[order][1:] == runs[order][:-1]
        again = np.zeros(len(runs), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        steps = np.zeros(len(words) + 1, np.int64)
        starts = np.flatnonzero(again)
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + REPEAT_WORDS, -1)
        covered = int((np.cumsum(steps) > 0).sum())
    return (len(words), len(text.translate(None, _NOT_WORD_CHARS)),
            len(text) - len(text.translate(None, SYMBOLS)), repeated_lines, covered)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def count_text(text: Column) -> Column:
    """:func:`text_counts` of each text as a struct; all zero for null."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        rows = [text_counts(t) for t in texts_as_bytes(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], pa.int64()) for i in range(len(COUNTS))], COUNTS)

    return count(text.cast("string"))

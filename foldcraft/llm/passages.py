"""Removal of passages that an earlier document holds, found by recompression.

A text's words are renamed round by round: runs of one symbol become a symbol,
then pairs of neighbours do, split by a hash of their names.  Names are hashes
of what they stand for, so all tasks give equal word sequences equal names
without a shared table, and only symbols near a sequence's ends depend on what
lies around it.  Every window of words is filed under one symbol that it wholly
determines.  Equal windows are thus filed alike; a shuffle on those symbols
brings them together and window hashes verify them.

Copies within a task's batch are settled before the shuffle: only the first
document with a window needs to travel, however many share it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.llm.text import hashes, mix, named, texts_as_bytes, window_hashes

WINDOW = 50
ROUNDS = 4
SLICE_WORDS = 1 << 20
#: Bytes of a window's hash that travel; its symbol tells it apart as well.
HASH_BYTES = 6
_NONE = np.uint64((1 << 64) - 1)


def _shifted(values: np.ndarray, by: int, fill) -> np.ndarray:
    out = np.empty_like(values)
    if by > 0:
        out[:by], out[by:] = fill, values[:-by]
    else:
        out[by:], out[:by] = fill, values[-by:]
    return out


def recompress(words: np.ndarray, rounds: int = ROUNDS):
    """Symbols of a word sequence after ``rounds``, with the words that decide each.

    Returns names, first deciding word and end of the deciding words, and in how many
    rounds each symbol was joined.  What lies beyond the sequence counts as deciding, too,
    so a symbol at either end reaches out of it.  Both bounds rise from symbol to symbol.
    """
    names, n = words, len(words)
    joined_in = np.zeros(n, np.uint64)
    low, high = np.arange(n), np.arange(1, n + 1)
    for step in range(rounds):
        if len(names) < 2:
            break
        # Runs: a run ends where its neighbours differ, so they decide it as well.
        low, high = _shifted(low, 1, -1), _shifted(high, -1, n + 1)
        starts = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        ends = np.r_[starts[1:], len(names)]
        size = (ends - starts).astype(np.uint64)
        names = np.where(size > 1, mix(names[starts], size), names[starts])
        low, high, joined_in = low[starts], high[ends - 1], joined_in[starts]
        # Pairs: a symbol of the first kind joins one of the second to its right.
        second = (mix(names, np.full(len(names), step, np.uint64)) & np.uint64(1)).astype(bool)
        joins = np.r_[~second[:-1] & second[1:], False]
        joined = _shifted(joins, 1, False)
        new_low = np.where(second, _shifted(low, 1, -1), low)
        new_high = np.where(second, high, _shifted(high, -1, n + 1))
        at = np.flatnonzero(joins)
        names = names.copy()
        names[at] = mix(names[at], names[at + 1])
        new_low[at], new_high[at] = low[at], high[at + 1]
        joined_in = joined_in.copy()
        joined_in[at] = np.maximum(joined_in[at], joined_in[at + 1]) + np.uint64(1)
        names, low, high, joined_in = (v[~joined] for v in (names, new_low, new_high, joined_in))
    return names, low, high, joined_in


def window_symbols(words: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """For each window, a symbol decided within it (all ones if there is none).

    Of the symbols joined in the most rounds it is the least.  These stand for many words
    and are rare, while a single frequent word would draw a fixed share of all windows.
    """
    names, low, high, joined_in = recompress(words)
    names = names >> np.uint64(3) | (np.uint64(7) - joined_in) << np.uint64(61)
    starts = np.arange(max(0, len(words) - width + 1))
    first = np.searchsorted(low, starts, "left")
    count = np.searchsorted(high, starts + width, "right") - first
    out, level, least = np.full(len(starts), _NONE), 1, names
    while True:
        here = np.flatnonzero((count >= level) & (count < 2 * level))
        out[here] = np.minimum(least[first[here]], least[first[here] + count[here] - level])
        level *= 2
        if level > len(names) or not (count >= level).any():
            return out
        least = np.minimum(least[:-(level // 2)], least[level // 2:])


def _segments(*columns: np.ndarray) -> np.ndarray:
    """Starts of runs in which the last column counts up and the others stay equal."""
    new = columns[-1][1:] != columns[-1][:-1] + 1
    for c in columns[:-1]:
        new |= c[1:] != c[:-1]
    return np.flatnonzero(np.r_[True, new])


FIELDS = ["symbol", "doc", "version", "start", "count", "hashes"]


def _file(symbol, doc, version, start, hashed=None) -> pa.RecordBatch | None:
    """Rows of consecutive windows under one symbol; without hashes if they are settled."""
    if not len(doc):
        return None
    at = _segments(symbol, doc, version, start)
    count = np.diff(np.r_[at, len(doc)])
    if hashed is None:
        blobs = pa.nulls(len(at), pa.binary())
    else:
        data = np.ascontiguousarray(hashed).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
        edges = (np.r_[at, len(doc)] * HASH_BYTES).astype(np.int32)
        blobs = pa.Array.from_buffers(pa.binary(), len(at),
                                      [None, pa.py_buffer(edges), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays(
        [pa.array(symbol[at].view(np.int64)), pa.array(doc[at]), pa.array(version[at]),
         pa.array(start[at].astype(np.int32)), pa.array(count.astype(np.int32)), blobs], FIELDS)


def _file_windows(width: int):
    """Task function: windows of all texts under their symbols."""

    def settle(parts):
        """File a slice's windows; later copies within the slice are known to go."""
        words = np.concatenate([p[0] for p in parts])
        sizes = [len(p[0]) for p in parts]
        doc, version, place = (np.repeat(np.array([p[i] for p in parts], np.int64), sizes)
                               for i in (1, 2, 3))
        place += np.arange(len(words)) - np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
        part = np.repeat(np.arange(len(parts)), sizes)
        hashed, symbol = window_hashes(words, width), window_symbols(words, width)
        whole = np.flatnonzero(part[:len(hashed)] == part[width - 1:])
        hashed, symbol = hashed[whole], symbol[whole]
        doc, version, place = doc[whole], version[whole], place[whole]
        if not len(whole):
            return
        symbol = np.where(symbol == _NONE, hashed, symbol)
        order = np.argsort(hashed, kind="stable")  # parts are in order of their documents
        ranked = hashed[order]
        starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        first = np.empty_like(doc)
        first[order] = np.repeat(doc[order][starts], np.diff(np.r_[starts, len(order)]))
        known = first < doc
        for batch in (_file(symbol[~known], doc[~known], version[~known], place[~known],
                            hashed[~known]),
                      _file(mix(doc.view(np.uint64), place.view(np.uint64) >> np.uint64(10))[known],
                            doc[known], version[known], place[known])):
            if batch is not None:
                yield batch

    def run(batches):
        for batch in batches:
            order = np.argsort(batch.column("doc").to_numpy(), kind="stable")
            docs, versions = (batch.column(c).to_numpy() for c in ("doc", "version"))
            texts = texts_as_bytes(batch.column("text"))
            parts, size = [], 0
            for row in order:
                words = texts[row].split()
                for at in range(0, max(0, len(words) - width + 1), SLICE_WORDS):
                    some = words[at:at + SLICE_WORDS + width - 1]
                    parts.append((hashes(some, len(some)), docs[row], versions[row], at))
                    size += len(some)
                    if size >= SLICE_WORDS:
                        yield from settle(parts)
                        parts, size = [], 0
            if parts:
                yield from settle(parts)

    return run


def _covered(batches):
    """Task function over rows sorted by symbol and document: windows seen before.

    Holds the windows of one symbol at a time.
    """
    symbol, doc, before, now = None, None, set(), set()
    for batch in batches:
        columns = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in FIELDS[:-1]}
        symbols, count = columns["symbol"], columns["count"]
        blobs, out = batch.column("hashes"), []
        settled = np.asarray(blobs.is_null())
        shared = np.r_[symbols[1:] == symbols[:-1], True] | np.r_[True, symbols[1:] == symbols[:-1]]
        for row in np.flatnonzero(shared | settled):
            if settled[row]:
                out.append((row, 0, count[row]))
                continue
            if symbols[row] != symbol:
                symbol, doc, before, now = symbols[row], columns["doc"][row], set(), set()
            elif columns["doc"][row] != doc:
                doc = columns["doc"][row]
                before |= now
                now = set()
            blob = blobs[row].as_py()
            found = [blob[i:i + HASH_BYTES] for i in range(0, len(blob), HASH_BYTES)]
            if before:
                seen = np.flatnonzero(np.fromiter((x in before for x in found), bool, len(found)))
                if len(seen):
                    cuts = np.flatnonzero(np.diff(seen) > 1)
                    out += [(row, a, b - a + 1) for a, b in
                            zip(seen[np.r_[0, cuts + 1]], seen[np.r_[cuts, -1]], strict=True)]
            now.update(found)
        rows, offset, length = (np.array([o[i] for o in out], np.int64) for i in range(3))
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns["doc"][rows]), pa.array(columns["version"][rows]),
             pa.array((columns["start"][rows] + offset).astype(np.int32)),
             pa.array(length.astype(np.int32))], ["doc", "version", "start", "count"])


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     width: int = WINDOW) -> DataFrame:
    """Windows whose word sequence also starts in a document with a smaller id.

    Returns ``doc`` (the id, the smallest long in place of null), ``version``
    (a hash of the text) and ``spans``: the first word and number of runs of
    such windows.  Rows that share an id count as one document.
    """
    rows = docs.select(F.coalesce(named(id_col).cast("long"), F.lit(-1 << 63)).alias("doc"),
                       F.xxhash64(named(text_col)).alias("version"), named(text_col).alias("text"))
    filed = rows.where("text is not null").mapInArrow(
        _file_windows(width),
        "symbol long, doc long, version long, start int, count int, hashes binary")
    found = (filed.repartition("symbol").sortWithinPartitions("symbol", "doc")
             .mapInArrow(_covered, "doc long, version long, start int, count int"))
    return found.groupBy("doc", "version").agg(
        F.collect_list(F.struct("start", "count")).alias("spans"))


def cut_windows(text: Column, spans: Column, width: int = WINDOW) -> Column:
    """Struct of a text's words, how many lie in the windows, and the others joined by spaces."""

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, runs in zip(texts_as_bytes(texts), found, strict=True):
            words = text.split()
            total = len(words)
            if runs.is_valid and len(runs):
                steps = np.zeros(total + 1, np.int64)
                start, count = (runs.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(steps, start, 1)
                np.add.at(steps, start + count + width - 1, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
            out.append((total, total - len(words), b" ".join(words).decode("utf-8", "replace")))
        return pa.StructArray.from_arrays(
            [pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.int64()),
             pa.array([o[2] for o in out], pa.string())], ["n_words", "n_removed", "kept"])

    return cut(text, spans)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           width: int = WINDOW) -> DataFrame:
    """Return ``doc_id, n_words, n_removed, kept`` for every row of ``docs``.

    A word goes if a window of ``width`` words that covers it also starts in a
    document with a smaller id; windows are judged on the input.  ``kept`` is
    the remaining words joined by one space.  Null and empty texts have no
    words.  Rows without id come before all others and count as one document,
    as do rows that share an id.  An empty table gives an empty result.
    """
    spans = repeated_windows(docs, id_col, text_col, width)
    rows = docs.select(named(id_col).alias("doc_id"), named(text_col).alias("text"))
    keyed = rows.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)),
                              "version": F.xxhash64("text")})
    return (keyed.join(spans, ["doc", "version"], "left")
            .select("doc_id", cut_windows(F.col("text"), F.col("spans"), width).alias("cut"))
            .select("doc_id", "cut.*"))

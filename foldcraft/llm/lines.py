"""Removal of lines that many documents share, kept in one document only.

Long lines travel as 128-bit hashes.  They are range-partitioned and sorted by
hash, then by document (largest id first) and position, so that a task reads
each line's documents in order and can let the first one pass.  The range cuts
between documents too: a line that a third of all documents hold is spread
over many tasks, and the few lines that a cut goes through are settled from
one total per line and task.  The outcome is a compressed bitmap of kept lines
for each document that loses any; texts are not shuffled to find it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.llm.text import ASCII_SPACE, named, spare_name, texts_as_bytes
from foldcraft.session import ensure_checkpoint_dir

MIN_CHARS = 40
MIN_DOCS = 5
_SPACE = ASCII_SPACE.encode()
#: What a row of the sorted stream's output says.
DROP, OPEN, TOTAL = 0, 1, 2


def _long_lines(min_chars: int):
    """Task function: hash, document and position of every long line."""

    def split(batches):
        for batch in batches:
            digests, rows, places = [], [], []
            for row, text in enumerate(texts_as_bytes(batch.column("text"))):
                for place, line in enumerate(text.lower().split(b"\n")):
                    key = line.strip(_SPACE)
                    if len(key) >= min_chars and (key.isascii() or
                                                  len(key.decode("utf-8", "replace")) >= min_chars):
                        digests.append(xxhash.xxh3_128_digest(key))
                        rows.append(row)
                        places.append(place)
            key = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[:, 0]), pa.array(key[:, 1]), batch.column("doc").take(rows),
                 batch.column("version").take(rows), pa.array(places, pa.int32())],
                ["hi", "lo", "doc", "version", "place"])

    return split


def _first_passes(min_docs: int):
    """Task function over one sorted range: which line occurrences go.

    Occurrences of a line outside its first document are dropped once
    ``min_docs`` documents are seen.  The range's first line may have begun in
    the range before and its last may go on in the next: their undecided
    occurrences leave as OPEN, with a TOTAL of documents for each.
    """

    def emit(kind, hi, lo, doc, version, place):
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(doc), kind, np.int32)), pa.array(hi), pa.array(lo),
             pa.array(doc), pa.array(version), pa.array(place.astype(np.int64))],
            ["kind", "hi", "lo", "doc", "version", "place"])

    def total(run):
        one = [np.array([run[k]], np.int64) for k in ("hi", "lo", "first")]
        return emit(TOTAL, *one, np.zeros(1, np.int64), np.array([run["docs"]], np.int64))

    def stream(batches):
        run, waiting = None, []  # the line read last, and its rows while undecided
        for batch in batches:
            if not batch.num_rows:
                continue
            cols = [batch.column(c).to_numpy() for c in ("hi", "lo", "doc", "version", "place")]
            hi, lo, doc = cols[:3]
            goes_on = run is not None and (run["hi"], run["lo"]) == (hi[0], lo[0])
            if run is not None and not goes_on:
                if run["leading"]:
                    yield total(run)
                waiting = []
            new_line = np.r_[not goes_on, (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])]
            new_doc = new_line | np.r_[not goes_on or run["last"] != doc[0], doc[1:] != doc[:-1]]
            starts = np.flatnonzero(np.r_[True, new_line[1:]])
            line = np.cumsum(np.r_[0, new_line[1:]])
            docs = np.add.reduceat(new_doc.astype(np.int64), starts)
            first = doc[starts].copy()
            if goes_on:
                docs[0] += run["docs"]
                first[0] = run["first"]
            leading = run["leading"] if goes_on else run is None
            drop = (docs[line] >= min_docs) & (doc != first[line])
            if leading:
                size = starts[1] if len(starts) > 1 else len(doc)
                drop[:size] = False
                yield emit(OPEN, *[c[:size] for c in cols])
            elif goes_on and waiting and docs[0] >= min_docs:
                held = [np.concatenate(c) for c in zip(*waiting, strict=True)]
                yield emit(DROP, *[c[held[2] != first[0]] for c in held])
                waiting = []
            yield emit(DROP, *[c[drop] for c in cols])
            if leading and len(starts) > 1:
                yield total({"hi": hi[0], "lo": lo[0], "first": first[0], "docs": docs[0]})
            leading = leading and len(starts) == 1
            if len(starts) > 1:
                waiting = []
            if not leading and docs[-1] < min_docs:
                waiting.append([c[starts[-1]:] for c in cols])
            run = {"hi": hi[-1], "lo": lo[-1], "first": first[-1], "last": doc[-1],
                   "docs": docs[-1], "leading": leading}
        if run is not None:
            yield total(run)
            for held in waiting:
                yield emit(OPEN, *held)

    return stream


def line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Bitmaps of the lines to keep, for documents that lose a line.

    Lines are compared without ASCII white space at their ends and with A to Z
    lower-cased.  A line of at least ``min_chars`` characters that at least
    ``min_docs`` documents hold stays only in the document with the largest id,
    as often as it stands there.  Returns ``doc`` (the id, the smallest long in
    place of null), ``version`` (a hash of the text), ``n_dropped`` and
    ``keep`` (see :func:`apply_bitmap`).  Rows that share an id, or have none,
    count as one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = (docs.select(_document(id_col), _version(text_col), named(text_col).alias("text"))
             .where("text is not null")
             .mapInArrow(_long_lines(min_chars),
                         "hi long, lo long, doc long, version long, place int"))
    ranged = (lines.repartitionByRange("hi", "lo", F.desc("doc"))
              .sortWithinPartitions("hi", "lo", F.desc("doc"), "version", "place"))
    seen = ranged.mapInArrow(
        _first_passes(min_docs),
        "kind int, hi long, lo long, doc long, version long, place long").checkpoint()
    # At most two totals leave each task, so this table is no larger than the number of tasks.
    totals = (seen.where(F.col("kind") == TOTAL).groupBy("hi", "lo")
              .agg(F.sum("place").alias("docs"), F.max("doc").alias("first"))
              .where(F.col("docs") >= min_docs))
    settled = (seen.where(F.col("kind") == OPEN).join(F.broadcast(totals), ["hi", "lo"])
               .where("doc != first"))
    gone = seen.where(F.col("kind") == DROP).select("doc", "version", "place").union(
        settled.select("doc", "version", "place"))

    @F.arrow_udf("binary")
    def pack(places: pa.Array) -> pa.Array:
        out = []
        for found in places:
            at = found.values.to_numpy()
            bits = np.zeros((int(at.max()) // 8 + 1) * 8, bool)
            bits[at] = True
            out.append(zlib.compress(np.packbits(~bits).tobytes(), 1))
        return pa.array(out, pa.binary())

    return (gone.groupBy("doc", "version").agg(F.collect_set("place").alias("places"))
            .select("doc", "version", F.size("places").cast("long").alias("n_dropped"),
                    pack("places").alias("keep")))


def _document(id_col: str) -> Column:
    return F.coalesce(named(id_col).cast("long"), F.lit(-1 << 63)).alias("doc")


def _version(text_col: str) -> Column:
    return F.xxhash64(named(text_col)).alias("version")


def apply_bitmap(text: Column, keep: Column) -> Column:
    """The lines of ``text`` whose bit is set, or that lie beyond the bitmap's end."""

    @F.arrow_udf("string")
    def select(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        out = []
        for value, packed in zip(texts.to_pylist(), bitmaps.to_pylist(), strict=True):
            if value is not None and packed is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))
                lines = value.split("\n")
                value = "\n".join(x for i, x in enumerate(lines) if i >= len(bits) or bits[i])
            out.append(value)
        return pa.array(out, pa.string())

    return select(text, keep)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                      dropped_col: str = "n_dropped") -> DataFrame:
    """``docs`` with shared lines taken out of the text, and how many each text lost.

    All rows and columns stay; a null text stays null and loses nothing.  See
    :func:`line_bitmaps` for which lines go.
    """
    doc, version, n, keep = (spare_name(docs, x) for x in ("_doc", "_version", "_n", "_keep"))
    maps = line_bitmaps(docs, id_col, text_col, min_chars, min_docs).toDF(doc, version, n, keep)
    keyed = docs.withColumns({doc: _document(id_col), version: _version(text_col)})
    joined = keyed.join(maps, [doc, version], "left")
    left = apply_bitmap(F.when(F.col(keep).isNotNull(), named(text_col)), F.col(keep))
    return joined.withColumns({
        text_col: F.when(F.col(keep).isNull(), named(text_col)).otherwise(left),
        dropped_col: F.coalesce(F.col(n), F.lit(0)).cast("long"),
    }).drop(doc, version, n, keep)

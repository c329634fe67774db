"""Shared pieces of the text operators: words, 64-bit hashes and Arrow plumbing.

A word is a run of characters other than ASCII white space (space and
``\\t`` to ``\\r``), which is what ``bytes.split()`` separates.  Tasks work on
UTF-8 bytes, so only A to Z change when a text is lower-cased.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def named(name: str) -> Column:
    """The column called ``name``, dots and spaces in it included."""
    return F.col("`" + name.replace("`", "``") + "`")


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def crc_remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``; null ids give null."""
    return F.crc32(named(id_col).cast("string").cast("binary")) % modulus


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null becomes an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return [b or b"" for b in column.cast(pa.large_binary() if pa.types.is_large_string(
        column.type) else pa.binary()).to_pylist()]


def sliced(text: str, size: int, gap: re.Pattern) -> Iterator[str]:
    """Parts of a text, each cut at the first ``gap`` after ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := gap.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def hashes(items: Iterable[bytes], count: int) -> np.ndarray:
    """64-bit hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, count)


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of hashes; the order of the pair matters."""
    out = left * np.uint64(0x9E3779B97F4A7C15) ^ (right + np.uint64(0x7F4A7C15F39CC060))
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes (none if too few).

    Runs of 1, 2, 4, ... words are combined by the binary digits of ``width``.
    """
    count = len(words) - width + 1
    if count <= 0:
        return words[:0]
    out, start, power, size = None, 0, words, 1
    while True:
        if width & size:
            part = power[start:start + count]
            out = part.copy() if out is None else mix(out, part)
            start += size
        if size * 2 > width:
            return out
        power = mix(power[:-size], power[size:])
        size *= 2


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as Spark longs with the same bits."""
    return np.ascontiguousarray(values, np.uint64).view(np.int64)

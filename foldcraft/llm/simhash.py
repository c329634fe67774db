"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most ``2r`` bits meet in the middle: some
value lies within ``r`` bits of both.  So every distinct fingerprint emits all
values within ``r`` bits of itself, a shuffle on those values brings near
fingerprints together, and each is linked to the smallest that it meets.
Members of one meeting are all within ``2r`` bits of each other, which keeps
components whole without listing all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcraft.llm.components import components
from foldcraft.llm.text import named, signed, spare_name, texts_as_bytes
from foldcraft.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SLICE = 1 << 18
_LANES = np.uint64(0x0101010101010101)


def _ones(values: np.ndarray) -> np.ndarray:
    """How many of the 64-bit values have each bit set, lowest bit first."""
    total = np.zeros(64, np.int64)
    for start in range(0, len(values), 255 * 64):
        part = values[start:start + 255 * 64]
        edges = np.arange(0, len(part), 255)
        for bit in range(8):
            lanes = np.add.reduceat(part >> np.uint64(bit) & _LANES, edges)
            total[bit::8] += lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return total


def simhash(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text; a bit is set if over half of the shingles have it."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - words_per_shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, SLICE):
        end = min(count, start + SLICE)
        shingles = map(b" ".join, zip(*(words[start + j:end + j]
                                        for j in range(min(words_per_shingle, len(words))))))
        ones += _ones(np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles),
                                  np.uint64, end - start))
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of lower-cased word shingles as a long; texts without words give 0."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = [simhash(t, words_per_shingle) for t in texts_as_bytes(texts)]
        return pa.array(signed(np.array(found, np.uint64)), pa.int64())

    return compute(text.cast("string"))


def _classes(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fp, root, component_id`` of every distinct fingerprint in ``prints``."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: fingerprints meet halfway")
    flips = [sum(1 << b for b in bits) for k in range(max_bits // 2 + 1)
             for bits in combinations(range(64), k)]
    masks = F.array(*[F.lit(f - (1 << 64) if f >> 63 else f) for f in flips])
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    met = (distinct.select("fp", F.explode(F.transform(
        masks, lambda m: m.bitwiseXOR(F.col("fp")))).alias("middle"))
        .withColumn("least", F.min("fp").over(Window.partitionBy("middle"))))
    links = met.where((F.col("fp") != F.col("least")) &
                      (F.bit_count(F.col("fp").bitwiseXOR(F.col("least"))) <= max_bits))
    roots = components(links.select(F.col("fp").alias("a"), F.col("least").alias("b")))
    labelled = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
                .withColumn("root", F.coalesce("root", "fp")))
    names = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    return labelled.join(names, "root").select("fp", "root", "component_id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Fingerprints (16 hexadecimal digits) link at ``max_bits`` (an even number)
    or fewer differing bits; ``component_id`` is the smallest id reachable by
    links.  Null and empty texts have fingerprint zero and link like any other.
    Rows with a null id belong to a component like others but never name it; a
    component of such rows alone has a null ``component_id``.  Repeated rows
    stay repeated.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(named(id_col).alias("doc_id"),
                         fingerprint(named(text_col), words_per_shingle).alias("fp")).checkpoint()
    return prints.join(_classes(prints, max_bits), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words_per_shingle: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of each component of :func:`near_duplicates`.

    The row with the smallest id stays, with all its columns; rows without id
    stay only where no other row of the component has one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    doc, version = spare_name(docs, "_doc"), spare_name(docs, "_version")
    keyed = docs.withColumns({doc: named(id_col), version: F.xxhash64(named(text_col))})
    prints = keyed.select(F.col(doc).alias("doc_id"), F.col(version).alias("version"),
                          fingerprint(named(text_col), words_per_shingle).alias("fp")).checkpoint()
    stay = (prints.join(_classes(prints, max_bits), "fp").groupBy("root")
            .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "version")).alias("s"))
            .select(F.col("s.doc_id").alias("d"), F.col("s.version").alias("v")))
    return (keyed.join(stay, keyed[doc].eqNullSafe(stay["d"]) & (keyed[version] == stay["v"]),
                       "left_semi").dropDuplicates([doc, version]).drop(doc, version))

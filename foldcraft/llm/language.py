"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams (one to three
characters) in order.  A document gets the language whose profile its own most
frequent n-grams are least out of place in: the sum, over the document's
n-grams, of how far each one's rank lies from its rank in the profile, with the
profile's length as the distance of an n-gram that the profile lacks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcraft.llm.text import named

UNKNOWN = "und"
PROFILE_SIZE = 400
#: About so many training documents are read for each language, chosen by a hash of their id.
DOCS_PER_LANGUAGE = 20_000
LONGEST_GRAM = 3
SLICE = 1 << 20
SPACE = ord(" ")

Profiles = dict[str, list[int]]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys.sort()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.diff(np.r_[starts, len(keys)])


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, as packed code points, and their counts.

    Letters are lower-cased; whatever lies between them counts as one space.
    Long texts are counted in slices, so memory beyond the text stays bounded.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, SPACE)
    codes = np.r_[SPACE, codes, SPACE]
    codes = codes[np.r_[True, (codes[1:] != SPACE) | (codes[:-1] != SPACE)]].astype(np.int64)
    found = []
    for start in range(0, len(codes), SLICE):
        grams = []
        for n in range(1, LONGEST_GRAM + 1):
            part = codes[start:start + SLICE + n - 1]
            key = part[:max(0, len(part) - n + 1)].copy()
            for j in range(1, n):
                key = key << 21 | part[j:j + len(key)]
            grams.append(key[key != SPACE])
        keys = np.concatenate(grams)
        if len(keys):
            found.append(_counted(keys))
    return merged(found)


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up counts of n-grams that were counted in parts."""
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(parts) == 1:
        return parts[0]
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([c for _, c in parts])).astype(np.int64)


def _ranked(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams; equally frequent ones by code point."""
    return keys[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   id_col: str = "doc_id", size: int = PROFILE_SIZE,
                   docs_per_language: int = DOCS_PER_LANGUAGE) -> Profiles:
    """Profiles of every language that labels a document.

    ``docs_per_language`` bounds the sample read for each language; which
    documents are in it depends on their ids alone.  Rows without language or
    text teach nothing.  An empty table gives no profiles.
    """
    rows = docs.select(named(id_col).alias("id"), named(lang_col).cast("string").alias("lang"),
                       named(text_col).alias("text")).where("lang is not null and text is not null")
    total = {r["lang"]: r["n"] for r in
             rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not total:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in total.items()
                           for x in (lang, docs_per_language / n)])
    place = F.pmod(F.xxhash64(F.coalesce(F.col("id").cast("string"), F.lit(""))),
                   F.lit(1_000_003)) / 1_000_003
    rows = rows.where(place < share[F.col("lang")])

    def count(batches):
        for batch in batches:
            by_lang: dict[str, list] = {}
            for lang, text in zip(batch.column("lang").to_pylist(),
                                  batch.column("text").to_pylist(), strict=True):
                by_lang.setdefault(lang, []).append(gram_counts(text))
                if len(by_lang[lang]) == 500:
                    by_lang[lang] = [merged(by_lang[lang])]
            for lang, parts in by_lang.items():
                keys, counts = merged(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pa.array(keys, pa.int64()),
                     pa.array(counts, pa.int64())], ["lang", "gram", "n"])

    counts = (rows.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: Profiles = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def detect_language(text: Column, profiles: Profiles, size: int = PROFILE_SIZE) -> Column:
    """Struct of the nearest profile's language and a score from 0 to 1.

    The score is 1 minus the out-of-place distance over the largest distance
    possible.  Texts that are null or have no letter, and every text when there
    are no profiles, get ``und`` with score 0.  Of equally near languages the
    first in alphabetical order wins.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
    ranks = np.full((len(langs), len(known) + 1), -1, np.int32)
    for row, lang in enumerate(langs):
        ranks[row, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(value: str | None) -> tuple[str, float]:
        keys, counts = gram_counts(value)
        grams = _ranked(keys, counts, size)
        if not len(grams) or not langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        at = np.where(known[at] == grams, at, len(known))
        theirs = ranks[:, at]
        apart = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(grams)))).sum(axis=1)
        best = int(apart.argmin())
        return langs[best], float(1 - apart[best] / (size * len(grams)))

    @F.arrow_udf("lang string, score double")
    def detect(texts: pa.Array) -> pa.Array:
        found = [nearest(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()),
             pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return detect(text.cast("string"))

"""Prepares a document corpus for training, one written table after another.

``run`` takes the documents through language identification, removal of shared
lines, near-duplicate removal, source mixing and subword encoding.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.llm import jobs, language, lines, simhash
from foldcraft.llm.text import named, read_table, spare_name
from foldcraft.session import ensure_checkpoint_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in no language: without text or without a letter."""
    found = language.detect_language(F.col("text"), language.learn_profiles(docs))
    return docs.where(found["lang"] != language.UNKNOWN)


def unshared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them."""
    dropped = spare_name(docs, "_dropped")
    out = lines.drop_shared_lines(docs, dropped_col=dropped)
    return out.withColumn("n_chars", F.when(F.col(dropped) > 0, F.length("text").cast("long"))
                          .otherwise(F.col("n_chars"))).select([named(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component."""
    return simhash.drop_near_duplicates(docs).select([named(c) for c in docs.columns])


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their shares of all words.

    Rows that are equal in id and text get the same number of copies.
    """
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("version")).alias("key")
    mix = jobs.source_mix(docs.select(key, "source", jobs.count_words(F.col("text")).alias("size")),
                          id_col="key")
    copies = mix.groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).alias("mix")
    return (docs.alias("docs").join(copies, F.col("docs.doc_id").eqNullSafe(F.col("mix.doc_id.doc_id")) &
                                    (F.xxhash64("docs.text") == F.col("mix.doc_id.version")))
            .select("docs.*", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies")))
                    .alias(spare_name(docs, "_copy")))
            .select([named(c) for c in docs.columns]))


def subword_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text, checking that its pieces decode to it."""
    return jobs.encoded(docs.select("doc_id", "lang", "source", "text"),
                        jobs.piece_model()).drop("text")


STAGES = [
    ("known_language", known_language),
    ("unshared_lines", unshared_lines),
    ("distinct_documents", distinct_documents),
    ("weighted_sources", weighted_sources),
    ("subword_pieces", subword_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the table that the last one wrote."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

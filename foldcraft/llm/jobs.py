"""The training-data operators applied to whole tables.

Each job takes the session and the folder that holds ``<table>.parquet`` and
returns one row for every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.llm import (chat, context_tree, language, lines, mixing, negatives, packing, passages,
                           pieces, quality, simhash, vectors, whitening)
from foldcraft.llm.text import WORD, crc_remainder, named, read_table

SOURCE_WEIGHTS = [1.0, 2.0, 3.0]
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null counts none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from profiles learned on three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(crc_remainder("doc_id", 4) == 2, F.lit(False))
    profiles = language.learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language.detect_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document's text after shared lines are taken out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("n_lines", F.expr(
        r"length(text) - length(replace(text, '\n', '')) + 1").cast("long"))
    return lines.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256)
        .alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Mix documents so that sources share all words by SOURCE_WEIGHTS.

    ``docs`` needs ``source``, ``size`` (words) and the id column; see
    :func:`foldcraft.llm.mixing.mix_sources` for the result.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mixing.mix_sources(docs, mixing.weighted_targets(sources, SOURCE_WEIGHTS),
                              id_col=id_col)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of sources by weight takes from every document."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", count_words(F.col("text")).alias("size"))
    return source_mix(docs).select("doc_id", "size", "source_size", "target",
                                   (F.col("size") * F.col("copies")).alias("taken"), "copies")


def piece_model(folder: str | None = None) -> pieces.PieceModel:
    """The piece model in ``folder``, which defaults to the setting TOKENIZER_DIR."""
    return pieces.PieceModel(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def encoded(docs: DataFrame, model: pieces.PieceModel) -> DataFrame:
    """Add ``pieces``, ``n_pieces`` and whether decoding them gives the text back."""
    coded = docs.withColumn("coded", pieces.encode_checked(F.col("text"), F.col("doc_id"), model))
    return coded.select(*[named(c) for c in docs.columns], "coded.pieces",
                        F.size("coded.pieces").cast("long").alias("n_pieces"), "coded.lossless")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword pieces of every document, cut with seeded merge-dropout."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encoded(docs, piece_model()).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document.

    Very short documents and those with over a fifth of their words in repeated
    passages fail at once; the n-gram score decides on the rest.
    """
    docs = read_table(spark, data_dir, "documents")
    model = quality.learn_quality(docs, read_table(spark, data_dir, "labels"))
    found = docs.select("doc_id", quality.count_text(F.col("text")).alias("counts"),
                        quality.quality_score(F.col("text"), model.ratios).alias("score"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return (found.select("doc_id", "counts.*", "score").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= model.threshold))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept", "score"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations for training and digest what the examples hold."""
    return chat.conversation_digests(chat.chat_examples(turns))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    return context_tree.score_texts(docs, crc_remainder("doc_id", 7) == 2)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document's words after passages of earlier documents are cut."""
    cut = passages.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens.

    The vocabulary lies in ``folder``, which defaults to the setting TOKENIZER_DIR.
    """
    docs = read_table(spark, data_dir, "documents")
    encoding = packing.byte_encoding(os.path.join(folder or os.environ["TOKENIZER_DIR"],
                                                  BYTE_RANKS))
    pieces_cut = packing.cut_documents(docs, encoding).withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack_pieces(pieces_cut.drop("ids"))


def whole_steps(vector: Column, steps: int, start: int = 0) -> Column:
    """Entries as whole numbers of 1/``steps``, from ``start``; null unless all are finite."""
    finite = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps) + start))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of every embedding, one row for each.

    Entries are first turned into whole numbers, in steps of 1/64 from 1,000,000.
    Vectors of different lengths are whitened apart.
    """
    table = read_table(spark, data_dir, "embeddings").select(
        "vec_id", whole_steps(F.col("embedding"), 64, 1_000_000).alias("x")).where("x is not null")
    found = spark.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                      "whitened double, explained double, identity_error double")
    for width in sorted(r[0] for r in table.select(F.size("x")).distinct().collect() if r[0]):
        rows = table.where(F.size("x") == width)
        model = whitening.fit_whitening(rows, "x")
        sums = F.lit([int(s) for s in model.sums]).cast("array<long>")
        explained = F.lit([float(v / model.total_variance) for v in model.variances])
        away = F.zip_with("x", sums, lambda x, s: (x * model.n - s) * (x * model.n - s))
        found = found.union(rows.select(
            "vec_id", F.aggregate(away, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"),
            F.posexplode(model.apply(F.col("x"))).alias("at", "whitened")).select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long"),
            "deviation", "whitened", F.get(explained.cast("array<double>"), F.col("at")),
            F.lit(model.identity_error)))
    return found


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in whole steps of 1/256.

    Every seventh row first takes the next label, so that some labels are wrong, as in
    labels made by hand.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").select(
        "vec_id", moved.alias("label"), whole_steps(F.col("embedding"), 256).alias("vector"))
    return negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)

"""Corpus jobs over the tables of a source folder.

Each takes ``(spark, source_dir)`` and returns one row per document, or per
piece of a document where sequences are packed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspill.llm import (credentials, exact_dedup, language, line_frequency, merkle, mixing, neighbours,
                           packing, simhash, token_counts, toxicity)
from gridspill.llm.tables import read_table

# What a document's digest in the manifest covers.
MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def fold(folds: int) -> Column:
    """Which of ``folds`` parts of the data an id belongs to."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 1,024 tokens."""
    pieces = packing.pack_documents(read_table(spark, source_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document, so they can be masked before training."""
    return credentials.find_credentials(read_table(spark, source_dir, "documents"))


def count_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, to plan training budgets."""
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"))


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampling rate and draw of every document, for a flatter mixture of sources and languages."""
    return mixing.mix_documents(read_table(spark, source_dir, "documents")).drop("text_key")


def score_toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fifth."""
    docs, held_out = read_table(spark, source_dir, "documents"), fold(5) == 0
    model = toxicity.train(docs, read_table(spark, source_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def check_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document; boilerplate lines are counted per source."""
    judged = line_frequency.apply_quality_rules(read_table(spark, source_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "common_chars")


def link_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents")).drop("text_key")


def find_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the copy that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, source_dir, "documents")).drop("text_key")


def identify_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learnt from the named ones outside the held-out quarter."""
    docs, held_out = read_table(spark, source_dir, "documents"), fold(4) == 2
    model = language.train(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digest of every document and its proof to the root of the data set, with a subtree per language."""
    docs = read_table(spark, source_dir, "documents")
    rows = docs.select("doc_id", "lang", merkle.leaf_digest(*MANIFEST_COLUMNS).alias("leaf"))
    return merkle.build_manifest(rows, "leaf", "lang", "doc_id")


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector, to inspect an embedding and to judge faster indexes."""
    vectors = neighbours.usable(read_table(spark, source_dir, "embeddings"))
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0)).select(
        "query_id", "rank", "vec_id", "score")

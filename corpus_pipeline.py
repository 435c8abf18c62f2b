"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the ``docs`` of the next stage. ``sf_dir``
holds the other tables that a stage may need. All stages but the last return
the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridspill.llm import exact_dedup, mixing, packing, simhash, toxicity
from gridspill.llm.tables import keep_documents, read_table
from gridspill.session import checkpoint_root

KEY = ("doc_id", "text_key")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic passages, as learnt from all labelled documents.

    Documents with a missing or empty text stay.
    """
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    judged = toxicity.add_prediction(docs, model, "__toxic")
    return judged.where("__toxic = 0").drop("__toxic")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts; of repeated rows, one stays."""
    kept = exact_dedup.exact_duplicates(docs).where("kept")
    return keep_documents(docs, kept, KEY, once=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs)
    return keep_documents(docs, groups.where("doc_id <=> component_id"), KEY, once=True)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents for a flatter mixture of sources and languages."""
    return keep_documents(docs, mixing.mix_documents(docs).where("sampled"), KEY)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; a row is a piece with its token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``.

    What each stage returns is written to a new folder in the shared checkpoint
    folder, so a lost executor never costs more than the stage at hand.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Shared pieces of the corpus operators: reading tables, keys and row filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space; every operator cuts words at these characters only.
SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def without_spaces(text: Column) -> Column:
    """``text`` with every ASCII white-space character deleted."""
    for char in SPACES:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def text_key(text: Column) -> Column:
    """Tells texts apart where an id is repeated or missing."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_documents(docs: DataFrame, kept: DataFrame, on: Sequence[str] = ("doc_id",),
                   once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose key is in ``kept``, with the columns of ``docs``.

    With ``once``, one row of each key stays.

    ``on`` names columns of ``kept``: ``doc_id`` and, where texts of one id
    may be judged apart, ``text_key``. A missing id matches a missing id.
    """
    keys = {"doc_id": docs["doc_id"], "text_key": text_key(docs["text"])}
    names = {name: f"__kept_{name}" for name in on}
    right = kept.select(*(F.col(name).alias(alias) for name, alias in names.items()))
    match = F.lit(True)
    for name, alias in names.items():
        match = match & keys[name].eqNullSafe(right[alias])
    found = docs.join(right, match, "left_semi")
    if once:
        found = found.withColumn("__text_key", text_key(docs["text"])).dropDuplicates(
            ["doc_id", "__text_key"]).drop("__text_key")
    return found

"""Bounded samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def share_per_class(rows: DataFrame, label: str, most: int) -> dict:
    """For each value of ``label``, the share of its rows that gives about ``most`` of them."""
    return {r[label]: min(1.0, most / r["n"])
            for r in rows.groupBy(label).agg(F.count("*").alias("n")).collect()}


def chosen(key: Column, label: Column, shares: dict) -> Column:
    """Whether a row belongs to the sample; decided by a hash of ``key``, so a rerun picks the same rows."""
    draw = F.pmod(F.xxhash64(key, F.lit(1)), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for value, part in shares.items():
        share = F.when(label == F.lit(value), part).otherwise(share)
    return draw < share

"""Positions of rows within their group, however large the group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspill.sources.store import cut_lineage

# Rows of a side table that every task may hold: a few megabytes of keys and counts.
SMALL_ROWS = 50_000


def broadcast_if_small(rows: DataFrame, most: int = SMALL_ROWS) -> DataFrame:
    """``rows`` (stored before, so that counting is cheap), marked for a broadcast if they are few."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows


def number_rows(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``position`` of each row in its group, from 0, and the group's ``size``.

    Rows are sorted by ranges of ``(group, order)``, so a large group spreads over
    many tasks. A task numbers its own rows; where a group began in an earlier
    task, the counts of these are added. ``group`` must not be null. Missing
    values come first in the order.
    """
    row, part = F.col("__row"), F.shiftrightunsigned(F.col("__row"), 33)
    ranged = cut_lineage(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                         .withColumn("__row", F.monotonically_increasing_id())).withColumn("__part", part)
    whole = Window.partitionBy(group)
    before = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (ranged.groupBy(group, "__part").agg(F.min(row).alias("first"), F.count(row).alias("n"))
            .select(group, "__part", F.sum("n").over(whole).alias("size"),
                    (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("__shift")))
    return (ranged.join(broadcast_if_small(cut_lineage(runs)), [group, "__part"])
            .withColumn("position", row + F.col("__shift")).drop("__row", "__part", "__shift"))

"""The table store: named Parquet tables under one shared folder.

Tables are plain Parquet folders, ``<root>/<name>``, so any engine can read
them. The store offers the four table operations the product needs:

- ``replace``: overwrite the whole table (the default for backfills);
- ``append``: add rows by column name, creating the table if absent;
- ``write_partitions``: rewrite only the partitions present in a batch, which
  makes a re-run of the same batch idempotent (daily loads, upserts);
- ``read_ordered``: a read in time order, in full or of some days.

Streams and upserts leave many small files behind, which ``compact`` merges.

A table that is rewritten from its own contents is first cut from its
lineage with ``checkpoint()``, which materialises the new contents in the
shared checkpoint folder; Spark refuses to overwrite a path it is reading.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspill.functions.columns import in_day_range, utc_date
from gridspill.session import checkpoint_root, store_root

WRITE_MODES = ("replace", "append")
# File size that compaction aims at.
FILE_BYTES = 128 << 20


class TableStore:
    """Named Parquet tables under ``root`` (default: a folder in the shared
    checkpoint folder)."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 source_dir: str | None = None):
        self.spark = spark
        self.root = store_root(spark, root, source_dir)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def exists_json(self, name: str) -> bool:
        """Whether a JSON record was saved under ``name``."""
        try:
            return bool(self.spark.read.json(self.path(name)).columns)
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def count(self, name: str) -> int:
        """Rows in the table (all of it, not just the last write)."""
        return self.read(name).count()

    def write(self, df: DataFrame, name: str, mode: str = "replace") -> int:
        """Write with mode 'replace' or 'append'; returns the table's row count after."""
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
        return self.replace(df, name) if mode == "replace" else self.append(df, name)

    def replace(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> int:
        """Overwrite the whole table with ``df``; returns the new row count.

        The rows are computed and stored first, so a job that fails leaves the
        old table as it was.
        """
        writer = cut_lineage(df).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.count(name)

    def append(self, df: DataFrame, name: str) -> int:
        """Append by column name, creating the table if absent.

        Columns are matched by name against the stored table, never by
        position; a missing or extra column raises. Rows are never merged.
        """
        if self.exists(name):
            stored = self.read(name).columns
            extra = set(df.columns) - set(stored)
            missing = set(stored) - set(df.columns)
            if extra or missing:
                raise ValueError(f"append to {name}: columns differ (extra {sorted(extra)}, "
                                 f"missing {sorted(missing)})")
            df = df.select(*stored)
        df.write.mode("append").parquet(self.path(name))
        return self.count(name)

    def write_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> int:
        """Rewrite exactly the partitions present in ``df``; others stay untouched.

        Dynamic partition overwrite makes the write idempotent: running the
        same batch twice leaves the same table. Returns the table's row count.
        """
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))
        return self.count(name)

    def compact(self, name: str, order_by: Sequence[str], partition_by: str = "day",
                file_bytes: int = FILE_BYTES) -> int:
        """Merge the files of partitions that many small writes left behind; returns how many were rewritten.

        The rows stay the same. They are spread over files of about
        ``file_bytes`` by ranges of ``order_by`` and sorted by it, so a file spans a
        short stretch and readers skip the others. A partition with at most two
        files more than it needs is left alone. No stream or job may write to
        the table meanwhile.
        """
        files = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(self.path(name))
                 .groupBy(partition_by).agg(F.count("*").alias("files"), F.sum("length").alias("bytes")))
        # One row per partition.
        crowded = [r for r in files.collect() if r["files"] > ceil(r["bytes"] / file_bytes) + 2]
        if not crowded:
            return 0
        order = [partition_by, *order_by]
        rows = (self.read(name).where(F.col(partition_by).isin([r[partition_by] for r in crowded]))
                .repartitionByRange(ceil(sum(r["bytes"] for r in crowded) / file_bytes), *order)
                .sortWithinPartitions(*order))
        self.write_partitions(cut_lineage(rows), name, [partition_by])
        return len(crowded)

    def read_ordered(self, name: str, then_by: Sequence[str] = (), first: dt.date | str | None = None,
                     last: dt.date | str | None = None) -> DataFrame:
        """A read ascending by ``timestamp`` (NULLs last), then by ``then_by``.

        It covers the UTC days from ``first`` to ``last``, or all where they are
        None; of a table partitioned by ``day``, only the files of these days are read.
        Raises ``ValueError`` when the table has no ``timestamp`` column.
        """
        df = self.read(name)
        if "timestamp" not in df.columns:
            raise ValueError(f"table {name} has no timestamp column")
        if first is not None or last is not None:
            df = df.where(in_day_range("day" if "day" in df.columns else utc_date("timestamp"), first, last))
        return df.orderBy(F.asc_nulls_last("timestamp"), *[F.asc_nulls_last(c) for c in then_by])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used before a table is rewritten from its own contents, and to keep long
    iterative plans short. Survives the loss of executors, unlike a local
    checkpoint.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/rdd")
    return df.checkpoint(eager=True)


def upsert(tables: TableStore, updates: DataFrame, name: str, keys: Sequence[str],
           partition_by: str) -> int:
    """Insert or replace rows of ``name`` by ``keys``; other rows stay unchanged.

    Only the partitions (``partition_by`` values) that the updates touch are
    read and rewritten: their untouched rows plus the updates are
    checkpointed, then those partitions are overwritten dynamically. A rerun
    with the same updates leaves the same table.

    Merged rows are gathered by ``partition_by`` before they are written, so a partition
    gets one file, or a few if it is large, and not one from every task.
    """
    if not tables.exists(name):
        return tables.write_partitions(updates, name, [partition_by])
    current = tables.read(name)
    kept = (current.where(F.col(partition_by).isin(touched_partitions(updates, partition_by)))
            .join(updates.select(*keys), list(keys), "left_anti"))
    merged = cut_lineage(kept.unionByName(updates.select(*current.columns)))
    return tables.write_partitions(merged.hint("rebalance", partition_by), name, [partition_by])


def touched_partitions(updates: DataFrame, partition_by: str) -> list:
    """The distinct partition values of a batch (one per UTC day it touches).

    As a literal list they prune the stored table's partition folders before
    any file is read.
    """
    return [r[0] for r in updates.select(partition_by).distinct().collect()]


def done_keys(tables: TableStore, log_name: str, column: str) -> DataFrame | None:
    """Keys already recorded in a job's progress log, or None when there is none."""
    if not tables.exists(log_name):
        return None
    return tables.read(log_name).select(column).distinct()

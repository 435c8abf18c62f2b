"""Readers for the raw grid feeds.

A source folder holds one Parquet table per feed, ``<folder>/<feed>.parquet``
(a file or a folder of files, possibly partitioned by ``report_date``). Every
reader applies the declared schema, so the scan is column-pruned and the
report-day filter reaches the Parquet reader as a pushed filter (or prunes
partitions when the folder is partitioned by ``report_date``).
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspill import schemas
from gridspill.functions.columns import as_date, in_day_range


class NoReportData(RuntimeError):
    """A feed yielded no rows for the requested report days."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw feed with its declared schema."""
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))


def fingerprint(spark: SparkSession, source_dir: str, name: str) -> str:
    """Changes whenever a file of the table is added, removed or rewritten; reads no columns."""
    file = F.xxhash64(*(f"_metadata.{part}" for part in ("file_path", "file_size", "file_modification_time")))
    files = read_raw(spark, source_dir, name).select(file.alias("file")).distinct()
    return "-".join(str(x) for x in files.agg(F.count("*"), F.bit_xor("file")).first())


def trailing_days(as_of: dt.date | str, n_days: int) -> tuple[dt.date, dt.date]:
    """The N + 1 days ending the day before ``as_of``: (as_of - N - 1, as_of - 1)."""
    as_of = as_date(as_of)
    return as_of - dt.timedelta(days=n_days + 1), as_of - dt.timedelta(days=1)


def report_days(spark: SparkSession, source_dir: str, name: str,
                first: dt.date | str | None = None,
                last: dt.date | str | None = None) -> DataFrame:
    """Rows of a daily-report feed whose ``report_date`` lies in the range."""
    return read_raw(spark, source_dir, name).where(in_day_range("report_date", first, last))


def curtailment_report(spark: SparkSession, source_dir: str,
                       first: dt.date | str | None = None,
                       last: dt.date | str | None = None) -> DataFrame:
    return report_days(spark, source_dir, "curtailment_report", first, last)


def fuel_mix(spark: SparkSession, source_dir: str, first=None, last=None) -> DataFrame:
    return report_days(spark, source_dir, "fuel_mix", first, last)


def system_load(spark: SparkSession, source_dir: str, first=None, last=None) -> DataFrame:
    return report_days(spark, source_dir, "system_load", first, last)


def weather_payloads(spark: SparkSession, source_dir: str, kind: str | None = None) -> DataFrame:
    df = read_raw(spark, source_dir, "weather_payloads")
    return df if kind is None else df.where(F.col("kind") == kind)


def plants(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "plants")


def grid_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "grid_zones")


def day_status(spark: SparkSession, source_dir: str, name: str,
               first: dt.date | str | None = None, last: dt.date | str | None = None) -> DataFrame:
    """``(report_date, status, rows)`` for a feed with one folder ``report_date=<day>`` per day.

    A day is ``read`` when all columns of its files decode to as many rows as
    the files declare, else ``unreadable``; days between the first and the last
    without a file are ``missing``. Only days that can be read have rows.
    """
    path, file = table_path(source_dir, name), F.col("_metadata.file_path").alias("file")
    wanted = in_day_range("report_date", first, last)
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).where(wanted)
              .select(F.col("report_date").cast("date").alias("report_date"), file))
    rows = spark.read.schema(schemas.RAW_SCHEMAS[name]).option("ignoreCorruptFiles", True).parquet(path).where(wanted)
    declared = rows.select(file).groupBy("file").agg(F.count(F.lit(1)).alias("declared"))
    decoded = (rows.select(file, F.xxhash64(*rows.columns).alias("hash"))
               .groupBy("file").agg(F.count("hash").alias("decoded")))
    files = listed.join(declared, "file", "left").join(decoded, "file", "left")
    whole = F.coalesce(F.col("declared") == F.col("decoded"), F.lit(False))
    days = files.groupBy("report_date").agg(F.bool_and(whole).alias("whole"), F.sum("decoded").alias("decoded"))
    spine = listed.agg(F.min("report_date").alias("first"), F.max("report_date").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("report_date"))
    status = F.when(F.col("whole"), "read").when(~F.col("whole"), "unreadable").otherwise("missing")
    return spine.join(days, "report_date", "left").select(
        "report_date", status.alias("status"),
        F.when(F.col("whole"), F.col("decoded")).otherwise(0).cast("long").alias("rows"))


def unreadable_days(spark: SparkSession, source_dir: str, name: str,
                    first: dt.date | str | None = None, last: dt.date | str | None = None) -> list[dt.date]:
    """Report days in the range with a file that can't be read; none where files aren't kept by day."""
    files = spark.read.format("binaryFile").load(table_path(source_dir, name))
    if "report_date" not in files.columns:
        return []
    status = day_status(spark, source_dir, name, first, last)
    return sorted(r[0] for r in status.where("status = 'unreadable'").select("report_date").collect())


def require_rows(df: DataFrame, what: str) -> None:
    """Raise ``NoReportData`` when ``df`` has no row.

    Call it on a filtered scan, not on an aggregate: it stops at the first
    row found, so it reads at most one split.
    """
    if df.isEmpty():
        raise NoReportData(f"{what}: no rows in the requested range")


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of separately read batches, aligned by column name.

    A column missing from one batch becomes NULL there. Batches landed in
    one folder need none of this: a single scan reads them all.
    """
    if not frames:
        raise ValueError("no batches to union")
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def weather_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched weather documents landed as one JSON file per request, as payload rows.

    Layout: ``<folder>/kind=<archive|forecast>/zone=<zone>/<file>``. Each file
    becomes one row (whole-text read): ``payload_id`` is a 64-bit hash of the
    file path, ``fetched_at`` the file's modification time, ``body`` its text.
    The columns match the ``weather_payloads`` table, so every weather job
    accepts either source.
    """
    docs = spark.read.option("wholetext", True).text(folder)
    return docs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("payload_id"),
        F.col("zone").cast("string").alias("zone"),
        F.col("kind").cast("string").alias("kind"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"))

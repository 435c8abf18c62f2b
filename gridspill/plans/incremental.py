"""Incremental loads: daily append, hourly upserts and the ordered read path.

Each job keeps a progress log in the table store and writes data so that a
rerun after a crash repeats work without duplicating it:

- the daily append writes each report day as its own partition, so a day
  written twice is the same partition rewritten, never two copies;
- the upserts rewrite only the UTC-day partitions their keys fall in.

Pending days (or documents) are processed as one batch: they are
independent partitions, so one Spark job covers a whole catch-up.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspill import schemas
from gridspill.functions import columns as C
from gridspill.operators import hourly
from gridspill.plans import ingest
from gridspill.session import pin_utc
from gridspill.sources import feeds, weather_docs
from gridspill.sources.store import (TableStore, cut_lineage, done_keys, touched_partitions,
                                     upsert)

log = logging.getLogger("gridspill")

DAILY_TABLE = "curtailment_daily"
DAILY_LOG = "curtailment_daily_log"
MERGED_TABLE = "curtailment_merged"
MERGED_LOG = "curtailment_merge_log"
WEATHER_TABLE = "weather_merged"
WEATHER_LOG = "weather_merge_log"
WEATHER_QUARANTINE = "weather_quarantine"


def _pending_days(spark: SparkSession, report: DataFrame, tables: TableStore, log_name: str,
                  days=None) -> list[dt.date]:
    """Report days present in the feed and not yet in the progress log, ascending.

    The list holds one date per day, so it stays small however many rows a
    day carries.
    """
    present = report.select("report_date").distinct()
    if days is not None:
        present = present.where(F.col("report_date").isin([C.as_date(d) for d in days]))
    done = done_keys(tables, log_name, "report_date")
    if done is not None:
        present = present.join(done, "report_date", "left_anti")
    return sorted(r[0] for r in present.collect())


def _record_days(spark: SparkSession, tables: TableStore, log_name: str,
                 days: list[dt.date], rows: int, added: dict[dt.date, int] | None = None) -> None:
    """Log finished days with the table's row count; ``added`` tells how many rows each day brought."""
    stamp, added, counts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), added or {}, {}
    for d in sorted(days, reverse=True):
        counts[d], rows = rows, rows - added.get(d, 0)
    entries = spark.createDataFrame([(d, counts[d], stamp) for d in days],
                                    "report_date date, table_rows long, recorded_at timestamp")
    tables.append(entries, log_name)


def append_report_days(spark: SparkSession, source_dir: str, store: str | None = None,
                       days=None) -> int:
    """Append the hourly rows of every report day not yet loaded; returns the table's rows.

    Rows of day d come only from report rows with ``report_date = d``, so an
    hour fed by late rows appears once per report day that carried it.
    """
    pin_utc(spark)
    tables = TableStore(spark, store, source_dir)
    report = feeds.curtailment_report(spark, source_dir)
    pending = _pending_days(spark, report, tables, DAILY_LOG, days)
    if not pending:
        return tables.count(DAILY_TABLE) if tables.exists(DAILY_TABLE) else 0
    batch = report.where(F.col("report_date").isin(pending))
    rows = hourly.curtailment_sums(
        hourly.with_region(batch, feeds.grid_zones(spark, source_dir)),
        ["report_date", "region"])
    n = tables.write_partitions(rows, DAILY_TABLE, ["report_date"])
    added = {r["report_date"]: r["count"] for r in tables.read(DAILY_TABLE).where(
        F.col("report_date").isin(pending)).groupBy("report_date").count().collect()}
    _record_days(spark, tables, DAILY_LOG, pending, n, added)
    log.info("daily append: %d report days, table now %d rows", len(pending), n)
    return n


def curtailment_daily_append(spark: SparkSession, source_dir: str,
                             store: str | None = None) -> DataFrame:
    """Load every pending report day into the append-only daily table and return it."""
    append_report_days(spark, source_dir, store)
    return TableStore(spark, store, source_dir).read(DAILY_TABLE).select(
        "report_date", *schemas.CURTAILMENT_COLUMNS)


def in_utc_days(ts: str, days: list[dt.date]) -> Column:
    """Instants on the given UTC days, as one range per run of days, which the scan can filter by."""
    inside, days = F.lit(False), sorted(days)
    one = dt.timedelta(days=1)
    starts = [d for d, before in zip(days, [None, *days]) if before is None or d - before > one]
    ends = [d + one for d, after in zip(days, [*days[1:], None]) if after is None or after - d > one]
    for first, end in zip(starts, ends, strict=True):
        inside = inside | ((F.col(ts) >= F.lit(C.utc_midnight(first)).cast("timestamp"))
                           & (F.col(ts) < F.lit(C.utc_midnight(end)).cast("timestamp")))
    return inside


def merge_report_days(spark: SparkSession, source_dir: str, store: str | None = None,
                      days=None) -> int:
    """Upsert the region-hours touched by newly arrived report days; returns the table's rows.

    Each touched hour is recomputed from every report row received so far
    (merged days plus the new ones), so late rows correct their hour.
    """
    pin_utc(spark)
    tables = TableStore(spark, store, source_dir)
    report = feeds.curtailment_report(spark, source_dir)
    zones = feeds.grid_zones(spark, source_dir)
    pending = _pending_days(spark, report, tables, MERGED_LOG, days)
    if not pending:
        return tables.count(MERGED_TABLE) if tables.exists(MERGED_TABLE) else 0
    received = spark.createDataFrame([(d,) for d in pending], "report_date date")
    done = done_keys(tables, MERGED_LOG, "report_date")
    if done is not None:
        received = received.unionByName(done)
    arrived = hourly.with_region(report.where(F.col("report_date").isin(pending)), zones)
    touched = cut_lineage(arrived.where(F.col("interval_start").isNotNull())
                          .select("region", F.col("interval_start").alias("timestamp"))
                          .distinct())
    touched_days = touched_partitions(touched.select(C.utc_date("timestamp").alias("day")), "day")
    so_far = report.join(received, "report_date", "left_semi").where(in_utc_days("interval_start", touched_days))
    recomputed = (ingest.build_curtailment(so_far, zones)
                  .join(touched, ["region", "timestamp"], "left_semi")
                  .withColumn("day", C.utc_date("timestamp")))
    n = upsert(tables, cut_lineage(recomputed), MERGED_TABLE, ["region", "timestamp"], "day")
    _record_days(spark, tables, MERGED_LOG, pending, n)
    log.info("upsert merge: %d report days, table now %d rows", len(pending), n)
    return n


def curtailment_upsert_merge(spark: SparkSession, source_dir: str,
                             store: str | None = None) -> DataFrame:
    """Merge every pending report day into the current hourly table and return it."""
    merge_report_days(spark, source_dir, store)
    return TableStore(spark, store, source_dir).read(MERGED_TABLE).select(*schemas.CURTAILMENT_COLUMNS)


# ----------------------------------------------------------------- generation and load

PARTS_TABLE = "generation_load_parts"
PARTS_LOG = "generation_load_parts_log"


def _hour_parts(samples: DataFrame, feed: str, values: dict[str, str]) -> DataFrame:
    """Samples, sums and counts of a feed per report day, region and hour; unlike means, they add up."""
    sums = [column for out, source in values.items() for column in (
        F.sum(C.missing_as_null(source)).alias(f"{out}_sum"), F.count(C.missing_as_null(source)).alias(f"{out}_n"))]
    return samples.where("interval_start IS NOT NULL").groupBy(
        "report_date", "region", C.hour_start("interval_start").alias("timestamp")).agg(
        F.count("*").alias(f"{feed}_samples"), *sums)


def merge_generation_days(spark: SparkSession, source_dir: str, store: str | None = None, days=None) -> None:
    """Store what each report day not merged yet contributes to the hours of generation and load.

    Only the raw rows of these days are read. ``days`` names days to merge, again if need be; a day's
    contribution is one partition, which merging it again replaces.
    """
    pin_utc(spark)
    tables = TableStore(spark, store, source_dir)
    fuel, load = feeds.fuel_mix(spark, source_dir), feeds.system_load(spark, source_dir)
    if days is None:
        present = fuel.select("report_date").unionByName(load.select("report_date"))
        pending = _pending_days(spark, present, tables, PARTS_LOG)
    else:
        pending = sorted(C.as_date(d) for d in days)
    if not pending:
        return
    arrived = F.col("report_date").isin(pending)
    parts = _hour_parts(fuel.where(arrived), "fuel", {"solar": "solar", "wind": "wind"}).join(
        _hour_parts(load.where(arrived), "load", {"demand": "load_mw"}), ["report_date", "region", "timestamp"], "full")
    n = tables.write_partitions(parts, PARTS_TABLE, ["report_date"])
    _record_days(spark, tables, PARTS_LOG, pending, n)
    log.info("generation and load: %d report days merged", len(pending))


def merged_generation_load(parts: DataFrame) -> DataFrame:
    """The hourly table from the contributions of all report days."""
    summed = parts.groupBy("region", "timestamp").agg(
        *(F.sum(c).alias(c) for c in parts.columns if c not in ("report_date", "region", "timestamp")))

    def means(samples: str, names: tuple[str, ...]) -> DataFrame:
        return summed.where(F.col(samples) > 0).select("region", "timestamp", *(
            F.try_divide(f"{c}_sum", f"{c}_n").alias(f"{c}_mwh") for c in names))

    return hourly.fill_and_join(means("fuel_samples", ("solar", "wind")), means("load_samples", ("demand",)),
                                ["region"]).select(*schemas.GENERATION_LOAD_COLUMNS)


def generation_load_merge(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Merge every pending report day and return the current hourly generation and load."""
    merge_generation_days(spark, source_dir, store)
    tables = TableStore(spark, store, source_dir)
    if not tables.exists(PARTS_TABLE):
        return ingest.build_generation_load(feeds.fuel_mix(spark, source_dir), feeds.system_load(spark, source_dir))
    return merged_generation_load(cut_lineage(tables.read(PARTS_TABLE)))


# ----------------------------------------------------------------- weather merge

WEATHER_VERSIONED = (*schemas.WEATHER_COLUMNS, "fetched_at", "payload_id")


def merge_weather_documents(tables: TableStore, payloads: DataFrame, table: str = WEATHER_TABLE,
                            quarantine: str = WEATHER_QUARANTINE) -> int:
    """Merge a batch of archive documents into the weather table by version.

    A (zone, hour) row is replaced only by a well-formed document with a
    later (fetched_at, payload_id); malformed documents go to the quarantine
    table and are never merged. Merge order and reruns do not change the
    result. Returns the table's row count.
    """
    classified = weather_docs.classify(payloads).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = weather_docs.rejects(classified)
        if tables.exists(quarantine):
            bad = bad.join(tables.read(quarantine).select("payload_id"), "payload_id",
                           "left_anti")
        tables.append(bad.select("payload_id", "zone", "kind", "fetched_at", "reason"),
                      quarantine)
        rows = weather_docs.hourly_rows(classified)
        version = F.struct("fetched_at", "payload_id", *schemas.WEATHER_VALUE_COLUMNS)
        latest = (rows.groupBy("zone", "timestamp").agg(F.max(version).alias("v"))
                  .select("zone", "timestamp", "v.*"))
        candidates = cut_lineage(latest.withColumn("day", C.utc_date("timestamp")))
    finally:
        classified.unpersist()
    if tables.exists(table):
        current = tables.read(table).where(
            F.col("day").isin(touched_partitions(candidates, "day")))
        both = current.unionByName(candidates.select(*current.columns))
        v = F.struct("fetched_at", "payload_id", *schemas.WEATHER_VALUE_COLUMNS)
        candidates = (both.groupBy("zone", "timestamp", "day").agg(F.max(v).alias("v"))
                      .select("zone", "timestamp", "day", "v.*"))
    return upsert(tables, cut_lineage(candidates.select(*WEATHER_VERSIONED, "day")),
                  table, ["zone", "timestamp"], "day")


def merge_weather(spark: SparkSession, source_dir: str, store: str | None = None) -> int:
    """Merge every archive document not merged before; record the merged payload ids."""
    pin_utc(spark)
    tables = TableStore(spark, store, source_dir)
    docs = feeds.weather_payloads(spark, source_dir, kind="archive")
    done = done_keys(tables, WEATHER_LOG, "payload_id")
    if done is not None:
        docs = docs.join(done, "payload_id", "left_anti")
    docs = cut_lineage(docs)
    if docs.isEmpty():
        return tables.count(WEATHER_TABLE) if tables.exists(WEATHER_TABLE) else 0
    n = merge_weather_documents(tables, docs)
    tables.append(docs.select("payload_id").distinct(), WEATHER_LOG)
    return n


def weather_upsert_merge(spark: SparkSession, source_dir: str, store: str | None = None
                         ) -> DataFrame:
    """Merge pending archive documents into the weather table and return it."""
    merge_weather(spark, source_dir, store)
    return TableStore(spark, store, source_dir).read(WEATHER_TABLE).select(*schemas.WEATHER_COLUMNS)


# ----------------------------------------------------------------- read path

def read_table_ordered(spark: SparkSession, source_dir: str, store: str | None = None,
                       first_day=None, last_day=None) -> DataFrame:
    """Read the stored curtailment table back in time order, in full or for some UTC days; it isn't changed."""
    return TableStore(spark, store, source_dir).read_ordered("curtailment", ["region"], first_day, last_day)


# ----------------------------------------------------------------- upkeep

def compact_tables(tables: TableStore) -> dict[str, int]:
    """Merge the small files of all tables that upserts and streams keep by day; rewritten days by table.

    Run it while no load or stream writes to them.
    """
    series = {MERGED_TABLE: "region", WEATHER_TABLE: "zone", "curtailment": "region", "weather": "zone",
              "generation_fuel": "region", "generation_load_samples": "region"}
    return {name: tables.compact(name, ["timestamp", key]) for name, key in series.items()
            if tables.exists(name) and "day" in tables.read(name).columns}


# --------------------------------------------------------------------------- SQL oracles

CURTAILMENT_DAILY_APPEND_SQL = """
SELECT r.report_date, z.region, timezone('UTC', r.interval_start) AS timestamp,
  coalesce(sum(CASE WHEN NOT isnan(r.curtailment_mwh) THEN r.curtailment_mwh END), 0.0)
    AS total_curtailed_mwh,
  coalesce(sum(CASE WHEN lower(r.curtailment_reason) = 'local' AND NOT isnan(r.curtailment_mwh)
    THEN r.curtailment_mwh END), 0.0) AS transmission_mwh,
  coalesce(sum(CASE WHEN lower(r.curtailment_reason) = 'system' AND NOT isnan(r.curtailment_mwh)
    THEN r.curtailment_mwh END), 0.0) AS oversupply_mwh
FROM curtailment_report r JOIN grid_zones z ON r.zone = z.zone
WHERE r.interval_start IS NOT NULL
GROUP BY r.report_date, z.region, r.interval_start
"""

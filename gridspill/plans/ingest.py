"""Ingest jobs: raw daily feeds and weather documents to the three hourly tables.

- ``curtailment`` (region, timestamp, total / transmission / oversupply MWh),
- ``generation_load`` (region, timestamp, solar / wind / demand hourly means),
- ``weather`` (zone, timestamp, irradiance, wind, temperature, cloud cover).

Each backfill reads only the requested report days, lists the days a feed
skipped, refuses to write an empty result, replaces its table and reports
the stored row count. The ``build_*`` functions are the pure DataFrame plans
behind them, reused by the analysis jobs.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspill import schemas
from gridspill.functions import columns as C
from gridspill.operators import hourly
from gridspill.session import pin_utc
from gridspill.sources import feeds, weather_docs
from gridspill.sources.feeds import require_rows
from gridspill.sources.store import TableStore, cut_lineage

log = logging.getLogger("gridspill")

# Region label of the single-series curtailment table.
SYSTEM_REGION = "CAISO"
# Spark's error class for a file that can't be decoded or has no footer.
UNREADABLE_FILE = "FAILED_READ_FILE"


@dataclass
class BackfillRun:
    """What a backfill did: the stored table, its row count and the skipped days."""
    table: DataFrame
    rows: int
    missing_days: DataFrame | None = None


# --------------------------------------------------------------------------- plans

def build_curtailment(report: DataFrame, zones: DataFrame) -> DataFrame:
    """Hourly curtailment per region and exact interval start, with the reason split."""
    sums = hourly.curtailment_sums(hourly.with_region(report, zones), ["region"])
    return sums.select(*schemas.CURTAILMENT_COLUMNS)


def build_zone_curtailment(report: DataFrame) -> DataFrame:
    """Hourly curtailment per zone and exact interval start, with the reason split."""
    return hourly.curtailment_sums(report, ["zone"]).select(
        "zone", *schemas.CURTAILMENT_COLUMNS[1:])


def build_system_curtailment(report: DataFrame, region: str = SYSTEM_REGION) -> DataFrame:
    """All zones summed per interval start under one constant region label."""
    return (hourly.curtailment_sums(report, [])
            .withColumn("region", F.lit(region))
            .select("timestamp", "total_curtailed_mwh", "transmission_mwh", "oversupply_mwh",
                    "region"))


def build_generation_load(fuel: DataFrame, load: DataFrame,
                          materialize: bool = True) -> DataFrame:
    """Hourly means of solar, wind and demand per region, gap-filled per feed, then joined.

    Each feed's hourly means are read twice (for its span and for its
    values). With ``materialize`` they are checkpointed once, so the raw
    5-minute samples are scanned and averaged once per feed.
    """
    fuel_h = hourly.hourly_means(fuel, ["region"], {"solar_mwh": "solar", "wind_mwh": "wind"})
    load_h = hourly.hourly_means(load, ["region"], {"demand_mwh": "load_mw"})
    if materialize:
        fuel_h, load_h = cut_lineage(fuel_h), cut_lineage(load_h)
    return hourly.fill_and_join(fuel_h, load_h, ["region"]).select(
        *schemas.GENERATION_LOAD_COLUMNS)


def build_weather(payloads: DataFrame, first=None, last=None) -> DataFrame:
    """Hourly weather per zone from archive documents: latest well-formed version wins."""
    rows = weather_docs.hourly_rows(weather_docs.classify(payloads))
    rows = rows.where(weather_docs.hour_in_utc_days("timestamp", first, last))
    return weather_docs.latest_values(rows).select(*schemas.WEATHER_COLUMNS)


def build_weather_forecast(payloads: DataFrame) -> DataFrame:
    """Per zone and UTC issue day, the 48 hours of that day's latest forecast document.

    The winning document is chosen per (zone, issue day) before exploding, so
    its hours are never mixed with another document's. The window groups hold
    the few documents of one zone and day.
    """
    docs = (weather_docs.classify(payloads)
            .where(F.col("reject_reason").isNull())
            .withColumn("issue_date", C.utc_date("fetched_at")))
    latest = F.max(F.struct("fetched_at", "payload_id")).over(
        Window.partitionBy("zone", "issue_date"))
    winners = (docs.withColumn("latest", latest)
               .where(F.struct("fetched_at", "payload_id") == F.col("latest")))
    rows = weather_docs.hourly_rows(winners, keep=("zone", "issue_date", "payload_id",
                                                   "fetched_at"))
    start = F.col("issue_date").cast("timestamp")
    rows = rows.where((F.col("timestamp") >= start)
                      & (F.col("timestamp") < start + C.hours(48)))
    return weather_docs.latest_values(rows, keys=("zone", "issue_date", "timestamp")).select(
        "zone", "issue_date", "timestamp", *schemas.WEATHER_VALUE_COLUMNS)


def missing_report_days(present: DataFrame, series: DataFrame, feed: str,
                        first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Series and report days in [first, last] with no row in ``present``.

    ``present`` has (series, report_date); ``series`` lists every series that
    should report. The candidate grid is one date spine per series; an
    anti-join against the distinct reported (series, day) pairs keeps the gaps.
    """
    if first is None or last is None:
        return present.sparkSession.createDataFrame(
            [], "feed string, series string, report_date date")
    grid = series.select("series", C.date_spine(F.lit(first), F.lit(last)).alias("report_date"))
    seen = present.select("series", "report_date").distinct()
    return (grid.join(seen, ["series", "report_date"], "left_anti")
            .select(F.lit(feed).alias("feed"), "series", "report_date"))


def report_bounds(report: DataFrame, first, last,
                  skipped: Sequence[dt.date] = ()) -> tuple[dt.date | None, dt.date | None]:
    """The requested day range, or the first and last day among the feed's own and the ``skipped`` ones."""
    first, last = C.as_date(first), C.as_date(last)
    if first is not None and last is not None:
        return first, last
    found = [d for d in (*report.agg(F.min("report_date"), F.max("report_date")).first(), *skipped) if d is not None]
    return (first if first is not None else min(found, default=None),
            last if last is not None else max(found, default=None))


def leave_out(report: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """The reports of all other days."""
    return report.where(~F.col("report_date").isin(list(days))) if days else report


def skip_unreadable_days(spark: SparkSession, source_dir: str, names: Sequence[str], first, last,
                         rebuild: Callable[[dict[str, list[dt.date]]], BackfillRun]) -> BackfillRun:
    """What ``rebuild`` returns when it leaves out the days of each feed that can't be read.

    ``rebuild`` is first called with none, so whole feeds cost nothing extra.
    Only if it meets an unreadable file are the days in range checked, and the
    tables rebuilt without those that fail.
    """
    try:
        return rebuild({name: [] for name in names})
    except (Py4JJavaError, PySparkException) as error:
        if UNREADABLE_FILE not in str(error):
            raise
        skipped = {name: feeds.unreadable_days(spark, source_dir, name, first, last) for name in names}
        if not any(skipped.values()):
            raise
    for name, days in skipped.items():
        if days:
            log.warning("%s: left out, as their files can't be read: %s", name, ", ".join(map(str, days)))
    return rebuild(skipped)


# --------------------------------------------------------------------------- jobs

def run_curtailment_backfill(spark: SparkSession, source_dir: str, first_day=None,
                             last_day=None, store: str | None = None) -> BackfillRun:
    """Rebuild table ``curtailment`` from the report days in [first_day, last_day].

    Lists each zone and day of the range with no report rows (stored as
    ``curtailment_missing_days``), raises ``NoReportData`` if the range has no
    rows, replaces the table and returns its row count after the write. Days
    whose file can't be read are left out and listed with the missing ones.
    """
    pin_utc(spark)

    def rebuild(skipped: dict[str, list[dt.date]]) -> BackfillRun:
        days = skipped["curtailment_report"]
        report = leave_out(feeds.curtailment_report(spark, source_dir, first_day, last_day), days)
        require_rows(report, "curtailment_report")
        zones = feeds.grid_zones(spark, source_dir)
        first, last = report_bounds(report, first_day, last_day, days)
        missing = missing_report_days(report.withColumnRenamed("zone", "series"),
                                      zones.select(F.col("zone").alias("series")),
                                      "curtailment", first, last)
        tables = TableStore(spark, store, source_dir)
        n_missing = tables.replace(missing, "curtailment_missing_days")
        rows = tables.replace(build_curtailment(report, zones), "curtailment")
        log.info("curtailment: %d rows stored, %d zone-days missing", rows, n_missing)
        return BackfillRun(tables.read("curtailment"), rows, tables.read("curtailment_missing_days"))

    return skip_unreadable_days(spark, source_dir, ["curtailment_report"], first_day, last_day, rebuild)


def curtailment_backfill(spark: SparkSession, source_dir: str, first_day=None, last_day=None,
                         store: str | None = None) -> DataFrame:
    """Hourly curtailment per region from the raw daily reports (stored as ``curtailment``)."""
    return run_curtailment_backfill(spark, source_dir, first_day, last_day, store).table


def curtailment_system_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Single-series curtailment: every zone summed per interval start, region 'CAISO'."""
    pin_utc(spark)
    return build_system_curtailment(feeds.curtailment_report(spark, source_dir))


def run_generation_load_backfill(spark: SparkSession, source_dir: str, first_day=None,
                                 last_day=None, store: str | None = None) -> BackfillRun:
    """Rebuild table ``generation_load`` from the report days in [first_day, last_day].

    Regions and days that a feed lacks are stored as ``generation_load_missing_days``.
    Days whose file can't be read are left out of that feed and listed there.
    """
    pin_utc(spark)

    def rebuild(skipped: dict[str, list[dt.date]]) -> BackfillRun:
        fuel = leave_out(feeds.fuel_mix(spark, source_dir, first_day, last_day), skipped["fuel_mix"])
        load = leave_out(feeds.system_load(spark, source_dir, first_day, last_day), skipped["system_load"])
        require_rows(fuel, "fuel_mix")
        require_rows(load, "system_load")
        gaps = []
        # A region that only one of the feeds reports misses every day of the other.
        regions = cut_lineage(fuel.select(F.col("region").alias("series"))
                              .unionByName(load.select(F.col("region").alias("series"))).distinct())
        for feed_name, name, df in (("fuel_mix", "fuel_mix", fuel), ("load", "system_load", load)):
            first, last = report_bounds(df, first_day, last_day, skipped[name])
            gaps.append(missing_report_days(df.withColumnRenamed("region", "series"), regions,
                                            feed_name, first, last))
        tables = TableStore(spark, store, source_dir)
        n_missing = tables.replace(gaps[0].unionByName(gaps[1]), "generation_load_missing_days")
        rows = tables.replace(build_generation_load(fuel, load), "generation_load")
        log.info("generation_load: %d rows stored, %d region-days missing", rows, n_missing)
        return BackfillRun(tables.read("generation_load"), rows,
                           tables.read("generation_load_missing_days"))

    return skip_unreadable_days(spark, source_dir, ["fuel_mix", "system_load"], first_day, last_day, rebuild)


def generation_load_backfill(spark: SparkSession, source_dir: str, first_day=None,
                             last_day=None, store: str | None = None) -> DataFrame:
    """Hourly generation and load per region (stored as ``generation_load``)."""
    return run_generation_load_backfill(spark, source_dir, first_day, last_day, store).table


def run_weather_backfill(spark: SparkSession, source_dir: str, first_day=None, last_day=None,
                         store: str | None = None) -> BackfillRun:
    """Rebuild table ``weather`` from archive documents, for hours of UTC dates in range.

    Malformed documents are written to ``weather_rejects`` with their reason
    and never fail the job; no well-formed document in range raises.
    """
    pin_utc(spark)
    payloads = feeds.weather_payloads(spark, source_dir, kind="archive")
    tables = TableStore(spark, store, source_dir)
    # Documents are parsed once and kept for both uses (quarantine, hourly
    # rows); a lost partition is re-parsed from its file.
    classified = weather_docs.classify(payloads).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_rejects = tables.replace(weather_docs.rejects(classified), "weather_rejects")
        rows_in_range = weather_docs.hourly_rows(classified).where(
            weather_docs.hour_in_utc_days("timestamp", first_day, last_day))
        weather = cut_lineage(weather_docs.latest_values(rows_in_range)
                              .select(*schemas.WEATHER_COLUMNS))
    finally:
        classified.unpersist()
    if weather.isEmpty():
        raise feeds.NoReportData("weather_payloads: no well-formed archive document in range")
    rows = tables.replace(weather, "weather")
    log.info("weather: %d rows stored, %d documents quarantined", rows, n_rejects)
    return BackfillRun(tables.read("weather"), rows)


def weather_history_backfill(spark: SparkSession, source_dir: str, first_day=None,
                             last_day=None, store: str | None = None) -> DataFrame:
    """Hourly weather per zone from archive documents (stored as ``weather``)."""
    return run_weather_backfill(spark, source_dir, first_day, last_day, store).table


def weather_forecast_48h(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone and issue day, the 48 hourly values of that day's latest forecast."""
    pin_utc(spark)
    return build_weather_forecast(feeds.weather_payloads(spark, source_dir, kind="forecast"))


def trailing_days_backfill(spark: SparkSession, source_dir: str, as_of="2026-06-01",
                           n_days: int = 30, store: str | None = None) -> DataFrame:
    """Grid backfill entry point: both grid tables for the N + 1 days before ``as_of``."""
    first, last = feeds.trailing_days(as_of, n_days)
    curtailment = run_curtailment_backfill(spark, source_dir, first, last, store)
    generation = run_generation_load_backfill(spark, source_dir, first, last, store)
    log.info("trailing backfill %s..%s: curtailment %d rows, generation_load %d rows",
             first, last, curtailment.rows, generation.rows)
    return curtailment.table


def grid_backfill_day_files(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Rebuild both grid tables from daily files, leaving out days whose file can't be read.

    Returns ``(feed, report_date, status, rows)``, so no day is left out
    unseen. Raises ``NoReportData`` when a feed has no readable day.
    """
    pin_utc(spark)
    report, found = {}, []
    for feed, name in (("curtailment", "curtailment_report"), ("fuel_mix", "fuel_mix"), ("load", "system_load")):
        status = cut_lineage(feeds.day_status(spark, source_dir, name))
        days = [r[0] for r in status.where("status = 'read'").select("report_date").collect()]
        if not days:
            raise feeds.NoReportData(f"{name}: no day can be read")
        report[feed] = feeds.read_raw(spark, source_dir, name).where(F.col("report_date").isin(days))
        found.append(status.select(F.lit(feed).alias("feed"), "report_date", "status", "rows"))
    tables = TableStore(spark, store, source_dir)
    tables.replace(build_curtailment(report["curtailment"], feeds.grid_zones(spark, source_dir)), "curtailment")
    tables.replace(build_generation_load(report["fuel_mix"], report["load"]), "generation_load")
    return feeds.union_batches(found)


def weather_trailing_backfill(spark: SparkSession, source_dir: str, as_of="2026-06-01",
                              n_days: int = 365, store: str | None = None) -> DataFrame:
    """Weather backfill entry point: the weather table for the N + 1 UTC days before ``as_of``."""
    first, last = feeds.trailing_days(as_of, n_days)
    return run_weather_backfill(spark, source_dir, first, last, store).table


# --------------------------------------------------------------------------- SQL oracles
# DuckDB statements over the raw tables registered as views under their own
# names. They state what the jobs return and serve as test oracles. Instants
# are handled as naive UTC timestamps so the session time zone never matters.

CURTAILMENT_HOURLY_CTE = """
curt AS (
  SELECT z.region, timezone('UTC', r.interval_start) AS ts,
    coalesce(sum(CASE WHEN NOT isnan(r.curtailment_mwh) THEN r.curtailment_mwh END), 0.0)
      AS total_curtailed_mwh,
    coalesce(sum(CASE WHEN lower(r.curtailment_reason) = 'local' AND NOT isnan(r.curtailment_mwh)
      THEN r.curtailment_mwh END), 0.0) AS transmission_mwh,
    coalesce(sum(CASE WHEN lower(r.curtailment_reason) = 'system' AND NOT isnan(r.curtailment_mwh)
      THEN r.curtailment_mwh END), 0.0) AS oversupply_mwh
  FROM curtailment_report r JOIN grid_zones z ON r.zone = z.zone
  WHERE r.interval_start IS NOT NULL
  GROUP BY z.region, r.interval_start)"""

GENERATION_LOAD_HOURLY_CTE = """
f AS (SELECT region, date_trunc('hour', timezone('UTC', interval_start)) AS ts,
        avg(CASE WHEN NOT isnan(solar) THEN solar END) AS solar_mwh,
        avg(CASE WHEN NOT isnan(wind) THEN wind END) AS wind_mwh
      FROM fuel_mix WHERE interval_start IS NOT NULL GROUP BY ALL),
l AS (SELECT region, date_trunc('hour', timezone('UTC', interval_start)) AS ts,
        avg(CASE WHEN NOT isnan(load_mw) THEN load_mw END) AS demand_mwh
      FROM system_load WHERE interval_start IS NOT NULL GROUP BY ALL),
fs AS (SELECT region, min(ts) AS lo, max(ts) AS hi FROM f GROUP BY region),
ls AS (SELECT region, min(ts) AS lo, max(ts) AS hi FROM l GROUP BY region),
spine AS (SELECT fs.region, unnest(generate_series(greatest(fs.lo, ls.lo), least(fs.hi, ls.hi),
            INTERVAL 1 HOUR)) AS ts
          FROM fs JOIN ls ON fs.region = ls.region WHERE greatest(fs.lo, ls.lo) <= least(fs.hi, ls.hi)),
gen AS (SELECT s.region, s.ts, f.solar_mwh, f.wind_mwh, l.demand_mwh
        FROM spine s LEFT JOIN f ON s.region = f.region AND s.ts = f.ts
        LEFT JOIN l ON s.region = l.region AND s.ts = l.ts)"""

CURTAILMENT_BACKFILL_SQL = f"""
WITH {CURTAILMENT_HOURLY_CTE}
SELECT region, ts AS timestamp, total_curtailed_mwh, transmission_mwh, oversupply_mwh FROM curt
"""

CURTAILMENT_SYSTEM_TOTAL_SQL = """
SELECT timezone('UTC', interval_start) AS timestamp,
  coalesce(sum(CASE WHEN NOT isnan(curtailment_mwh) THEN curtailment_mwh END), 0.0)
    AS total_curtailed_mwh,
  coalesce(sum(CASE WHEN lower(curtailment_reason) = 'local' AND NOT isnan(curtailment_mwh)
    THEN curtailment_mwh END), 0.0) AS transmission_mwh,
  coalesce(sum(CASE WHEN lower(curtailment_reason) = 'system' AND NOT isnan(curtailment_mwh)
    THEN curtailment_mwh END), 0.0) AS oversupply_mwh,
  'CAISO' AS region
FROM curtailment_report WHERE interval_start IS NOT NULL
GROUP BY interval_start
"""

GENERATION_LOAD_BACKFILL_SQL = f"""
WITH {GENERATION_LOAD_HOURLY_CTE}
SELECT region, ts AS timestamp, solar_mwh, wind_mwh, demand_mwh FROM gen
"""

TRAILING_DAYS_BACKFILL_SQL = f"""
WITH {CURTAILMENT_HOURLY_CTE.replace(
    "WHERE r.interval_start IS NOT NULL",
    "WHERE r.interval_start IS NOT NULL AND r.report_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'")}
SELECT region, ts AS timestamp, total_curtailed_mwh, transmission_mwh, oversupply_mwh FROM curt
"""

WEATHER_ARCHIVE_CTE = """
docs AS (
  SELECT payload_id, zone, fetched_at, body FROM weather_payloads
  WHERE kind = 'archive' AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    AND json_type(body::JSON, '$.hourly') = 'OBJECT'),
arr AS (
  SELECT payload_id, zone, fetched_at,
    CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t,
    CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS temp,
    CAST(json_extract(body, '$.hourly.shortwave_radiation') AS DOUBLE[]) AS rad,
    CAST(json_extract(body, '$.hourly.wind_speed_10m') AS DOUBLE[]) AS wind,
    CAST(json_extract(body, '$.hourly.cloud_cover') AS DOUBLE[]) AS cloud
  FROM docs),
good AS (
  SELECT * FROM arr
  WHERE t IS NOT NULL AND temp IS NOT NULL AND rad IS NOT NULL AND wind IS NOT NULL
    AND cloud IS NOT NULL AND len(t) = len(temp) AND len(t) = len(rad) AND len(t) = len(wind)
    AND len(t) = len(cloud)),
hours AS (
  SELECT payload_id, zone, fetched_at, unnest(t) AS tm, unnest(temp) AS temp_c,
    unnest(rad) AS irradiance_w_m2, unnest(wind) AS wind_kmh, unnest(cloud) AS cloud_cover_pct
  FROM good),
wx AS (
  SELECT zone, CAST(strptime(tm, '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS ts, irradiance_w_m2,
    wind_kmh / 3.6 AS wind_speed_ms, temp_c, cloud_cover_pct
  FROM hours
  QUALIFY row_number() OVER (PARTITION BY zone, tm ORDER BY fetched_at DESC, payload_id DESC) = 1)"""

WEATHER_HISTORY_BACKFILL_SQL = f"""
WITH {WEATHER_ARCHIVE_CTE}
SELECT zone, ts AS timestamp, irradiance_w_m2, wind_speed_ms, temp_c, cloud_cover_pct FROM wx
"""

WEATHER_TRAILING_BACKFILL_SQL = f"""
WITH {WEATHER_ARCHIVE_CTE}
SELECT zone, ts AS timestamp, irradiance_w_m2, wind_speed_ms, temp_c, cloud_cover_pct FROM wx
WHERE CAST(ts AS DATE) BETWEEN DATE '2025-05-31' AND DATE '2026-05-31'
"""

WEATHER_FORECAST_CTE = """
fdocs AS (
  SELECT payload_id, zone, fetched_at, CAST(timezone('UTC', fetched_at) AS DATE) AS issue_date, body
  FROM weather_payloads
  WHERE kind = 'forecast' AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    AND json_type(body::JSON, '$.hourly') = 'OBJECT'),
farr AS (
  SELECT payload_id, zone, fetched_at, issue_date,
    CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t,
    CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS temp,
    CAST(json_extract(body, '$.hourly.shortwave_radiation') AS DOUBLE[]) AS rad,
    CAST(json_extract(body, '$.hourly.wind_speed_10m') AS DOUBLE[]) AS wind,
    CAST(json_extract(body, '$.hourly.cloud_cover') AS DOUBLE[]) AS cloud
  FROM fdocs),
fgood AS (
  SELECT * FROM farr
  WHERE t IS NOT NULL AND temp IS NOT NULL AND rad IS NOT NULL AND wind IS NOT NULL
    AND cloud IS NOT NULL AND len(t) = len(temp) AND len(t) = len(rad) AND len(t) = len(wind)
    AND len(t) = len(cloud)
  QUALIFY row_number() OVER (PARTITION BY zone, issue_date ORDER BY fetched_at DESC, payload_id DESC) = 1),
fhours AS (
  SELECT zone, issue_date, CAST(strptime(unnest(t), '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS ts,
    unnest(temp) AS temp_c, unnest(rad) AS irradiance_w_m2, unnest(wind) AS wind_kmh,
    unnest(cloud) AS cloud_cover_pct
  FROM fgood),
fc AS (
  SELECT DISTINCT zone, issue_date, ts AS timestamp, irradiance_w_m2, wind_kmh / 3.6 AS wind_speed_ms,
    temp_c, cloud_cover_pct
  FROM fhours
  WHERE ts >= CAST(issue_date AS TIMESTAMP) AND ts < CAST(issue_date AS TIMESTAMP) + INTERVAL 48 HOUR)"""

WEATHER_FORECAST_48H_SQL = f"""
WITH {WEATHER_FORECAST_CTE}
SELECT zone, issue_date, timestamp, irradiance_w_m2, wind_speed_ms, temp_c, cloud_cover_pct FROM fc
"""

GENERATION_STREAM_HOURLY_SQL = f"""
WITH {GENERATION_LOAD_HOURLY_CTE}
SELECT f.region, f.ts AS timestamp, f.solar_mwh, f.wind_mwh, l.demand_mwh
FROM f JOIN l ON f.region = l.region AND f.ts = l.ts
"""

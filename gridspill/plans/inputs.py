"""The hourly tables as DataFrame plans over all report days.

Analysis jobs start from these rather than from stored tables, so each job
is one optimisable plan from the raw scans (filters and column pruning reach
the Parquet readers). A job that reads an hourly table in several branches
materialises it once in the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspill.plans import ingest
from gridspill.session import pin_utc
from gridspill.sources import feeds
from gridspill.sources.store import cut_lineage


def starting_within(report: DataFrame, since: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
    """Reports of intervals that start in [since, until); open when a bound is None."""
    if since is not None:
        report = report.where(F.col("interval_start") >= F.lit(since).cast("timestamp"))
    if until is not None:
        report = report.where(F.col("interval_start") < F.lit(until).cast("timestamp"))
    return report


def curtailment(spark: SparkSession, source_dir: str, materialize: bool = False,
                since: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """Hourly curtailment per region over all report days, or over the hours in [since, until).

    The bounds carry a time zone. They filter the raw scan, so a job that needs
    a few days doesn't sum the whole history.

    Jobs that read the hourly table more than once (self-joins, a region list
    plus values) pass ``materialize``: the small hourly result is then
    checkpointed once instead of re-aggregating the raw reports per branch.
    """
    pin_utc(spark)
    report = starting_within(feeds.curtailment_report(spark, source_dir), since, until)
    hourly = ingest.build_curtailment(report, feeds.grid_zones(spark, source_dir))
    return cut_lineage(hourly) if materialize else hourly


def curtailed_regions(spark: SparkSession, source_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """Regions with any curtailment report before ``until``; reads only the zone and start columns."""
    pin_utc(spark)
    report = starting_within(feeds.curtailment_report(spark, source_dir), None, until)
    seen = report.where(F.col("interval_start").isNotNull()).select("zone").distinct()
    return seen.join(feeds.grid_zones(spark, source_dir), "zone").select("region").distinct()


def generation_load(spark: SparkSession, source_dir: str, since: dt.datetime | None = None,
                    until: dt.datetime | None = None) -> DataFrame:
    """Hourly generation and load per region over all report days, or over the hours in [since, until)."""
    pin_utc(spark)
    return ingest.build_generation_load(starting_within(feeds.fuel_mix(spark, source_dir), since, until),
                                        starting_within(feeds.system_load(spark, source_dir), since, until))


def weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly weather per zone over all archive documents."""
    pin_utc(spark)
    return ingest.build_weather(feeds.weather_payloads(spark, source_dir, kind="archive"))


def weather_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    pin_utc(spark)
    return ingest.build_weather_forecast(feeds.weather_payloads(spark, source_dir,
                                                                kind="forecast"))


def zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.grid_zones(spark, source_dir)

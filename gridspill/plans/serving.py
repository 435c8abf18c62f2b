"""Serving jobs: the bundle behind the product's pages, and forecast accuracy tracking.

The bundle gathers, per region, the 48-hour forecast with its likely root
cause, the charging action card and the history heatmap into one row, so a
web tier reads one small table refreshed about hourly. Each nested list is
bounded by its horizon (48 hours, 90 x 24 heatmap cells), not by data size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspill.functions import columns as C
from gridspill.plans import analysis, forecast, inputs, insights
from gridspill.session import GRID_TIME_ZONE, pin_utc
from gridspill.sources import feeds
from gridspill.sources.store import TableStore, cut_lineage

HEATMAP_DAYS = 90


def build_accuracy_tracking(issued: DataFrame, curt: DataFrame) -> DataFrame:
    """Errors of issued forecasts per region, issue day and lead hour, next to the naive baseline's.

    ``issued`` logs forecasts as served: ``region, issued_at, timestamp,
    forecast_mwh``. Entries logged twice count once; past hours, missing values
    and hours without actual curtailment don't count. The baseline is the value
    at the same hour of the latest day known when the forecast was issued.
    """
    logged = issued.select("region", "issued_at", "timestamp",
                           C.missing_as_null("forecast_mwh").alias("forecast_mwh")).distinct()
    ahead = F.unix_micros("timestamp") - F.unix_micros("issued_at")
    hour = 3_600_000_000
    # The source hour must have ended by the time of issue.
    days_back = F.greatest(F.lit(1), F.ceil((ahead + hour) / (24 * hour)))
    logged = logged.where(F.col("forecast_mwh").isNotNull() & (ahead >= 0)).select(
        "region", "timestamp", "forecast_mwh", C.utc_date("issued_at").alias("issue_date"),
        F.floor(ahead / hour).cast("int").alias("lead_hours"),
        F.timestamp_micros(F.unix_micros("timestamp") - days_back * 24 * hour).alias("known_at"))
    actual = curt.select("region", "timestamp", F.col("total_curtailed_mwh").alias("actual_mwh"))
    known = curt.select("region", F.col("timestamp").alias("known_at"),
                        F.col("total_curtailed_mwh").alias("known_mwh"))
    error = F.col("forecast_mwh") - F.col("actual_mwh")
    return (logged.join(actual, ["region", "timestamp"]).join(known, ["region", "known_at"], "left")
            .groupBy("region", "issue_date", "lead_hours")
            .agg(F.count("*").alias("n"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"),
                 F.avg(F.abs(F.col("known_mwh") - F.col("actual_mwh"))).alias("baseline_mae")))


def forecast_accuracy_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the forecasts in ``forecasts_issued`` compared with the curtailment that followed."""
    pin_utc(spark)
    return build_accuracy_tracking(spark.read.parquet(f"{source_dir}/forecasts_issued.parquet"),
                                   inputs.curtailment(spark, source_dir, materialize=True))


def forecast_serving_bundle(spark: SparkSession, source_dir: str, home_kwh_per_day: float,
                            ev_kwh_per_charge: float, tons_co2_per_mwh: float, as_of="2026-05-31",
                            store: str | None = None, tz: str = GRID_TIME_ZONE,
                            settings: forecast.GbtSettings = forecast.DEFAULT_SETTINGS,
                            test_days: int = forecast.TEST_DAYS) -> DataFrame:
    """One row per region: forecast with root cause, action card and heatmap, stored for serving.

    The model forecast falls back to the naive forecast hour by hour where it
    is missing. The action card is the charge window of that forecast, with what
    its energy amounts to by the three conversion factors.
    """
    pin_utc(spark)
    as_of_day = C.as_date(as_of)
    start = C.utc_midnight(as_of)
    curt = inputs.curtailment(spark, source_dir, materialize=True, until=start + dt.timedelta(days=1),
                              since=start - dt.timedelta(days=HEATMAP_DAYS + 1))
    regions = cut_lineage(inputs.curtailed_regions(spark, source_dir, start))
    model = forecast.load_or_train(spark, source_dir, store, settings, test_days, as_of_day)
    fc = forecast.build_forecast(model, curt, inputs.generation_load(
                                     spark, source_dir, start - dt.timedelta(hours=forecast.GRID_HISTORY_H), start),
                                 inputs.weather_forecast(spark, source_dir),
                                 inputs.zones(spark, source_dir),
                                 feeds.plants(spark, source_dir), as_of_day, tz, regions)
    # Stored once: the hours and the action card both read it.
    fc = cut_lineage(fc.withColumn("forecast_mwh", F.coalesce("forecast_mwh", "baseline_mwh")))
    cause = insights.build_root_cause_future(curt, as_of_day, tz)
    hours = (fc.join(cause, ["region", "timestamp"], "left")
             .groupBy("region")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "timestamp", "forecast_mwh", "baseline_mwh", F.col("type").alias("root_cause"),
                 "transmission_share"))).alias("forecast")))
    card = insights.build_charge_window(fc.select("region", "timestamp", "forecast_mwh"))
    card = card.select("region", F.struct("window_start", "window_end", "free_mwh", "headline",
                                          "next_step", *insights.impact_figures(
                                              home_kwh_per_day, ev_kwh_per_charge, tons_co2_per_mwh)).alias("action"))
    heat = (analysis.build_history_heatmap(curt, as_of_day, HEATMAP_DAYS, tz, regions)
            .groupBy("region")
            .agg(F.array_sort(F.collect_list(F.struct("day", "hour", "curtailed_mwh")))
                 .alias("heatmap")))
    bundle = (hours.join(card, "region", "left").join(heat, "region", "left")
              .select("region", F.lit(as_of_day).alias("as_of"),
                      F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                      .cast("timestamp").alias("refreshed_at"),
                      "forecast", "action", "heatmap"))
    tables = TableStore(spark, store, source_dir)
    tables.replace(bundle, "serving_bundle")
    return tables.read("serving_bundle")

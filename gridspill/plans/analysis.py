"""Exploration and reporting jobs over the hourly tables.

Everything here is a declarative plan on top of ``plans.inputs``: joins on
(region, timestamp), grouped aggregates on local calendar fields, and a few
window functions whose groups are bounded by the hours of one series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspill import schemas
from gridspill.functions import columns as C
from gridspill.operators import asof, nearest, timeseries
from gridspill.operators.hourly import with_region
from gridspill.plans import ingest, inputs
from gridspill.session import GRID_TIME_ZONE, pin_utc
from gridspill.sources import feeds
from gridspill.sources.store import cut_lineage

KEY = ["region", "timestamp"]


# ----------------------------------------------------------------- aligned tables

def region_weather(weather: DataFrame, zones: DataFrame) -> DataFrame:
    """Per region and hour, the plain mean of each value over the region's zones."""
    return (weather.join(zones.select("zone", "region"), "zone")
            .groupBy("region", "timestamp")
            .agg(*[F.avg(c).alias(c) for c in schemas.WEATHER_VALUE_COLUMNS]))


def build_zone_weather_filled(weather: DataFrame, zones: DataFrame) -> DataFrame:
    """Hourly weather of every zone: its own row, else that of the nearest zone with a row at that hour.

    An hour counts if any zone has a row for it. Values are taken from one row as they are, so a missing value of a
    row stays missing.
    """
    weather = cut_lineage(weather)
    places = zones.select("zone", "latitude", "longitude")
    hours = weather.select("timestamp").distinct()
    first, last = weather.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).first()
    spine = places.withColumn("timestamp", C.hour_spine(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp")))
    wanted = spine.join(hours, "timestamp", "left_semi").join(weather, ["zone", "timestamp"], "left_anti")
    lent = nearest.nearest_places(wanted, weather.join(places, "zone"), "timestamp", "zone")
    values = ["source_zone", "distance_km", *schemas.WEATHER_VALUE_COLUMNS]
    own = weather.join(places, "zone", "left_semi").withColumns({"source_zone": F.col("zone"), "distance_km": F.lit(0.0)})
    filled = lent.withColumnRenamed("source", "source_zone").join(
        weather.withColumnRenamed("zone", "source_zone"), ["source_zone", "timestamp"])
    return own.select("zone", "timestamp", *values).unionByName(filled.select("zone", "timestamp", *values))


def zone_weather_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather for every zone and hour, so that no curtailed energy drops out of weather joins."""
    return build_zone_weather_filled(inputs.weather(spark, source_dir), inputs.zones(spark, source_dir))


def build_aligned(curt: DataFrame, gen: DataFrame, rweather: DataFrame) -> DataFrame:
    """One row per region and hour present in curtailment, generation-load and weather."""
    return (curt.join(gen, KEY).join(rweather, KEY)
            .select(*schemas.CURTAILMENT_COLUMNS, *schemas.GENERATION_LOAD_COLUMNS[2:],
                    *schemas.WEATHER_VALUE_COLUMNS))


def align_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curtailment, generation-load and region weather aligned per region and hour."""
    return build_aligned(inputs.curtailment(spark, source_dir),
                         inputs.generation_load(spark, source_dir),
                         region_weather(inputs.weather(spark, source_dir),
                                        inputs.zones(spark, source_dir)))


def zone_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly curtailment and split per zone, matched to that zone's own weather."""
    pin_utc(spark)
    curt = ingest.build_zone_curtailment(feeds.curtailment_report(spark, source_dir))
    return curt.join(inputs.weather(spark, source_dir), ["zone", "timestamp"]).select(
        "zone", "timestamp", "total_curtailed_mwh", "transmission_mwh", "oversupply_mwh",
        *schemas.WEATHER_VALUE_COLUMNS)


# ----------------------------------------------------------------- relations

def signal(df: DataFrame, key: str, y: str = "total_curtailed_mwh",
           x: str = "irradiance_w_m2") -> DataFrame:
    """Per key: rows, least-squares slope of y on x, and Pearson correlation.

    Built from sample covariance and variances with guarded division, so a
    constant column gives NULL instead of an error.
    """
    rows = df.where(F.col(y).isNotNull() & F.col(x).isNotNull())
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("cov"),
        F.var_samp(x).alias("vx"),
        F.var_samp(y).alias("vy"))
    corr = F.try_divide(F.col("cov"), F.when((F.col("vx") > 0) & (F.col("vy") > 0),
                                             F.sqrt(F.col("vx")) * F.sqrt(F.col("vy"))))
    return agg.select(key, "n", C.share("cov", F.when(F.col("vx") > 0, F.col("vx")))
                      .alias("slope"),
                      F.when(F.col("n") >= 2, corr).alias("correlation"))


def irradiance_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region: count, slope and correlation of curtailment against irradiance."""
    return signal(align_tables(spark, source_dir), "region")


def irradiance_signal_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone: count, slope and correlation of curtailment against its own irradiance."""
    return signal(zone_rollup(spark, source_dir), "zone")


# ----------------------------------------------------------------- capacity

def capacity_by_day(plants: DataFrame, zones: DataFrame, days: DataFrame,
                    fuel: str | None = None) -> DataFrame:
    """Installed nameplate capacity per region on each requested (region, day).

    A plant counts on day d when online_date <= d and it is not retired on or
    before d. Each plant becomes +MW on its online date and -MW on its
    retirement date; a running sum of these changes, taken in date order
    with the requested days mixed in, gives the capacity on every day
    without pairing plants with days. The running sum is computed per year
    with earlier years carried in, and runs in decimal, so additions and
    removals cancel exactly.
    """
    p = plants.where(F.col("online_date").isNotNull() & F.col("nameplate_mw").isNotNull())
    if fuel is not None:
        p = p.where(F.col("fuel") == fuel)
    p = p.join(zones.select("zone", "region"), "zone")
    mw = F.col("nameplate_mw").cast("decimal(30,6)")
    live = F.col("retired_date").isNull() | (F.col("retired_date") > F.col("online_date"))
    p = p.where(live)
    starts = p.select("region", F.col("online_date").alias("day"), mw.alias("delta"))
    ends = p.where(F.col("retired_date").isNotNull()).select(
        "region", F.col("retired_date").alias("day"), (-mw).alias("delta"))
    changes = (starts.unionByName(ends).groupBy("region", "day")
               .agg(F.sum("delta").alias("delta")))
    asked = days.select("region", "day").distinct().withColumn(
        "delta", F.lit(None).cast("decimal(30,6)")).withColumn("asked", F.lit(True))
    timeline = changes.withColumn("asked", F.lit(False)).unionByName(asked)
    running = timeseries.running_sum(timeline, ["region"], "day", "delta", "capacity",
                                     F.year("day"))
    return (running.where("asked")
            .select("region", "day", F.col("capacity").cast("double").alias("capacity_mwh")))


def capacity_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generation-load rows with the region's installed capacity on their local date."""
    gen = inputs.generation_load(spark, source_dir).withColumn(
        "day", C.local_date("timestamp"))
    cap = capacity_by_day(feeds.plants(spark, source_dir), inputs.zones(spark, source_dir),
                          gen)
    return (gen.join(cap, ["region", "day"], "left")
            .select(*schemas.GENERATION_LOAD_COLUMNS,
                    F.coalesce("capacity_mwh", F.lit(0.0)).alias("capacity_mwh")))


def capacity_factor_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily solar capacity factor per region, with the solar energy curtailed that day."""
    pin_utc(spark)
    gen = inputs.generation_load(spark, source_dir)
    daily = (gen.withColumn("day", C.local_date("timestamp"))
             .groupBy("region", "day")
             .agg(F.sum("solar_mwh").alias("solar_mwh"),
                  F.count("solar_mwh").alias("hours")))
    zones = inputs.zones(spark, source_dir)
    cap = capacity_by_day(feeds.plants(spark, source_dir), zones, daily, fuel="Solar")
    report = feeds.curtailment_report(spark, source_dir).where(
        F.col("interval_start").isNotNull() & (C.clean_label("fuel_type") == "solar"))
    curtailed = (with_region(report, zones)
                 .groupBy("region", C.local_date("interval_start").alias("day"))
                 .agg(C.sum_or_zero(C.missing_as_null("curtailment_mwh"))
                      .alias("curtailed_solar_mwh")))
    out = (daily.join(cap, ["region", "day"], "left")
           .join(curtailed, ["region", "day"], "left"))
    cap_mw = F.coalesce("capacity_mwh", F.lit(0.0))
    return out.select(
        "region", "day", "solar_mwh", "hours", cap_mw.alias("solar_capacity_mw"),
        C.share("solar_mwh", cap_mw * F.col("hours")).alias("capacity_factor"),
        F.coalesce("curtailed_solar_mwh", F.lit(0.0)).alias("curtailed_solar_mwh"))


# ----------------------------------------------------------------- calendar reports

def split_series(spark: SparkSession, source_dir: str, grain: str = "day",
                 tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Transmission against oversupply per region and local day, week or month."""
    curt = inputs.curtailment(spark, source_dir)
    return (curt.groupBy("region", C.local_period_start("timestamp", grain, tz)
                         .alias("period_start"))
            .agg(*[F.sum(c).alias(c) for c in
                   ("total_curtailed_mwh", "transmission_mwh", "oversupply_mwh")])
            .withColumn("transmission_share",
                        C.share("transmission_mwh", "total_curtailed_mwh")))


def curtailment_weekly_trend(spark: SparkSession, source_dir: str,
                             tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Week-over-week change of curtailed energy per region (Monday-based local weeks).

    ``prev_total_mwh`` is the region's total of the week before (NULL when
    that week has no rows); ``change_pct`` is NULL when the previous total is
    0 or absent. The comparison is an equi-join on (region, week - 7 days).
    """
    weekly = cut_lineage(split_series(spark, source_dir, "week", tz).drop("transmission_share"))
    prev = weekly.select("region",
                         F.date_add("period_start", 7).alias("period_start"),
                         F.col("total_curtailed_mwh").alias("prev_total_mwh"))
    change = F.col("total_curtailed_mwh") - F.col("prev_total_mwh")
    return (weekly.join(prev, ["region", "period_start"], "left")
            .select("region", F.col("period_start").alias("week_start"), "total_curtailed_mwh",
                    "transmission_mwh", "oversupply_mwh", "prev_total_mwh",
                    change.alias("change_mwh"),
                    C.share(change, "prev_total_mwh").alias("change_pct")))


def zone_weather_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone, how many curtailed hours have the zone's own archived weather.

    Hours without weather fall out of every zone-weather join, so this shows
    how much of each zone's curtailment the weather analyses can see.
    """
    pin_utc(spark)
    curt = ingest.build_zone_curtailment(feeds.curtailment_report(spark, source_dir))
    wx = inputs.weather(spark, source_dir).select("zone", "timestamp",
                                                  F.lit(True).alias("has_weather"))
    j = curt.select("zone", "timestamp", "total_curtailed_mwh").join(
        wx, ["zone", "timestamp"], "left")
    covered = F.col("has_weather").isNotNull()
    agg = j.groupBy("zone").agg(
        F.count(F.lit(1)).alias("curtailment_hours"),
        F.count_if(covered).alias("weather_hours"),
        F.count_if(~covered).alias("missing_weather_hours"),
        F.coalesce(F.sum(F.when(~covered, F.col("total_curtailed_mwh"))), F.lit(0.0))
        .alias("unseen_curtailed_mwh"))
    return agg.withColumn("coverage", C.share("weather_hours", "curtailment_hours"))


def build_history_heatmap(curt: DataFrame, as_of, days: int = 90, tz: str = GRID_TIME_ZONE,
                          regions: DataFrame | None = None) -> DataFrame:
    """Dense local day by hour grid of curtailed energy per region for the days before as_of.

    Every region in ``regions``, or else in ``curt``, gets days x 24 cells; a cell with no hour
    (the skipped spring hour, or no data) is NULL, and the repeated autumn
    hour sums both instants.
    """
    as_of = C.as_date(as_of)
    first, last = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    regions = curt.select("region").distinct() if regions is None else regions
    # A day-wide margin keeps the scan pruned; the local-date test is exact.
    near = curt.where((F.col("timestamp") >= F.lit(first - dt.timedelta(days=1)))
                      & (F.col("timestamp") < F.lit(last + dt.timedelta(days=2))))
    cells = (near.groupBy("region", C.local_date("timestamp", tz).alias("day"),
                          C.local_hour("timestamp", tz).alias("hour"))
             .agg(F.sum("total_curtailed_mwh").alias("curtailed_mwh")))
    grid = (regions.select("region", C.date_spine(F.lit(first), F.lit(last)).alias("day"))
            .select("region", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    return grid.join(cells, ["region", "day", "hour"], "left").select(
        "region", "day", F.col("hour").cast("int").alias("hour"), "curtailed_mwh")


def history_heatmap(spark: SparkSession, source_dir: str, as_of="2026-06-01", days: int = 90,
                    tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Dense local day by hour grid of curtailed energy per region over the days before as_of."""
    end = C.utc_midnight(as_of)
    # A day more at either end, as local days start later or earlier than UTC days.
    near = inputs.curtailment(spark, source_dir, since=end - dt.timedelta(days=days + 1),
                              until=end + dt.timedelta(days=1))
    return build_history_heatmap(near, as_of, days, tz, inputs.curtailed_regions(spark, source_dir))


def hourly_curtailment_profile(spark: SparkSession, source_dir: str,
                               tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Average curtailment by local hour of day, per region and local month."""
    curt = inputs.curtailment(spark, source_dir)
    return (curt.groupBy("region", C.local_month("timestamp", tz).alias("month"),
                         C.local_hour("timestamp", tz).alias("hour"))
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.avg("total_curtailed_mwh").alias("avg_curtailed_mwh"),
                 F.avg("transmission_mwh").alias("avg_transmission_mwh"),
                 F.avg("oversupply_mwh").alias("avg_oversupply_mwh")))


def daily_curtailment_summary(spark: SparkSession, source_dir: str,
                              tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Per region and local day: energy and split, hours reported and curtailed, peak hour."""
    curt = inputs.curtailment(spark, source_dir)
    total = F.col("total_curtailed_mwh")
    peak = F.max_by(F.struct(total.alias("mwh"), F.col("timestamp").alias("ts")),
                    F.struct(total, -F.unix_micros("timestamp")))
    agg = (curt.groupBy("region", C.local_date("timestamp", tz).alias("day"))
           .agg(*[F.sum(c).alias(c) for c in
                  ("total_curtailed_mwh", "transmission_mwh", "oversupply_mwh")],
                F.count(F.lit(1)).alias("hours_reported"),
                F.count_if(total > 0).alias("hours_curtailed"),
                peak.alias("peak")))
    has_peak = F.col("peak.mwh") > 0
    return agg.select("region", "day", "total_curtailed_mwh", "transmission_mwh",
                      "oversupply_mwh", "hours_reported", "hours_curtailed",
                      F.when(has_peak, F.col("peak.ts")).alias("peak_timestamp"),
                      F.when(has_peak, F.col("peak.mwh")).alias("peak_mwh"))


def top_curtailment_hours(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k hours with the most curtailed energy in each region.

    A row_number filter lets Spark cut each map partition to its own top k
    before the shuffle, so only k rows per region and partition move.
    """
    curt = inputs.curtailment(spark, source_dir)
    w = Window.partitionBy("region").orderBy(F.desc("total_curtailed_mwh"), F.asc("timestamp"))
    return (curt.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("region", F.col("rank").cast("int").alias("rank"), "timestamp",
                    "total_curtailed_mwh"))


def curtailment_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive curtailed hours per region with length, energy and peak."""
    curt = inputs.curtailment(spark, source_dir, materialize=True)
    r = timeseries.runs(curt, ["region"], F.col("total_curtailed_mwh") > 0,
                        "total_curtailed_mwh")
    return r.select("region", F.col("run_start").alias("episode_start"),
                    F.col("run_end").alias("episode_end"), "hours",
                    F.col("energy").alias("curtailed_mwh"), F.col("peak").alias("peak_mwh"))


def zone_curtailment_rank(spark: SparkSession, source_dir: str, k: int = 20,
                          tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Each local month's most curtailed zones, ranked (ties share a rank)."""
    pin_utc(spark)
    report = feeds.curtailment_report(spark, source_dir).where(
        F.col("interval_start").isNotNull())
    sums = (report.groupBy(C.local_month("interval_start", tz).alias("month"), "zone")
            .agg(C.sum_or_zero(C.missing_as_null("curtailment_mwh")).alias("curtailed_mwh")))
    w = Window.partitionBy("month").orderBy(F.desc("curtailed_mwh"))
    ranked = sums.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
    return ranked.join(inputs.zones(spark, source_dir).select("zone", "region"), "zone", "left").select(
        "month", "zone", "region", "curtailed_mwh", F.col("rank").cast("int").alias("rank"))


def curtailment_by_fuel_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly curtailment per region and fuel with the reason split."""
    pin_utc(spark)
    report = with_region(feeds.curtailment_report(spark, source_dir),
                         inputs.zones(spark, source_dir)).where(
        F.col("interval_start").isNotNull())
    return (report.groupBy("region", F.col("interval_start").alias("timestamp"),
                           C.clean_label("fuel_type").alias("fuel"))
            .agg(*C.split_sums("curtailment_mwh", "curtailment_reason")))


def curtailment_type_rollup(spark: SparkSession, source_dir: str,
                            tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Monthly curtailed energy per region by type, reason class and fuel, with all subtotals.

    Raw rows are first summed at the finest grain (region, month and the three
    dimensions), combining map-side; the eight grouping sets then expand only
    that small result, never the raw rows. A rolled-up dimension reads 'ALL'
    while a NULL raw value stays NULL.
    """
    pin_utc(spark)
    report = with_region(feeds.curtailment_report(spark, source_dir),
                         inputs.zones(spark, source_dir)).where(
        F.col("interval_start").isNotNull())
    dims = ["ctype", "reason_class", "fuel"]
    fine = (report.groupBy(
        "region", C.local_month("interval_start", tz).alias("month"),
        C.clean_label("curtailment_type").alias("ctype"),
        C.reason_class("curtailment_reason").alias("reason_class"),
        C.clean_label("fuel_type").alias("fuel"))
        .agg(F.sum(C.missing_as_null("curtailment_mwh")).alias("mwh"),
             F.count(F.lit(1)).alias("n")))
    sets = []
    for mask in range(8):
        sets.append([F.col("region"), F.col("month"),
                     *[F.col(d) for i, d in enumerate(dims) if mask & (1 << i)]])
    agg = fine.groupingSets(sets, "region", "month", *dims).agg(
        C.sum_or_zero("mwh").alias("curtailed_mwh"),
        F.sum("n").alias("report_rows"),
        *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    return agg.select("region", "month",
                      *[F.when(F.col(f"_g_{d}") == 1, F.lit("ALL")).otherwise(F.col(d)).alias(d)
                        for d in dims],
                      "curtailed_mwh", "report_rows")


def approx_curtailment_quantiles(spark: SparkSession, source_dir: str,
                                 tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Approximate p50, p90 and p99 of hourly curtailment per region and local hour.

    Quantile sketches merge map-side, so the cost per group stays bounded
    however many hours it holds; accuracy 10,000 keeps the rank error far
    below 1% of the group.
    """
    curt = inputs.curtailment(spark, source_dir)
    q = F.percentile_approx("total_curtailed_mwh", [0.5, 0.9, 0.99], 10000)
    agg = (curt.groupBy("region", C.local_hour("timestamp", tz).alias("hour"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return agg.select("region", F.col("hour").cast("int").alias("hour"), "n",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_distinct_curtailed_zones(spark: SparkSession, source_dir: str,
                                    tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Approximate count of distinct zones curtailing on each local day (HyperLogLog++)."""
    pin_utc(spark)
    report = feeds.curtailment_report(spark, source_dir).where(
        F.col("interval_start").isNotNull() & (C.missing_as_null("curtailment_mwh") > 0))
    return (report.groupBy(C.local_date("interval_start", tz).alias("day"))
            .agg(F.approx_count_distinct("zone", rsd=0.01).alias("zones_curtailing")))


# ----------------------------------------------------------------- grid balance

def build_duck_curve(fuel: DataFrame, load: DataFrame, max_age_minutes: int = 15, tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Per region and local day, the lowest net load and the steepest three-hour climb after it, at 5-minute resolution.

    A sample of solar and wind is compared with the region's latest load at most ``max_age_minutes`` old, as not
    every region meters load as often. Loads of 0 or less are meter faults. Values are compared to 0.01 MW; the
    earliest wins a tie.
    """
    def means(samples: DataFrame, **values: str) -> DataFrame:
        return samples.where("interval_start IS NOT NULL").groupBy("region", F.col("interval_start").alias("timestamp")).agg(
            *(F.avg(C.missing_as_null(source)).alias(name) for name, source in values.items()))

    demand = means(load.where("load_mw > 0"), load="load_mw")
    joined = asof.join_latest(means(fuel, solar="solar", wind="wind"), demand, ["region"], "timestamp", "load",
                              max_age_minutes * 60)
    net = cut_lineage(joined.select("region", "timestamp", (F.col("load") - F.col("solar") - F.col("wind")).alias("mw"))
                      .where("mw IS NOT NULL"))
    later = net.select("region", (F.col("timestamp") - C.hours(3)).alias("timestamp"), F.col("mw").alias("later_mw"))
    rows = net.withColumn("day", C.local_date("timestamp", tz)).join(later, ["region", "timestamp"], "left")
    low = rows.groupBy("region", "day").agg(F.min(F.struct(F.round("mw", 2), "timestamp", "mw")).alias("low")).select(
        "region", "day", F.col("low.mw").alias("low_mw"), F.col("low.timestamp").alias("low_at"))
    climb = F.col("later_mw") - F.col("mw")
    steepest = rows.join(low, ["region", "day"]).where(F.col("timestamp") >= F.col("low_at")).groupBy("region", "day").agg(
        F.min(F.when(climb.isNotNull(), F.struct(-F.round(climb, 2), "timestamp", climb.alias("climb")))).alias("best"))
    return low.join(steepest, ["region", "day"]).select(
        "region", "day", "low_mw", "low_at", F.col("best.climb").alias("climb_mw"), F.col("best.timestamp").alias("climb_start"))


def duck_curve_daily(spark: SparkSession, source_dir: str, max_age_minutes: int = 15) -> DataFrame:
    """Each day's duck curve: how deep net load falls at noon and how fast it climbs towards the evening."""
    pin_utc(spark)
    return build_duck_curve(feeds.fuel_mix(spark, source_dir), feeds.system_load(spark, source_dir), max_age_minutes)


def net_load_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly net load (demand minus solar and wind) per region and its 3-hour ramp."""
    gen = inputs.generation_load(spark, source_dir)
    net = gen.select("region", "timestamp",
                     (F.col("demand_mwh") - F.col("solar_mwh") - F.col("wind_mwh"))
                     .alias("net_load_mwh"))
    out = timeseries.shifted(net, net, ["region"], 3, {"net_3h_ago": "net_load_mwh"})
    return out.select("region", "timestamp", "net_load_mwh",
                      (F.col("net_load_mwh") - F.col("net_3h_ago")).alias("ramp_3h_mwh"))


def curtailment_share_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of available wind and solar energy that was curtailed, per region and hour."""
    curt = inputs.curtailment(spark, source_dir)
    gen = inputs.generation_load(spark, source_dir)
    j = curt.join(gen, KEY)
    available = F.col("total_curtailed_mwh") + F.col("solar_mwh") + F.col("wind_mwh")
    return j.select("region", "timestamp", "total_curtailed_mwh",
                    available.alias("available_mwh"),
                    F.try_divide(F.col("total_curtailed_mwh"),
                                 F.when(available > 0, available)).alias("curtailed_share"))


def monthly_curtailment_share(spark: SparkSession, source_dir: str,
                              tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Monthly curtailed against delivered wind and solar energy per region."""
    curt = (inputs.curtailment(spark, source_dir)
            .groupBy("region", C.local_month("timestamp", tz).alias("month"))
            .agg(F.sum("total_curtailed_mwh").alias("curtailed_mwh")))
    gen = (inputs.generation_load(spark, source_dir)
           .groupBy("region", C.local_month("timestamp", tz).alias("month"))
           .agg((C.sum_or_zero("solar_mwh") + C.sum_or_zero("wind_mwh")).alias("delivered_mwh")))
    j = curt.join(gen, ["region", "month"], "full_outer")
    c = F.coalesce("curtailed_mwh", F.lit(0.0))
    d = F.coalesce("delivered_mwh", F.lit(0.0))
    return j.select("region", "month", c.alias("curtailed_mwh"), d.alias("delivered_mwh"),
                    F.try_divide(c, F.when(c + d > 0, c + d)).alias("curtailed_share"))


# --------------------------------------------------------------------------- SQL oracles
# DuckDB statements over the raw tables, used as test oracles. ``ts`` in the
# shared CTEs is a naive UTC timestamp; LOCAL turns it into Pacific wall time.

LOCAL = "timezone('America/Los_Angeles', timezone('UTC', ts))"
CURT = ingest.CURTAILMENT_HOURLY_CTE
GEN = ingest.GENERATION_LOAD_HOURLY_CTE
WX = ingest.WEATHER_ARCHIVE_CTE

ALIGN_TABLES_SQL = f"""
WITH {CURT}, {GEN}, {WX},
rw AS (SELECT z.region, wx.ts, avg(irradiance_w_m2) AS irradiance_w_m2,
         avg(wind_speed_ms) AS wind_speed_ms, avg(temp_c) AS temp_c,
         avg(cloud_cover_pct) AS cloud_cover_pct
       FROM wx JOIN grid_zones z ON wx.zone = z.zone GROUP BY z.region, wx.ts)
SELECT c.region, c.ts AS timestamp, c.total_curtailed_mwh, c.transmission_mwh, c.oversupply_mwh,
  g.solar_mwh, g.wind_mwh, g.demand_mwh, rw.irradiance_w_m2, rw.wind_speed_ms, rw.temp_c,
  rw.cloud_cover_pct
FROM curt c JOIN gen g ON c.region = g.region AND c.ts = g.ts
JOIN rw ON c.region = rw.region AND c.ts = rw.ts
"""

ZONE_ROLLUP_SQL = f"""
WITH zc AS (
  SELECT zone, timezone('UTC', interval_start) AS ts,
    coalesce(sum(CASE WHEN NOT isnan(curtailment_mwh) THEN curtailment_mwh END), 0.0)
      AS total_curtailed_mwh,
    coalesce(sum(CASE WHEN lower(curtailment_reason) = 'local' AND NOT isnan(curtailment_mwh)
      THEN curtailment_mwh END), 0.0) AS transmission_mwh,
    coalesce(sum(CASE WHEN lower(curtailment_reason) = 'system' AND NOT isnan(curtailment_mwh)
      THEN curtailment_mwh END), 0.0) AS oversupply_mwh
  FROM curtailment_report WHERE interval_start IS NOT NULL GROUP BY zone, interval_start),
{WX}
SELECT zc.zone, zc.ts AS timestamp, zc.total_curtailed_mwh, zc.transmission_mwh, zc.oversupply_mwh,
  wx.irradiance_w_m2, wx.wind_speed_ms, wx.temp_c, wx.cloud_cover_pct
FROM zc JOIN wx ON zc.zone = wx.zone AND zc.ts = wx.ts
"""

_SIGNAL = """
SELECT {key}, CAST(count(*) AS BIGINT) AS n,
  CASE WHEN var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0
       THEN covar_samp(x, y) / (sqrt(var_samp(x)) * sqrt(var_samp(y))) END AS correlation
FROM (SELECT {key}, total_curtailed_mwh AS y, irradiance_w_m2 AS x FROM ({source}) s
      WHERE total_curtailed_mwh IS NOT NULL AND irradiance_w_m2 IS NOT NULL) t
GROUP BY {key}
"""

IRRADIANCE_SIGNAL_SQL = f"""
WITH {CURT}, {GEN}, {WX},
rw AS (SELECT z.region, wx.ts, avg(irradiance_w_m2) AS irradiance_w_m2
       FROM wx JOIN grid_zones z ON wx.zone = z.zone GROUP BY z.region, wx.ts),
aligned AS (SELECT c.region, c.total_curtailed_mwh, rw.irradiance_w_m2
            FROM curt c JOIN gen g ON c.region = g.region AND c.ts = g.ts
            JOIN rw ON c.region = rw.region AND c.ts = rw.ts)
""" + _SIGNAL.format(key="region", source="SELECT * FROM aligned")

IRRADIANCE_SIGNAL_BY_ZONE_SQL = (
    ZONE_ROLLUP_SQL.replace("SELECT zc.zone, zc.ts AS timestamp", ", zr AS (SELECT zc.zone, zc.ts",
                            1)
    .replace("FROM zc JOIN wx ON zc.zone = wx.zone AND zc.ts = wx.ts",
             "FROM zc JOIN wx ON zc.zone = wx.zone AND zc.ts = wx.ts)")
    + _SIGNAL.format(key="zone", source="SELECT * FROM zr"))

CAPACITY_JOIN_SQL = f"""
WITH {GEN},
p AS (SELECT z.region, p.nameplate_mw, p.online_date, p.retired_date
      FROM plants p JOIN grid_zones z ON p.zone = z.zone
      WHERE p.online_date IS NOT NULL AND p.nameplate_mw IS NOT NULL),
g2 AS (SELECT *, CAST({LOCAL} AS DATE) AS d FROM gen),
cap AS (SELECT k.region, k.d, sum(p.nameplate_mw) AS c
        FROM (SELECT DISTINCT region, d FROM g2) k
        JOIN p ON p.region = k.region AND p.online_date <= k.d
          AND (p.retired_date IS NULL OR p.retired_date > k.d)
        GROUP BY k.region, k.d)
SELECT g2.region, g2.ts AS timestamp, g2.solar_mwh, g2.wind_mwh, g2.demand_mwh,
  coalesce(cap.c, 0.0) AS capacity_mwh
FROM g2 LEFT JOIN cap ON cap.region = g2.region AND cap.d = g2.d
"""

CAPACITY_FACTOR_DAILY_SQL = f"""
WITH {GEN},
d AS (SELECT region, CAST({LOCAL} AS DATE) AS day, sum(solar_mwh) AS solar_mwh,
        CAST(count(solar_mwh) AS BIGINT) AS hours FROM gen GROUP BY ALL),
p AS (SELECT z.region, p.nameplate_mw, p.online_date, p.retired_date
      FROM plants p JOIN grid_zones z ON p.zone = z.zone
      WHERE p.fuel = 'Solar' AND p.online_date IS NOT NULL AND p.nameplate_mw IS NOT NULL),
cap AS (SELECT d.region, d.day, sum(p.nameplate_mw) AS c FROM d
        JOIN p ON p.region = d.region AND p.online_date <= d.day
          AND (p.retired_date IS NULL OR p.retired_date > d.day)
        GROUP BY d.region, d.day),
cs AS (SELECT z.region, CAST(timezone('America/Los_Angeles', r.interval_start) AS DATE) AS day,
         coalesce(sum(CASE WHEN NOT isnan(r.curtailment_mwh) THEN r.curtailment_mwh END), 0.0) AS v
       FROM curtailment_report r JOIN grid_zones z ON r.zone = z.zone
       WHERE r.interval_start IS NOT NULL AND lower(trim(r.fuel_type)) = 'solar' GROUP BY ALL)
SELECT d.region, d.day, d.solar_mwh, d.hours, coalesce(cap.c, 0.0) AS solar_capacity_mw,
  CASE WHEN coalesce(cap.c, 0.0) * d.hours <> 0 THEN d.solar_mwh / (coalesce(cap.c, 0.0) * d.hours)
  END AS capacity_factor,
  coalesce(cs.v, 0.0) AS curtailed_solar_mwh
FROM d LEFT JOIN cap ON cap.region = d.region AND cap.day = d.day
LEFT JOIN cs ON cs.region = d.region AND cs.day = d.day
"""

SPLIT_SERIES_SQL = f"""
WITH {CURT}
SELECT region, CAST({LOCAL} AS DATE) AS period_start, sum(total_curtailed_mwh) AS total_curtailed_mwh,
  sum(transmission_mwh) AS transmission_mwh, sum(oversupply_mwh) AS oversupply_mwh,
  CASE WHEN sum(total_curtailed_mwh) <> 0 THEN sum(transmission_mwh) / sum(total_curtailed_mwh)
  END AS transmission_share
FROM curt GROUP BY ALL
"""

HISTORY_HEATMAP_SQL = f"""
WITH {CURT},
regions AS (SELECT DISTINCT region FROM curt),
cells AS (SELECT region, CAST(lt AS DATE) AS day, hour(lt) AS hour, sum(total_curtailed_mwh) AS v
          FROM (SELECT *, {LOCAL} AS lt FROM curt) x GROUP BY ALL),
grid AS (SELECT r.region, CAST(g.d AS DATE) AS day, h.h AS hour
         FROM regions r, generate_series(DATE '2026-03-03', DATE '2026-05-31', INTERVAL 1 DAY) AS g(d),
           range(0, 24) AS h(h))
SELECT grid.region, grid.day, CAST(grid.hour AS INTEGER) AS hour, cells.v AS curtailed_mwh
FROM grid LEFT JOIN cells ON grid.region = cells.region AND grid.day = cells.day
  AND grid.hour = cells.hour
"""

HOURLY_CURTAILMENT_PROFILE_SQL = f"""
WITH {CURT}, x AS (SELECT *, {LOCAL} AS lt FROM curt)
SELECT region, CAST(date_trunc('month', lt) AS DATE) AS month, CAST(hour(lt) AS INTEGER) AS hour,
  CAST(count(*) AS BIGINT) AS hours, avg(total_curtailed_mwh) AS avg_curtailed_mwh,
  avg(transmission_mwh) AS avg_transmission_mwh, avg(oversupply_mwh) AS avg_oversupply_mwh
FROM x GROUP BY ALL
"""

DAILY_CURTAILMENT_SUMMARY_SQL = f"""
WITH {CURT}, x AS (SELECT *, CAST({LOCAL} AS DATE) AS day FROM curt),
p AS (SELECT region, day, ts, total_curtailed_mwh,
        row_number() OVER (PARTITION BY region, day ORDER BY total_curtailed_mwh DESC, ts) AS rn
      FROM x),
agg AS (SELECT region, day, sum(total_curtailed_mwh) AS total_curtailed_mwh,
          sum(transmission_mwh) AS transmission_mwh, sum(oversupply_mwh) AS oversupply_mwh,
          CAST(count(*) AS BIGINT) AS hours_reported,
          CAST(count(*) FILTER (WHERE total_curtailed_mwh > 0) AS BIGINT) AS hours_curtailed
        FROM x GROUP BY region, day)
SELECT agg.*, CASE WHEN p.total_curtailed_mwh > 0 THEN p.ts END AS peak_timestamp,
  CASE WHEN p.total_curtailed_mwh > 0 THEN p.total_curtailed_mwh END AS peak_mwh
FROM agg JOIN p ON agg.region = p.region AND agg.day = p.day AND p.rn = 1
"""

TOP_CURTAILMENT_HOURS_SQL = f"""
WITH {CURT}
SELECT region, CAST(rk AS INTEGER) AS rank, ts AS timestamp, total_curtailed_mwh FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_curtailed_mwh DESC, ts) AS rk
  FROM curt) x
WHERE rk <= 10
"""

CURTAILMENT_EPISODES_SQL = f"""
WITH {CURT},
pos AS (SELECT region, ts, total_curtailed_mwh AS v,
          epoch(ts) - 3600 * row_number() OVER (PARTITION BY region ORDER BY ts) AS grp
        FROM curt WHERE total_curtailed_mwh > 0)
SELECT region, min(ts) AS episode_start, max(ts) + INTERVAL 1 HOUR AS episode_end,
  CAST(count(*) AS BIGINT) AS hours, sum(v) AS curtailed_mwh, max(v) AS peak_mwh
FROM pos GROUP BY region, grp
"""

ZONE_CURTAILMENT_RANK_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('month', timezone('America/Los_Angeles', interval_start)) AS DATE) AS month,
    zone, coalesce(sum(CASE WHEN NOT isnan(curtailment_mwh) THEN curtailment_mwh END), 0.0)
      AS curtailed_mwh
  FROM curtailment_report WHERE interval_start IS NOT NULL GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY month ORDER BY curtailed_mwh DESC) AS rk FROM s)
SELECT r.month, r.zone, z.region, r.curtailed_mwh, CAST(r.rk AS INTEGER) AS rank
FROM r LEFT JOIN grid_zones z ON r.zone = z.zone WHERE r.rk <= 20
"""

CURTAILMENT_BY_FUEL_HOURLY_SQL = """
SELECT z.region, timezone('UTC', r.interval_start) AS timestamp, lower(trim(r.fuel_type)) AS fuel,
  coalesce(sum(CASE WHEN NOT isnan(r.curtailment_mwh) THEN r.curtailment_mwh END), 0.0)
    AS total_curtailed_mwh,
  coalesce(sum(CASE WHEN lower(r.curtailment_reason) = 'local' AND NOT isnan(r.curtailment_mwh)
    THEN r.curtailment_mwh END), 0.0) AS transmission_mwh,
  coalesce(sum(CASE WHEN lower(r.curtailment_reason) = 'system' AND NOT isnan(r.curtailment_mwh)
    THEN r.curtailment_mwh END), 0.0) AS oversupply_mwh
FROM curtailment_report r JOIN grid_zones z ON r.zone = z.zone
WHERE r.interval_start IS NOT NULL
GROUP BY z.region, r.interval_start, lower(trim(r.fuel_type))
"""

CURTAILMENT_TYPE_ROLLUP_SQL = """
WITH x AS (
  SELECT z.region,
    CAST(date_trunc('month', timezone('America/Los_Angeles', r.interval_start)) AS DATE) AS month,
    lower(trim(r.curtailment_type)) AS ctype,
    CASE WHEN lower(r.curtailment_reason) = 'local' THEN 'transmission'
         WHEN lower(r.curtailment_reason) = 'system' THEN 'oversupply' ELSE 'other' END AS reason_class,
    lower(trim(r.fuel_type)) AS fuel,
    CASE WHEN NOT isnan(r.curtailment_mwh) THEN r.curtailment_mwh END AS mwh
  FROM curtailment_report r JOIN grid_zones z ON r.zone = z.zone
  WHERE r.interval_start IS NOT NULL)
SELECT region, month,
  CASE WHEN grouping(ctype) = 1 THEN 'ALL' ELSE ctype END AS ctype,
  CASE WHEN grouping(reason_class) = 1 THEN 'ALL' ELSE reason_class END AS reason_class,
  CASE WHEN grouping(fuel) = 1 THEN 'ALL' ELSE fuel END AS fuel,
  coalesce(sum(mwh), 0.0) AS curtailed_mwh, CAST(count(*) AS BIGINT) AS report_rows
FROM x GROUP BY region, month, CUBE (ctype, reason_class, fuel)
"""

NET_LOAD_HOURLY_SQL = f"""
WITH {GEN}, n AS (SELECT region, ts, demand_mwh - solar_mwh - wind_mwh AS net FROM gen)
SELECT a.region, a.ts AS timestamp, a.net AS net_load_mwh, a.net - b.net AS ramp_3h_mwh
FROM n a LEFT JOIN n b ON a.region = b.region AND b.ts = a.ts - INTERVAL 3 HOUR
"""

CURTAILMENT_SHARE_HOURLY_SQL = f"""
WITH {CURT}, {GEN}
SELECT c.region, c.ts AS timestamp, c.total_curtailed_mwh,
  c.total_curtailed_mwh + g.solar_mwh + g.wind_mwh AS available_mwh,
  CASE WHEN c.total_curtailed_mwh + g.solar_mwh + g.wind_mwh > 0
       THEN c.total_curtailed_mwh / (c.total_curtailed_mwh + g.solar_mwh + g.wind_mwh) END
    AS curtailed_share
FROM curt c JOIN gen g ON c.region = g.region AND c.ts = g.ts
"""

MONTHLY_CURTAILMENT_SHARE_SQL = f"""
WITH {CURT}, {GEN},
cm AS (SELECT region, CAST(date_trunc('month', {LOCAL}) AS DATE) AS month,
         sum(total_curtailed_mwh) AS c FROM curt GROUP BY ALL),
gm AS (SELECT region, CAST(date_trunc('month', {LOCAL}) AS DATE) AS month,
         coalesce(sum(solar_mwh), 0.0) + coalesce(sum(wind_mwh), 0.0) AS d FROM gen GROUP BY ALL)
SELECT coalesce(cm.region, gm.region) AS region, coalesce(cm.month, gm.month) AS month,
  coalesce(c, 0.0) AS curtailed_mwh, coalesce(d, 0.0) AS delivered_mwh,
  CASE WHEN coalesce(c, 0.0) + coalesce(d, 0.0) > 0
       THEN coalesce(c, 0.0) / (coalesce(c, 0.0) + coalesce(d, 0.0)) END AS curtailed_share
FROM cm FULL OUTER JOIN gm ON cm.region = gm.region AND cm.month = gm.month
"""

CURTAILMENT_WEEKLY_TREND_SQL = f"""
WITH {CURT},
w AS (SELECT region, CAST(date_trunc('week', {LOCAL}) AS DATE) AS week_start,
        sum(total_curtailed_mwh) AS total_curtailed_mwh, sum(transmission_mwh) AS transmission_mwh,
        sum(oversupply_mwh) AS oversupply_mwh
      FROM curt GROUP BY ALL)
SELECT a.region, a.week_start, a.total_curtailed_mwh, a.transmission_mwh, a.oversupply_mwh,
  b.total_curtailed_mwh AS prev_total_mwh, a.total_curtailed_mwh - b.total_curtailed_mwh AS change_mwh,
  CASE WHEN b.total_curtailed_mwh <> 0
       THEN (a.total_curtailed_mwh - b.total_curtailed_mwh) / b.total_curtailed_mwh END AS change_pct
FROM w a LEFT JOIN w b ON a.region = b.region AND b.week_start = a.week_start - INTERVAL 7 DAY
"""

ZONE_WEATHER_COVERAGE_SQL = f"""
WITH zc AS (
  SELECT zone, timezone('UTC', interval_start) AS ts,
    coalesce(sum(CASE WHEN NOT isnan(curtailment_mwh) THEN curtailment_mwh END), 0.0) AS total
  FROM curtailment_report WHERE interval_start IS NOT NULL GROUP BY zone, interval_start),
{WX}
SELECT zc.zone, CAST(count(*) AS BIGINT) AS curtailment_hours,
  CAST(count(wx.ts) AS BIGINT) AS weather_hours,
  CAST(count(*) - count(wx.ts) AS BIGINT) AS missing_weather_hours,
  coalesce(sum(CASE WHEN wx.ts IS NULL THEN zc.total END), 0.0) AS unseen_curtailed_mwh,
  count(wx.ts) / count(*) AS coverage
FROM zc LEFT JOIN wx ON zc.zone = wx.zone AND zc.ts = wx.ts
GROUP BY zc.zone
"""

ZONE_WEATHER_FILLED_SQL = f"""
WITH {WX},
own AS (SELECT zone, ts, irradiance_w_m2, wind_speed_ms, temp_c, cloud_cover_pct FROM wx),
p AS (SELECT a.zone, b.zone AS source_zone, CASE WHEN a.zone = b.zone THEN 0.0 ELSE 2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ** 2))) END AS distance_km
      FROM grid_zones a, grid_zones b),
r AS (SELECT p.*, own.* EXCLUDE (zone), row_number() OVER (PARTITION BY p.zone, own.ts
        ORDER BY p.zone <> p.source_zone, distance_km, source_zone) AS rn
      FROM p JOIN own ON own.zone = p.source_zone)
SELECT zone, ts AS timestamp, source_zone, distance_km, irradiance_w_m2, wind_speed_ms, temp_c, cloud_cover_pct
FROM r WHERE rn = 1
"""

DUCK_CURVE_DAILY_SQL = """
WITH f AS (SELECT region, timezone('UTC', interval_start) AS ts, avg(CASE WHEN NOT isnan(solar) THEN solar END) AS solar,
             avg(CASE WHEN NOT isnan(wind) THEN wind END) AS wind FROM fuel_mix GROUP BY ALL),
l AS (SELECT region, timezone('UTC', interval_start) AS ts, avg(load_mw) AS load FROM system_load
      WHERE load_mw > 0 AND NOT isnan(load_mw) GROUP BY ALL),
j AS (SELECT f.region, f.ts, l.load - f.solar - f.wind AS mw FROM f ASOF JOIN l ON f.region = l.region AND f.ts >= l.ts
      WHERE f.ts - l.ts <= INTERVAL 15 MINUTE),
n AS (SELECT a.region, a.ts, a.mw, b.mw - a.mw AS climb,
        CAST(timezone('America/Los_Angeles', timezone('UTC', a.ts)) AS DATE) AS day
      FROM j a LEFT JOIN j b ON a.region = b.region AND b.ts = a.ts + INTERVAL 3 HOUR WHERE a.mw IS NOT NULL),
low AS (SELECT * FROM (SELECT region, day, mw AS low_mw, ts AS low_at,
          row_number() OVER (PARTITION BY region, day ORDER BY round(mw, 2), ts) AS rn FROM n) WHERE rn = 1),
up AS (SELECT * FROM (SELECT n.region, n.day, n.climb, n.ts, row_number() OVER (PARTITION BY n.region, n.day
         ORDER BY round(n.climb, 2) DESC, n.ts) AS rn
       FROM n JOIN low ON n.region = low.region AND n.day = low.day AND n.ts >= low.low_at WHERE n.climb IS NOT NULL)
       WHERE rn = 1)
SELECT low.region, low.day, low_mw, low_at, up.climb AS climb_mw, up.ts AS climb_start
FROM low LEFT JOIN up ON low.region = up.region AND low.day = up.day
"""

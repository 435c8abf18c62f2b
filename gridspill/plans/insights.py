"""Operator-facing insights: root cause, naive forecast, charge windows, impact.

Per-region work over 48 forecast hours or one local day uses window
functions whose groups hold at most 48 (or 25) rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspill.functions import columns as C
from gridspill.operators import timeseries
from gridspill.plans import features, ingest, inputs
from gridspill.session import GRID_TIME_ZONE, pin_utc
from gridspill.sources import feeds

# Share of transmission-driven energy above which an hour is tagged 'transmission'.
TRANSMISSION_MAJORITY = 0.5
# Region label used when a row carries none.
DEFAULT_REGION = "CAISO"
HORIZON_H = 48


def cause_type(transmission_share: F.Column) -> F.Column:
    """'transmission' above one half, 'oversupply' at or below, NULL when unknown."""
    return (F.when(transmission_share > TRANSMISSION_MAJORITY, F.lit("transmission"))
            .when(transmission_share.isNotNull(), F.lit("oversupply")))


def root_cause(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag each hour of each region as transmission- or oversupply-driven."""
    curt = inputs.curtailment(spark, source_dir)
    s = C.share("transmission_mwh", "total_curtailed_mwh")
    return curt.select(F.coalesce("region", F.lit(DEFAULT_REGION)).alias("region"), "timestamp",
                       cause_type(s).alias("type"), s.alias("transmission_share"))


def build_zone_root_cause(zone_hours: DataFrame, zones: DataFrame) -> DataFrame:
    """Cause of every curtailed zone hour, and whether the zone is its region's bottleneck then.

    The bottleneck is the zone that lost most energy to transmission limits in
    that hour; ties share it, and an hour without such losses has none.
    """
    share = F.col("transmission_mwh") / F.col("total_curtailed_mwh")
    tagged = zone_hours.where("total_curtailed_mwh > 0").join(
        zones.select("zone", "region"), "zone", "left").withColumns(
        {"transmission_share": share, "type": cause_type(share)})
    worst = F.max("transmission_mwh").over(Window.partitionBy("region", "timestamp"))
    return tagged.select(
        "zone", "region", "timestamp", "total_curtailed_mwh", "transmission_mwh", "transmission_share",
        "type", ((F.col("transmission_mwh") > 0) & (F.col("transmission_mwh") == worst)).alias("bottleneck"))


def zone_root_cause(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which zones were limited by transmission, hour by hour, and where the bottleneck was."""
    pin_utc(spark)
    return build_zone_root_cause(
        ingest.build_zone_curtailment(feeds.curtailment_report(spark, source_dir)),
        inputs.zones(spark, source_dir))


def build_zone_cause_shifts(zone_hours: DataFrame, zones: DataFrame, min_days: int, min_explained: float,
                            tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Zones whose daily share of transmission-driven curtailment moved to a new level for good, and the day it did.

    The split into two parts that leaves the least squared deviation is the shift; each part has ``min_days`` days
    with curtailment at least. It counts if it explains ``min_explained`` of all deviation.
    """
    daily = zone_hours.groupBy("zone", C.local_date("timestamp", tz).alias("day")).agg(
        F.sum("transmission_mwh").alias("t"), F.sum("total_curtailed_mwh").alias("n")).where("n > 0").select(
        "zone", "day", (F.col("t") / F.col("n")).alias("share"))
    # One row per zone and day, so a zone's whole history is small.
    whole, order = Window.partitionBy("zone"), Window.partitionBy("zone").orderBy("day")
    rows = daily.withColumns({"mean": F.avg("share").over(whole), "days": F.count("*").over(whole),
                              "flat": F.max("share").over(whole) == F.min("share").over(whole)}).where("NOT flat")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.col("share") - F.col("mean")
    rows = rows.withColumns({"spread": F.sum(apart * apart).over(whole), "n_before": F.count("*").over(earlier),
                             "sum_before": F.coalesce(F.sum(apart).over(earlier), F.lit(0.0))})
    # With deviations from the common mean, both parts' sums cancel out.
    n, after = F.col("n_before"), F.col("days") - F.col("n_before")
    explained = F.pow("sum_before", 2) * (F.lit(1.0) / n + F.lit(1.0) / after) / F.col("spread")
    best = rows.where((n >= F.greatest(F.lit(min_days), F.lit(1))) & (after >= min_days)).select(
        "zone", "day", F.col("mean") + F.col("sum_before") / n, F.col("mean") - F.col("sum_before") / after,
        explained.alias("explained")).toDF("zone", "shift_day", "share_before", "share_after", "explained")
    found = best.groupBy("zone").agg(F.min(F.struct(
        -F.round("explained", 12), "shift_day", "share_before", "share_after", "explained")).alias("best"))
    return found.where(F.col("best.explained") >= min_explained).join(zones.select("zone", "region"), "zone").select(
        "zone", "region", *(f"best.{c}" for c in ("shift_day", "share_before", "share_after", "explained")))


def zone_cause_shifts(spark: SparkSession, source_dir: str, min_days: int = 7, min_explained: float = 0.3) -> DataFrame:
    """Where the main cause of curtailment changed for good, between transmission limits and oversupply."""
    pin_utc(spark)
    return build_zone_cause_shifts(ingest.build_zone_curtailment(feeds.curtailment_report(spark, source_dir)),
                                   inputs.zones(spark, source_dir), min_days, min_explained)


def build_transmission_upgrade_rank(zone_hours: DataFrame, zones: DataFrame) -> DataFrame:
    """Zones by energy lost to transmission limits, with the peak hour an upgrade would have to carry."""
    lost = zone_hours.groupBy("zone").agg(
        F.sum("transmission_mwh").alias("transmission_mwh"), F.count_if(F.col("transmission_mwh") > 0).alias("hours"),
        F.max("transmission_mwh").alias("peak_mwh")).where("transmission_mwh > 0")
    # One row per zone: a dimension's size, not the reports'.
    ranked = lost.withColumn("rank", F.rank().over(Window.orderBy(F.desc("transmission_mwh"))).cast("int"))
    return ranked.join(zones.select("zone", "region"), "zone", "left").select(
        "zone", "region", "transmission_mwh", "hours", "peak_mwh", "rank")


def transmission_upgrade_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where transmission upgrades would pay off most."""
    pin_utc(spark)
    return build_transmission_upgrade_rank(
        ingest.build_zone_curtailment(feeds.curtailment_report(spark, source_dir)),
        inputs.zones(spark, source_dir))


def horizon(regions: DataFrame, as_of, hours: int = HORIZON_H) -> DataFrame:
    """One row per region and forecast hour from as_of 00:00 UTC."""
    start = F.lit(C.utc_midnight(as_of)).cast("timestamp")
    return regions.select("region", C.hour_spine(start, start + C.hours(hours - 1))
                          .alias("timestamp"))


def history_before(curt: DataFrame, as_of) -> DataFrame:
    return curt.where(F.col("timestamp") < F.lit(C.utc_midnight(as_of)).cast("timestamp"))


def build_baseline_forecast(curt: DataFrame, as_of, regions: DataFrame | None = None) -> DataFrame:
    """Naive forecast repeating the last observed day.

    ``curt`` needs that day only when ``regions`` lists the regions to forecast;
    else they are those with earlier rows. Hour t takes the value at t - 24 h while that is before as_of, else the
    value at t - 48 h; NULL when that hour has no row.
    """
    hist = history_before(curt, as_of)
    hours = horizon(hist.select("region").distinct() if regions is None else regions, as_of)
    cut = F.lit(C.utc_midnight(as_of)).cast("timestamp")
    day_ago = F.col("timestamp") - C.hours(24)
    source_ts = F.when(day_ago < cut, day_ago).otherwise(F.col("timestamp") - C.hours(48))
    lookup = hist.select("region", F.col("timestamp").alias("source_ts"),
                         F.col("total_curtailed_mwh").alias("baseline_mwh"))
    return (hours.withColumn("source_ts", source_ts)
            .join(lookup, ["region", "source_ts"], "left")
            .select("region", "timestamp", "baseline_mwh"))


def baseline_forecast_48h(spark: SparkSession, source_dir: str, as_of="2026-05-31") -> DataFrame:
    """Naive 48-hour curtailment forecast per region from as_of 00:00 UTC."""
    start = C.utc_midnight(as_of)
    last_day = inputs.curtailment(spark, source_dir, since=start - dt.timedelta(days=1), until=start)
    return build_baseline_forecast(last_day, as_of, inputs.curtailed_regions(spark, source_dir, start))


def build_root_cause_future(curt: DataFrame, as_of, tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Root cause of each of the 48 hours from as_of, from the trailing week's split
    at the same local hour (NULL when that hour saw no curtailment)."""
    start = F.lit(C.utc_midnight(as_of)).cast("timestamp")
    week = curt.where((F.col("timestamp") >= start - C.hours(24 * 7))
                      & (F.col("timestamp") < start))
    by_hour = (week.groupBy("region", C.local_hour("timestamp", tz).alias("local_hour"))
               .agg(F.sum("transmission_mwh").alias("t"), F.sum("total_curtailed_mwh").alias("n")))
    hours = horizon(week.select("region").distinct(), as_of).withColumn(
        "local_hour", C.local_hour("timestamp", tz))
    j = hours.join(by_hour, ["region", "local_hour"], "left")
    s = C.share("t", "n")
    return j.select("region", "timestamp", cause_type(s).alias("type"),
                    s.alias("transmission_share"))


def root_cause_future(spark: SparkSession, source_dir: str, as_of="2026-05-31",
                      tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Likely root cause of each forecast hour from the trailing week at the same local hour."""
    start = C.utc_midnight(as_of)
    week = inputs.curtailment(spark, source_dir, materialize=True, since=start - dt.timedelta(days=7), until=start)
    return build_root_cause_future(week, as_of, tz)


def build_charge_window(forecast: DataFrame, value: str = "forecast_mwh") -> DataFrame:
    """Per region, the charging window around the forecast peak, with a short action card."""
    w = timeseries.peak_window(forecast, ["region"], value)
    local_start = F.date_format(C.local_wall_clock("window_start"), "EEE HH:mm")
    local_end = F.date_format(C.local_wall_clock("window_end"), "HH:mm")
    span = ((F.unix_seconds("window_end") - F.unix_seconds("window_start")) / 3600).cast("int")
    headline = F.format_string("%.0f MWh of clean power will be curtailed in %s between %s and %s",
                               F.col("free_mwh"), F.col("region"), local_start, local_end)
    next_step = F.format_string(
        "Schedule battery charging and flexible load for the %d hours from %s (local time)",
        span, local_start)
    return w.select("region", "window_start", "window_end", "free_mwh",
                    headline.alias("headline"), next_step.alias("next_step"))


def build_charge_window_history(curt: DataFrame, tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Per region and local day, the best charging window in the actual curtailment."""
    daily = curt.withColumn("day", C.local_date("timestamp", tz))
    w = timeseries.peak_window(daily, ["region", "day"], "total_curtailed_mwh")
    return w.select("region", "day", "window_start", "window_end", "free_mwh")


def charge_window_history(spark: SparkSession, source_dir: str,
                          tz: str = GRID_TIME_ZONE) -> DataFrame:
    """For every region and past local day, the best charging window of that day."""
    return build_charge_window_history(inputs.curtailment(spark, source_dir), tz)


def impact_figures(home_kwh_per_day: float, ev_kwh_per_charge: float,
                   tons_co2_per_mwh: float) -> list[F.Column]:
    """What ``free_mwh`` amounts to in homes powered for a day, EVs charged and tons of CO2 avoided."""
    kwh = F.col("free_mwh") * F.lit(1000.0)
    return [(kwh / F.lit(float(home_kwh_per_day))).alias("homes_powered"),
            (kwh / F.lit(float(ev_kwh_per_charge))).alias("evs_charged"),
            (F.col("free_mwh") * F.lit(float(tons_co2_per_mwh))).alias("co2_tons_avoided")]


def build_impact(windows: DataFrame, home_kwh_per_day: float, ev_kwh_per_charge: float,
                 tons_co2_per_mwh: float) -> DataFrame:
    """Homes powered for a day, EVs charged and tons of CO2 avoided by each window's energy.

    The three conversion factors are required: they depend on the market and
    the year, so the product never guesses them.
    """
    return windows.select("region", "free_mwh",
                          *impact_figures(home_kwh_per_day, ev_kwh_per_charge, tons_co2_per_mwh))


def build_discharge_window(windows: DataFrame, net_load: DataFrame, as_of, hours: int) -> DataFrame:
    """When to discharge after each charge window: the ``hours`` in a row of highest expected net load.

    An hour's expected net load is the region's latest known value before as_of
    at the same UTC hour. The run starts at or after the charge window's end and
    ends within 24 hours of it; the earliest wins ties. Runs with an hour without
    a value don't count, and without any run the result is NULL.
    """
    known = history_before(net_load, as_of).where(F.col("net_load_mwh").isNotNull())
    # At most 24 values per region.
    expected = (known.groupBy("region", F.hour("timestamp").alias("hour"))
                .agg(F.max_by("net_load_mwh", "timestamp").alias("mwh"))
                .groupBy("region").agg(F.map_from_entries(F.collect_list(F.struct("hour", "mwh"))).alias("expected")))

    def run(offset: F.Column) -> F.Column:
        total = F.lit(0.0)
        for k in range(hours):
            total = total + F.try_element_at("expected", (F.hour("window_end") + offset + k) % 24)
        return F.struct(total.alias("mwh"), (-offset).alias("earliness"))

    runs = F.filter(F.transform(F.sequence(F.lit(0), F.lit(24 - hours)), run), lambda r: r["mwh"].isNotNull())
    best = windows.join(expected, "region", "left").withColumn("best", F.array_max(runs))
    start = F.col("window_end") - F.make_dt_interval(hours=F.col("best.earliness"))
    return best.select("region", "window_start", "window_end", start.alias("discharge_start"),
                       (start + C.hours(hours)).alias("discharge_end"), F.col("best.mwh").alias("net_load_mwh"))


def build_battery_siting(zone_hours: DataFrame, zones: DataFrame, power_mw: float, energy_mwh: float,
                         tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Curtailed energy that a battery would have stored in each zone, ranked.

    The battery starts each local day empty and charges without losses, at most
    ``power_mw`` in an hour and ``energy_mwh`` in a day.
    """
    surplus = F.greatest(F.col("total_curtailed_mwh"), F.lit(0.0))
    daily = (zone_hours.groupBy("zone", C.local_date("timestamp", tz).alias("day"))
             .agg(F.sum(surplus).alias("curtailed_mwh"),
                  F.sum(F.least(surplus, F.lit(float(power_mw)))).alias("charged_mwh")))
    sites = daily.groupBy("zone").agg(
        F.sum("curtailed_mwh").alias("curtailed_mwh"),
        F.sum(F.least(F.col("charged_mwh"), F.lit(float(energy_mwh)))).alias("stored_mwh"))
    # One row per zone: a dimension's size, not the reports'.
    rank = F.rank().over(Window.orderBy(F.desc("stored_mwh"))).cast("int")
    return sites.withColumn("rank", rank).join(zones.select("zone", "region"), "zone", "left").select(
        "zone", "region", "curtailed_mwh", "stored_mwh", C.share("stored_mwh", "curtailed_mwh").alias("stored_share"),
        (F.col("stored_mwh") / F.lit(float(energy_mwh))).alias("full_cycles"), "rank")


def battery_siting(spark: SparkSession, source_dir: str, power_mw: float, energy_mwh: float) -> DataFrame:
    """Where a battery of a given size would have saved most curtailed energy."""
    pin_utc(spark)
    return build_battery_siting(ingest.build_zone_curtailment(feeds.curtailment_report(spark, source_dir)),
                                inputs.zones(spark, source_dir), power_mw, energy_mwh)


def baseline_backtest_monthly(spark: SparkSession, source_dir: str,
                              tz: str = GRID_TIME_ZONE) -> DataFrame:
    """Accuracy of the yesterday-same-hour predictor per region and local month."""
    curt = inputs.curtailment(spark, source_dir, materialize=True)
    lagged = features.with_lag_24h(curt.select("region", "timestamp", "total_curtailed_mwh"),
                                   curt).where(F.col("curtailed_lag_24h").isNotNull())
    err = F.col("curtailed_lag_24h") - F.col("total_curtailed_mwh")
    return (lagged.groupBy("region", C.local_month("timestamp", tz).alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                 F.avg(err).alias("bias")))


# --------------------------------------------------------------------------- SQL oracles
# DuckDB statements over the raw tables, used as test oracles (default as_of).

_CURT = f"WITH {ingest.CURTAILMENT_HOURLY_CTE}"
_LOCAL = "timezone('America/Los_Angeles', timezone('UTC', {ts}))"

ROOT_CAUSE_SQL = f"""
{_CURT}, s AS (SELECT *, CASE WHEN total_curtailed_mwh <> 0
                         THEN transmission_mwh / total_curtailed_mwh END AS share FROM curt)
SELECT coalesce(region, 'CAISO') AS region, ts AS timestamp,
  CASE WHEN share > 0.5 THEN 'transmission' WHEN share IS NOT NULL THEN 'oversupply' END AS type,
  share AS transmission_share
FROM s
"""

BASELINE_FORECAST_48H_SQL = f"""
{_CURT}, hist AS (SELECT * FROM curt WHERE ts < TIMESTAMP '2026-05-31 00:00:00'),
h AS (SELECT r.region, g.t FROM (SELECT DISTINCT region FROM hist) r,
        generate_series(TIMESTAMP '2026-05-31 00:00:00', TIMESTAMP '2026-06-01 23:00:00',
                        INTERVAL 1 HOUR) AS g(t))
SELECT h.region, h.t AS timestamp, hist.total_curtailed_mwh AS baseline_mwh
FROM h LEFT JOIN hist ON hist.region = h.region AND hist.ts =
  CASE WHEN h.t - INTERVAL 24 HOUR < TIMESTAMP '2026-05-31 00:00:00' THEN h.t - INTERVAL 24 HOUR
       ELSE h.t - INTERVAL 48 HOUR END
"""

ROOT_CAUSE_FUTURE_SQL = f"""
{_CURT}, wk AS (SELECT * FROM curt WHERE ts >= TIMESTAMP '2026-05-24 00:00:00'
                 AND ts < TIMESTAMP '2026-05-31 00:00:00'),
bh AS (SELECT region, hour({_LOCAL.format(ts="ts")}) AS lh, sum(transmission_mwh) AS tr,
         sum(total_curtailed_mwh) AS tot FROM wk GROUP BY ALL),
h AS (SELECT r.region, g.t FROM (SELECT DISTINCT region FROM wk) r,
        generate_series(TIMESTAMP '2026-05-31 00:00:00', TIMESTAMP '2026-06-01 23:00:00',
                        INTERVAL 1 HOUR) AS g(t)),
j AS (SELECT h.region, h.t, CASE WHEN bh.tot <> 0 THEN bh.tr / bh.tot END AS share
      FROM h LEFT JOIN bh ON bh.region = h.region AND bh.lh = hour({_LOCAL.format(ts="h.t")}))
SELECT region, t AS timestamp,
  CASE WHEN share > 0.5 THEN 'transmission' WHEN share IS NOT NULL THEN 'oversupply' END AS type,
  share AS transmission_share
FROM j
"""

CHARGE_WINDOW_HISTORY_SQL = f"""
{_CURT}, x AS (SELECT region, CAST({_LOCAL.format(ts="ts")} AS DATE) AS day, ts,
                 total_curtailed_mwh AS v FROM curt),
pk AS (SELECT region, day, ts AS pts, v AS pv FROM (
         SELECT *, row_number() OVER (PARTITION BY region, day ORDER BY v DESC, ts) AS rn FROM x) r
       WHERE rn = 1 AND v > 0),
m AS (SELECT x.*, pk.pts FROM x JOIN pk ON x.region = pk.region AND x.day = pk.day
      WHERE x.v >= pk.pv / 2),
g AS (SELECT *, epoch(ts) - 3600 * row_number() OVER (PARTITION BY region, day ORDER BY ts) AS grp
      FROM m),
pg AS (SELECT region, day, grp FROM g WHERE ts = pts)
SELECT g.region, g.day, min(g.ts) AS window_start, max(g.ts) + INTERVAL 1 HOUR AS window_end,
  sum(g.v) AS free_mwh
FROM g JOIN pg ON g.region = pg.region AND g.day = pg.day AND g.grp = pg.grp
GROUP BY g.region, g.day
"""

BASELINE_BACKTEST_MONTHLY_SQL = f"""
{_CURT}, l AS (SELECT a.region, a.ts, a.total_curtailed_mwh AS y, b.total_curtailed_mwh AS lag
               FROM curt a JOIN curt b ON a.region = b.region AND b.ts = a.ts - INTERVAL 24 HOUR)
SELECT region, CAST(date_trunc('month', {_LOCAL.format(ts="ts")}) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS n, avg(abs(y - lag)) AS mae, avg(lag - y) AS bias
FROM l GROUP BY ALL
"""

# For a battery of 100 MW and 400 MWh.
BATTERY_SITING_SQL = """
WITH h AS (
  SELECT zone, interval_start AS ts,
    greatest(coalesce(sum(CASE WHEN NOT isnan(curtailment_mwh) THEN curtailment_mwh END), 0.0), 0.0) AS mwh
  FROM curtailment_report WHERE interval_start IS NOT NULL GROUP BY zone, interval_start),
d AS (
  SELECT zone, sum(mwh) AS mwh, least(sum(least(mwh, 100.0)), 400.0) AS stored FROM h
  GROUP BY zone, CAST(timezone('America/Los_Angeles', ts) AS DATE)),
s AS (SELECT zone, sum(mwh) AS curtailed_mwh, sum(stored) AS stored_mwh FROM d GROUP BY zone)
SELECT s.zone, z.region, curtailed_mwh, stored_mwh,
  CASE WHEN curtailed_mwh <> 0 THEN stored_mwh / curtailed_mwh END AS stored_share,
  stored_mwh / 400.0 AS full_cycles, CAST(rank() OVER (ORDER BY stored_mwh DESC) AS INTEGER) AS rank
FROM s LEFT JOIN grid_zones z ON s.zone = z.zone
"""

# With at least 7 days in either part, and 0.3 of the deviation explained.
ZONE_CAUSE_SHIFTS_SQL = f"""
WITH d AS (SELECT zone, CAST({_LOCAL.format(ts="timezone('UTC', interval_start)")} AS DATE) AS day,
        coalesce(sum(curtailment_mwh) FILTER (lower(curtailment_reason) = 'local'), 0) / sum(curtailment_mwh) AS share
      FROM curtailment_report WHERE interval_start IS NOT NULL AND NOT isnan(curtailment_mwh)
      GROUP BY ALL HAVING sum(curtailment_mwh) > 0),
s AS (SELECT a.zone, a.day, count(*) FILTER (b.day < a.day) AS n1, count(*) FILTER (b.day >= a.day) AS n2,
        avg(b.share) FILTER (b.day < a.day) AS m1, avg(b.share) FILTER (b.day >= a.day) AS m2, avg(b.share) AS m
      FROM d a JOIN d b ON a.zone = b.zone GROUP BY ALL HAVING max(b.share) > min(b.share)),
e AS (SELECT s.zone, s.day, m1, m2, 1 - sum((d.share - CASE WHEN d.day < s.day THEN m1 ELSE m2 END) ** 2)
        / sum((d.share - m) ** 2) AS explained
      FROM s JOIN d ON s.zone = d.zone WHERE n1 >= 7 AND n2 >= 7 GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY round(explained, 12) DESC, day) AS rn FROM e)
SELECT b.zone, z.region, b.day AS shift_day, m1 AS share_before, m2 AS share_after, explained
FROM b JOIN grid_zones z ON b.zone = z.zone WHERE rn = 1 AND explained >= 0.3
"""

"""Battery plans: when to store curtailed energy, and when to sell it.

The value of stored energy is worked out hour by hour from the end of the horizon. As every limit
is linear, it is always a concave line of straight pieces over the battery's level, so the plan is
exact and needs no grid of levels.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspill.functions import columns as C
from gridspill.plans import ingest, inputs, insights
from gridspill.session import pin_utc
from gridspill.sources.store import cut_lineage

PLAN_COLUMNS = ("region string, timestamp timestamp, curtailed_mwh double, price_usd_per_mwh double, "
                "charge_mwh double, discharge_mwh double, stored_mwh double")


def _hour_options(free: float, price: float | None, power: float, efficiency: float) -> list[tuple[float, float]]:
    """Revenue of an hour over the change of the level it leaves, as corners from the largest fall to the largest rise.

    ``free`` is the curtailed energy the battery can take. With a good price it charges and sells in the same
    hour as far as its power allows; with a bad one it sells only what has to go.
    """
    most = efficiency * free
    if price is None:
        return [(0.0, 0.0), (most, 0.0)]
    if price <= 0:
        return [(-power, price * power), (0.0, 0.0), (most, 0.0)]
    bend = (1 + efficiency) * free - power
    return [(-power, price * power), (bend, price * (most - bend)), (most, 0.0)]


def charging_plan(curtailed: list[float | None], prices: list[float | None], power: float, energy: float,
                  efficiency: float) -> list[tuple[float, float, float]]:
    """``(charge, discharge, stored)`` per hour, of a plan that earns the most; the battery starts empty."""
    free = [min(max(c or 0.0, 0.0), power) for c in curtailed]
    options = [_hour_options(f, p, power, efficiency) for f, p in zip(free, prices, strict=True)]
    values = [(np.array([0.0, energy]), np.zeros(2))]
    for corners in reversed(options):
        levels, worth = values[-1]
        change, revenue = map(np.array, zip(*corners))
        # The best of hour and future together: pieces of both lines, the steepest first.
        width = np.concatenate([np.diff(levels), -np.diff(change[::-1])])
        rise = np.concatenate([np.diff(worth), np.diff(revenue[::-1])])
        keep = width > 0
        order = np.argsort(-(rise[keep] / width[keep]), kind="stable")
        at = levels[0] - change[-1] + np.concatenate([[0.0], np.cumsum(width[keep][order])])
        value = worth[0] + revenue[-1] + np.concatenate([[0.0], np.cumsum(rise[keep][order])])
        inside = np.unique(np.concatenate([[0.0, energy], at[(at > 0) & (at < energy)]]))
        values.append((inside, np.interp(inside, at, value)))
    level, plan = 0.0, []
    for corners, f, price, (levels, worth) in zip(options, free, prices, reversed(values[:-1]), strict=True):
        change, revenue = map(np.array, zip(*corners))
        ends = np.concatenate([[level], levels, level + change])
        ends = ends[(ends >= max(0.0, level + change[0])) & (ends <= min(energy, level + change[-1]))]
        total = np.interp(ends - level, change, revenue) + np.interp(ends, levels, worth)
        end = float(ends[total.argmax()])
        moved = end - level
        if price is not None and price > 0:
            charge = min(f, (power + moved) / (1 + efficiency))
            sold = max(efficiency * charge - moved, 0.0)
        else:
            charge, sold = max(moved, 0.0) / efficiency, max(-moved, 0.0)
        plan.append((charge, sold, end))
        level = end
    return plan


def build_battery_schedule(forecast: DataFrame, prices: DataFrame, as_of, power_mw: float, energy_mwh: float,
                           efficiency: float, value: str = "baseline_mwh") -> DataFrame:
    """Hourly plan of one battery per region for the hours of ``forecast``.

    The price of an hour is the latest one published before 00:00 UTC of ``as_of``; nothing is sold in hours
    without one. Losses occur in charging. A region's plan holds only the hours of the horizon.
    """
    known = prices.where((F.col("published_at") < F.lit(C.utc_midnight(as_of)).cast("timestamp"))
                         & C.missing_as_null("price_usd_per_mwh").isNotNull())
    latest = known.groupBy("region", F.col("interval_start").alias("timestamp")).agg(
        F.max(F.struct("published_at", "price_usd_per_mwh")).alias("price"))
    hours = forecast.select("region", "timestamp", F.col(value).alias("curtailed_mwh")).join(
        latest, ["region", "timestamp"], "left").select("region", "timestamp", "curtailed_mwh", "price.price_usd_per_mwh")

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("timestamp")
        curtailed, price = ([None if pd.isna(v) else float(v) for v in rows[c]]
                            for c in ("curtailed_mwh", "price_usd_per_mwh"))
        planned = charging_plan(curtailed, price, power_mw, energy_mwh, efficiency)
        return rows.assign(**dict(zip(("charge_mwh", "discharge_mwh", "stored_mwh"), zip(*planned))))

    return hours.groupBy("region").applyInPandas(plan, PLAN_COLUMNS)


def battery_schedule(spark: SparkSession, source_dir: str, power_mw: float, energy_mwh: float, efficiency: float,
                     as_of="2026-05-31") -> DataFrame:
    """When a battery in each region should charge and sell over the 48 hours from ``as_of``."""
    pin_utc(spark)
    return build_battery_schedule(insights.baseline_forecast_48h(spark, source_dir, as_of),
                                  spark.read.parquet(f"{source_dir}/prices.parquet"), as_of, power_mw, energy_mwh,
                                  efficiency)


def latest_prices(prices: DataFrame) -> DataFrame:
    """``(region, timestamp, price)``: each hour's price as last published; missing prices don't count."""
    return prices.where(C.missing_as_null("price_usd_per_mwh").isNotNull()).groupBy(
        "region", F.col("interval_start").alias("timestamp")).agg(
        F.max(F.struct("published_at", "price_usd_per_mwh")).alias("latest")).select(
        "region", "timestamp", F.col("latest.price_usd_per_mwh").alias("price"))


def build_charge_window_value(windows: DataFrame, curt: DataFrame, prices: DataFrame, hours: int) -> DataFrame:
    """What each charge window's energy was worth at the time, and sold in the dearest ``hours`` of the next 24.

    The value at the time is null if an hour of the window has no price. Sales of equal price, to the cent, start early.
    """
    price = cut_lineage(latest_prices(prices))
    hourly = windows.select("region", "day", C.hour_spine(F.col("window_start"), F.col("window_end") - C.hours(1))
                            .alias("timestamp"))
    energy = curt.select("region", "timestamp", "total_curtailed_mwh")
    then = hourly.join(energy, ["region", "timestamp"]).join(price, ["region", "timestamp"], "left").groupBy(
        "region", "day").agg(F.when(F.count("price") == F.count("*"), F.sum(F.col("total_curtailed_mwh") * F.col("price")))
                             .alias("window_usd"))
    # Each price counts for every run of hours that it is part of.
    runs = price.select("region", "price", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(hours - 1)), lambda h: F.col("timestamp") - F.make_dt_interval(hours=h))).alias("sale_start"))
    runs = runs.groupBy("region", "sale_start").agg(F.count("*").alias("n"), F.sum("price").alias("total")).where(
        F.col("n") == hours).drop("n")
    starts = windows.select("region", "day", C.hour_spine(F.col("window_end"), F.col("window_end") + C.hours(24 - hours))
                            .alias("sale_start"))
    sales = starts.join(runs, ["region", "sale_start"]).groupBy("region", "day").agg(
        F.min(F.struct(-F.round("total", 2), "sale_start", "total")).alias("sale"))
    sale_usd = F.col("free_mwh") * F.col("sale.total") / hours
    return windows.join(then, ["region", "day"], "left").join(sales, ["region", "day"], "left").select(
        *windows.columns, "window_usd", "sale.sale_start", sale_usd.alias("sale_usd"),
        (sale_usd - F.col("window_usd")).alias("gain_usd"))


def charge_window_value(spark: SparkSession, source_dir: str, hours: int = 4) -> DataFrame:
    """Money that past charge windows would have earned, to judge whether storage pays."""
    curt = inputs.curtailment(spark, source_dir, materialize=True)
    return build_charge_window_value(cut_lineage(insights.build_charge_window_history(curt)), curt,
                                     spark.read.parquet(f"{source_dir}/prices.parquet"), hours)


# With a sale of 4 hours.
CHARGE_WINDOW_VALUE_SQL = f"""
WITH w AS ({insights.CHARGE_WINDOW_HISTORY_SQL}),
p AS (SELECT region, timezone('UTC', interval_start) AS ts, price_usd_per_mwh AS price FROM (
        SELECT *, row_number() OVER (PARTITION BY region, interval_start
          ORDER BY published_at DESC, price_usd_per_mwh DESC) AS rn
        FROM prices WHERE price_usd_per_mwh IS NOT NULL AND NOT isnan(price_usd_per_mwh)) WHERE rn = 1),
h AS ({ingest.CURTAILMENT_BACKFILL_SQL}),
v AS (SELECT w.region, w.day, CASE WHEN count(p.price) = count(*) THEN sum(h.total_curtailed_mwh * p.price) END AS usd
      FROM w JOIN h ON h.region = w.region AND h.timestamp >= w.window_start AND h.timestamp < w.window_end
      LEFT JOIN p ON p.region = h.region AND p.ts = h.timestamp GROUP BY ALL),
r AS (SELECT a.region, a.ts, sum(b.price) AS total FROM p a JOIN p b ON a.region = b.region
        AND b.ts >= a.ts AND b.ts < a.ts + INTERVAL 4 HOUR GROUP BY ALL HAVING count(*) = 4),
s AS (SELECT w.region, w.day, r.ts, r.total, row_number() OVER (PARTITION BY w.region, w.day
        ORDER BY round(r.total, 2) DESC, r.ts) AS rn
      FROM w JOIN r ON r.region = w.region AND r.ts >= w.window_end AND r.ts <= w.window_end + INTERVAL 20 HOUR)
SELECT w.*, v.usd AS window_usd, s.ts AS sale_start, w.free_mwh * s.total / 4 AS sale_usd,
  w.free_mwh * s.total / 4 - v.usd AS gain_usd
FROM w LEFT JOIN v ON v.region = w.region AND v.day = w.day
LEFT JOIN s ON s.region = w.region AND s.day = w.day AND s.rn = 1
"""

"""Time-series operators and insights on small made-up hourly series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridspill.operators import timeseries
from gridspill.plans import insights

BASE = dt.datetime(2026, 7, 15)


def hourly(spark, values, region="R1", col="total_curtailed_mwh", start=BASE):
    """Rows (region, timestamp, value) at the given hour offsets: {hour: value}."""
    data = [(region, start + dt.timedelta(hours=h), None if v is None else float(v))
            for h, v in values.items()]
    return spark.createDataFrame(data, f"region string, timestamp timestamp, {col} double")


def by_ts(df, col):
    return [r[col] for r in df.orderBy("timestamp").collect()]


def test_root_cause_thresholds(spark):
    df = spark.createDataFrame([(10.0, 6.0), (10.0, 5.0), (0.0, 0.0)], "t double, x double")
    from gridspill.functions import columns as C
    s = C.share("x", "t")
    got = [r[0] for r in df.select(insights.cause_type(s)).collect()]
    assert got == ["transmission", "oversupply", None]


def test_charge_window_example(spark):
    fc = hourly(spark, dict(enumerate([0, 10, 60, 100, 70, 20, 80, 0])), col="forecast_mwh")
    out = insights.build_charge_window(fc).collect()
    assert len(out) == 1
    w = out[0]
    assert (w["window_start"], w["window_end"], w["free_mwh"]) == (
        BASE + dt.timedelta(hours=2), BASE + dt.timedelta(hours=5), 230.0)
    assert w["headline"] and w["next_step"]


def test_charge_window_gap_null_and_ties(spark):
    # A missing hour (3) ends the run; the earliest of two equal peaks wins.
    fc = hourly(spark, {0: 50.0, 1: 100.0, 2: 90.0, 4: 80.0, 5: 100.0, 6: None},
                col="forecast_mwh")
    w = insights.build_charge_window(fc).collect()[0]
    assert (w["window_start"], w["window_end"], w["free_mwh"]) == (
        BASE, BASE + dt.timedelta(hours=3), 240.0)
    none = hourly(spark, {0: 0.0, 1: 0.0}, col="forecast_mwh")
    assert insights.build_charge_window(none).count() == 0


def test_impact_is_linear(spark):
    windows = spark.createDataFrame([("R1", 100.0), ("R2", 200.0)], "region string, free_mwh double")
    out = {r["region"]: r for r in insights.build_impact(windows, 30, 60, 0.4).collect()}
    assert out["R1"]["homes_powered"] * 2 == out["R2"]["homes_powered"]
    assert abs(out["R1"]["evs_charged"] - 100_000 / 60) < 1e-9
    assert abs(out["R2"]["co2_tons_avoided"] - 80.0) < 1e-9


def test_runs_split_on_gaps_and_zeros(spark):
    curt = hourly(spark, {0: 1.0, 1: 2.0, 2: 0.0, 3: 5.0, 5: 1.0, 6: 3.0})
    out = timeseries.runs(curt, ["region"], F.col("total_curtailed_mwh") > 0,
                          "total_curtailed_mwh")
    got = sorted((r["run_start"], r["hours"], r["energy"], r["peak"]) for r in out.collect())
    assert got == [(BASE, 2, 3.0, 2.0), (BASE + dt.timedelta(hours=3), 1, 5.0, 5.0),
                   (BASE + dt.timedelta(hours=5), 2, 4.0, 3.0)]


def test_baseline_forecast_repeats_last_day(spark):
    as_of = dt.date(2026, 7, 17)
    values = {h: float(h) for h in range(0, 48)}
    out = insights.build_baseline_forecast(hourly(spark, values), as_of)
    got = by_ts(out, "baseline_mwh")
    assert len(got) == 48
    # Hours 0-23 of as_of come from the day before; hours 24-47 from 48 h earlier.
    assert got[:24] == [float(h) for h in range(24, 48)]
    assert got[24:] == [float(h) for h in range(24, 48)]


def test_runs_longer_than_a_time_bucket(spark):
    # 70 days of positive hours, a one-hour gap, then 5 more hours: two runs,
    # the first crossing several month-long scan buckets.
    long_run = {h: 1.0 for h in range(24 * 70)}
    tail = {h: 2.0 for h in range(24 * 70 + 1, 24 * 70 + 6)}
    curt = hourly(spark, {**long_run, **tail})
    out = timeseries.runs(curt, ["region"], F.col("total_curtailed_mwh") > 0,
                          "total_curtailed_mwh")
    got = sorted((r["run_start"], r["run_end"], r["hours"], r["energy"]) for r in out.collect())
    assert got == [(BASE, BASE + dt.timedelta(hours=24 * 70), 24 * 70, 24 * 70 * 1.0),
                   (BASE + dt.timedelta(hours=24 * 70 + 1), BASE + dt.timedelta(hours=24 * 70 + 6),
                    5, 10.0)]

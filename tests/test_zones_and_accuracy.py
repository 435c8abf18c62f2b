"""Zone causes, upgrade ranking and forecast accuracy on rows with hand-computed results."""

from __future__ import annotations

import datetime as dt

from gridspill.plans import insights, serving

HOUR = dt.datetime(2026, 5, 30, 20, tzinfo=dt.timezone.utc)
ZONES = [("A", "R1"), ("B", "R1"), ("C", "R2")]
HOURS = "zone string, timestamp timestamp, total_curtailed_mwh double, transmission_mwh double"


def test_zone_cause_names_the_bottleneck(spark):
    hours = spark.createDataFrame([("A", HOUR, 10.0, 6.0), ("B", HOUR, 20.0, 8.0), ("C", HOUR, 5.0, 0.0),
                                   ("A", HOUR + dt.timedelta(hours=1), 0.0, 0.0)], HOURS)
    found = {r.zone: (r.type, r.bottleneck) for r in insights.build_zone_root_cause(
        hours, spark.createDataFrame(ZONES, "zone string, region string")).collect()}
    assert found == {"A": ("transmission", False), "B": ("oversupply", True), "C": ("oversupply", False)}


def test_upgrades_rank_by_transmission_losses(spark):
    hours = spark.createDataFrame([("A", HOUR, 90.0, 1.0), ("A", HOUR + dt.timedelta(hours=1), 9.0, 4.0),
                                   ("B", HOUR, 6.0, 5.0), ("C", HOUR, 7.0, 0.0)], HOURS)
    rows = insights.build_transmission_upgrade_rank(
        hours, spark.createDataFrame(ZONES, "zone string, region string")).collect()
    assert sorted((r.zone, r.transmission_mwh, r.hours, r.peak_mwh, r.rank) for r in rows) == [
        ("A", 5.0, 2, 4.0, 1), ("B", 5.0, 1, 5.0, 1)]


def test_accuracy_uses_what_was_known_at_issue(spark):
    at = dt.datetime(2026, 5, 30, 20, 30, tzinfo=dt.timezone.utc)
    hour = dt.timedelta(hours=1)
    target = HOUR + 24 * hour
    # At 20:30 the hour from 20:00 hasn't ended, so the day before it is the latest known.
    curt = spark.createDataFrame([("R1", target, 10.0), ("R1", HOUR, 99.0), ("R1", HOUR - 24 * hour, 4.0)],
                                 "region string, timestamp timestamp, total_curtailed_mwh double")
    issued = spark.createDataFrame(
        [("R1", at, target, 7.0), ("R1", at, target, 7.0), ("R1", at, HOUR, 1.0),
         ("R1", at, target + hour, 5.0), ("R1", at, target, float("nan"))],
        "region string, issued_at timestamp, timestamp timestamp, forecast_mwh double")
    row, = serving.build_accuracy_tracking(issued, curt).collect()
    assert (row.lead_hours, row.n, row.mae, row.bias, row.baseline_mae) == (23, 1, 3.0, -3.0, 6.0)


def test_discharge_follows_the_charge_window(spark):
    hour = dt.timedelta(hours=1)
    # The evening of the last known day peaks at 03:00 and 04:00; an older day doesn't count.
    load = [("R1", HOUR - 20 * hour + k * hour, {3: 50.0, 4: 40.0}.get((HOUR - 20 * hour + k * hour).hour, 10.0))
            for k in range(24)]
    load += [("R1", t - 24 * hour, 99.0) for _, t, _ in load]
    windows = spark.createDataFrame([("R1", HOUR + 4 * hour, HOUR + 6 * hour), ("R2", HOUR, HOUR + hour)],
                                    "region string, window_start timestamp, window_end timestamp")
    found = {r.region: r for r in insights.build_discharge_window(
        windows, spark.createDataFrame(load, "region string, timestamp timestamp, net_load_mwh double"),
        "2026-05-31", 2).collect()}
    end = found["R1"].window_end
    assert found["R1"].discharge_start == end + hour and found["R1"].discharge_end == end + 3 * hour
    assert found["R1"].net_load_mwh == 90.0
    assert found["R2"].discharge_start is None and found["R2"].net_load_mwh is None

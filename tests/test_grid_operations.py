"""Forecast ranges, lent weather, merged report days, battery plans and feed outages, against brute force.

All readings, forecasts and prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from gridspill.operators import nearest
from gridspill.plans import analysis, incremental, ingest, ranges, storage
from gridspill.sources import feeds
from gridspill.streaming import outages
from tests.helpers import fuel_row, load_row, ts, write_source

ISSUED = "region string, issued_at timestamp, timestamp timestamp, forecast_mwh double"
ACTUAL = "region string, timestamp timestamp, total_curtailed_mwh double"


@pytest.fixture(scope="module")
def forecasts(spark):
    """60 days of forecasts whose errors grow with their size, over a season that grows tenfold."""
    draw, start = random.Random(4), ts("2026-02-01 00:00")
    actual = {start + dt.timedelta(hours=h): max(0.0, math.sin(math.pi * (h % 24 - 6) / 12)) * 40 * 10 ** (h / 1440)
              * draw.lognormvariate(0, 0.3) for h in range(62 * 24)}
    issued = []
    for day in range(60):
        for hour in (5, 17):
            at = start + dt.timedelta(days=day, hours=hour)
            for h in range(-5, 30, 3):
                t = at + dt.timedelta(hours=h)
                if t in actual:
                    issued.append(("R1", at, t, actual[t] * draw.lognormvariate(0, 0.2 + 0.005 * max(h, 0))))
    issued += [issued[40], ("R1", *issued[50][1:3], float("nan")), ("R2", start, start + dt.timedelta(hours=1), 5.0),
               ("R1", *issued[60][1:3], -3.0)]
    rows = [("R1", t, v) for t, v in actual.items()]
    return spark.createDataFrame(issued, ISSUED), spark.createDataFrame(rows, ACTUAL)


def test_ranges_hold_nine_of_ten_values(forecasts):
    issued, actual = forecasts
    rows = ranges.build_forecast_ranges(issued, actual).collect()
    ahead = {(r.region, r.issued_at, r.timestamp) for r in issued.collect() if r.timestamp >= r.issued_at}
    assert {(r.region, r.issued_at, r.timestamp) for r in rows} == ahead and len(rows) == len(ahead)
    known = {r.timestamp: r.total_curtailed_mwh for r in actual.collect()}
    first = min(r.issued_at for r in rows)
    assert all((r.lower_mwh is None) == (r.region == "R2" or r.issued_at.date() == first.date()) for r in rows)
    ranged = [r for r in rows if r.lower_mwh is not None]
    assert all(min(r.forecast_mwh, 0) >= r.lower_mwh or r.lower_mwh >= 0 for r in ranged)
    assert all(r.lower_mwh <= r.forecast_mwh <= r.upper_mwh < 1e9 for r in ranged)
    later = [r for r in ranged if r.issued_at >= first + dt.timedelta(days=28)]
    held = [r.lower_mwh <= known[r.timestamp] <= r.upper_mwh for r in later]
    assert 0.85 <= sum(held) / len(held) <= 0.95


def test_ranges_ignore_later_data(forecasts):
    issued, actual = forecasts
    day = ts("2026-03-10 00:00")
    changed = ranges.build_forecast_ranges(issued, actual.withColumn("total_curtailed_mwh", F.when(
        F.col("timestamp") >= F.lit(day), 1e5).otherwise(F.col("total_curtailed_mwh"))))
    until = F.col("issued_at") < F.lit(day + dt.timedelta(days=1))
    before = ranges.build_forecast_ranges(issued, actual)
    assert sorted(before.where(until).collect()) == sorted(changed.where(until).collect())


def great_circle(a, b):
    (la, lo), (lb, lp) = [[math.radians(x) for x in p] for p in (a, b)]
    half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * nearest.EARTH_KM * math.asin(math.sqrt(min(half, 1)))


def test_weather_is_lent_by_the_nearest_zone(spark):
    """Zones near each other, across the date line, at a pole, and one on the far side of the globe."""
    draw = random.Random(1)
    places = {f"Z{i:02}": (draw.uniform(34, 38), draw.uniform(-120, -114)) for i in range(25)}
    places |= {"E1": (10.0, 179.9), "E2": (10.0, -179.8), "P1": (89.9, 10.0), "P2": (89.9, -170.0), "F": (-36.0, 63.0),
               "T1": (35.0, -117.0), "T2": (35.0, -117.0)}
    start = ts("2026-05-01 00:00")
    own = {(z, start + dt.timedelta(hours=h)): (float(h), None, draw.random(), 1.0)
           for z in places for h in range(12) if draw.random() < 0.25 and h != 7}
    weather = spark.createDataFrame([(*k, *v) for k, v in own.items()],
                                    "zone string, timestamp timestamp, irradiance_w_m2 double, wind_speed_ms double, "
                                    "temp_c double, cloud_cover_pct double")
    zones = spark.createDataFrame([(z, "R", *p) for z, p in places.items()],
                                  "zone string, region string, latitude double, longitude double")
    hours, expected = {t for _, t in own}, {}
    for z in places:
        for t in hours:
            away, source = min((0.0 if o == z else great_circle(places[z], places[o]), o != z, o)
                               for o in places if (o, t) in own)[::2]
            expected[z, t] = (source, away, *own[source, t])
    found = {(r[0], r[1]): tuple(r[2:]) for r in analysis.build_zone_weather_filled(weather, zones).collect()}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key][0] == row[0] and found[key][2:] == row[2:]
        assert found[key][1] == pytest.approx(row[1], abs=1e-6)


def _samples(days, seed):
    draw, fuel, load = random.Random(seed), [], []
    for day in days:
        for _ in range(40):
            start = f"{day} {draw.randrange(24):02}:{draw.randrange(0, 60, 5):02}"
            region, late = draw.choice(["R1", "R2"]), f"2026-05-{min(int(day[-2:]) + draw.choice([0, 0, 1]), 9):02}"
            fuel.append(fuel_row(start, draw.choice([None, float("nan"), 5.0, 7.5]), draw.random(), region, late))
            load.append(load_row(start, draw.choice([None, 100.0, 120.0]), region, late))
    return fuel + fuel[:5], load


def test_merged_days_equal_a_full_backfill(spark, tmp_path, monkeypatch):
    fuel, load = _samples([f"2026-05-0{d}" for d in range(1, 9)], 3)
    source, store = str(tmp_path / "source"), str(tmp_path / "store")

    def rows(df):
        return sorted([tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()], key=str)

    for last in (5, 9):
        until = dt.date(2026, 5, last)
        write_source(spark, source, {"fuel_mix": [r for r in fuel if r[-1] <= until],
                                     "system_load": [r for r in load if r[-1] <= until]})
        merged = incremental.generation_load_merge(spark, source, store)
        expected = ingest.build_generation_load(feeds.fuel_mix(spark, source), feeds.system_load(spark, source))
        assert rows(merged) == rows(expected)
    incremental.merge_generation_days(spark, source, store, ["2026-05-04"])
    assert rows(incremental.generation_load_merge(spark, source, store)) == rows(expected)


def best_revenue(curtailed, prices, power, energy, efficiency, step):
    """The most that any plan earns whose levels and charges are multiples of ``step``."""
    worth = {level: 0.0 for level in range(int(energy / step) + 1)}
    for free, price in reversed(list(zip(curtailed, prices))):
        before = {}
        for level in worth:
            options = []
            for charge in range(int(min(max(free or 0, 0), power) / step) + 1):
                for sold in range(int(power / step) - charge + 1 if price is not None else 1):
                    end = level + charge * efficiency - sold
                    if end in worth:
                        options.append((price or 0) * sold * step + worth[end])
            before[level] = max(options)
        worth = before
    return worth[0]


def test_battery_plans_earn_the_most_possible():
    draw = random.Random(12)
    for _ in range(150):
        curtailed = [draw.choice([None, -3.0, 0.0, 2.0, 4.0, 8.0, 10.0]) for _ in range(6)]
        prices = [draw.choice([None, -5.0, 0.0, 10.0, 20.0, 35.0]) for _ in range(6)]
        power, energy, level, earned = draw.choice([4, 8]), draw.choice([4, 8]), 0.0, 0.0
        for free, price, (charge, sold, end) in zip(
                curtailed, prices, storage.charging_plan(curtailed, prices, power, energy, 0.5), strict=True):
            assert -1e-9 <= charge <= max(free or 0, 0) + 1e-9 and sold >= -1e-9 and charge + sold <= power + 1e-9
            assert end == pytest.approx(level + 0.5 * charge - sold) and -1e-9 <= end <= energy + 1e-9
            assert price is not None or sold == 0
            level, earned = end, earned + sold * (price or 0)
        assert earned >= best_revenue(curtailed, prices, power, energy, 0.5, 1) - 1e-6


def test_outages_follow_from_all_rows_in_any_order(spark, tmp_path):
    draw, source, store = random.Random(5), str(tmp_path / "source"), str(tmp_path / "store")
    start = ts("2026-05-01 00:00")
    times = {r: [start + dt.timedelta(minutes=5 * k) for k in range(900) if draw.random() < share and not 300 < k < 330]
             for r, share in (("R1", 0.9), ("R2", 0.15))}
    times["R2"] = [t for t in times["R2"] if t < start + dt.timedelta(hours=60)]
    rows = [fuel_row(str(t), None, 1.0, r) for r, seen in times.items() for t in seen]
    draw.shuffle(rows)
    write_source(spark, source, {"fuel_mix": rows[:900], "system_load": [load_row("2026-05-01 00:00", 1.0)]})
    outages.feed_outage_stream(spark, source, 60, store)
    spark.createDataFrame(rows[600:], feeds.schemas.RAW_SCHEMAS["fuel_mix"]).write.mode("append").parquet(
        f"{source}/fuel_mix.parquet")
    expected, newest = set(), max(max(seen) for seen in times.values())
    for region, seen in times.items():
        for a, b in zip(seen, [*seen[1:], None]):
            if (b or newest) - a > dt.timedelta(minutes=60):
                expected.add(("fuel_mix", region, a, b))
    for _ in range(2):
        found = [tuple(r) for r in outages.feed_outage_stream(spark, source, 60, store).collect()]
        assert len(found) == len(expected) and set(found) == expected

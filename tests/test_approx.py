"""Approximate aggregates against exact answers computed by brute force."""

from __future__ import annotations

import math

import pandas as pd

from gridspill.plans import analysis, ingest
from tests.oracle import duckdb_result


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    approx = analysis.approx_curtailment_quantiles(spark, odd_dir).toPandas()
    hourly = duckdb_result(odd_dir, ingest.CURTAILMENT_BACKFILL_SQL)
    local = pd.to_datetime(hourly["timestamp"]).dt.tz_localize("UTC").dt.tz_convert(
        "America/Los_Angeles")
    hourly["hour"] = local.dt.hour
    for _, row in approx.iterrows():
        values = sorted(hourly[(hourly.region == row.region) & (hourly.hour == row.hour)]
                        ["total_curtailed_mwh"])
        n = len(values)
        assert row.n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (row.region, row.hour, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_zones_within_five_percent(spark, odd_dir):
    approx = analysis.approx_distinct_curtailed_zones(spark, odd_dir).toPandas()
    exact = duckdb_result(odd_dir, """
        SELECT CAST(timezone('America/Los_Angeles', interval_start) AS DATE) AS day,
          count(DISTINCT zone) AS zones
        FROM curtailment_report
        WHERE interval_start IS NOT NULL AND curtailment_mwh > 0 AND NOT isnan(curtailment_mwh)
        GROUP BY 1""")
    merged = approx.assign(day=pd.to_datetime(approx["day"])).merge(
        exact.assign(day=pd.to_datetime(exact["day"])), on="day", how="outer")
    assert merged["zones"].notna().all() and merged["zones_curtailing"].notna().all()
    assert ((merged["zones_curtailing"] - merged["zones"]).abs()
            <= 0.05 * merged["zones"]).all()

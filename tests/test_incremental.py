"""Incremental loads and streams: reruns and restarts neither lose nor duplicate rows."""

from __future__ import annotations

import datetime as dt

from gridspill.plans import incremental, ingest
from gridspill.streaming import ingest as streaming
from gridspill.sources.store import TableStore
from tests.helpers import report_row, write_source, zones_rows


def _report_rows():
    # Made-up reports over three days, with a late row and a repeated row.
    return [
        report_row("2026-07-15 19:00", "Local", 1.0, day="2026-07-15"),
        report_row("2026-07-15 19:00", "Local", 1.0, day="2026-07-15"),
        report_row("2026-07-15 20:00", "System", 2.0, day="2026-07-15"),
        report_row("2026-07-16 19:00", "System", 3.0, day="2026-07-16"),
        report_row("2026-07-15 20:00", "Local", 4.0, day="2026-07-17"),
        report_row("2026-07-17 19:00", None, 5.0, day="2026-07-17"),
    ]


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_append_once_per_day(spark, tmp_path, store):
    src = write_source(spark, str(tmp_path / "src"), {"grid_zones": zones_rows(),
                                                      "curtailment_report": _report_rows()})
    n1 = incremental.append_report_days(spark, src, store, days=["2026-07-15"])
    n2 = incremental.append_report_days(spark, src, store)
    n3 = incremental.append_report_days(spark, src, store)
    assert (n1, n2, n3) == (2, 5, 5)
    out = incremental.curtailment_daily_append(spark, src, store)
    late_hour = [r for r in out.collect() if r["timestamp"] == dt.datetime(2026, 7, 15, 20)]
    assert sorted(r["report_date"] for r in late_hour) == [dt.date(2026, 7, 15),
                                                          dt.date(2026, 7, 17)]


def test_upsert_merge_equals_backfill_and_is_idempotent(spark, tmp_path, store):
    src = write_source(spark, str(tmp_path / "src"), {"grid_zones": zones_rows(),
                                                      "curtailment_report": _report_rows()})
    incremental.merge_report_days(spark, src, store, days=["2026-07-15", "2026-07-16"])
    before = _sorted(TableStore(spark, store).read(incremental.MERGED_TABLE))
    incremental.merge_report_days(spark, src, store, days=["2026-07-15"])
    assert _sorted(TableStore(spark, store).read(incremental.MERGED_TABLE)) == before
    merged = incremental.curtailment_upsert_merge(spark, src, store)
    backfill = ingest.curtailment_backfill(spark, src, store=store)
    assert _sorted(merged) == _sorted(backfill)


def test_stream_restart_matches_backfill(spark, tmp_path, store):
    landing = str(tmp_path / "landing")
    src = write_source(spark, str(tmp_path / "src"), {"grid_zones": zones_rows(),
                                                      "curtailment_report": _report_rows()})
    report = spark.read.parquet(f"{src}/curtailment_report.parquet")
    zones = spark.read.parquet(f"{src}/grid_zones.parquet")
    days = sorted(r[0] for r in report.select("report_date").distinct().collect())
    # Files land one report day at a time; the stream stops after each and restarts.
    for day in days:
        (report.where(report.report_date == day).coalesce(1).write.mode("append")
         .parquet(f"{landing}/curtailment_report"))
        q = streaming.start_curtailment_stream(spark, f"{landing}/curtailment_report", zones,
                                               store=store)
        q.awaitTermination()
        assert q.exception() is None
    live = streaming.live_store(spark, store).read("curtailment").drop("day")
    backfill = ingest.curtailment_backfill(spark, src, store=store)
    assert _sorted(live.select(*backfill.columns)) == _sorted(backfill)


def _weather_rows():
    from tests.helpers import payload_row, weather_body
    old = weather_body(["2026-08-08T00:00", "2026-08-08T01:00"], [20.0, 21.0], [100, 110],
                       [3.6, 7.2], [10, 20])
    new = weather_body(["2026-08-08T01:00"], [25.0], [150], [10.8], [40])
    # Made-up document cut off in transit.
    bad = '{"hourly": {"time": ["2026-08-08T02:00"'
    return [payload_row(2, new, "2026-08-20 05:00"), payload_row(3, bad, "2026-08-20 06:00"),
            payload_row(1, old, "2026-08-09 05:00"), payload_row(1, old, "2026-08-09 05:00")]


def test_weather_stream_and_merge_restart(spark, tmp_path, store):
    rows = _weather_rows()
    src = write_source(spark, str(tmp_path / "src"), {"weather_payloads": rows})
    docs = spark.read.parquet(f"{src}/weather_payloads.parquet")
    landing = f"{tmp_path}/landing/weather_payloads"
    # The newer revision lands first; the older one arrives in a later batch.
    for batch in ([2, 3], [1]):
        docs.where(docs.payload_id.isin(batch)).coalesce(1).write.mode("append").parquet(landing)
        q = streaming.start_weather_stream(spark, landing, store=store)
        q.awaitTermination()
        assert q.exception() is None
    live = streaming.live_store(spark, store)
    backfill = ingest.weather_history_backfill(spark, src, store=store)
    cols = backfill.columns
    assert _sorted(live.read("weather").select(*cols)) == _sorted(backfill)
    assert live.count("weather_quarantine") == 1
    merged = incremental.weather_upsert_merge(spark, src, store=str(tmp_path / "batch"))
    again = incremental.weather_upsert_merge(spark, src, store=str(tmp_path / "batch"))
    assert _sorted(merged) == _sorted(backfill) == _sorted(again)

"""Hand-computed cases for the ingest rules, built from small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridspill.plans import ingest
from gridspill.sources import feeds
from gridspill.sources.store import TableStore
from tests.helpers import (fuel_row, load_row, payload_row, report_row, ts, weather_body,
                           write_source, zones_rows)

NAN = float("nan")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_curtailment_split_rules(spark, tmp_path, store):
    # Made-up report rows covering every reason label rule.
    src = write_source(spark, str(tmp_path / "src"), {
        "grid_zones": zones_rows(),
        "curtailment_report": [
            report_row("2026-07-15 19:00", "Local", 10.0),
            report_row("2026-07-15 19:00", "LOCAL", 2.0),
            report_row("2026-07-15 19:00", "System", 5.0),
            report_row("2026-07-15 19:00", "Other", 1.0),
            report_row("2026-07-15 19:00", None, 0.5),
            report_row("2026-07-15 19:00", "Local", NAN),
            report_row("2026-07-15 20:00", "Local", None),
            report_row("2026-07-15 22:00", " Local", 4.0),
            report_row("2026-07-15 22:00", "Ｌｏｃａｌ", 1.0),
            report_row(None, "Local", 99.0),
        ]})
    out = ingest.curtailment_backfill(spark, src, store=store)
    assert rows(out, "timestamp", "total_curtailed_mwh", "transmission_mwh",
                "oversupply_mwh") == [
        (ts("2026-07-15 19:00"), 18.5, 12.0, 5.0),
        (ts("2026-07-15 20:00"), 0.0, 0.0, 0.0),
        (ts("2026-07-15 22:00"), 5.0, 0.0, 0.0),
    ]
    assert TableStore(spark, store).count("curtailment") == 3


def test_generation_fill_then_join(spark, tmp_path, store):
    src = write_source(spark, str(tmp_path / "src"), {
        "fuel_mix": [fuel_row("2026-07-15 00:00", -10.0, 100.0),
                     fuel_row("2026-07-15 00:05", -20.0, NAN),
                     fuel_row("2026-07-15 00:55", -30.0, 200.0),
                     fuel_row("2026-07-15 02:00", 60.0, 300.0),
                     fuel_row("2026-07-15 03:10", 90.0, 400.0)],
        "system_load": [load_row("2026-07-15 01:00", 1000.0), load_row("2026-07-15 01:30", 2000.0),
                        load_row("2026-07-15 02:59", 3000.0), load_row("2026-07-15 04:00", 5000.0)],
    })
    out = ingest.generation_load_backfill(spark, src, store=store)
    assert rows(out, "timestamp", "solar_mwh", "wind_mwh", "demand_mwh") == [
        (ts("2026-07-15 01:00"), None, None, 1500.0),
        (ts("2026-07-15 02:00"), 60.0, 300.0, 3000.0),
        (ts("2026-07-15 03:00"), 90.0, 400.0, None),
    ]


def test_no_well_formed_document_raises(spark, tmp_path, store):
    src = write_source(spark, str(tmp_path / "src"), {
        "weather_payloads": [payload_row(3, '{"hourly": {"time": ["2026', "2026-08-09 06:00")]})
    with pytest.raises(feeds.NoReportData):
        ingest.weather_history_backfill(spark, src, store=store)


def test_forecast_span_is_two_whole_days(spark, tmp_path):
    start = dt.datetime(2026, 8, 8)
    hours = [(start + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M") for h in range(72)]
    body = weather_body(hours, [1.0] * 72, [2.0] * 72, [3.6] * 72, [4.0] * 72)
    older = weather_body(hours, [9.0] * 72, [9.0] * 72, [9.0] * 72, [9.0] * 72)
    src = write_source(spark, str(tmp_path / "src"), {
        "weather_payloads": [payload_row(1, older, "2026-08-08 04:00", kind="forecast"),
                             payload_row(2, body, "2026-08-08 05:00", kind="forecast")]})
    out = ingest.weather_forecast_48h(spark, src).collect()
    assert len(out) == 48
    assert min(r["timestamp"] for r in out) == ts("2026-08-08 00:00")
    assert max(r["timestamp"] for r in out) == ts("2026-08-09 23:00")
    assert {r["temp_c"] for r in out} == {1.0}


def test_trailing_days_are_inclusive():
    assert feeds.trailing_days("2026-08-07", 3) == (dt.date(2026, 8, 3), dt.date(2026, 8, 6))


def test_reversed_range_reads_nothing(spark, tmp_path, store):
    src = write_source(spark, str(tmp_path / "src"), {
        "grid_zones": zones_rows(),
        "curtailment_report": [report_row("2026-07-15 19:00", "Local", 1.0)]})
    with pytest.raises(feeds.NoReportData):
        ingest.curtailment_backfill(spark, src, "2026-07-16", "2026-07-14", store=store)


def test_missing_days_listed_and_empty_range_raises(spark, tmp_path, store):
    src = write_source(spark, str(tmp_path / "src"), {
        "grid_zones": zones_rows(zones=("Z1", "Z2")),
        "curtailment_report": [report_row("2026-07-14 19:00", "Local", 1.0, day="2026-07-14"),
                               report_row("2026-07-16 19:00", "Local", 1.0, day="2026-07-16"),
                               report_row("2026-07-16 19:00", "Local", 1.0, zone="Z2",
                                          day="2026-07-16")]})
    run = ingest.run_curtailment_backfill(spark, src, "2026-07-13", "2026-07-16", store=store)
    assert rows(run.missing_days, "series", "report_date") == [
        ("Z1", dt.date(2026, 7, 13)), ("Z1", dt.date(2026, 7, 15)),
        ("Z2", dt.date(2026, 7, 13)), ("Z2", dt.date(2026, 7, 14)), ("Z2", dt.date(2026, 7, 15))]
    with pytest.raises(feeds.NoReportData):
        ingest.curtailment_backfill(spark, src, "2026-07-20", "2026-07-25", store=store)


def test_daylight_saving_hours_stay_distinct(spark, tmp_path, store):
    # 01:30 local on 2025-11-02 happens twice: at 08:30 and 09:30 UTC.
    src = write_source(spark, str(tmp_path / "src"), {
        "grid_zones": zones_rows(),
        "fuel_mix": [fuel_row("2025-11-02 08:30", 1.0, 1.0, day="2025-11-02"),
                     fuel_row("2025-11-02 09:30", 2.0, 2.0, day="2025-11-02")],
        "system_load": [load_row("2025-11-02 08:30", 1.0, day="2025-11-02"),
                        load_row("2025-11-02 09:30", 2.0, day="2025-11-02")]})
    out = ingest.generation_load_backfill(spark, src, store=store)
    assert rows(out, "timestamp") == [(ts("2025-11-02 08:00"),), (ts("2025-11-02 09:00"),)]


def test_table_writes(spark, store):
    tables = TableStore(spark, store)
    three = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, v string")
    assert tables.write(three, "t", mode="append") == 3
    assert tables.write(three.select("v", "id"), "t", mode="append") == 6
    assert rows(tables.read("t").where("id = 1"), "id", "v") == [(1, "a"), (1, "a")]
    assert tables.write(three.limit(2), "t", mode="replace") == 2
    with pytest.raises(ValueError):
        tables.write(three, "t", mode="upsert")
    with pytest.raises(ValueError):
        tables.read_ordered("t")


def test_system_total_sums_all_zones(spark, tmp_path):
    src = write_source(spark, str(tmp_path / "src"), {
        "curtailment_report": [report_row("2026-07-15 19:00", "Local", 1.0, zone="Z1"),
                               report_row("2026-07-15 19:00", "system", 2.0, zone="Z2")]})
    out = ingest.curtailment_system_total(spark, src)
    assert rows(out, "total_curtailed_mwh", "transmission_mwh", "oversupply_mwh", "region") == [
        (3.0, 1.0, 2.0, "CAISO")]


def test_weather_documents_landed_as_files(spark, tmp_path, store):
    folder = tmp_path / "docs" / "kind=archive" / "zone=Z1"
    folder.mkdir(parents=True)
    (folder / "fetch-1.json").write_text(
        weather_body(["2026-08-08T00:00"], [31.0], [410], [36.0], [0]))
    # Made-up document cut off in transit.
    (folder / "fetch-2.json").write_text('{"hourly": {"time": ["2026-08-08T01:00"')
    docs = feeds.weather_documents(spark, str(tmp_path / "docs"))
    assert docs.columns == ["payload_id", "zone", "kind", "fetched_at", "body"]
    out = ingest.build_weather(docs)
    assert rows(out, "zone", "timestamp", "irradiance_w_m2", "wind_speed_ms") == [
        ("Z1", ts("2026-08-08 00:00"), 410.0, 10.0)]
    from gridspill.sources import weather_docs
    assert rows(weather_docs.rejects(weather_docs.classify(docs)), "reason") == [("not_json",)]


def test_forecast_of_one_day_parses_the_documents_of_that_day_only(spark):
    """Each document is parsed once, and only after the other days are left out."""
    docs = spark.createDataFrame([payload_row(i, weather_body([f"2026-08-0{i}T00:00"], [31.0], [410], [36.0], [0]),
                                              f"2026-08-0{i} 00:10", kind="forecast") for i in (1, 2)],
                                 "payload_id long, zone string, kind string, fetched_at timestamp, body string")
    day = ingest.build_weather_forecast(docs).where("issue_date = date'2026-08-02'")
    assert rows(day, "timestamp", "irradiance_w_m2") == [(ts("2026-08-02 00:00"), 410.0)]
    # The plan's last steps come first.
    plan = day._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert "fetched_at" in plan[plan.index("from_json"):].split("Filter", 1)[1]


def test_union_batches_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([("y", 2.0)], "v string, extra double")
    out = feeds.union_batches([a, b])
    assert out.columns == ["id", "v", "extra"]
    assert sorted(rows(out, "v", "extra")) == [("x", None), ("y", 2.0)]


def test_command_line_backfill(spark, tmp_path, capsys):
    from gridspill.__main__ import main
    src = write_source(spark, str(tmp_path / "src"), {
        "grid_zones": zones_rows(),
        "curtailment_report": [report_row("2026-07-15 19:00", "Local", 1.0)],
        "fuel_mix": [fuel_row("2026-07-15 19:00", 1.0, 2.0)],
        "system_load": [load_row("2026-07-15 19:00", 3.0)]})
    assert main(["grid-backfill", "--source", src, "--as-of", "2026-07-16", "--days", "0",
                 "--store", str(tmp_path / "store")]) == 0
    assert "curtailment 1 rows" in capsys.readouterr().out


def test_partitioned_landing_folder_prunes_report_days(spark, tmp_path, store):
    rows_in = [report_row("2026-07-14 19:00", "Local", 1.0, day="2026-07-14"),
               report_row("2026-07-15 19:00", "System", 2.0, day="2026-07-15"),
               report_row("2026-07-16 19:00", "Local", 4.0, day="2026-07-16")]
    flat = write_source(spark, str(tmp_path / "flat"), {"grid_zones": zones_rows(),
                                                        "curtailment_report": rows_in})
    landed = str(tmp_path / "landed")
    spark.read.parquet(f"{flat}/curtailment_report.parquet").write.partitionBy(
        "report_date").parquet(f"{landed}/curtailment_report.parquet")
    spark.read.parquet(f"{flat}/grid_zones.parquet").write.parquet(f"{landed}/grid_zones.parquet")
    scan = feeds.curtailment_report(spark, landed, "2026-07-15", "2026-07-16")
    assert "PartitionFilters: [isnotnull(report_date" in \
        scan._jdf.queryExecution().executedPlan().toString()
    a = rows(ingest.curtailment_backfill(spark, landed, "2026-07-15", "2026-07-16", store=store),
             "timestamp", "total_curtailed_mwh")
    b = rows(ingest.curtailment_backfill(spark, flat, "2026-07-15", "2026-07-16", store=store),
             "timestamp", "total_curtailed_mwh")
    assert a == b and len(a) == 2


def test_failed_replacement_leaves_the_old_table(spark, store):
    tables = TableStore(spark, store)
    tables.replace(spark.range(3), "t")
    with pytest.raises(Exception, match="made to fail"):
        tables.replace(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), "t")
    assert tables.count("t") == 3


def test_short_jobs_filter_the_raw_scan_by_hour(spark, small_dir):
    from gridspill.functions import columns as C
    from gridspill.plans import inputs
    near = inputs.curtailment(spark, small_dir, since=C.utc_midnight("2026-05-30"))
    assert "GreaterThanOrEqual(interval_start" in near._jdf.queryExecution().executedPlan().toString()


def test_weather_times_in_iso_forms(spark):
    from gridspill.sources.weather_docs import read_time
    forms = ["2026-05-08T03:00", "2026-05-08T03:00:00", "2026-05-08T03:00Z", "2026-05-07T20:00-07:00", "noon", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(forms)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(read_time(F.col("t")).cast("string")).collect()]
    assert got == ["2026-05-08 03:00:00"] * 4 + [None, None]


def test_upsert_reads_only_touched_days(spark, store):
    from gridspill.sources.store import upsert
    tables = TableStore(spark, store)
    rows_in = [(f"R{i % 2}", dt.datetime(2026, 7, 1 + i, 12), float(i), dt.date(2026, 7, 1 + i))
               for i in range(5)]
    schema = "region string, timestamp timestamp, v double, day date"
    upsert(tables, spark.createDataFrame(rows_in, schema), "t", ["region", "timestamp"], "day")
    update = spark.createDataFrame([("R0", dt.datetime(2026, 7, 3, 12), 99.0,
                                     dt.date(2026, 7, 3))], schema)
    current = tables.read("t").where(F.col("day").isin([dt.date(2026, 7, 3)]))
    assert "PartitionFilters: [isnotnull(day" in \
        current._jdf.queryExecution().executedPlan().toString()
    assert upsert(tables, update, "t", ["region", "timestamp"], "day") == 5
    got = {(r["region"], r["day"]): r["v"] for r in tables.read("t").collect()}
    assert got[("R0", dt.date(2026, 7, 3))] == 99.0 and got[("R1", dt.date(2026, 7, 2))] == 1.0

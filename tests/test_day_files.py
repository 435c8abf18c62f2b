"""Backfill from daily files of which some are absent or can't be read."""

from __future__ import annotations

from pathlib import Path

import pytest

from gridspill import schemas
from gridspill.plans import ingest
from gridspill.sources.feeds import NoReportData
from gridspill.sources.store import TableStore
from tests.helpers import fuel_row, load_row, report_row, write_source, zones_rows


def cut_off(folder: Path) -> None:
    for file in folder.glob("*.parquet"):
        content = file.read_bytes()
        file.write_bytes(content[:len(content) // 2])


def write_days(spark, tmp_path: Path, days: list[str]) -> str:
    """Made-up reports, one file per feed and day."""
    src = write_source(spark, str(tmp_path / "src"), {"grid_zones": zones_rows()})
    made = {"curtailment_report": [report_row(f"{d} 19:00", "Local", 5.0, day=d) for d in days],
            "fuel_mix": [fuel_row(f"{d} 19:00", 1.0, 2.0, day=d) for d in days],
            "system_load": [load_row(f"{d} 19:00", 9.0, day=d) for d in days]}
    for name, rows in made.items():
        (spark.createDataFrame(rows, schemas.RAW_SCHEMAS[name]).repartition("report_date")
         .write.partitionBy("report_date").parquet(f"{src}/{name}.parquet"))
    return src


def test_unreadable_days_are_listed_and_left_out(spark, tmp_path, store):
    # The third day's file is cut off, the second has none.
    days = ["2026-07-15", "2026-07-17", "2026-07-18"]
    src = write_days(spark, tmp_path, days)
    report = tmp_path / "src" / "curtailment_report.parquet"
    cut_off(report / "report_date=2026-07-18")
    out = ingest.grid_backfill_day_files(spark, src, store).where("feed = 'curtailment'")
    assert [(str(r.report_date), r.status, r.rows) for r in out.orderBy("report_date").collect()] == [
        ("2026-07-15", "read", 1), ("2026-07-16", "missing", 0), ("2026-07-17", "read", 1),
        ("2026-07-18", "unreadable", 0)]
    assert TableStore(spark, store).count("curtailment") == 2
    for day in days[:2]:
        cut_off(report / f"report_date={day}")
    with pytest.raises(NoReportData):
        ingest.grid_backfill_day_files(spark, src, store)


def test_backfills_leave_out_an_unreadable_day(spark, tmp_path, store):
    days = ["2026-07-15", "2026-07-16", "2026-07-17", "2026-07-18"]
    src = write_days(spark, tmp_path, days)
    cut_off(tmp_path / "src" / "curtailment_report.parquet" / "report_date=2026-07-18")
    cut_off(tmp_path / "src" / "system_load.parquet" / "report_date=2026-07-16")
    run = ingest.run_curtailment_backfill(spark, src, store=store)
    assert run.rows == 3
    assert [(r.series, str(r.report_date)) for r in run.missing_days.collect()] == [("Z1", "2026-07-18")]
    # A range without the unreadable day has nothing to list.
    assert ingest.run_curtailment_backfill(spark, src, days[0], days[1], store).missing_days.isEmpty()
    run = ingest.run_generation_load_backfill(spark, src, store=store)
    assert [(r.feed, r.series, str(r.report_date)) for r in run.missing_days.collect()] == [("load", "R1", "2026-07-16")]
    assert run.table.where("solar_mwh = 1.0").count() == 4
    cut_off(tmp_path / "src" / "curtailment_report.parquet" / "report_date=2026-07-15")
    with pytest.raises(NoReportData):
        ingest.run_curtailment_backfill(spark, src, days[0], days[0], store)


def test_unreadable_tables_that_are_not_kept_by_day_fail(spark, tmp_path, store):
    src = write_source(spark, str(tmp_path / "src"), {
        "grid_zones": zones_rows(), "curtailment_report": [report_row("2026-07-15 19:00", "Local", 5.0)]})
    cut_off(tmp_path / "src" / "curtailment_report.parquet")
    with pytest.raises(Exception, match=ingest.UNREADABLE_FILE):
        ingest.run_curtailment_backfill(spark, src, store=store)

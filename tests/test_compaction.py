"""Small files are merged without changing a row, and a read of some days opens only their files."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from gridspill.plans import incremental
from gridspill.sources.store import TableStore, upsert

FIRST = dt.datetime(2026, 7, 1)


def hourly_rows(spark, days: int, value: float):
    rows = [(region, FIRST + dt.timedelta(hours=h), value + h) for h in range(24 * days) for region in ("R1", "R2")]
    return spark.createDataFrame(rows, "region string, timestamp timestamp, total_curtailed_mwh double").withColumn(
        "day", F.to_date("timestamp"))


def files_by_day(store: str, name: str) -> dict[str, list[Path]]:
    return {folder.name.removeprefix("day="): list(folder.glob("*.parquet"))
            for folder in (Path(store) / name).glob("day=*")}


def test_compaction_keeps_every_row_and_sorts_files(spark, store):
    tables, name = TableStore(spark, store), incremental.MERGED_TABLE
    upsert(tables, hourly_rows(spark, 10, 1.0).repartition(6), name, ["region", "timestamp"], "day")
    before = sorted(map(tuple, tables.read(name).collect()))
    assert min(len(files) for files in files_by_day(store, name).values()) > 3
    assert incremental.compact_tables(tables) == {name: 10}
    assert sorted(map(tuple, tables.read(name).collect())) == before
    for files in files_by_day(store, name).values():
        assert len(files) == 1
        found = [(r.timestamp, r.region) for r in spark.read.parquet(str(files[0])).collect()]
        assert found == sorted(found)
    assert incremental.compact_tables(tables) == {name: 0}
    # Upserts go on as before.
    upsert(tables, hourly_rows(spark, 1, 5.0), name, ["region", "timestamp"], "day")
    assert tables.count(name) == len(before)


def test_large_days_keep_several_files(spark, store):
    tables = TableStore(spark, store)
    tables.write_partitions(hourly_rows(spark, 2, 1.0).repartition(12), "t", ["day"])
    size = sum(f.stat().st_size for files in files_by_day(store, "t").values() for f in files)
    before = sorted(map(tuple, tables.read("t").collect()))
    assert tables.compact("t", ["timestamp"], file_bytes=size // 6) == 2
    assert sorted(map(tuple, tables.read("t").collect())) == before
    assert all(len(files) > 1 for files in files_by_day(store, "t").values())


def test_a_read_of_some_days_opens_only_their_files(spark, store):
    tables = TableStore(spark, store)
    tables.write_partitions(hourly_rows(spark, 10, 1.0), "t", ["day"])
    for day, files in files_by_day(store, "t").items():
        # The first file tells the columns.
        if day != "2026-07-01" and not "2026-07-03" <= day <= "2026-07-05":
            for file in files:
                file.write_bytes(b"not a table")
    found = [(r.timestamp, r.region) for r in tables.read_ordered("t", ["region"], "2026-07-03", "2026-07-05").collect()]
    assert found == [(FIRST + dt.timedelta(hours=h), region) for h in range(48, 120) for region in ("R1", "R2")]


def test_tables_without_days_are_read_by_time(spark, store):
    tables = TableStore(spark, store)
    tables.replace(hourly_rows(spark, 3, 1.0).drop("day"), "curtailment")
    found = incremental.read_table_ordered(spark, "unused", store, last_day=dt.date(2026, 7, 1))
    assert found.count() == 48 and incremental.read_table_ordered(spark, "unused", store).count() == 144
    assert incremental.compact_tables(tables) == {}

"""Structured Streaming ingest of the grid feeds and weather documents.

Each stream reads a feed folder with its declared schema, keeps progress in
a checkpoint folder, and upserts its results into a table of the live store
(``<store>/live``) from ``foreachBatch``:

- curtailment: a running per-(region, hour) aggregate in the state store,
  emitted in update mode. No watermark: a late row, however late, updates
  its hour, so the state holds one entry per region-hour (the size of the
  hourly table, not of the raw feed).
- generation: two running hourly means (fuel mix, load), one table each;
  the result is their inner join.
- weather: each micro-batch of documents is validated, quarantined or
  merged by version.

Upserts replace whole rows by key, so replaying a micro-batch after a
failure writes the same values again: restarts neither lose nor double-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridspill import schemas
from gridspill.functions import columns as C
from gridspill.operators import hourly
from gridspill.plans import incremental
from gridspill.session import pin_utc, store_root
from gridspill.sources import feeds
from gridspill.sources.store import TableStore, cut_lineage, upsert

LIVE_SUBDIR = "live"
# Files per micro-batch: bounds each batch while a backlog drains in few batches.
FILES_PER_TRIGGER = 1000


def live_store(spark: SparkSession, store: str | None = None,
               source_dir: str | None = None) -> TableStore:
    """The table store the streams write to: ``live`` inside the main store."""
    return TableStore(spark, f"{store_root(spark, store, source_dir)}/{LIVE_SUBDIR}")


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_feed_stream(spark: SparkSession, path: str, name: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """A feed folder as a stream of Parquet files, with the declared schema.

    Files are picked up in arrival order, ``files_per_trigger`` per
    micro-batch; a folder partitioned by ``report_date`` keeps its partition
    column. A single file is accepted too and is read as one micro-batch.
    """
    reader = spark.readStream.schema(schemas.RAW_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_file(spark, path):
        # The file source lists folders; a glob naming the file selects just it.
        return reader.parquet(path + "*")
    return reader.parquet(path)


def _upsert_sink(tables: TableStore, table: str, keys: list[str]):
    def sink(batch: DataFrame, batch_id: int) -> None:
        # Gathered by day, so that a day gets one file and not one from every task.
        updates = cut_lineage(batch.withColumn("day", C.utc_date("timestamp")).hint("rebalance", "day"))
        if not updates.isEmpty():
            upsert(tables, updates, table, keys, "day")
    return sink


def _start(stream: DataFrame, sink, checkpoint: str, once: bool, mode: str = "update"
           ) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def start_curtailment_stream(spark: SparkSession, report_path: str, zones: DataFrame,
                             store: str | None = None, table: str = "curtailment",
                             files_per_trigger: int | None = FILES_PER_TRIGGER, once: bool = True,
                             source_dir: str | None = None) -> StreamingQuery:
    """Stream report files into hourly per-region sums upserted into ``table``."""
    pin_utc(spark)
    tables = live_store(spark, store, source_dir)
    raw = read_feed_stream(spark, report_path, "curtailment_report", files_per_trigger)
    sums = hourly.curtailment_sums(hourly.with_region(raw, zones), ["region"])
    return _start(sums, _upsert_sink(tables, table, ["region", "timestamp"]),
                  tables.path(f"_checkpoints/{table}"), once)


def start_generation_streams(spark: SparkSession, fuel_path: str, load_path: str,
                             store: str | None = None,
                             files_per_trigger: int | None = FILES_PER_TRIGGER,
                             once: bool = True, source_dir: str | None = None
                             ) -> list[StreamingQuery]:
    """Stream fuel-mix and load samples into two running hourly-mean tables."""
    pin_utc(spark)
    tables = live_store(spark, store, source_dir)
    fuel = hourly.hourly_means(read_feed_stream(spark, fuel_path, "fuel_mix", files_per_trigger),
                               ["region"], {"solar_mwh": "solar", "wind_mwh": "wind"})
    load = hourly.hourly_means(read_feed_stream(spark, load_path, "system_load",
                                                files_per_trigger),
                               ["region"], {"demand_mwh": "load_mw"})
    keys = ["region", "timestamp"]
    return [_start(fuel, _upsert_sink(tables, "generation_fuel", keys),
                   tables.path("_checkpoints/generation_fuel"), once),
            _start(load, _upsert_sink(tables, "generation_load_samples", keys),
                   tables.path("_checkpoints/generation_load_samples"), once)]


def start_weather_stream(spark: SparkSession, payloads_path: str, store: str | None = None,
                         files_per_trigger: int | None = FILES_PER_TRIGGER, once: bool = True,
                         source_dir: str | None = None) -> StreamingQuery:
    """Stream fetched documents; quarantine bad ones and merge the rest by version."""
    pin_utc(spark)
    tables = live_store(spark, store, source_dir)
    docs = read_feed_stream(spark, payloads_path, "weather_payloads", files_per_trigger).where(
        F.col("kind") == "archive")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch)
        if not batch.isEmpty():
            incremental.merge_weather_documents(tables, batch, table="weather",
                                                quarantine="weather_quarantine")

    return _start(docs, sink, tables.path("_checkpoints/weather"), once, mode="append")


def _run(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def curtailment_stream_hourly(spark: SparkSession, source_dir: str, store: str | None = None
                              ) -> DataFrame:
    """Drain the curtailment report folder through the stream; return the live hourly table."""
    q = start_curtailment_stream(spark, feeds.table_path(source_dir, "curtailment_report"),
                                 feeds.grid_zones(spark, source_dir), store,
                                 source_dir=source_dir)
    _run([q])
    return live_store(spark, store, source_dir).read("curtailment").select(*schemas.CURTAILMENT_COLUMNS)


def generation_stream_hourly(spark: SparkSession, source_dir: str, store: str | None = None
                             ) -> DataFrame:
    """Drain fuel-mix and load through their streams; return hours present in both."""
    qs = start_generation_streams(spark, feeds.table_path(source_dir, "fuel_mix"),
                                  feeds.table_path(source_dir, "system_load"), store,
                                  source_dir=source_dir)
    _run(qs)
    tables = live_store(spark, store, source_dir)
    fuel = tables.read("generation_fuel").drop("day")
    load = tables.read("generation_load_samples").drop("day")
    return fuel.join(load, ["region", "timestamp"]).select(*schemas.GENERATION_LOAD_COLUMNS)


def weather_stream_ingest(spark: SparkSession, source_dir: str, store: str | None = None
                          ) -> DataFrame:
    """Drain the weather documents through the stream; return the live weather table."""
    q = start_weather_stream(spark, feeds.table_path(source_dir, "weather_payloads"), store,
                             source_dir=source_dir)
    _run([q])
    return live_store(spark, store, source_dir).read("weather").select(*schemas.WEATHER_COLUMNS)

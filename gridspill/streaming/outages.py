"""Watch the fuel-mix and load feeds live, and report stretches in which a region's feed fell silent.

A stream keeps, per region and UTC day, the distinct sample times seen so far. Outages follow
from these: a gap inside a day, a gap between the last sample of one day and the
first of the next, or silence while other regions go on. So order of arrival plays no part, and a late
row shortens, splits or withdraws an outage by itself. Each micro-batch renews the table of
outages, which tells of one while it lasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridspill.functions import columns as C
from gridspill.session import pin_utc
from gridspill.sources import feeds
from gridspill.sources.store import TableStore, cut_lineage, touched_partitions, upsert
from gridspill.streaming import ingest

FEEDS = {"fuel_mix": "fuel_mix", "load": "system_load"}
OUTAGE_COLUMNS = ("feed", "region", "silent_from", "silent_until")


def add_signs_of_life(tables: TableStore, batch: DataFrame, table: str) -> None:
    """Merge the sample times of a batch into ``table(region, day, seen)``; merging them again changes nothing."""
    day = C.utc_date("interval_start").alias("day")
    seen = cut_lineage(batch.where("interval_start IS NOT NULL").groupBy("region", day).agg(
        F.collect_set("interval_start").alias("seen")))
    if seen.isEmpty():
        return
    if tables.exists(table):
        before = tables.read(table).where(F.col("day").isin(touched_partitions(seen, "day")))
        seen = cut_lineage(seen.join(before.withColumnRenamed("seen", "before"), ["region", "day"], "left").select(
            "region", "day", F.array_union("seen", F.coalesce("before", F.array().cast("array<timestamp>"))).alias("seen")))
    upsert(tables, seen, table, ["region", "day"], "day")


def find_outages(seen: DataFrame, feed: str, deadline_minutes: int) -> DataFrame:
    """Outages of a feed from its sample times per region and day; ``silent_until`` is null while one lasts."""
    def silent(start, end):
        return F.unix_seconds(end) - F.unix_seconds(start) > deadline_minutes * 60

    days = seen.select("region", "day", F.array_sort("seen").alias("seen")).withColumns({
        "first": F.element_at("seen", 1), "last": F.element_at("seen", -1)})
    # One row per region and day, so a region's whole history stays small.
    history = Window.partitionBy("region").orderBy("day")
    days = days.withColumn("before", F.lag("last").over(history))
    # The sample before the day's first one belongs to the day's gaps.
    times = F.array_compact(F.concat(F.array("before"), F.col("seen")))
    pairs = F.zip_with(times, F.slice(times, 2, F.size(times)), lambda a, b: F.struct(a.alias("start"), b.alias("end")))
    ended = days.select("region", F.explode(F.filter(pairs, lambda p: p["end"].isNotNull() & silent(p["start"], p["end"])))
                        .alias("gap")).select("region", F.col("gap.start").alias("silent_from"),
                                              F.col("gap.end").alias("silent_until"))
    latest = days.groupBy("region").agg(F.max("last").alias("silent_from"))
    newest = latest.agg(F.max("silent_from").alias("newest"))
    lasting = latest.join(F.broadcast(newest), silent(F.col("silent_from"), F.col("newest"))).select(
        "region", "silent_from", F.lit(None).cast("timestamp").alias("silent_until"))
    return ended.unionByName(lasting).withColumn("feed", F.lit(feed)).select(*OUTAGE_COLUMNS)


def start_outage_streams(spark: SparkSession, source_dir: str, deadline_minutes: int, store: str | None = None,
                         files_per_trigger: int | None = ingest.FILES_PER_TRIGGER, once: bool = True
                         ) -> list[StreamingQuery]:
    """Start one stream per feed; each keeps its table ``outages_<feed>`` current."""
    pin_utc(spark)
    tables = ingest.live_store(spark, store, source_dir)

    def start(feed: str, name: str) -> StreamingQuery:
        seen = f"outages_{feed}_seen"

        def sink(batch: DataFrame, batch_id: int) -> None:
            add_signs_of_life(tables, batch, seen)
            if tables.exists(seen):
                tables.replace(find_outages(tables.read(seen), feed, deadline_minutes), f"outages_{feed}")

        raw = ingest.read_feed_stream(spark, feeds.table_path(source_dir, name), name, files_per_trigger)
        return ingest._start(raw.select("region", "interval_start"), sink, tables.path(f"_checkpoints/outages_{feed}"),
                             once, mode="append")

    return [start(feed, name) for feed, name in FEEDS.items()]


def feed_outage_stream(spark: SparkSession, source_dir: str, deadline_minutes: int = 60, store: str | None = None
                       ) -> DataFrame:
    """Drain both feeds through their streams; return the outages of more than ``deadline_minutes``."""
    ingest._run(start_outage_streams(spark, source_dir, deadline_minutes, store))
    tables = ingest.live_store(spark, store, source_dir)
    found = [tables.read(f"outages_{feed}") for feed in FEEDS if tables.exists(f"outages_{feed}")]
    if not found:
        return spark.createDataFrame([], "feed string, region string, silent_from timestamp, silent_until timestamp")
    return feeds.union_batches(found).select(*OUTAGE_COLUMNS)


# For a deadline of 60 minutes.
FEED_OUTAGES_SQL = """
WITH t AS (SELECT DISTINCT 'fuel_mix' AS feed, region, timezone('UTC', interval_start) AS ts FROM fuel_mix UNION
           SELECT DISTINCT 'load', region, timezone('UTC', interval_start) FROM system_load),
n AS (SELECT *, lead(ts) OVER (PARTITION BY feed, region ORDER BY ts) AS later, max(ts) OVER (PARTITION BY feed) AS newest
      FROM t)
SELECT feed, region, ts AS silent_from, later AS silent_until FROM n
WHERE coalesce(later, newest) - ts > INTERVAL 60 MINUTE
"""

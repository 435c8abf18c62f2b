"""Join of series sampled at different times: each row gets the other series' latest value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], ts: str, value: str, max_age_s: int) -> DataFrame:
    """Add ``right``'s latest ``value`` at or before ``ts``, at most ``max_age_s`` seconds old, else null.

    Rows of both meet in buckets of at least the largest age, and each value is also carried into the next bucket. So
    a task holds a stretch of a series, never its whole history. ``right`` should have one row per key and time.
    """
    width = max(max_age_s, 6 * 3600)
    bucket = F.floor(F.unix_seconds(ts) / width)
    rows = left.withColumns({"_bucket": bucket, "_given": F.lit(None).cast(right.schema[value].dataType),
                             "_at": F.lit(None).cast("long"), "_asks": F.lit(1)})
    given = right.where(F.col(value).isNotNull()).select(
        *keys, ts, F.explode(F.array(bucket, bucket + 1)).alias("_bucket"), F.col(value).alias("_given"),
        F.unix_micros(ts).alias("_at"), F.lit(0).alias("_asks"))
    until = Window.partitionBy(*keys, "_bucket").orderBy(ts, "_asks").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last(F.when(F.col("_asks") == 0, F.struct("_at", "_given")), ignorenulls=True).over(until)
    fresh = F.unix_micros(ts) - F.col("_last._at") <= max_age_s * 1_000_000
    return (rows.unionByName(given, allowMissingColumns=True).withColumn("_last", last).where("_asks = 1")
            .withColumn(value, F.when(fresh, F.col("_last._given"))).drop("_bucket", "_given", "_at", "_asks", "_last"))

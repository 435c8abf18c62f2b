"""Time-series operators over hourly tables keyed by series and instant.

- ``shifted``: the value at exactly N elapsed hours earlier, as an equi-join
  on (keys, timestamp - N h). It shuffles on key and hour, so it spreads over
  the whole cluster however long a series is, and a missing hour yields NULL
  instead of shifting the lag by a row.
- ``rolling_mean``: mean over an elapsed-time range frame, computed in
  (key, time bucket) partitions with the neighbouring rows copied in, so the
  work spreads over time as well as keys.
- ``runs``: maximal runs of rows exactly one hour apart (gaps and islands),
  found with an equi-join and a two-level scan over bounded time buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspill.functions import columns as C

HOUR_S = 3600


def shifted(df: DataFrame, source: DataFrame, keys: Sequence[str], hours: int,
            values: dict[str, str], ts: str = "timestamp") -> DataFrame:
    """Left-join to each row of ``df`` the ``source`` values at ``ts`` - ``hours`` hours.

    ``values`` maps output names to ``source`` columns. ``source`` must have
    at most one row per (keys, ts). Rows of ``df`` are kept one for one.
    """
    right = source.select(*keys, (F.col(ts) + C.hours(hours)).alias(ts),
                          *[F.col(src).alias(out) for out, src in values.items()])
    return df.join(right, [*keys, ts], "left")


def rolling_mean(df: DataFrame, keys: Sequence[str], value: str, out: str,
                 first_back_h: int, last_back_h: int, ts: str = "timestamp") -> DataFrame:
    """Mean of ``value`` over the same key's rows from ts - first_back_h to ts - last_back_h.

    Both ends are included and measured in elapsed seconds; absent hours are
    simply not in the mean. NULL when no row falls in the frame.

    The window is partitioned by key and time bucket, not by key alone, so a
    long history never lands in one task. Buckets span four frame widths;
    each source row is copied into the (at most two) buckets whose rows can
    reach it, so every frame finds all of its rows inside its own bucket.
    """
    width_s = 4 * max(first_back_h, 1) * HOUR_S
    lo_s, hi_s = last_back_h * HOUR_S, first_back_h * HOUR_S
    epoch = F.unix_seconds(F.col(ts))
    bucket = F.floor(epoch / F.lit(width_s))
    targets = df.withColumns({"_roll_bucket": bucket, "_roll_value": F.lit(None).cast("double"),
                              "_roll_target": F.lit(True)})
    # A source at s serves targets in [s + lo, s + hi]: the buckets of those two ends.
    first_b = F.floor((epoch + F.lit(lo_s)) / F.lit(width_s))
    last_b = F.floor((epoch + F.lit(hi_s)) / F.lit(width_s))
    sources = df.select(*keys, ts, F.col(value).cast("double").alias("_roll_value"),
                        F.explode(F.sequence(first_b, last_b)).alias("_roll_bucket"),
                        F.lit(False).alias("_roll_target"))
    both = targets.unionByName(sources, allowMissingColumns=True)
    w = (Window.partitionBy(*keys, "_roll_bucket").orderBy(F.unix_seconds(ts))
         .rangeBetween(-hi_s, -lo_s))
    return (both.withColumn(out, F.avg("_roll_value").over(w))
            .where("_roll_target").drop("_roll_bucket", "_roll_value", "_roll_target"))


def run_id(keys: Sequence[str], member: Column, ts: str = "timestamp") -> Column:
    """Identifier of the run a member row belongs to, within its key.

    Among member rows in time order, rows exactly one hour apart share
    ``epoch_seconds - 3600 * position``; a missing hour or a non-member row
    in between changes it. Non-member rows get NULL.
    """
    w = Window.partitionBy(*keys, member).orderBy(ts)
    rid = F.unix_seconds(ts) - F.lit(HOUR_S) * F.row_number().over(w)
    return F.when(member, rid)


# Time bucket of the run scan: a month of hours per window partition.
RUN_BUCKET_H = 24 * 31


def runs(df: DataFrame, keys: Sequence[str], member: Column, value: str,
         ts: str = "timestamp") -> DataFrame:
    """Maximal runs of member rows one elapsed hour apart, with length, energy and peak.

    A member row starts a run when the same key has no member row exactly one
    hour earlier (an equi-join). Each row's run is the latest start at or
    before it: a running maximum taken inside month-long time buckets, with
    the last start of earlier buckets carried in from a window over the
    per-bucket summaries. No window ever spans a key's whole history.
    """
    members = df.where(member).select(*keys, ts, value)
    before = members.select(*keys, (F.col(ts) + C.hours(1)).alias(ts),
                            F.lit(True).alias("_continues"))
    bucket = F.floor(F.unix_seconds(ts) / F.lit(RUN_BUCKET_H * HOUR_S))
    marked = (members.join(before, [*keys, ts], "left")
              .withColumn("_bucket", bucket)
              .withColumn("_start", F.when(F.col("_continues").isNull(), F.col(ts))))
    upto_here = (Window.partitionBy(*keys, "_bucket").orderBy(ts)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = marked.withColumn("_local_start", F.max("_start").over(upto_here))
    earlier = (Window.partitionBy(*keys).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (marked.groupBy(*keys, "_bucket").agg(F.max("_start").alias("_last_start"))
             .withColumn("_carried", F.max("_last_start").over(earlier))
             .drop("_last_start"))
    run_start = F.coalesce("_local_start", "_carried")
    return (marked.join(carry, [*keys, "_bucket"])
            .groupBy(*keys, run_start.alias("run_start"))
            .agg((F.max(ts) + C.hours(1)).alias("run_end"),
                 F.count(F.lit(1)).alias("hours"),
                 F.sum(value).alias("energy"),
                 F.max(value).alias("peak")))


def constant_runs(df: DataFrame, keys: Sequence[str], value: str, ts: str = "timestamp") -> DataFrame:
    """Add ``run_length``: how many successive rows of the key hold the same value as this one, itself included.

    ``df`` has one row per key and time; gaps in time don't end a run. A row whose value is missing ends a run
    and has no length. As in ``runs``, windows span a month, and the last value and start of earlier months are carried in.
    """
    rows = df.withColumn("_bucket", F.floor(F.unix_seconds(ts) / F.lit(RUN_BUCKET_H * HOUR_S)))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    months = Window.partitionBy(*keys).orderBy("_bucket")
    ends = rows.groupBy(*keys, "_bucket").agg(F.max_by(F.struct(value), ts).alias("_end")).select(
        *keys, "_bucket", F.lag("_end").over(months).alias("_before"))
    before = F.coalesce(F.lag(F.struct(value)).over(inside), F.col("_before"))
    rows = rows.join(ends, [*keys, "_bucket"]).withColumn("_previous", before)
    starts = F.col("_previous").isNull() | ~F.coalesce(F.col("_previous")[value] == F.col(value), F.lit(False))
    rows = rows.withColumn("_start", F.when(starts, F.col(ts))).withColumn(
        "_local", F.max("_start").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    carry = rows.groupBy(*keys, "_bucket").agg(F.max("_start").alias("_last")).select(
        *keys, "_bucket", F.max("_last").over(months.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    rows = rows.join(carry, [*keys, "_bucket"]).withColumn("_run", F.coalesce("_local", "_carried"))
    lengths = rows.where(F.col(value).isNotNull()).groupBy(*keys, "_run").agg(F.count("*").alias("run_length"))
    return rows.join(lengths, [*keys, "_run"], "left").select(
        *df.columns, F.when(F.col(value).isNotNull(), F.col("run_length")).alias("run_length"))


def peak_window(df: DataFrame, keys: Sequence[str], value: str,
                ts: str = "timestamp") -> DataFrame:
    """Per key, the run of hours around the peak with every value at least half the peak.

    The peak is the largest non-NULL value, earliest on ties; keys whose peak
    is 0 or less yield no row. A NULL value or a missing hour ends the run.
    Returns keys, window_start, window_end (exclusive) and free_mwh.
    """
    by_key = Window.partitionBy(*keys)
    peak = F.max_by(F.struct(F.col(value), F.col(ts)),
                    F.struct(F.col(value), -F.unix_micros(ts))).over(by_key)
    marked = (df.where(F.col(value).isNotNull())
              .withColumn("_peak", peak)
              .where(F.col("_peak")[value] > 0))
    member = F.col(value) >= F.col("_peak")[value] / 2
    marked = marked.withColumn("_run", run_id(keys, member, ts))
    peak_run = F.max(F.when(F.col(ts) == F.col("_peak")[ts], F.col("_run"))).over(by_key)
    in_window = marked.withColumn("_peak_run", peak_run).where(
        F.col("_run") == F.col("_peak_run"))
    return (in_window.groupBy(*keys)
            .agg(F.min(ts).alias("window_start"),
                 (F.max(ts) + C.hours(1)).alias("window_end"),
                 F.sum(value).alias("free_mwh")))


def running_sum(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                bucket: Column) -> DataFrame:
    """Running total of ``value`` per key in ``order``, rows with equal order included.

    Computed in two levels so no window spans a key's whole history: a
    running sum inside each (key, bucket), plus the totals of all earlier
    buckets carried in from a window over the small per-bucket summaries.
    ``bucket`` must grow with ``order`` (for dates, the year).
    """
    marked = df.withColumn("_sum_bucket", bucket)
    inside = (Window.partitionBy(*keys, "_sum_bucket").orderBy(order)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    marked = marked.withColumn("_local_sum", F.sum(value).over(inside))
    earlier = (Window.partitionBy(*keys).orderBy("_sum_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (marked.groupBy(*keys, "_sum_bucket").agg(F.sum(value).alias("_bucket_sum"))
             .withColumn("_carried", F.sum("_bucket_sum").over(earlier))
             .drop("_bucket_sum"))
    total = F.coalesce(F.col("_carried"), F.lit(0).cast(df.schema[value].dataType)) + \
        F.coalesce(F.col("_local_sum"), F.lit(0).cast(df.schema[value].dataType))
    return (marked.join(carry, [*keys, "_sum_bucket"])
            .withColumn(out, total)
            .drop("_sum_bucket", "_local_sum", "_carried"))

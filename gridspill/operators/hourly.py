"""Hourly aggregation operators: curtailment sums, sample means and gap filling.

Aggregations run as partial (map-side) plus final hash aggregates, so a hot
zone or region is combined inside each map task before the shuffle and no
single task ever receives its raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspill.functions import columns as C


def with_region(report: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach each row's region through its zone.

    Spark broadcasts the zones while they are below its size limit. Beyond it
    adaptive execution splits the partitions of hot zones.
    """
    return report.join(zones.select("zone", "region"), "zone")


def curtailment_sums(report: DataFrame, keys: Sequence[str | Column] = ("region",),
                     ts_col: str = "interval_start") -> DataFrame:
    """Curtailed energy per key and exact interval start, with the reason split.

    Rows with a NULL start are dropped; the start is not truncated. NaN and
    NULL energy are missing, an all-missing sum is 0.0 and repeated rows count
    each time. Missing hours are not filled.
    """
    return (report
            .where(F.col(ts_col).isNotNull())
            .groupBy(*keys, F.col(ts_col).alias("timestamp"))
            .agg(*C.split_sums("curtailment_mwh", "curtailment_reason")))


def hourly_means(samples: DataFrame, keys: Sequence[str], values: Mapping[str, str],
                 ts_col: str = "interval_start") -> DataFrame:
    """Plain mean of each value per key and UTC hour [h, h + 1), labelled h.

    ``values`` maps output names to input columns. NaN counts as missing; an
    hour with no non-missing sample gives NULL. Negative values are kept.
    """
    return (samples
            .where(F.col(ts_col).isNotNull())
            .groupBy(*keys, C.hour_start(ts_col).alias("timestamp"))
            .agg(*[F.avg(C.missing_as_null(src)).alias(out) for out, src in values.items()]))


def hour_span(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First and last hour of each key's series."""
    return hourly.groupBy(*keys).agg(F.min("timestamp").alias("first_hour"),
                                     F.max("timestamp").alias("last_hour"))


def hours_between(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key and hour from ``first_hour`` to ``last_hour`` inclusive.

    The spine grows with the length of each span, not with the raw data.
    """
    return spans.select(*keys, C.hour_spine(F.col("first_hour"), F.col("last_hour"))
                        .alias("timestamp"))


def fill_and_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Gap-fill two hourly series per key, then inner-join them on key and hour.

    Filling each side over its own first-to-last span and then inner joining
    keeps exactly the hours in the overlap of the two spans. That overlap is
    built directly as one spine, and both sides are left-joined onto it, so
    empty hours carry NULLs.
    """
    lspan = hour_span(left, keys).withColumnsRenamed(
        {"first_hour": "l_first", "last_hour": "l_last"})
    rspan = hour_span(right, keys).withColumnsRenamed(
        {"first_hour": "r_first", "last_hour": "r_last"})
    overlap = (lspan.join(rspan, list(keys))
               .select(*keys, F.greatest("l_first", "r_first").alias("first_hour"),
                       F.least("l_last", "r_last").alias("last_hour")))
    spine = hours_between(overlap, keys)
    on = [*keys, "timestamp"]
    return spine.join(left, on, "left").join(right, on, "left")

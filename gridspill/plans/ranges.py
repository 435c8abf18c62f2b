"""How sure a curtailment forecast is: a range around every forecast issued, learnt from earlier errors.

Split conformal prediction, day by day: the errors that were known before an issue day tell
how far its forecasts may be off. Errors count relative to the size of the forecast, so a range learnt in
winter holds in spring. They are kept as counts per error class and day, which
add up to any day's whole past without reading it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspill.functions import columns as C
from gridspill.plans import inputs
from gridspill.session import pin_utc
from gridspill.sources.store import cut_lineage

# Share of actual values that a range should hold.
HELD = 0.9
# Added to a forecast when errors are compared with it, so that those near zero have a range too.
FLOOR_MWH = 10.0
# Forecasts above this size, and those further ahead, are judged by errors of their own kind.
LARGE_MWH, FAR_HOURS = 50.0, 24
# Known errors a kind needs before it is judged on its own.
ENOUGH = 100
# Error classes: fine near zero, a twenty-fifth of the error wide further out.
FINENESS, STEEPNESS = 25.0, 20.0


def _class_of(error: Column) -> Column:
    return F.ceil(F.asinh(error * STEEPNESS) * FINENESS).cast("int")


def _edge(error_class: Column) -> Column:
    return F.sinh(error_class / FINENESS) / STEEPNESS


def _bounds(errors: DataFrame, days: DataFrame, kind: list[str], held: float) -> DataFrame:
    """Per region, kind and issue day, how many errors were known and the relative errors that enclose them."""
    keys = ["region", *kind, "class"]
    daily = errors.groupBy(*keys, "issue_date").agg(F.count("*").alias("n"))
    # Every error class on every issue day from its first error on.
    grid = daily.groupBy(*keys).agg(F.min("issue_date").alias("first")).join(days, "region").where(
        "issue_date >= first").drop("first")
    past = Window.partitionBy(*keys).orderBy("issue_date").rowsBetween(Window.unboundedPreceding, 0)
    counts = grid.join(daily, [*keys, "issue_date"], "left").withColumn(
        "n", F.sum(F.coalesce("n", F.lit(0))).over(past))
    group = Window.partitionBy("region", *kind, "issue_date")
    ranked = counts.withColumns({"total": F.sum("n").over(group), "below": F.sum("n").over(
        group.orderBy("class").rowsBetween(Window.unboundedPreceding, 0))})
    # The usual correction for a finite number of past errors.
    tail = (1 - held) / 2
    low, high = F.floor((F.col("total") + 1) * tail), F.ceil((F.col("total") + 1) * (1 - tail))
    return ranked.groupBy("region", *kind, "issue_date").agg(
        F.first("total").alias("known"),
        _edge(F.min(F.when(F.col("below") >= F.greatest(low, F.lit(1)), F.col("class"))) - 1).alias("low"),
        _edge(F.min(F.when(F.col("below") >= F.least(high, "total"), F.col("class")))).alias("high"))


def build_forecast_ranges(issued: DataFrame, curt: DataFrame, held: float = HELD) -> DataFrame:
    """``region, issued_at, timestamp, forecast_mwh, lower_mwh, upper_mwh`` of every forecast hour still ahead.

    Missing forecasts and past hours are left out; of entries that differ only in the
    forecast, the largest counts. Ranges rest on hours that had ended before the UTC day of issue. They hold
    the forecast itself, and reach below zero only where it does. Both ends are null for a region without such hours.
    """
    size = C.missing_as_null("forecast_mwh")
    rows = issued.where(size.isNotNull() & (F.col("timestamp") >= F.col("issued_at"))).groupBy(
        "region", "issued_at", "timestamp").agg(F.max("forecast_mwh").alias("forecast_mwh"))
    scale = F.abs("forecast_mwh") + FLOOR_MWH
    rows = cut_lineage(rows.withColumns({
        "issue_date": C.utc_date("issued_at"), "large": F.abs("forecast_mwh") >= LARGE_MWH,
        "far": F.unix_seconds("timestamp") - F.unix_seconds("issued_at") >= FAR_HOURS * 3600}))
    actual = curt.select("region", "timestamp", F.col("total_curtailed_mwh").alias("actual_mwh"))
    errors = rows.join(actual, ["region", "timestamp"]).select(
        "region", "large", "far", F.date_add(C.utc_date("timestamp"), 1).alias("known_on"),
        _class_of((F.col("actual_mwh") - F.col("forecast_mwh")) / scale).alias("class"))
    days = cut_lineage(rows.select("region", "issue_date").distinct())
    # An error counts from the first issue day on that begins after its hour has ended.
    counts_from = errors.select("region", "known_on").distinct().join(days, "region").where(
        "issue_date >= known_on").groupBy("region", "known_on").agg(F.min("issue_date").alias("issue_date"))
    errors = cut_lineage(errors.join(counts_from, ["region", "known_on"]).drop("known_on"))
    kind = ["large", "far"]
    own = _bounds(errors, days, kind, held).where(F.col("known") >= ENOUGH).drop("known")
    whole = _bounds(errors, days, [], held).select("region", "issue_date", F.col("low").alias("any_low"),
                                                   F.col("high").alias("any_high"))
    found = rows.join(whole, ["region", "issue_date"], "left").join(own, ["region", *kind, "issue_date"], "left")
    value = F.col("forecast_mwh")
    lower = F.least(value + F.coalesce("low", "any_low") * scale, value)
    return found.select(
        "region", "issued_at", "timestamp", "forecast_mwh",
        F.when(F.col("any_low").isNotNull(), F.when(value < 0, lower).otherwise(
            F.greatest(lower, F.lit(0.0)))).alias("lower_mwh"),
        F.when(F.col("any_high").isNotNull(), F.greatest(
            value + F.coalesce("high", "any_high") * scale, value)).alias("upper_mwh"))


def forecast_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 90 % range around every forecast in ``forecasts_issued``."""
    pin_utc(spark)
    return build_forecast_ranges(spark.read.parquet(f"{source_dir}/forecasts_issued.parquet"),
                                 inputs.curtailment(spark, source_dir))

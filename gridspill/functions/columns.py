"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Calendar helpers assume the session time zone is UTC (see
``gridspill.session.pin_utc``); local fields are derived from an explicit
zone name.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridspill.session import GRID_TIME_ZONE

# Reason labels of the published split, compared after lower-casing only:
# 'local' is a transmission limit, 'system' is system-wide oversupply.
TRANSMISSION_REASON = "local"
OVERSUPPLY_REASON = "system"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_as_null(c: str | Column) -> Column:
    """NaN counts as a missing value, like NULL."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def sum_or_zero(c: str | Column) -> Column:
    """Sum of the non-missing values; 0.0 (never NULL) when there are none."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def reason_class(reason: str | Column) -> Column:
    """'transmission', 'oversupply' or 'other' for a raw reason label.

    The label is lower-cased but not trimmed, so padded, full-width, empty
    and unknown labels (and NULL) fall in neither split.
    """
    low = F.lower(col(reason))
    return (F.when(low == TRANSMISSION_REASON, F.lit("transmission"))
            .when(low == OVERSUPPLY_REASON, F.lit("oversupply"))
            .otherwise(F.lit("other")))


def split_sums(mwh: str | Column, reason: str | Column) -> list[Column]:
    """Total, transmission and oversupply sums of curtailed energy.

    An unknown or NULL reason counts in the total only, so one split is never
    derived as the total minus the other.
    """
    energy = missing_as_null(mwh)
    low = F.lower(col(reason))
    return [
        sum_or_zero(energy).alias("total_curtailed_mwh"),
        sum_or_zero(F.when(low == TRANSMISSION_REASON, energy)).alias("transmission_mwh"),
        sum_or_zero(F.when(low == OVERSUPPLY_REASON, energy)).alias("oversupply_mwh"),
    ]


def clean_label(c: str | Column) -> Column:
    """Trimmed, lower-cased label; NULL stays NULL."""
    return F.lower(F.trim(col(c)))


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding the instant."""
    return F.date_trunc("hour", col(ts))


def utc_date(ts: str | Column) -> Column:
    return F.to_date(col(ts))


def local_wall_clock(ts: str | Column, tz: str = GRID_TIME_ZONE) -> Column:
    """The instant's wall-clock reading in ``tz`` (daylight saving applies)."""
    return F.from_utc_timestamp(col(ts), tz)


def local_date(ts: str | Column, tz: str = GRID_TIME_ZONE) -> Column:
    return F.to_date(local_wall_clock(ts, tz))


def local_hour(ts: str | Column, tz: str = GRID_TIME_ZONE) -> Column:
    return F.hour(local_wall_clock(ts, tz))


def local_month(ts: str | Column, tz: str = GRID_TIME_ZONE) -> Column:
    """First day of the local calendar month."""
    return F.trunc(local_date(ts, tz), "month")


def local_period_start(ts: str | Column, grain: str, tz: str = GRID_TIME_ZONE) -> Column:
    """First local date of the day, Monday-based week or month holding the instant."""
    day = local_date(ts, tz)
    if grain == "day":
        return day
    if grain == "week":
        return F.date_sub(day, F.weekday(day))
    if grain == "month":
        return F.trunc(day, "month")
    raise ValueError(f"grain must be 'day', 'week' or 'month', not {grain!r}")


def hours(n: int) -> Column:
    """An exact elapsed-time interval of ``n`` hours."""
    return F.make_dt_interval(hours=F.lit(n))


def cyclic(value: Column, period: int) -> tuple[Column, Column]:
    """sin and cos of 2*pi*value/period."""
    angle = F.lit(2.0 * math.pi) * value / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def share(part: str | Column, whole: str | Column) -> Column:
    """part / whole, NULL when whole is 0 or NULL; never raises under ANSI mode."""
    return F.try_divide(col(part), F.when(col(whole) != 0, col(whole)))


def date_spine(first: Column, last: Column) -> Column:
    """Every date from first to last, both included; empty when reversed."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def hour_spine(first: Column, last: Column) -> Column:
    """Every hour start from first to last, both included; empty when reversed."""
    return F.explode(F.when(first <= last, F.sequence(first, last, hours(1))))


def as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def utc_midnight(day: dt.date | str) -> dt.datetime:
    """00:00 UTC of a date, with its zone, so the host's own zone plays no part."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def in_day_range(day: str | Column, first: dt.date | str | None,
                 last: dt.date | str | None) -> Column:
    """Dates from first to last, both included; a reversed range selects nothing.

    A missing bound is open. The bounds are plain date literals, so on a
    stored column the predicate reaches the Parquet scan as a pushed filter.
    """
    c = col(day)
    cond = F.lit(True)
    first, last = as_date(first), as_date(last)
    if first is not None:
        cond = cond & (c >= F.lit(first))
    if last is not None:
        cond = cond & (c <= F.lit(last))
    return cond

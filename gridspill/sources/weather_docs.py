"""Validation and parsing of fetched weather documents.

A document holds parallel hourly arrays (time, temperature, radiation, wind,
cloud cover). Each document is parsed once with ``from_json`` against the
declared schema, classified, and only well-formed documents are exploded to
hourly rows with ``inline(arrays_zip(...))``. All of it is row-local work,
so the parse runs in the scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspill import schemas
from gridspill.functions import columns as C

# Wind arrives in km/h; the tables hold m/s.
KMH_PER_MS = 3.6

NOT_JSON = "not_json"
NO_HOURLY = "no_hourly"
RAGGED = "ragged"


def _reject_reason(body: Column, doc: Column) -> Column:
    """First fault of a document, or NULL when it is well-formed.

    'not_json': not one complete JSON object. 'no_hourly': no ``hourly``
    object. 'ragged': one of the five arrays missing, or lengths differ.
    """
    corrupt = doc[schemas.CORRUPT_FIELD]
    text = F.trim(body)
    braced = text.startswith("{") & text.endswith("}")
    # Documents that parse against the schema are valid JSON; the others are
    # re-checked only as far as needed to tell bad JSON from a bad shape.
    valid_object = braced & (corrupt.isNull() | F.json_object_keys(body).isNotNull())
    hourly_raw = F.get_json_object(body, "$.hourly")
    hourly = doc["hourly"]
    arrays = [hourly[name] for name in schemas.WEATHER_ARRAYS]
    sizes = [F.size(a) for a in arrays]
    any_missing = F.lit(False)
    for a in arrays:
        any_missing = any_missing | a.isNull()
    same_length = F.lit(True)
    for s in sizes[1:]:
        same_length = same_length & (s == sizes[0])
    return (F.when(body.isNull() | doc.isNull() | ~valid_object, F.lit(NOT_JSON))
            .when(corrupt.isNotNull() & ~F.coalesce(F.trim(hourly_raw).startswith("{"),
                                                     F.lit(False)), F.lit(NO_HOURLY))
            .when(corrupt.isNull() & hourly.isNull(), F.lit(NO_HOURLY))
            .when(corrupt.isNotNull() | any_missing | ~same_length, F.lit(RAGGED)))


def classify(payloads: DataFrame) -> DataFrame:
    """Parse each document; adds ``doc`` (the parsed struct) and ``reject_reason``."""
    doc = F.from_json("body", schemas.WEATHER_BODY,
                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT_FIELD})
    # As a generated row, since Spark would parse the text again for each use of a plain column in a filter.
    parsed = payloads.select("*", F.explode(F.array(doc)).alias("doc"))
    return parsed.withColumn("reject_reason", _reject_reason(F.col("body"), F.col("doc")))


def rejects(classified: DataFrame) -> DataFrame:
    """Malformed documents with their reason, one row per payload id."""
    return (classified.where(F.col("reject_reason").isNotNull())
            .groupBy("payload_id")
            .agg(F.first("zone", ignorenulls=True).alias("zone"),
                 F.first("kind", ignorenulls=True).alias("kind"),
                 F.min("fetched_at").alias("fetched_at"),
                 F.min("reject_reason").alias("reason")))


def read_time(text: Column) -> Column:
    """The instant of an ISO date and time, with or without seconds and offset; else NULL."""
    to_minutes = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})"
    # Spark reads an offset only after seconds.
    with_seconds = F.when(F.length(text) == len("2026-01-31T00:00"), text).otherwise(
        F.regexp_replace(text, to_minutes + "(?!:)", "$1:00"))
    return F.when(text.rlike(to_minutes), F.try_to_timestamp(with_seconds))


def unread_hours(classified: DataFrame) -> DataFrame:
    """Hours of well-formed documents whose time can't be read, per distinct text."""
    times = classified.where(F.col("reject_reason").isNull()).select(
        "payload_id", "zone", "kind", F.explode("doc.hourly.time").alias("time"))
    return times.where(read_time(F.col("time")).isNull()).distinct()


def hourly_rows(classified: DataFrame, keep: tuple[str, ...] = ("zone", "payload_id", "fetched_at")
                ) -> DataFrame:
    """Explode well-formed documents to one row per listed hour.

    ``time`` is an ISO time, read as UTC unless it names an offset. Array order inside a document does not matter
    because every row carries its own instant. JSON nulls stay NULL.
    """
    h = F.col("doc.hourly")
    zipped = F.arrays_zip(*[h[name].alias(name) for name in schemas.WEATHER_ARRAYS])
    rows = (classified.where(F.col("reject_reason").isNull())
            .select(*keep, F.inline(zipped)))
    return rows.select(
        *keep,
        read_time(F.col("time")).alias("timestamp"),
        F.col("shortwave_radiation").alias("irradiance_w_m2"),
        (F.col("wind_speed_10m") / F.lit(KMH_PER_MS)).alias("wind_speed_ms"),
        F.col("temperature_2m").alias("temp_c"),
        F.col("cloud_cover").alias("cloud_cover_pct"),
    ).where(F.col("timestamp").isNotNull())


def latest_values(rows: DataFrame, keys: tuple[str, ...] = ("zone", "timestamp")) -> DataFrame:
    """Per key, every value from the document with the latest (fetched_at, payload_id).

    One aggregate of a struct ordered by version: partial aggregation keeps a
    single candidate per key in each map task, and identical repeated rows
    collapse to one.
    """
    version = F.struct(F.col("fetched_at"), F.col("payload_id"),
                       *[F.col(c) for c in schemas.WEATHER_VALUE_COLUMNS])
    return (rows.groupBy(*keys).agg(F.max(version).alias("v"))
            .select(*keys, *[F.col(f"v.{c}").alias(c) for c in schemas.WEATHER_VALUE_COLUMNS]))


def hour_in_utc_days(ts: str, first, last) -> Column:
    """Hours whose UTC date lies in [first, last]; open when a bound is None."""
    return C.in_day_range(C.utc_date(ts), first, last)

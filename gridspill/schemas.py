"""Declared schemas of the raw feeds, the weather document and the hourly tables.

Raw feeds are read with these schemas rather than inferred ones, so a file
with a drifting type fails loudly instead of silently changing a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

_D = T.DoubleType()
_TS = T.TimestampType()
_S = T.StringType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


CURTAILMENT_REPORT = _fields(
    ("interval_start", _TS), ("interval_end", _TS), ("curtailment_type", _S),
    ("curtailment_reason", _S), ("fuel_type", _S), ("curtailment_mwh", _D),
    ("curtailment_mw", _D), ("zone", _S), ("report_date", T.DateType()),
)

# Fuel columns of the 5-minute fuel-mix feed, average MW over the interval.
FUEL_COLUMNS = ("solar", "wind", "geothermal", "biomass", "biogas", "small_hydro", "coal",
                "nuclear", "natural_gas", "large_hydro", "batteries", "imports", "other")

FUEL_MIX = _fields(
    ("sample_time", _TS), ("interval_start", _TS), ("interval_end", _TS),
    *[(c, _D) for c in FUEL_COLUMNS],
    ("region", _S), ("report_date", T.DateType()),
)

SYSTEM_LOAD = _fields(
    ("sample_time", _TS), ("interval_start", _TS), ("interval_end", _TS),
    ("load_mw", _D), ("region", _S), ("report_date", T.DateType()),
)

WEATHER_PAYLOADS = _fields(
    ("payload_id", T.LongType()), ("zone", _S), ("kind", _S),
    ("fetched_at", _TS), ("body", _S),
)

PLANTS = _fields(
    ("plant_id", T.LongType()), ("plant_name", _S), ("zone", _S), ("fuel", _S),
    ("nameplate_mw", _D), ("online_date", T.DateType()), ("retired_date", T.DateType()),
)

GRID_ZONES = _fields(
    ("zone", _S), ("region", _S), ("latitude", _D), ("longitude", _D), ("time_zone", _S),
)

# The five parallel hourly arrays of a weather document, in document order.
WEATHER_ARRAYS = ("time", "temperature_2m", "shortwave_radiation", "wind_speed_10m", "cloud_cover")

# The part of a weather document the jobs read. The extra string field
# receives the raw text of documents that do not parse.
CORRUPT_FIELD = "_corrupt_record"
WEATHER_BODY = T.StructType([
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.ArrayType(_S)),
        T.StructField("temperature_2m", T.ArrayType(_D)),
        T.StructField("shortwave_radiation", T.ArrayType(_D)),
        T.StructField("wind_speed_10m", T.ArrayType(_D)),
        T.StructField("cloud_cover", T.ArrayType(_D)),
    ])),
    T.StructField(CORRUPT_FIELD, _S),
])

RAW_SCHEMAS = {
    "curtailment_report": CURTAILMENT_REPORT,
    "fuel_mix": FUEL_MIX,
    "system_load": SYSTEM_LOAD,
    "weather_payloads": WEATHER_PAYLOADS,
    "plants": PLANTS,
    "grid_zones": GRID_ZONES,
}

# Column order of the stored hourly tables.
CURTAILMENT_COLUMNS = ("region", "timestamp", "total_curtailed_mwh", "transmission_mwh",
                       "oversupply_mwh")
GENERATION_LOAD_COLUMNS = ("region", "timestamp", "solar_mwh", "wind_mwh", "demand_mwh")
WEATHER_VALUE_COLUMNS = ("irradiance_w_m2", "wind_speed_ms", "temp_c", "cloud_cover_pct")
WEATHER_COLUMNS = ("zone", "timestamp", *WEATHER_VALUE_COLUMNS)

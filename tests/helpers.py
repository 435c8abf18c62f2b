"""Build small source folders from hand-written rows."""

from __future__ import annotations

import datetime as dt
import json

from gridspill import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A naive UTC datetime from 'YYYY-MM-DD HH:MM'."""
    return dt.datetime.fromisoformat(text)


def write_source(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows as ``<folder>/<name>.parquet`` with its declared schema."""
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, schemas.RAW_SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def zones_rows(region: str = "R1", zones=("Z1",)) -> list[tuple]:
    return [(z, region, 35.0, -117.0, "America/Los_Angeles") for z in zones]


def report_row(start: str | None, reason, mwh, zone: str = "Z1", day: str = "2026-07-15",
               fuel: str = "Solar", ctype: str = "Economic") -> tuple:
    begin = ts(start) if start else None
    end = begin + dt.timedelta(hours=1) if begin else None
    return (begin, end, ctype, reason, fuel, mwh, mwh, zone, dt.date.fromisoformat(day))


def fuel_row(start: str, solar, wind, region: str = "R1", day: str = "2026-07-15") -> tuple:
    begin = ts(start)
    return (begin, begin, begin + dt.timedelta(minutes=5), solar, wind,
            *([0.0] * (len(schemas.FUEL_COLUMNS) - 2)), region, dt.date.fromisoformat(day))


def load_row(start: str, load, region: str = "R1", day: str = "2026-07-15") -> tuple:
    begin = ts(start)
    return (begin, begin, begin + dt.timedelta(minutes=5), load, region,
            dt.date.fromisoformat(day))


def weather_body(hours: list[str], temp, rad, wind, cloud) -> str:
    return json.dumps({"latitude": 35.0, "longitude": -117.0,
                       "hourly_units": {"wind_speed_10m": "km/h"},
                       "hourly": {"time": hours, "temperature_2m": temp,
                                  "shortwave_radiation": rad, "wind_speed_10m": wind,
                                  "cloud_cover": cloud}})


def payload_row(pid: int, body: str, fetched: str, kind: str = "archive",
                zone: str = "Z1") -> tuple:
    return (pid, zone, kind, ts(fetched), body)

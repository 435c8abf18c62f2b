"""Nearest places on a sphere, found through grid cells instead of all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspill.sources.store import cut_lineage

EARTH_KM = 6371.0
# Widths of the cells in Earth radii, from about 130 km; the last covers the globe.
CELL_WIDTHS = (0.02, 0.08, 0.32, 1.28, 4.0)


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(width: float) -> list[Column]:
    """The point's cell in a cubic grid through the globe, which has no seam at a date line or pole."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(x / width).cast("int") for x in place]


def nearest_places(wanted: DataFrame, offered: DataFrame, moment: str, name: str) -> DataFrame:
    """For each row of ``wanted``, the nearest place of ``offered`` at the same ``moment``.

    Both have ``name``, ``moment``, ``latitude`` and ``longitude``. Returns ``name``, ``moment``, ``source``
    and ``distance_km``; the smaller name wins a tie. A search starts in the
    neighbouring cells and goes on in wider ones while something outside of them could be nearer.
    """
    found, left = None, cut_lineage(wanted.select(name, moment, "latitude", "longitude"))
    for width in CELL_WIDTHS:
        if left.isEmpty():
            break
        axes = ("x", "y", "z")
        around = F.transform(F.sequence(F.lit(0), F.lit(26)), lambda k: F.struct(
            (k % 3 - 1).alias("x"), (F.floor(k / 3) % 3 - 1).cast("int").alias("y"),
            (F.floor(k / 9) - 1).cast("int").alias("z")))
        search = left.withColumns(dict(zip(axes, _cell(width)))).withColumn("by", F.explode(around)).withColumns(
            {c: F.col(c) + F.col(f"by.{c}") for c in axes}).drop("by")
        places = offered.select(moment, F.col(name).alias("source"), F.col("latitude").alias("at_lat"),
                                F.col("longitude").alias("at_lon"), *(c.alias(a) for a, c in zip(axes, _cell(width))))
        apart = distance_km(F.col("latitude"), F.col("longitude"), F.col("at_lat"), F.col("at_lon"))
        best = search.join(places, [moment, *axes]).groupBy(name, moment).agg(
            F.min(F.struct(apart.alias("distance_km"), "source")).alias("best"))
        if width < CELL_WIDTHS[-1]:
            # Everything within one cell's width lies in the cells searched.
            best = best.where(F.col("best.distance_km") < width * EARTH_KM)
        best = cut_lineage(best.select(name, moment, "best.source", "best.distance_km"))
        found = best if found is None else found.unionByName(best)
        left = cut_lineage(left.join(best, [name, moment], "left_anti"))
    return left.select(name, moment, F.lit("").alias("source"), F.lit(0.0).alias("distance_km")) if found is None else found

"""Gridded daily rainfall cubes stored one row per time step.

A row has 1-D ``lat_axis`` and ``lon_axis`` and latitude-major ``values``, so
cell k lies at ``lat_axis[k div n]``, ``lon_axis[k mod n]`` with n the length
of the longitude axis.  Either axis may run in either direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.functions.dates import decode_time_offsets
from gridpanel.functions.geometry import STUDY_BOX, Box
from gridpanel.functions.numeric import finite_or_null, is_finite, round_half_even


def with_step_date(cubes: DataFrame) -> DataFrame:
    return cubes.withColumn("date", decode_time_offsets("time", "time_units"))


def cube_cells(cubes: DataFrame) -> DataFrame:
    """Every cell of every time step: path, date, raw lat and lon, value (float)."""
    n = F.size("lon_axis")
    exploded = with_step_date(cubes).select(
        "path", "date", "lat_axis", "lon_axis", F.posexplode("values").alias("k", "v"))
    return exploded.select(
        "path", "date",
        F.get("lat_axis", F.floor(F.col("k") / n).cast("int")).alias("lat"),
        F.get("lon_axis", F.pmod(F.col("k"), n)).alias("lon"),
        "v")


def rain_points(cubes: DataFrame, box: Box = STUDY_BOX) -> DataFrame:
    """Finite rainfall points inside ``box``; coordinates rounded half-to-even to 4 places."""
    cells = cube_cells(cubes)
    value = F.col("v").cast("double")
    return cells.filter(is_finite(value) & box.contains("lat", "lon")).select(
        "path", "date",
        round_half_even("lat", 4).alias("lat"),
        round_half_even("lon", 4).alias("lon"),
        value.alias("rainfall"))


def _nearest_axis_index(axis: str, target: float):
    """0-based index of the axis value nearest ``target``; a tie goes to the lower value."""
    scored = F.transform(F.col(axis), lambda v, i: F.struct(
        F.abs(v - F.lit(target)).alias("d"), v.alias("v"), i.alias("i")))
    return F.array_min(scored)["i"]


def series_at_point(cubes: DataFrame, lat: float = 30.0, lon: float = 70.0) -> DataFrame:
    """The value series of the cell nearest (lat, lon), chosen per axis with no tolerance.

    Each time step picks its own nearest axis values, so files with other
    grids are handled too; only the chosen cell is read, nothing is exploded.
    """
    steps = with_step_date(cubes)
    iy = _nearest_axis_index("lat_axis", lat)
    ix = _nearest_axis_index("lon_axis", lon)
    picked = steps.select(
        "path", "date", "lat_axis", "lon_axis", "values",
        iy.alias("iy"), ix.alias("ix"))
    n = F.size("lon_axis")
    return picked.select(
        "path", "date",
        F.get("lat_axis", F.col("iy")).alias("cell_lat"),
        F.get("lon_axis", F.col("ix")).alias("cell_lon"),
        finite_or_null(F.get("values", F.col("iy") * n + F.col("ix")).cast("double")).alias("rainfall"))

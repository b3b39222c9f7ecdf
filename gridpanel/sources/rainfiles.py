"""Self-describing rainfall files whose providers name variables and axes differently.

A file lists its coordinates (name, units, values) and its variables (name,
values by time, then latitude, then longitude).  Each part is found by its
known names, in order of preference; a file in which one is missing gives no
points and is listed with what it lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.functions.dates import decode_time_offsets
from gridpanel.functions.geometry import STUDY_BOX, Box
from gridpanel.functions.numeric import is_finite, round_half_even

# Known names of each part, preferred ones first; case matters.
RAIN_NAME = "RAINFALL"
TIME_NAMES = ("TIME", "time", "date", "Date")
LAT_NAMES = ("LATITUDE", "latitude", "LAT", "Latitude", "lat")
LON_NAMES = ("LONGITUDE", "longitude", "LON", "Longitude", "lon")
# Variables of these names are axes, never rain.
AXIS_NAMES = ("lat", "lon", "latitude", "longitude", "time")


def _named(parts: str, names: tuple[str, ...]) -> Column:
    """The first entry of ``parts`` with the most preferred name present, or NULL."""
    def first(name):
        return F.get(F.filter(parts, lambda p: p["name"] == name), F.lit(0))

    return F.coalesce(*[first(name) for name in names])


def _with_parts(files: DataFrame, extension: str) -> DataFrame:
    """Files of the right extension with their rain, time, lat and lon parts and ``lacks``, what is unreadable."""
    other = F.filter("variables", lambda v: ~F.coalesce(v["name"].isin(*AXIS_NAMES), F.lit(False)))
    parts = files.filter(F.lower("path").endswith(extension)).select(
        "path", F.coalesce(_named("variables", (RAIN_NAME,)), F.get(other, F.lit(0)))["values"].alias("rain"),
        _named("coords", TIME_NAMES).alias("time"), _named("coords", LAT_NAMES)["values"].alias("lats"),
        _named("coords", LON_NAMES)["values"].alias("lons"))
    times = F.col("time.values")
    cells = F.size(times).cast("bigint") * F.size("lats") * F.size("lons")
    missing = {
        "rain": F.col("rain").isNull(), "time": times.isNull(),
        "latitude": F.col("lats").isNull(), "longitude": F.col("lons").isNull(),
        "time units": times.isNotNull() & decode_time_offsets(F.lit(0.0), "time.units").isNull(),
        "matching sizes": F.coalesce(F.size("rain") != cells, F.lit(False)) & F.col("rain").isNotNull()
        & times.isNotNull() & F.col("lats").isNotNull() & F.col("lons").isNotNull(),
    }
    return parts.withColumn("lacks", F.array_compact(F.array(*[F.when(c, F.lit(k)) for k, c in missing.items()])))


def rain_file_points(files: DataFrame, box: Box = STUDY_BOX, extension: str = ".nc") -> DataFrame:
    """Finite rainfall points inside ``box``: path, date, lat, lon, rainfall.

    Coordinates are rounded half-to-even to four places, as for the rainfall cubes.
    """
    cells = _with_parts(files, extension).filter(F.size("lacks") == 0).select(
        "path", "time", "lats", "lons", F.posexplode("rain").alias("k", "v"))
    n_lon = F.size("lons")
    row = F.floor(F.col("k") / n_lon).cast("int")
    placed = cells.select(
        "path", F.get("time.values", F.floor(row / F.size("lats")).cast("int")).alias("offset"),
        F.col("time.units").alias("units"), F.get("lats", F.pmod(row, F.size("lats"))).alias("lat"),
        F.get("lons", F.pmod("k", n_lon)).alias("lon"), F.col("v").cast("double").alias("rainfall"))
    return placed.filter(is_finite("rainfall") & box.contains("lat", "lon")).select(
        "path", decode_time_offsets("offset", "units").alias("date"),
        round_half_even("lat", 4).alias("lat"), round_half_even("lon", 4).alias("lon"), "rainfall")


def unreadable_files(files: DataFrame, extension: str = ".nc") -> DataFrame:
    """Rainfall files that give no points, each with the parts it lacks."""
    return _with_parts(files, extension).filter(F.size("lacks") > 0).select("path", "lacks")

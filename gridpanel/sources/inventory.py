"""Archive inventory: one descriptive row per source file and variable.

The description is computed from tile and time-step metadata with array
functions evaluated per stored row (cell counts, valid counts, coordinate
extremes), then combined per file with partial aggregation.  No array is
exploded, so the cost is one scan of each table and a shuffle of one small
row per file and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.functions.dates import date_from_filename
from gridpanel.functions.numeric import col_of
from gridpanel.sources.cubes import with_step_date

FILL_VALUE = -9999.0


def count_valid(values: Column | str, fill: float = FILL_VALUE) -> Column:
    """Elements of an array that are finite and differ from the fill value."""
    def one(acc, v):
        ok = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))) & (v != F.lit(fill))
        return acc + F.when(v.isNotNull() & ok, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    return F.aggregate(col_of(values), F.lit(0).cast("bigint"), one)


def _describe(df: DataFrame, source: str, lon_col: str, lat_col: str,
              date: Column) -> DataFrame:
    per_row = df.select(
        "path", "variable", "modified",
        F.size("values").cast("bigint").alias("cells"),
        count_valid("values").alias("valid"),
        F.array_min(lon_col).alias("w"), F.array_max(lon_col).alias("e"),
        F.array_min(lat_col).alias("s"), F.array_max(lat_col).alias("n"),
        date.alias("date"))
    return per_row.groupBy("path", "variable").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("cells").alias("cells"), F.sum("valid").alias("valid"),
        F.min("w").alias("west"), F.min("s").alias("south"),
        F.max("e").alias("east"), F.max("n").alias("north"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.max("modified").alias("modified"),
    ).select(F.lit(source).alias("source"), "path", "variable", "rows", "cells", "valid",
             "west", "south", "east", "north", "first_date", "last_date", "modified")


def grid_inventory(tiles: DataFrame, cubes: DataFrame) -> DataFrame:
    """Per (source, path, variable): stored rows, cells, valid cells, extent, date span, last change.

    Swath dates come from the file name; rainfall dates from each decoded
    time step.  Extents include fill cells.
    """
    swath = _describe(tiles, "swath", "lons", "lats", date_from_filename("path"))
    rain = _describe(with_step_date(cubes), "rain", "lon_axis", "lat_axis", F.col("date"))
    return swath.unionByName(rain)

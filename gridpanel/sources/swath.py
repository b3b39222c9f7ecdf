"""Satellite moisture swaths stored as tiles.

A tile row holds a few scan rows of one file and variable, with three
equal-length arrays (``lats``, ``lons``, ``values``) and its bounds.  Tiles
that cannot meet the study box are skipped on their bounds before any array
is exploded, and the variable filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.functions.dates import base_name, date_from_filename
from gridpanel.functions.geometry import STUDY_BOX, Box
from gridpanel.functions.numeric import is_finite, round_half_even

SURFACE = "Geophysical_Data/sm_surface"
FILL_VALUE = -9999.0


def swath_file_dates(tiles: DataFrame) -> DataFrame:
    """One row per file: its name, the date in the name (or NULL) and its stored tile count."""
    per_path = tiles.groupBy("path").agg(F.count(F.lit(1)).alias("tiles"))
    return per_path.select("path", base_name("path").alias("name"),
                           date_from_filename("path").alias("date"), "tiles")


def undated_files(tiles: DataFrame) -> DataFrame:
    """Files to quarantine: no valid date in the name."""
    return swath_file_dates(tiles).filter(F.col("date").isNull())


def dated_tiles(tiles: DataFrame, variable: str = SURFACE) -> DataFrame:
    """Tiles of ``variable`` whose file name carries a valid date, with that date."""
    return (tiles.filter(F.col("variable") == variable)
            .withColumn("date", date_from_filename("path"))
            .filter(F.col("date").isNotNull()))


def swath_points(tiles: DataFrame, variable: str = SURFACE, box: Box = STUDY_BOX,
                 prune_by_bounds: bool = False) -> DataFrame:
    """Valid moisture points inside ``box`` from every dated tile.

    Cells equal to the fill value, NaN or infinite are dropped, and so are
    cells whose unrounded position is outside the box.  Coordinates are then
    rounded half-to-even to 4 places and moisture to 6.  Nothing is
    deduplicated: repeated tiles and repeated passes keep their points.

    With ``prune_by_bounds`` tiles whose stored bounds miss the box are skipped
    before their arrays are exploded (the filter reaches the Parquet scan).
    Use it only for archives whose tile bounds are known to be exact.
    """
    kept = dated_tiles(tiles, variable)
    if prune_by_bounds:
        kept = kept.filter(box.meets("west", "south", "east", "north"))
    cells = kept.select("path", "date",
                        F.inline(F.arrays_zip(F.col("lats").alias("lat"),
                                              F.col("lons").alias("lon"),
                                              F.col("values").alias("v"))))
    value = F.col("v").cast("double")
    valid = (is_finite(value) & (value != F.lit(FILL_VALUE))
             & box.contains("lat", "lon"))
    return cells.filter(valid).select(
        "path", "date",
        round_half_even("lat", 4).alias("lat"),
        round_half_even("lon", 4).alias("lon"),
        round_half_even(value, 6).alias("soil_moisture"))

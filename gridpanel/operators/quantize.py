"""Quantising moisture swath files into 8-bit georeferenced rasters.

Each dated surface-moisture file becomes one raster: cell ``k`` of a tile is
raster row ``row0 + k div width`` and column ``k mod width``.  Values are
scaled by the file's own valid range to 0..255 and truncated; missing cells
and all cells of a constant or empty file become 0, with ``is_valid``
telling a real 0 from a missing one.

The per-file range is a partial aggregation over tiles (one small row per
file), joined back onto the tiles before any array is exploded, and the
scaling is an array ``transform`` per tile.  The stored raster keeps the
tile layout, so writing it needs no shuffle of cells.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.sources.sinks import new_version_dir
from gridpanel.sources.swath import FILL_VALUE, SURFACE, dated_tiles

PIXEL_SIZE = 0.081
WGS84 = 4326


def _is_valid(v: Column) -> Column:
    return (v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
            & (v != F.lit(FILL_VALUE)))


def file_value_ranges(tiles: DataFrame) -> DataFrame:
    """Per file: least and greatest valid value, least longitude and greatest latitude of all cells."""
    valid = F.filter("values", _is_valid)
    return tiles.groupBy("path").agg(
        F.min(F.array_min(valid)).cast("double").alias("vmin"),
        F.max(F.array_max(valid)).cast("double").alias("vmax"),
        F.min(F.array_min("lons")).alias("x0"),
        F.max(F.array_max("lats")).alias("y0"))


def quantized_tiles(tiles: DataFrame, variable: str = SURFACE,
                    pixel_size: float = PIXEL_SIZE) -> DataFrame:
    """One raster tile per distinct swath tile of every dated file of ``variable``.

    Columns: raster_id (the file path), row0, col0, height, width, geo
    (x0, y0, dx, dy, epsg 4326), nodata 0, values (0..255) and valid flags.
    """
    # A tile stored more than once counts once: the latest copy, and of equally late ones that with the greatest hash.
    content = ["width", "lats", "lons", "values"]
    kept = (dated_tiles(tiles, variable).groupBy("path", "row0")
            .agg(F.max_by(F.struct(*content), F.struct("modified", F.xxhash64(*content))).alias("tile"))
            .select("path", "row0", "tile.*"))
    ranges = file_value_ranges(kept)
    joined = kept.select("path", "row0", "width", "values").join(ranges, "path")
    span = F.col("vmax") - F.col("vmin")

    def scale(v: Column) -> Column:
        level = F.floor((v.cast("double") - F.col("vmin")) / span * F.lit(255.0))
        clipped = F.least(F.greatest(level, F.lit(0)), F.lit(255))
        return F.when(_is_valid(v) & (span > 0), clipped).otherwise(F.lit(0)).cast("smallint")

    return joined.select(
        F.col("path").alias("raster_id"), "row0", F.lit(0).alias("col0"),
        F.ceil(F.size("values") / F.col("width")).cast("int").alias("height"), "width",
        F.struct(F.col("x0").alias("x0"), F.col("y0").alias("y0"),
                 F.lit(pixel_size).alias("dx"), F.lit(pixel_size).alias("dy"),
                 F.lit(WGS84).alias("epsg")).alias("geo"),
        F.lit(0.0).alias("nodata"),
        F.transform("values", scale).alias("values"),
        F.transform("values", _is_valid).alias("valid"))


def quantize_swath_files(tiles: DataFrame, variable: str = SURFACE,
                         pixel_size: float = PIXEL_SIZE) -> DataFrame:
    """One row per raster cell: raster_id, row, col, value, is_valid, x0, y0, dx."""
    return raster_cells(quantized_tiles(tiles, variable, pixel_size))


def raster_cells(rasters: DataFrame) -> DataFrame:
    """One row per cell of quantised raster tiles."""
    cells = rasters.select("raster_id", "row0", "width", "geo",
                     F.posexplode(F.arrays_zip(F.col("values").alias("value"),
                                               F.col("valid").alias("is_valid"))).alias("k", "c"))
    return cells.select(
        "raster_id",
        (F.col("row0") + F.floor(F.col("k") / F.col("width"))).cast("int").alias("row"),
        F.pmod(F.col("k"), F.col("width")).cast("int").alias("col"),
        F.col("c.value").cast("smallint").alias("value"), F.col("c.is_valid").alias("is_valid"),
        F.col("geo.x0").alias("x0"), F.col("geo.y0").alias("y0"), F.col("geo.dx").alias("dx"))


def store_quantized_rasters(tiles: DataFrame, out_base: str, variable: str = SURFACE,
                            pixel_size: float = PIXEL_SIZE) -> dict[str, str]:
    """Write the quantised rasters as a tile table, plus the list of undated files skipped.

    Each call writes a new version folder; earlier runs are never touched.
    """
    from gridpanel.sources.swath import undated_files
    out = new_version_dir(out_base)
    raster_path = os.path.join(out, "rasters")
    (quantized_tiles(tiles, variable, pixel_size)
     .withColumn("values", F.transform("values", lambda v: v.cast("double")))
     .write.mode("errorifexists").parquet(raster_path))
    undated_path = os.path.join(out, "undated_files")
    undated_files(tiles).write.mode("errorifexists").parquet(undated_path)
    return {"rasters": raster_path, "undated": undated_path}

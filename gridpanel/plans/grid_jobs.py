"""Jobs over the raw grids: swath, rainfall cube and temperature files.

They turn the three archives into point tables, merge those into the daily
moisture panel with a nearest-neighbour join per date, describe the
archives, and quantise swath files into 8-bit rasters.  Every job takes a
session and the folder holding the input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators import audit, nearest, polygons, quantize
from gridpanel.session import shared_dir, stored_table
from gridpanel.sources import cubes, flatgrid, inventory, rainfiles, swath
from gridpanel.sources.panel import PANEL_COLUMNS
from gridpanel.sources.sinks import new_version_dir, read_current, source_order_keys, write_by_year
from gridpanel.sources.tables import read_table, table_path

RAIN_TOLERANCE = 0.18
TEMP_TOLERANCE = 0.72
SWATH_POINTS = "path string, date date, lat double, lon double, soil_moisture double"
UNDATED = "_undated_files"  # readers of the points skip names with an underscore


def swath_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return swath.swath_file_dates(read_table(spark, data_dir, "swath_tiles"))


def undated_swath_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swath files skipped because their name carries no valid date."""
    return swath.undated_files(read_table(spark, data_dir, "swath_tiles"))


def swath_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return swath.swath_points(read_table(spark, data_dir, "swath_tiles"))


def rain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return cubes.rain_points(read_table(spark, data_dir, "rain_cubes"))


def temp_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatgrid.temp_points(read_table(spark, data_dir, "temp_grids"))


def rain_series_at_point(spark: SparkSession, data_dir: str, lat: float = 30.0,
                         lon: float = 70.0) -> DataFrame:
    return cubes.series_at_point(read_table(spark, data_dir, "rain_cubes"), lat, lon)


def merged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moisture points with the nearest same-day rainfall (0.18 deg) and temperature (0.72 deg)."""
    base = swath_points(spark, data_dir).select("date", "lat", "lon", "soil_moisture")
    rain = rain_points(spark, data_dir)
    temp = temp_points(spark, data_dir)
    return nearest.merge_sources(base, [(rain, "rainfall", RAIN_TOLERANCE),
                                        (temp, "temperature", TEMP_TOLERANCE)])


def merged_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.match_rate(merged_panel(spark, data_dir))


def merged_panel_by_year(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Publish the merged panel by year in map order and read the current version back.

    A rerun with the same ``out_base`` replaces what readers see once it is
    complete.  Without one the panel goes to a new folder on shared storage.
    """
    base = out_base or shared_dir(spark, "merged_panel")
    write_by_year(merged_panel(spark, data_dir), base)
    return read_current(spark, base, "year int, date date, lat double, lon double, soil_moisture double, "
                                     "rainfall double, temperature double").select("year", *PANEL_COLUMNS)


def district_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of soil moisture, rainfall and temperature per district, from the raw grids.

    A row counts in every district that holds it.  Rows are summed per day
    before they are summed per month, so no district's rows are gathered.
    """
    zones = read_table(spark, data_dir, "zones")
    values = PANEL_COLUMNS[3:]
    points = merged_panel(spark, data_dir).withColumnsRenamed({"lon": "x", "lat": "y"})
    latitudes = swath_points(spark, data_dir).select(F.col("lat").alias("y"))
    edges = stored_table(polygons.region_edges(zones), "region_edges")
    placed = polygons.with_zones(points, edges, latitudes)
    days = placed.select("date", *values, F.explode("zones").alias("zone_id")).groupBy("zone_id", "date").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(v).alias(v) for v in values],
        *[F.count(v).alias(f"n_{v}") for v in values])
    months = days.groupBy("zone_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("days"),
        *[F.try_divide(F.sum(v), F.sum(f"n_{v}")).alias(v) for v in values])
    return months.join(zones.select("zone_id", "name"), "zone_id").select(
        "zone_id", "name", "month", "n", "days", *values)


def rain_file_points(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Rainfall points of all providers' files; the unreadable ones are listed under ``out_base``."""
    files = read_table(spark, data_dir, "rain_files")
    listed = new_version_dir(out_base or shared_dir(spark, "unreadable_rain_files"))
    rainfiles.unreadable_files(files).write.mode("errorifexists").parquet(listed)
    return rainfiles.rain_file_points(files)


def grid_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.grid_inventory(read_table(spark, data_dir, "swath_tiles"),
                                    read_table(spark, data_dir, "rain_cubes"))


def quantized_swath_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of all dated files' rasters, read from the tiles that are stored for them."""
    tiles = read_table(spark, data_dir, "swath_tiles")
    stored = quantize.store_quantized_rasters(tiles, shared_dir(spark, "quantized_rasters"))
    return quantize.raster_cells(spark.read.parquet(stored["rasters"]))


def swath_points_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored swath tiles into a fresh point table and return it once caught up.

    Output and progress live in a new folder under the shared checkpoint
    directory; rerunning the stream over the same layout resumes from its
    checkpoint instead of starting again.
    """
    from gridpanel.streaming.swath_stream import StreamLayout, run_until_caught_up
    layout = StreamLayout.under(shared_dir(spark, "swath_points_stream"))
    # A stream source is a folder or glob; this glob matches exactly the stored table.
    path = table_path(data_dir, "swath_tiles")
    return run_until_caught_up(spark, path[:-1] + "[" + path[-1] + "]", layout)


def publish_merged_panel(spark: SparkSession, data_dir: str, out_base: str) -> dict[str, str]:
    """Write the merged panel by year in map order, plus one point table per non-empty source.

    Every call writes a new version folder under ``out_base``; a rerun after a
    stop therefore replaces the output (the newest complete version is
    current) and never appends to an earlier one.
    """
    from gridpanel.sources.sinks import write_merged_outputs
    sources = {"rainfall": rain_points(spark, data_dir), "temperature": temp_points(spark, data_dir)}
    return write_merged_outputs(merged_panel(spark, data_dir), sources, out_base)


def merged_panel_table(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """The merged panel, published with its source tables and read back."""
    written = publish_merged_panel(spark, data_dir, out_base or shared_dir(spark, "merged"))
    return spark.read.schema("date date, lat double, lon double, soil_moisture double, rainfall double, temperature double").parquet(
        written["panel"]).drop("year")


def publish_swath_points(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Publish the moisture points by year and read the current version back.

    A version also lists the undated files (``_undated_files``).  It becomes
    current once both are complete, so a run that stops leaves the earlier one.
    """
    base = out_base or shared_dir(spark, "swath_points")
    version = new_version_dir(base)
    undated_swath_files(spark, data_dir).select("path", "tiles").write.parquet(os.path.join(version, UNDATED))
    write_by_year(swath_points(spark, data_dir), base, source_order_keys(), version=version)
    return read_current(spark, base, f"year int, {SWATH_POINTS}").select("year", "path", "date", "lat", "lon", "soil_moisture")


def swath_point_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moisture points of all dated files, read from the table that was published for them."""
    return publish_swath_points(spark, data_dir).drop("year")

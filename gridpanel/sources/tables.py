"""Reading the stored input tables.

Every input is a Parquet table named after what it holds (``swath_tiles``,
``rain_cubes``, ...) inside one folder.  Reading goes through Spark's Parquet
source, so the column pruning and filters of each job reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "swath_tiles", "rain_cubes", "temp_grids", "panel_sheets", "calib_samples",
    "catalog_pages", "granules", "local_files", "rasters", "zones",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the stored table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))

"""The daily panel: stacking workbook sheets, reading and harmonising columns.

A panel row is one observation of one location on one day:
``date, lat, lon, soil_moisture, rainfall, temperature``.  The workbook sheets
use other names (``latitude``, ``smm``, ``rainfall_mm``); they are renamed once
here, and every missing-value encoding becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.numeric import mask_fill_value

PANEL_COLUMNS = ("date", "lat", "lon", "soil_moisture", "rainfall", "temperature")

# Known spellings of each panel column, first match wins (lower case).
COLUMN_ALIASES = {
    "date": ("date", "time", "day"),
    "lat": ("lat", "latitude"),
    "lon": ("lon", "longitude", "long"),
    "soil_moisture": ("soil_moisture", "smm", "sm", "sm_surface"),
    "rainfall": ("rainfall", "rainfall_mm", "rain", "rf"),
    "temperature": ("temperature", "temp", "t2m"),
}


def harmonize_columns(df: DataFrame, aliases: dict[str, tuple[str, ...]] = COLUMN_ALIASES,
                      fill: float = -9999.0) -> DataFrame:
    """One ``select`` that renames, casts and masks the panel columns.

    Names are compared stripped and lower-cased.  A column with no known
    spelling becomes an all-NULL column of the right type, so an absent
    source never fails the job.
    """
    by_clean = {c.strip().lower(): c for c in df.columns}
    out = []
    for target in PANEL_COLUMNS:
        source = next((by_clean[a] for a in aliases[target] if a in by_clean), None)
        if target == "date":
            expr = F.to_date(F.col(f"`{source}`")) if source else F.lit(None).cast("date")
        elif source is None:
            expr = F.lit(None).cast("double")
        else:
            expr = F.col(f"`{source}`").cast("double")
            if target not in ("lat", "lon"):
                expr = mask_fill_value(expr, fill)
        out.append(expr.alias(target))
    return df.select(*out)


def sheet_panel(sheets: DataFrame) -> DataFrame:
    """All workbook sheets stacked into one panel, repeats kept."""
    return harmonize_columns(sheets)


def read_panel(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a stored panel from Parquet or CSV (with header) and harmonise it."""
    if fmt == "csv":
        raw = spark.read.csv(path, header=True)
    else:
        raw = spark.read.parquet(path)
    return harmonize_columns(raw)

"""Jobs over the stacked workbook panel: clean panel, features, audits, splits.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.dates import calendar_columns, location_key
from gridpanel.operators import audit, daily, series, splits
from gridpanel.sources.panel import PANEL_COLUMNS, sheet_panel
from gridpanel.sources.tables import read_table


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel: every workbook sheet stacked, names harmonised, missing values NULL."""
    return sheet_panel(read_table(spark, data_dir, "panel_sheets"))


def panel_profile(spark, data_dir):
    return audit.panel_profile(panel(spark, data_dir))


def rows_per_year(spark, data_dir):
    return audit.rows_per_year(panel(spark, data_dir))


def column_completeness(spark, data_dir):
    return audit.column_completeness(panel(spark, data_dir))


def match_rate(spark, data_dir):
    return audit.match_rate(panel(spark, data_dir))


def missing_dates(spark, data_dir, start="2020-01-01", end="2025-12-31"):
    return audit.missing_dates(panel(spark, data_dir), start, end)


def longest_daily_run(spark, data_dir):
    return series.longest_daily_run(panel(spark, data_dir))


def grid_drift(spark, data_dir):
    return audit.grid_drift(panel(spark, data_dir))


def calendar_features(spark, data_dir):
    """Location label and calendar features for every panel row."""
    p = panel(spark, data_dir)
    cal = calendar_columns("date")
    return p.select("date", "lat", "lon", location_key("lat", "lon").alias("location"),
                    *[cal[k].alias(k) for k in ("year", "month", "doy", "doy_sin", "doy_cos")])


def moisture_lags(spark, data_dir):
    return series.moisture_lags(panel(spark, data_dir))


def rain_sums_strict(spark, data_dir):
    return series.rain_sums_strict(panel(spark, data_dir))


def rain_sum_filled(spark, data_dir):
    return series.rain_sum_filled(panel(spark, data_dir))


def temp_means(spark, data_dir):
    return series.temp_means(panel(spark, data_dir))


def moisture_lead(spark, data_dir):
    return series.moisture_lead(panel(spark, data_dir))


def wide_training_table(spark, data_dir):
    return series.wide_training_table(panel(spark, data_dir))


def compact_training_table(spark, data_dir):
    return series.compact_training_table(panel(spark, data_dir))


def horizon_training_table(spark, data_dir):
    return series.horizon_training_table(panel(spark, data_dir))


def date_holdout_split(spark, data_dir, cutoff="2025-01-01"):
    wide = wide_training_table(spark, data_dir)
    return splits.split_by_date(wide, cutoff).select("date", "lat", "lon", "label", "role")


def wide_train_rows(spark, data_dir, cutoff="2025-01-01"):
    """The wide training table's rows on or before the holdout cutoff."""
    return splits.split_by_date(wide_training_table(spark, data_dir), cutoff).filter(
        F.col("role") == "train").drop("role")


def position_split(spark, data_dir, fraction=0.8):
    table = horizon_training_table(spark, data_dir)
    out = splits.split_by_position(table, fraction)
    return out.select("pos", "date", "lat", "lon", "label", "role")


def panel_export(spark, data_dir, out_base=None):
    """Publish the panel and return the current version's rows in map order (date, latitude descending, longitude).

    A rerun with the same ``out_base`` replaces what readers see.  Without one
    the files go to a new folder on the cluster's shared storage.
    """
    from gridpanel.session import shared_dir
    from gridpanel.sources.sinks import map_order, read_current
    base = out_base or shared_dir(spark, "panel_export")
    publish_panel_export(spark, data_dir, base)
    current = read_current(spark, f"{base}/panel_parquet", "year int, date date, lat double, lon double, "
                                                           "soil_moisture double, rainfall double, temperature double")
    return map_order(current.select("year", *PANEL_COLUMNS))


def publish_panel_export(spark, data_dir, out_base):
    """Write the panel by year in map order, as Parquet and as CSV with a header."""
    from gridpanel.sources.sinks import write_panel_export
    return write_panel_export(panel(spark, data_dir), out_base)


def moisture_anomalies(spark, data_dir):
    """Per location and month, how far its mean moisture lies from that of the same month in all years.

    ``z`` is in population standard deviations over the years, NULL where they do not differ.
    """
    place, season = ["lat", "lon"], F.month("month")
    months = (panel(spark, data_dir).filter(F.col("soil_moisture").isNotNull())
              .groupBy(*place, F.trunc("date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("n"), F.avg("soil_moisture").alias("moisture")))
    normals = months.groupBy(*place, season.alias("season")).agg(
        F.count(F.lit(1)).cast("int").alias("years"), F.avg("moisture").alias("normal"),
        F.stddev_pop("moisture").alias("spread"))
    z = F.when(F.col("spread") >= 1e-9, (F.col("moisture") - F.col("normal")) / F.col("spread"))
    return (months.withColumn("season", season).join(normals, [*place, "season"])
            .select(*place, "month", "n", "moisture", "years", "normal", z.alias("z")))


def regular_daily_series(spark, data_dir):
    """Station readings as one row per location and day, short gaps filled, so that lags mean days."""
    return daily.regular_daily_series(sheet_panel(read_table(spark, data_dir, "panel_skewed")))


def antecedent_rain_index(spark, data_dir):
    """How wet each location still is from all earlier rain."""
    return daily.antecedent_rain_index(regular_daily_series(spark, data_dir))

"""Regular daily series: one row per location and calendar day.

Readings are reduced to one row per location and day first, so the location
windows and groups below hold at most the days of the calendar, however many
rows a location has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUES = ("soil_moisture", "rainfall", "temperature")
INTERPOLATED = ("soil_moisture", "temperature")


def regular_daily_series(panel: DataFrame, longest_span: int = 8) -> DataFrame:
    """Every location's days from its first to its last date, with short gaps filled.

    Copies of a row count once, and a day's reading is the mean of its rows.
    Soil moisture and temperature are interpolated between the nearest days
    with a reading if these are at most ``longest_span`` days apart; rainfall
    never is.  ``filled`` marks interpolated soil moisture.  Rows without a
    date are ignored.
    """
    daily = (panel.where("date is not null").select("lat", "lon", "date", *VALUES).distinct()
             .groupBy("lat", "lon", "date")
             .agg(F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(c) for c in VALUES]))
    forward = Window.partitionBy("lat", "lon").orderBy("date")
    backward = Window.partitionBy("lat", "lon").orderBy(F.desc("date"))

    def reading(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct("date", F.col(c).alias("value")))

    around = daily.select(
        "*", F.lag("date").over(backward).alias("next_date"),
        *[F.last(reading(c), True).over(forward.rowsBetween(Window.unboundedPreceding, 0)).alias(f"{c}_before")
          for c in INTERPOLATED],
        *[F.last(reading(c), True).over(backward.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{c}_after")
          for c in INTERPOLATED])
    # Each day with rows also stands for the empty days up to the next one.
    last_empty = F.coalesce(F.date_sub("next_date", 1), F.col("date"))
    days = around.withColumn("day", F.explode(F.sequence("date", last_empty)))
    has_rows = F.col("day") == F.col("date")

    def filled(c: str) -> Column:
        before, after = F.col(f"{c}_before"), F.col(f"{c}_after")
        span = F.date_diff(after["date"], before["date"])
        line = before["value"] + (after["value"] - before["value"]) * F.date_diff("day", before["date"]) / span
        return F.when(has_rows & F.col(c).isNotNull(), F.col(c)).when(span <= longest_span, line)

    moisture = filled("soil_moisture")
    return days.select(
        "lat", "lon", F.col("day").alias("date"), F.when(has_rows, F.col("n_rows")).otherwise(0).alias("n_rows"),
        moisture.alias("soil_moisture"), F.when(has_rows, F.col("rainfall")).alias("rainfall"),
        filled("temperature").alias("temperature"),
        (moisture.isNotNull() & ~(has_rows & F.col("soil_moisture").isNotNull())).alias("filled"))


def antecedent_rain_index(daily: DataFrame, decay: float = 0.85) -> DataFrame:
    """``decay`` times the previous day's index plus the day's rainfall, for each day of a regular series.

    Missing rainfall counts as none.
    """
    def run(days):
        days = days.sort_values("date")
        index, values = 0.0, []
        for rain in days["rainfall"].fillna(0.0):
            index = decay * index + rain
            values.append(index)
        return days[["lat", "lon", "date"]].assign(rain_index=values)

    return (daily.select("lat", "lon", "date", "rainfall").groupBy("lat", "lon")
            .applyInPandas(run, "lat double, lon double, date date, rain_index double"))

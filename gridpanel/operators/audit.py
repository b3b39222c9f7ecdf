"""Audits of the panel: size, completeness, matches, calendar gaps, grid drift.

All are exact aggregations with map-side partial aggregation, so a hot date
or year is pre-aggregated before the shuffle.  Only the final small tables
(one row per year, column or location) are produced; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.session import stored_table
from gridpanel.sources.panel import PANEL_COLUMNS


def panel_profile(panel: DataFrame) -> DataFrame:
    """One row: size, date and coordinate ranges, distinct dates, years and locations."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.count_distinct("date").alias("dates"),
        F.count_distinct(F.year("date")).alias("years"),
        F.count_distinct("lat", "lon").alias("locations"),
    )


def rows_per_year(panel: DataFrame) -> DataFrame:
    return (panel.groupBy(F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows")))


def column_completeness(panel: DataFrame, columns=PANEL_COLUMNS) -> DataFrame:
    """Null count and fill percentage of each column, from one pass over the table."""
    counts = panel.agg(F.count(F.lit(1)).alias("__rows"),
                       *[F.count(F.col(c)).alias(c) for c in columns])
    stacked = counts.unpivot("__rows", list(columns), "column", "present")
    nulls = F.col("__rows") - F.col("present")
    return stacked.select(
        "column",
        nulls.alias("nulls"),
        F.try_divide(F.lit(100.0) * F.col("present"), F.col("__rows")).alias("fill_pct"))


def counts_by_date(panel: DataFrame, variables=("rainfall", "temperature")) -> DataFrame:
    """Per date, all rows (``total``) and those with a value of each variable."""
    return panel.groupBy("date").agg(F.count(F.lit(1)).alias("total"), *[F.count(v).alias(v) for v in variables])


def match_rate(panel: DataFrame, variables=("rainfall", "temperature")) -> DataFrame:
    """Per variable and date, rows carrying a value and all rows; plus an overall row (date NULL).

    The counts per date are stored, so the panel is computed once for both.
    """
    per_date = stored_table(counts_by_date(panel, variables), "match_counts")
    overall = per_date.agg(
        F.lit(None).cast("date").alias("date"), F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
        *[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in variables])
    both = per_date.unionByName(overall)
    stacked = both.unpivot(["date", "total"], list(variables), "variable", "matched")
    return stacked.select("variable", "date", F.col("matched").cast("bigint").alias("matched"),
                          F.col("total").cast("bigint").alias("total"))


def missing_dates(panel: DataFrame, start: str = "2020-01-01", end: str = "2025-12-31") -> DataFrame:
    """Per location, the sorted calendar days on which it has no row.

    Work is proportional to the panel plus the gaps: distinct present days
    are ordered per location and each gap to the previous present day (or to
    the calendar edges) is expanded with ``sequence``.  No locations x days
    product is built.
    """
    if dt.date.fromisoformat(start) > dt.date.fromisoformat(end):
        raise ValueError("calendar start is after its end")
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    locations = panel.select("lat", "lon").distinct()
    present = (panel.filter(F.col("date").between(first, last))
               .select("lat", "lon", "date").distinct())
    w = Window.partitionBy("lat", "lon").orderBy("date")
    prev = F.coalesce(F.lag("date").over(w), F.date_sub(first, 1))
    nxt = F.lead("date").over(w)
    gaps_before = present.select(
        "lat", "lon", "date",
        F.when(F.datediff("date", prev) > 1,
               F.sequence(F.date_add(prev, 1), F.date_sub("date", 1))).alias("gap"),
        F.when(nxt.isNull() & (F.col("date") < last),
               F.sequence(F.date_add("date", 1), last)).alias("tail"))
    gaps = gaps_before.select(
        "lat", "lon", "date",
        F.concat(F.coalesce("gap", F.array().cast("array<date>")),
                 F.coalesce("tail", F.array().cast("array<date>"))).alias("days"))
    gaps = gaps.filter(F.size("days") > 0)
    per_location = gaps.groupBy("lat", "lon").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("date", "days"))),
                              lambda s: s["days"])).alias("missing"))
    full = F.sequence(first, last)
    result = (locations.join(per_location, ["lat", "lon"], "left")
              .join(present.select("lat", "lon").distinct().withColumn("__seen", F.lit(True)),
                    ["lat", "lon"], "left")
              .select("lat", "lon",
                      F.when(F.col("__seen").isNull(), full).otherwise(F.col("missing"))
                      .alias("missing")))
    return (result.filter(F.col("missing").isNotNull() & (F.size("missing") > 0))
            .withColumn("n_missing", F.size("missing").cast("int")))


def grid_drift(panel: DataFrame) -> DataFrame:
    """Per year: distinct locations and the size of the symmetric difference from the earliest year."""
    points = panel.select(F.year("date").alias("year"), "lat", "lon").distinct()
    first_year = points.agg(F.min("year").alias("year"))
    base = (points.join(F.broadcast(first_year), "year", "left_semi")
            .select("lat", "lon").withColumn("__base", F.lit(1)))
    per_year = (points.join(base, ["lat", "lon"], "left")
                .groupBy("year")
                .agg(F.count(F.lit(1)).alias("points"), F.count("__base").alias("common")))
    # One row per year: the earliest year's size is read off the same small table.
    by_year = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_base = F.first("points").over(by_year)
    return per_year.select(
        "year", "points", (F.col("points") + n_base - 2 * F.col("common")).alias("differing"))

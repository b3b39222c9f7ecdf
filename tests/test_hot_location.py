"""A location with a third of all rows has the same neighbours as under one plain window, without a partition of its own."""

import datetime
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridpanel.operators import series, splits


def test_blocks_equal_the_plain_window(spark):
    draw = random.Random(4)
    start = datetime.date(2020, 1, 28)

    def value():
        return draw.choice([None, float("nan"), 0.1, 0.2, draw.random()])

    rows = []
    for k in range(900):
        place = 1.0 if k % 3 == 0 else float(draw.randrange(2, 40))
        day = start + datetime.timedelta(days=draw.choice([draw.randrange(5), draw.randrange(800)]))
        rows += [(day, place, 2.0, value(), value(), value())] * draw.choice([1, 1, 1, 2, 6, 12])
    panel = spark.createDataFrame(rows, "date date, lat double, lon double, soil_moisture double, rainfall double, temperature double")
    got = series.with_neighbours(panel)
    w, own = series.series_window(), F.struct(*series.SERIES_VALUES)
    plain = panel.select(*panel.columns, F.array(*[F.lag(own, k).over(w) for k in (4, 3, 2, 1)]).alias("__prev"),
                         F.array(*[F.lead(own, k).over(w) for k in (1, 2, 3)]).alias("__next"))
    sides = [sorted(map(repr, df.select(plain.columns).collect())) for df in (got, plain)]
    assert sides[0] == sides[1]


def test_a_window_sees_months_not_rows(spark):
    days = spark.range(3000).select(F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 60).cast("int")).alias("date"),
                                    F.lit(1.0).alias("lat"), F.lit(2.0).alias("lon"), F.col("id").cast("double").alias("soil_moisture"),
                                    F.lit(0.0).alias("rainfall"), F.lit(0.0).alias("temperature"))
    plan = series.with_neighbours(days)._jdf.queryExecution().optimizedPlan().toString()
    window = next(line for line in plan.splitlines() if "Window [" in line)
    assert "lag(__last" in window and plan.count("Window [") == 1


def test_positions_with_a_huge_group_of_copies_equal_one_numbering(spark):
    hot = spark.range(25_003).select(F.lit("2020-03-04").cast("date").alias("date"), F.lit(1.0).alias("lat"), F.lit(2.0).alias("lon"),
                                     F.lit(0.5).alias("label"))
    others = spark.range(900).select(F.date_add(F.lit("2020-01-28").cast("date"), (F.col("id") % 90).cast("int")), (F.col("id") % 3).cast("double"),
                                     F.lit(2.0), F.when(F.col("id") % 7 > 0, F.col("id") % 11).cast("double"))
    rows = hot.union(others)
    order = ("lat", "lon", "date", "label")
    got = splits.split_by_position(rows, order=order)
    plain = rows.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    sides = [[tuple(r) for r in df.select("pos", *order).orderBy("pos").collect()] for df in (got, plain)]
    assert sides[0] == sides[1] and got.where("role = 'train'").count() == int(0.8 * 25_903)
    assert "partial_count(1)" in got._jdf.queryExecution().executedPlan().toString()  # copies are counted before any shuffle

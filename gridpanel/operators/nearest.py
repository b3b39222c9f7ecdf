"""Nearest-neighbour lookup of point tables in a base table, per date.

Each base row takes, from each other table, the value of the nearest point
with the same date if it lies within that table's tolerance (planar
distance in degrees); ties go to the lower latitude, then longitude, then
value.  Row count is preserved and repeated base rows stay repeated.

Plan.  Both sides are bucketed into square cells as wide as the tolerance; a
match can only lie in the base row's own cell or one of its eight neighbours,
so each other-table point is copied into the 3 x 3 block around its cell.  The
points of a cell are kept as one small array, so a base row meets exactly one
row, that of its ``(date, cell)``, and takes the nearest point from the array.
Base rows are therefore neither counted nor grouped, and each lookup shuffles
them once.  The sides always meet in a sort-merge join: the arrays of a long
archive look small when compressed, but do not fit in the driver's memory.  A
hot cell's base rows are split over several tasks by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEIGHBOURS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def _cell_size(tolerance: float) -> float:
    # Slightly larger than the tolerance so that a match is never two cells away.
    return tolerance * (1.0 + 1e-9) if tolerance > 0 else 1e-9


def _candidates(other: DataFrame, value_col: str, tolerance: float, by: tuple[str, ...]) -> DataFrame:
    """Per date and cell, the other table's points with a value in the 3 x 3 cells around it.

    Points at one place and date are reduced to their least value first, which
    is the one that would win the tie.
    """
    cell = _cell_size(tolerance)
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in NEIGHBOURS])
    return (other.filter(F.col(value_col).isNotNull())
            .groupBy(*by, "lat", "lon").agg(F.min(value_col).cast("double").alias("val"))
            .withColumn("__o", F.explode(offsets))
            .groupBy(*[F.col(b).alias(f"__o_{b}") for b in by],
                     (F.floor(F.col("lat") / cell) + F.col("__o.dy")).alias("__o_cy"),
                     (F.floor(F.col("lon") / cell) + F.col("__o.dx")).alias("__o_cx"))
            .agg(F.collect_list(F.struct("lat", "lon", "val")).alias("__points")))


def _attach_nearest(left: DataFrame, other: DataFrame, value_col: str, tolerance: float,
                    by: tuple[str, ...]) -> DataFrame:
    """``left`` with ``value_col``: the nearest value within tolerance, or NULL."""
    cell = _cell_size(tolerance)
    cands = _candidates(other, value_col, tolerance, by)
    cond = [F.col(b) == F.col(f"__o_{b}") for b in by]
    cond += [F.floor(F.col("lat") / cell) == F.col("__o_cy"), F.floor(F.col("lon") / cell) == F.col("__o_cx")]
    lat, lon = F.col("lat"), F.col("lon")
    ranked = F.array_min(F.transform("__points", lambda p: F.struct(
        F.sqrt((lat - p["lat"]) ** 2 + (lon - p["lon"]) ** 2).alias("d"), p["lat"], p["lon"], p["val"].alias("val"))))
    return (left.join(cands.hint("merge"), cond, "left").select(*left.columns, ranked.alias("__best"))
            .select(*left.columns, F.when(F.col("__best.d") <= tolerance, F.col("__best.val")).alias(value_col)))


def merge_sources(base: DataFrame, sources: list[tuple[DataFrame, str, float]],
                  by: tuple[str, ...] = ("date",)) -> DataFrame:
    """``base`` plus one column per ``(table, column, tolerance)``: the nearest same-date value.

    The lookups are independent, so their order does not change the result.
    """
    out = base
    for table, column, tolerance in sources:
        out = _attach_nearest(out, table, column, tolerance, by)
    return out


def nearest_join(base: DataFrame, other: DataFrame, value_col: str, tolerance: float,
                 by: tuple[str, ...] = ("date",), out_col: str | None = None) -> DataFrame:
    """``base`` with one more column: the nearest same-date value of ``other`` within tolerance."""
    if out_col and out_col != value_col:
        other = other.withColumnRenamed(value_col, out_col)
    return merge_sources(base, [(other, out_col or value_col, tolerance)], by)

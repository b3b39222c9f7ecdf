"""Per-location time-series operators over the panel.

Each location's rows form one series, ordered by date and then by the values
(so rows of a repeated date have a fixed order).  Offsets count rows, not
days, and reach across gaps; locations never mix.

Feature tables are built on ``with_neighbours``: rows equal in every column
(copies) are counted first with map-side partial aggregation, the distinct
rows of a location and month form a block, each block receives the rows next
to it from the location's other blocks, and the copies are re-created in
bounded chunks.  Every feature is then plain arithmetic on each row's four
previous and three next rows.  No task ever holds more of a location than a
month, and a group of copies, however large, is a single row until the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpanel.functions.dates import calendar_columns

LOCATION = ("lat", "lon")

def series_order() -> list[Column]:
    """Date, then the values ascending with NULLs first, so repeated dates have a fixed order."""
    return [
        F.col("date").asc(),
        F.col("soil_moisture").asc_nulls_first(),
        F.col("rainfall").asc_nulls_first(),
        F.col("temperature").asc_nulls_first(),
    ]


def series_window(order=None, keys=LOCATION):
    return Window.partitionBy(*keys).orderBy(*(order or series_order()))


def lag_value(c: str, k: int, w=None) -> Column:
    """The value ``k`` rows earlier in the series (NULL if none)."""
    return F.lag(c, k).over(w or series_window())


def lead_value(c: str, k: int, w=None) -> Column:
    """The value ``k`` rows later in the series (NULL if none)."""
    return F.lead(c, k).over(w or series_window())


def trailing_sum_strict(c: str, k: int, w=None) -> Column:
    """Sum over the ``k`` rows before this one; NULL unless all ``k`` exist and are non-NULL."""
    frame = (w or series_window()).rowsBetween(-k, -1)
    return F.when(F.count(c).over(frame) == k, F.sum(c).over(frame))


def trailing_sum_filled(c: str, k: int, w=None) -> Column:
    """Sum over up to ``k`` rows before this one, NULL counted as 0; never NULL."""
    frame = (w or series_window()).rowsBetween(-k, -1)
    return F.coalesce(F.sum(c).over(frame), F.lit(0.0))


def trailing_mean_strict(c: str, k: int, w=None) -> Column:
    """Mean over the ``k`` rows before this one; NULL unless all ``k`` are present.

    A plain ``avg`` would skip NULLs and average fewer than ``k`` values.
    """
    return trailing_sum_strict(c, k, w) / F.lit(float(k))


SERIES_VALUES = ("soil_moisture", "rainfall", "temperature")
BEFORE, AFTER = 4, 3
# Copies of one row are re-created in chunks of at most this many rows, so no
# array or generated batch grows with the size of a group of copies.
COPY_CHUNK = 4096


def with_neighbours(panel: DataFrame, before: int = BEFORE, after: int = AFTER) -> DataFrame:
    """Every panel row with its location's ``before`` preceding and ``after`` following rows.

    ``__prev`` holds ``before`` structs of (soil_moisture, rainfall,
    temperature), oldest first, and ``__next`` holds ``after`` of them,
    nearest first; a slot past either end of the series is NULL.

    Rows equal in every column are copies and stand next to each other in
    the series order, so they are first counted with map-side partial
    aggregation.  The distinct rows of each location and month are sorted
    apart, and the window over a location sees only the first and last rows of
    its months.  A row's neighbours then follow from the neighbouring distinct
    rows and their counts: only a group's first ``before`` and last ``after``
    copies see other rows, and all copies in between share the same neighbours.
    Those middle copies are re-created in chunks, so a group of copies of any
    size never becomes one array or one window partition.
    """
    cols = ["date", "lat", "lon", *SERIES_VALUES]
    row_type = T.StructType([panel.schema[c] for c in SERIES_VALUES])
    groups = panel.groupBy(*cols).agg(F.count(F.lit(1)).cast("int").alias("__n"))
    row = F.struct("date", *SERIES_VALUES, "__n")  # compares like the series order
    none = F.lit(None).cast(row_type)
    no_row = F.lit(None).cast(groups.select(row.alias("r")).schema["r"].dataType)

    month = [*LOCATION, F.trunc("date", "month").alias("__month")]
    blocks = groups.groupBy(*month).agg(F.sort_array(F.collect_list(row)).alias("__rows"))
    w = Window.partitionBy(*LOCATION).orderBy("__month")
    ends = blocks.select(*LOCATION, "__month", F.slice("__rows", 1, after).alias("__first"),
                         F.slice("__rows", F.greatest(F.size("__rows") - before + 1, F.lit(1)), F.lit(before)).alias("__last"))
    empty = F.array().cast(blocks.schema["__rows"].dataType)
    earlier_rows = F.concat(F.array_repeat(no_row, before), *[F.coalesce(F.lag("__last", k).over(w), empty) for k in range(before, 0, -1)])
    later_rows = F.concat(*[F.coalesce(F.lead("__first", k).over(w), empty) for k in range(1, after + 1)], F.array_repeat(no_row, after))
    halo = ends.select(*LOCATION, "__month", F.slice(earlier_rows, -before, before).alias("__earlier"),
                       F.slice(later_rows, 1, after).alias("__later"))
    around = blocks.join(halo, [*LOCATION, "__month"]).select(
        *LOCATION, "__rows", F.concat("__earlier", "__rows", "__later").alias("__all"))
    placed = around.select(*LOCATION, F.inline(F.transform("__rows", lambda r, k: F.struct(
        r.alias("__row"), F.slice("__all", k + 1, before).alias("__earlier"), F.slice("__all", k + before + 2, after).alias("__later")))))

    def repeated(neighbour, cap):
        values = F.struct(*[neighbour[c].alias(c) for c in SERIES_VALUES])
        return F.array_repeat(values, F.least(F.coalesce(neighbour["__n"], F.lit(0)), F.lit(cap)))

    framed = placed.select(
        *LOCATION, "__row.*", F.struct(*[F.col("__row")[c].alias(c) for c in SERIES_VALUES]).alias("__own"),
        F.concat(F.array_repeat(none, before), *[repeated(F.col("__earlier")[k], before) for k in range(before)]).alias("__before"),
        F.concat(*[repeated(F.col("__later")[k], after) for k in range(after)], F.array_repeat(none, after)).alias("__after"))

    # Copy classes (j = position of the copy in its group, mult = copies alike).
    n = F.col("__n")
    classes = [F.struct(F.lit(i).alias("j"), F.when(n >= i, 1).otherwise(0).alias("mult"))
               for i in range(1, before + 1)]
    classes.append(F.struct(F.lit(before + 1).alias("j"),
                            F.greatest(n - before - after, F.lit(0)).alias("mult")))
    classes += [F.struct((n - t).alias("j"), F.when(n - t > before, 1).otherwise(0).alias("mult"))
                for t in range(after)]
    kept = F.filter(F.array(*classes), lambda c: c["mult"] > 0)
    by_class = framed.select("*", F.explode(kept).alias("__class"))
    j, mult = F.col("__class.j"), F.col("__class.mult")
    chunks = by_class.select(
        "*", F.explode(F.sequence(F.lit(0), F.ceil(mult / COPY_CHUNK).cast("int") - 1)).alias("__chunk"))
    size = F.least(F.lit(COPY_CHUNK), mult - F.col("__chunk") * COPY_CHUNK)
    expanded = chunks.select("*", F.explode(F.array_repeat(F.lit(True), size)).alias("__copy"))
    prev = F.slice(F.concat("__before", F.array_repeat("__own", F.least(j - 1, F.lit(before)))),
                   -before, before)
    nxt = F.slice(F.concat(F.array_repeat("__own", F.least(n - j, F.lit(after))), "__after"), 1, after)
    return expanded.select(*cols, prev.alias("__prev"), nxt.alias("__next"))


def _earlier(c: str, k: int, before: int = BEFORE) -> list[Column]:
    """The values of ``c`` in the ``k`` rows before this one, oldest first."""
    return [F.col("__prev")[before - i][c] for i in range(k, 0, -1)]


def lag_of(c: str, k: int) -> Column:
    """The value ``k`` rows earlier in the series (NULL if none)."""
    return _earlier(c, k)[0]


def lead_of(c: str, h: int) -> Column:
    """The value ``h`` rows later in the series (NULL if none)."""
    return F.col("__next")[h - 1][c]


def strict_sum_of(c: str, k: int) -> Column:
    """Sum over the ``k`` rows before this one; NULL unless all ``k`` exist and are non-NULL."""
    vals = _earlier(c, k)
    total = vals[0]
    for v in vals[1:]:
        total = total + v
    return total


def filled_sum_of(c: str, k: int) -> Column:
    """Sum over up to ``k`` rows before this one, NULL or absent counted as 0; never NULL."""
    vals = [F.coalesce(v, F.lit(0.0)) for v in _earlier(c, k)]
    total = vals[0]
    for v in vals[1:]:
        total = total + v
    return total


def strict_mean_of(c: str, k: int) -> Column:
    """Mean over the ``k`` rows before this one; NULL unless all ``k`` are present."""
    return strict_sum_of(c, k) / F.lit(float(k))


def moisture_lags(panel: DataFrame, lags=(1, 2, 3, 4)) -> DataFrame:
    return with_neighbours(panel).select(
        "date", "lat", "lon", "soil_moisture",
        *[lag_of("soil_moisture", k).alias(f"sm_lag_{k}") for k in lags])


def rain_sums_strict(panel: DataFrame, ks=(1, 2, 3, 4)) -> DataFrame:
    return with_neighbours(panel).select(
        "date", "lat", "lon",
        *[strict_sum_of("rainfall", k).alias(f"rain_sum_{k}") for k in ks])


def rain_sum_filled(panel: DataFrame, k: int = 4) -> DataFrame:
    return with_neighbours(panel).select(
        "date", "lat", "lon", filled_sum_of("rainfall", k).alias(f"rain_sum_{k}_filled"))


def temp_means(panel: DataFrame, ks=(1, 2, 3, 4)) -> DataFrame:
    return with_neighbours(panel).select(
        "date", "lat", "lon",
        *[strict_mean_of("temperature", k).alias(f"temp_mean_{k}") for k in ks])


def moisture_lead(panel: DataFrame, horizon: int = 3) -> DataFrame:
    """Rows that have a moisture value ``horizon`` rows later, with that value attached."""
    name = f"sm_lead_{horizon}"
    return (with_neighbours(panel, after=max(horizon, AFTER))
            .select("date", "lat", "lon", "soil_moisture", "rainfall", "temperature",
                    lead_of("soil_moisture", horizon).alias(name))
            .filter(F.col(name).isNotNull()))


WIDE_FEATURES = (
    [f"sm_lag_{k}" for k in range(1, 5)]
    + [f"rain_sum_{k}" for k in range(1, 5)]
    + [f"temp_mean_{k}" for k in range(1, 5)]
    + ["doy_sin", "doy_cos"]
)
COMPACT_FEATURES = ["sm_lag_4", "rain_sum_4_filled", "temp_mean_4", "lat", "lon"]
HORIZON_FEATURES = ["rainfall", "temperature", "soil_moisture"]


def wide_features() -> list[Column]:
    """Moisture lags, strict rain sums and temperature means 1..4 plus season, for rows with neighbours."""
    cal = calendar_columns("date")
    return (
        [lag_of("soil_moisture", k).alias(f"sm_lag_{k}") for k in range(1, 5)]
        + [strict_sum_of("rainfall", k).alias(f"rain_sum_{k}") for k in range(1, 5)]
        + [strict_mean_of("temperature", k).alias(f"temp_mean_{k}") for k in range(1, 5)]
        + [cal["doy_sin"].alias("doy_sin"), cal["doy_cos"].alias("doy_cos")]
    )


def wide_training_table(panel: DataFrame) -> DataFrame:
    """The wide features and the moisture of the same row as ``label``; complete rows only."""
    out = with_neighbours(panel).select("date", "lat", "lon", *wide_features(), F.col("soil_moisture").alias("label"))
    return out.dropna(subset=WIDE_FEATURES[:12] + ["label"])


def next_observation(panel: DataFrame) -> DataFrame:
    """The wide features of a supposed further row of each location, a day after its last one."""
    ahead = panel.groupBy("lat", "lon").agg(F.date_add(F.max("date"), 1).alias("date"))
    rows = panel.select("date", "lat", "lon", *SERIES_VALUES).unionByName(ahead, allowMissingColumns=True)
    last = with_neighbours(rows).select("lat", "lon", F.struct("date", *wide_features()).alias("row"))
    return last.groupBy("lat", "lon").agg(F.max_by("row", "row.date").alias("row")).select("lat", "lon", "row.*")


def compact_training_table(panel: DataFrame) -> DataFrame:
    """Moisture lag 4, zero-filled rain sum 4, temperature mean 4 and coordinates."""
    out = with_neighbours(panel).select(
        "date", "lat", "lon",
        lag_of("soil_moisture", 4).alias("sm_lag_4"),
        filled_sum_of("rainfall", 4).alias("rain_sum_4_filled"),
        strict_mean_of("temperature", 4).alias("temp_mean_4"),
        F.col("soil_moisture").alias("label"))
    return out.dropna(subset=["sm_lag_4", "temp_mean_4", "label"])


def horizon_training_table(panel: DataFrame, horizon: int = 3) -> DataFrame:
    """Same-day rainfall, temperature and moisture against moisture ``horizon`` rows later."""
    lead = moisture_lead(panel, horizon)
    return (lead.dropna(subset=HORIZON_FEATURES)
            .select("date", "lat", "lon", *HORIZON_FEATURES,
                    F.col(f"sm_lead_{horizon}").alias("label")))


def longest_daily_run(panel: DataFrame, min_run: int = 5) -> DataFrame:
    """Each location's longest run of rows on consecutive days.

    A run breaks wherever the step from the previous row is not exactly one
    day, so a repeated date starts a new run too.  Runs depend only on how
    many rows each location has on each day, so copies are first counted per
    (location, day) with map-side partial aggregation; the window then spans
    at most one row per calendar day of a location, however many copies a
    location or day holds.

    Over those days, a day's first row continues the run of the day before
    it (if that day is adjacent and has a single row), and its last row leads
    the next run; rows in between are runs of one.  So a chain of adjacent
    days breaks after every day with more than one row, and a chain that
    starts right after such a day also holds that day's last row.
    """
    days = panel.groupBy("lat", "lon", "date").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*LOCATION).orderBy("date")
    adjacent = F.coalesce(F.datediff("date", F.lag("date").over(w)) == 1, F.lit(False))
    prev_rows = F.lag("__c").over(w)
    flagged = days.select(
        "lat", "lon", "date", "__c",
        F.when(adjacent & (prev_rows == 1), 0).otherwise(1).alias("__break"),
        F.when(adjacent & (prev_rows > 1), 1).otherwise(0).alias("__lead"))
    chained = flagged.withColumn(
        "__chain", F.sum("__break").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    chains = chained.groupBy("lat", "lon", "__chain").agg(
        (F.count(F.lit(1)) + F.sum("__lead")).alias("length"), F.sum("__c").alias("rows"))
    return (chains.groupBy("lat", "lon")
            .agg(F.sum("rows").alias("rows"), F.max("length").cast("int").alias("longest_run"))
            .withColumn("too_short", F.col("longest_run") < min_run))
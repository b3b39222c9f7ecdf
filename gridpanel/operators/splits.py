"""Train/test splits and validation folds.

Folds are small tables (one row per year or fold) joined onto the data, so
every model of a comparison sees exactly the same split.  Year tables have
one row per calendar year, a size bound known in advance, which is why they
may be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_by_date(df: DataFrame, cutoff: str = "2025-01-01") -> DataFrame:
    """role 'train' for ``date <= cutoff`` (the cutoff day itself trains), else 'test'."""
    return df.withColumn(
        "role", F.when(F.col("date") <= F.lit(cutoff).cast("date"), "train").otherwise("test"))


#: Copies of a row that one task re-creates in one go.
COPIES_AT_ONCE = 10_000

POSITION_ORDER = ("lat", "lon", "date", "rainfall", "temperature", "soil_moisture", "label")


def global_positions(df: DataFrame, block: dict[str, Column], within: list) -> DataFrame:
    """Add ``__pos``, the 1-based position of each row in the order ``block`` then ``within``, and ``__total``.

    No step sorts the whole table in one task.  Rows equal in every column are
    counted first, with partial counts before the shuffle, and take part as one
    row until all positions are known; then they are re-created in pieces of
    ``COPIES_AT_ONCE`` that spread over all tasks.  Distinct rows are numbered
    inside blocks (one window partition per block).  A block's offset (rows in all
    earlier blocks) is a running sum taken in two levels: over the distinct
    values of the first block key, then over the remaining keys inside each of
    those values.  Both levels run over block counts, not rows, so their size
    follows the grid and calendar (for example distinct latitudes, then
    longitudes times years within a latitude) however the rows are spread.
    ``block`` maps each block key's name to its (non-null) expression.
    """
    names = list(block)
    first, rest = names[0], names[1:]
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies")).withColumns(block)
    sizes = counted.groupBy(*names).agg(F.sum("__copies").alias("__n"))
    earlier = Window.unboundedPreceding
    tops = sizes.groupBy(first).agg(F.sum("__n").alias("__m"))
    top_offsets = tops.select(
        first,
        F.coalesce(F.sum("__m").over(Window.orderBy(first).rowsBetween(earlier, -1)), F.lit(0)).alias("__o1"),
        F.sum("__m").over(Window.partitionBy()).alias("__total"))
    inner = (Window.partitionBy(first).orderBy(*rest).rowsBetween(earlier, -1) if rest
             else Window.partitionBy(first).rowsBetween(earlier, -1))
    inner_offsets = sizes.select(*names, F.coalesce(F.sum("__n").over(inner), F.lit(0)).alias("__o2"))
    offsets = inner_offsets.join(top_offsets, first).select(
        *names, (F.col("__o1") + F.col("__o2")).alias("__offset"), "__total")
    before = Window.partitionBy(*names).orderBy(*within).rowsBetween(earlier, -1)
    placed = (counted.withColumn("__before", F.coalesce(F.sum("__copies").over(before), F.lit(0)))
              .join(offsets, names).withColumn("__before", F.col("__offset") + F.col("__before")))
    pieces = (placed.withColumn("__from", F.explode(F.sequence(F.lit(1), F.col("__copies"), F.lit(COPIES_AT_ONCE))))
              .repartition("__before", "__from"))
    last = F.least(F.col("__copies"), F.col("__from") + (COPIES_AT_ONCE - 1))
    return (pieces.withColumn("__copy", F.explode(F.sequence("__from", last)))
            .withColumn("__pos", F.col("__before") + F.col("__copy"))
            .select(*df.columns, "__pos", "__total"))


def split_by_position(df: DataFrame, fraction: float = 0.8,
                      order=POSITION_ORDER) -> DataFrame:
    """Global 1-based position ``pos`` in ``order`` and role 'train' for the first ``floor(fraction*n)``.

    The position comes from ``global_positions`` with blocks of one location
    and calendar month, which follow the global order (location, then date).
    """
    rest = [c for c in order if c not in ("lat", "lon")]
    block = {"lat": F.col("lat"), "lon": F.col("lon"), "__month": F.trunc("date", "month")}
    out = global_positions(df, block, rest)
    cut = F.floor(F.col("__total") * F.lit(fraction))
    return (out.withColumnRenamed("__pos", "pos")
            .withColumn("role", F.when(F.col("pos") <= cut, "train").otherwise("test"))
            .drop("__total"))


def year_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("rows"))


def assign_year_folds(counts: list[tuple[int, int]], max_folds: int = 5) -> list[tuple[int, int, int]]:
    """Greedy balanced assignment of whole years to folds.

    Years go in order of rows descending (ties: later year first), each to
    the fold with the fewest rows so far (ties: lower fold).
    """
    k = min(max_folds, len(counts))
    loads = [0] * k
    out = []
    for year, rows in sorted(counts, key=lambda t: (-t[1], -t[0])):
        fold = min(range(k), key=lambda i: (loads[i], i))
        loads[fold] += rows
        out.append((year, rows, fold + 1))
    return sorted(out)


FOLD_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("rows", T.LongType()),
    T.StructField("fold", T.IntegerType()),
])


def group_kfold(df: DataFrame, max_folds: int = 5) -> DataFrame:
    """One row per calendar year of ``df``: year, rows, fold (1..k), no year split.

    Only the per-year counts, one row per year, reach the driver.
    """
    spark = df.sparkSession
    counts = [(r["year"], r["rows"]) for r in year_counts(df).collect()]
    return spark.createDataFrame(assign_year_folds(counts, max_folds), FOLD_SCHEMA)


def expanding_year_folds(df: DataFrame) -> DataFrame:
    """Fold i trains on the first i years (ascending) and tests on year i+1."""
    counts = year_counts(df)
    w = Window.orderBy("year")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    folds = counts.select(
        F.row_number().over(w).cast("int").alias("fold"),
        F.array_sort(F.collect_list("year").over(upto)).alias("train_years"),
        F.lead("year").over(w).alias("test_year"),
        F.sum("rows").over(upto).cast("bigint").alias("n_train"),
        F.lead("rows").over(w).cast("bigint").alias("n_test"))
    return folds.filter(F.col("test_year").isNotNull())


def shuffled_fold(key, seed: int = 14, k: int = 5):
    """A fold in 0..k-1 from a hash of the key and the seed only.

    The fold depends on nothing but the key, so reruns with any partitioning
    or row order agree, and repeated rows share a fold.
    """
    digest = F.md5(F.concat_ws(":", F.col(key).cast("string"), F.lit(str(seed))))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(bucket, F.lit(k)).cast("int")

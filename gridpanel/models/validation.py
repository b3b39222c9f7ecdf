"""Fold-wise validation: fit a fresh model per fold, score its test rows, keep predictions.

Folds are defined on calendar years (or on a fold column), so a split is a
filter on ``year(date)`` with a literal list of at most a few dozen years;
no fold table has to be joined.  The training table is persisted once and
shared by every model and fold.  Fits of different folds and models run as
concurrent Spark jobs from a small thread pool, so the cluster is not idle
while one fit waits on its driver-side steps.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpanel.models.metrics import metric_columns
from gridpanel.session import checkpoint_root, stored_result, stored_table


# Partitioning of a training table.  Tree and moment fits pass over their
# input dozens of times; every pass runs one task per partition, and each task
# ships node statistics for its slice, so partitions should be few.  A large
# table gets ROWS_PER_PARTITION rows per partition; a small one is spread over
# at most MAX_SPREAD partitions of at least MIN_ROWS_PER_PARTITION rows.
ROWS_PER_PARTITION = 500_000
ORDERABLE = (T.NumericType, T.StringType, T.DateType, T.TimestampType, T.BooleanType)
MIN_ROWS_PER_PARTITION = 2_000
MAX_SPREAD = 32
#: Copies of one row are placed in chunks of at most this many.
COPY_CHUNK = 1_024


def training_partitions(rows: int) -> int:
    """Partition count for a training table of ``rows`` rows (see above); the cluster's size plays no part."""
    return max(1, -(-rows // ROWS_PER_PARTITION), min(MAX_SPREAD, -(-rows // MIN_ROWS_PER_PARTITION)))


def training_rows(data: DataFrame, parts: int | None = None) -> DataFrame:
    """Persist ``data`` in partitions that depend on its rows alone; ``parts`` sets their number.

    Seeded learners draw their samples by partition and row order, so a fit is
    repeatable only if both are.  Rows are placed by a hash of their values
    and sorted within the partition; neither the number of cores nor the
    partitions of the input matter.  Copies are counted first and placed in
    chunks, so a large group of copies is spread too.

    The copy is kept in memory and on disk, so a lost executor's blocks are
    rebuilt from lineage, and the session's checkpoint folder is set so the
    fits can cut theirs.
    """
    checkpoint_root(data.sparkSession)
    parts = parts or training_partitions(data.count())
    plain = [f.name for f in data.schema.fields if isinstance(f.dataType, ORDERABLE)]
    copies = F.col("__copies")
    chunks = (data.groupBy(*data.columns).agg(F.count(F.lit(1)).alias("__copies"))
              .select("*", F.explode(F.sequence(F.lit(0), F.floor((copies - 1) / COPY_CHUNK).cast("int"))).alias("__chunk"))
              .repartition(parts, F.xxhash64(*plain, "__chunk")))
    size = F.least(F.lit(COPY_CHUNK), copies - F.col("__chunk") * COPY_CHUNK).cast("int")
    placed = chunks.select(*data.columns, F.explode(F.array_repeat(F.lit(True), size)).alias("__copy")).drop("__copy")
    return placed.sortWithinPartitions(*(plain or data.columns)).persist(StorageLevel.MEMORY_AND_DISK)


@dataclass(frozen=True)
class Split:
    scheme: str
    fold: int
    train: Column
    test: Column
    test_years: tuple[int, ...] = ()


def year_splits(fold_years: dict[int, list[int]], scheme: str = "group_kfold") -> list[Split]:
    """Group k-fold splits: fold i tests on its years and trains on all others."""
    out = []
    for fold, years in sorted(fold_years.items()):
        test = F.year("date").isin(sorted(years))
        out.append(Split(scheme, fold, ~test, test, tuple(sorted(years))))
    return out


def expanding_splits(folds: list[tuple[int, list[int], int]], scheme: str = "expanding_year") -> list[Split]:
    """Expanding-window splits from (fold, train_years, test_year)."""
    return [Split(scheme, fold, F.year("date").isin(sorted(train)), F.year("date") == test, (test,))
            for fold, train, test in folds]


def column_splits(column: str, values: list[int], scheme: str = "shuffled") -> list[Split]:
    """Splits on a fold column: fold v tests on rows with that value."""
    return [Split(scheme, v, F.col(column) != v, F.col(column) == v, ()) for v in values]


SCORE_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("scheme", T.StringType()),
    T.StructField("fold", T.IntegerType()), T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()), T.StructField("seconds", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()), T.StructField("mae", T.DoubleType()),
    T.StructField("bias", T.DoubleType()), T.StructField("r2", T.DoubleType()),
    T.StructField("ubrmse", T.DoubleType()), T.StructField("smape", T.DoubleType()),
])


@dataclass
class Validation:
    scores: DataFrame         # one row per model, scheme and fold
    predictions: DataFrame    # out-of-fold predictions with model, scheme and fold
    test_years: dict          # (scheme, fold) -> years tested


def cross_validate(data: DataFrame, estimators: dict, splits: list[Split], label: str = "label",
                   keep: tuple[str, ...] = ("date", "lat", "lon"), workers: int = 4) -> Validation:
    """Fit every estimator on every split's training rows and score its test rows.

    ``estimators`` maps a model name to an object whose ``fit(DataFrame)``
    returns something with ``transform(DataFrame)`` adding ``prediction``.
    """
    spark = data.sparkSession
    cached = training_rows(data)
    jobs = [(name, est, s) for name, est in estimators.items() for s in splits]

    def run(job):
        name, est, s = job
        start = time.perf_counter()
        train = cached.filter(s.train)
        model = est.fit(train)
        pred = stored_table(model.transform(cached.filter(s.test)).select(*keep, label, "prediction"), "predictions")
        row = pred.agg(*metric_columns(label, "prediction")).head()
        n_train = train.count()
        seconds = time.perf_counter() - start
        score = (name, s.scheme, int(s.fold), int(n_train), int(row["n"]), float(seconds),
                 *[None if row[m] is None else float(row[m]) for m in ("rmse", "mae", "bias", "r2", "ubrmse", "smape")])
        tagged = pred.select(F.lit(name).alias("model"), F.lit(s.scheme).alias("scheme"),
                             F.lit(int(s.fold)).alias("fold"), *keep, label, "prediction")
        return score, tagged

    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        results = list(pool.map(run, jobs))
    scores = spark.createDataFrame([r[0] for r in results], SCORE_SCHEMA)
    preds = results[0][1]
    for _, p in results[1:]:
        preds = preds.unionByName(p)
    return Validation(scores, preds, {(s.scheme, s.fold): s.test_years for s in splits})


def validate_resumably(data: DataFrame, folds: list[Split], fit, key: str, label: str = "label",
                       keep: tuple[str, ...] = ("date", "lat", "lon"), workers: int = 4) -> DataFrame:
    """Scores of every model on every fold; finished folds are kept under ``key`` and not fitted again.

    ``fit(train)`` returns fitted models by name.  A fold is finished once the
    test predictions of all its models are stored.
    """
    spark = data.sparkSession

    def run(split: Split) -> DataFrame:
        def predict():
            start = time.perf_counter()
            train = data.where(split.train)
            models = fit(train)
            seconds, n_train = time.perf_counter() - start, train.count()
            scored = [model.transform(data.where(split.test)).select(
                F.lit(name).alias("model"), F.lit(split.scheme).alias("scheme"), F.lit(int(split.fold)).alias("fold"),
                F.lit(n_train).cast("long").alias("n_train"), F.lit(seconds).alias("seconds"), *keep, label, "prediction")
                for name, model in models.items()]
            return reduce(DataFrame.unionByName, scored)

        return stored_result(spark, "validation", f"{key}-{split.scheme}-{split.fold}", predict)

    with ThreadPoolExecutor(max_workers=workers) as pool:
        predictions = list(pool.map(run, folds))
    if not predictions:
        return spark.createDataFrame([], SCORE_SCHEMA)
    by = ["model", "scheme", "fold", "n_train", "seconds"]
    scores = reduce(DataFrame.unionByName, predictions).groupBy(*by).agg(*metric_columns(label, "prediction"))
    return scores.withColumnRenamed("n", "n_test").select(*SCORE_SCHEMA.names)

"""Model jobs: folds, standardisation, linear fits, forests, forecasts and model comparison.

Feature tables come from ``panel_jobs``; folds from ``operators.splits``;
learners from ``gridpanel.models``.  Saved models go under the session's
shared checkpoint folder (``gridpanel.session.shared_dir``).
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.models import trees
from gridpanel.models.boosting import BoostedModel, boost, staged_errors
from gridpanel.models.linear import (ElasticNetRegressor, RidgeRegressor, elastic_net_from_moments,
                                     feature_statistics, moments, ridge_from_moments)
from gridpanel.models.metrics import fold_summary, metrics_by_year_and_overall, regression_metrics
from gridpanel.models.stacking import BOOSTED_BASES, StackedModel, StackedRegressor
from gridpanel.models.validation import (Split, column_splits, cross_validate, expanding_splits, training_rows,
                                         validate_resumably, year_splits)
from gridpanel.operators import series, splits
from gridpanel.plans import panel_jobs
from gridpanel.session import input_fingerprint, shared_dir, stored_table
from gridpanel.sources.tables import read_table, table_path

WIDE = list(series.WIDE_FEATURES)
COMPACT = list(series.COMPACT_FEATURES)
HORIZON = list(series.HORIZON_FEATURES)
CUTOFF = "2025-01-01"
#: Forests number their bins in 16 bits.
MOST_BINS = 65_535
MODEL_ORDER = ("random_forest", "gbt_classic", "gbt_xgb", "gbt_cat", "ridge", "elastic_net", "stacking")


# ---------------------------------------------------------------- folds

def group_kfold_folds(spark: SparkSession, data_dir: str, table: str = "compact") -> DataFrame:
    """Whole calendar years in at most five balanced folds (compact rows, or wide train rows)."""
    df = (panel_jobs.compact_training_table(spark, data_dir) if table == "compact"
          else panel_jobs.wide_train_rows(spark, data_dir, CUTOFF))
    return splits.group_kfold(df)


def expanding_year_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.expanding_year_folds(panel_jobs.wide_train_rows(spark, data_dir, CUTOFF))


def calibration_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calibration rows with both a reading and a moisture value."""
    raw = read_table(spark, data_dir, "calib_samples")
    return (raw.filter(F.col("sensor").isNotNull() & F.col("moisture_pct").isNotNull()
                       & ~F.isnan("sensor") & ~F.isnan("moisture_pct"))
            .distinct())


def shuffled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration_samples(spark, data_dir).select(
        "sample_id", splits.shuffled_fold("sample_id").alias("fold"))


# ---------------------------------------------------------------- linear models

def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_statistics(panel_jobs.wide_train_rows(spark, data_dir, CUTOFF), WIDE)


def _terms(spark, fit) -> DataFrame:
    return spark.createDataFrame(fit.terms(), "term string, coefficient double")


def ridge_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    m = moments(panel_jobs.wide_train_rows(spark, data_dir, CUTOFF), WIDE)
    return _terms(spark, ridge_from_moments(m, WIDE, alpha))


def elastic_net_fit(spark: SparkSession, data_dir: str, alpha: float = 0.01, l1_ratio: float = 0.5) -> DataFrame:
    m = moments(panel_jobs.wide_train_rows(spark, data_dir, CUTOFF), WIDE)
    return _terms(spark, elastic_net_from_moments(m, WIDE, alpha, l1_ratio))


# ---------------------------------------------------------------- persistence baseline

def persistence_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's moisture as the forecast for three rows ahead, scored per year and overall."""
    table = panel_jobs.horizon_training_table(spark, data_dir)
    scored = metrics_by_year_and_overall(table, obs="label", pred="soil_moisture")
    return scored.select(F.col("year").cast("int"), "n", "rmse", "mae", "bias", "r2", "ubrmse", "smape")


# ---------------------------------------------------------------- forests on the compact table

def _fold_years(df: DataFrame) -> dict[int, list[int]]:
    folds: dict[int, list[int]] = {}
    for r in splits.group_kfold(df).collect():
        folds.setdefault(r["fold"], []).append(r["year"])
    return folds


def forest_year_cv(spark: SparkSession, data_dir: str, preset: str = "forest_validation"):
    """Year-grouped validation of a forest on the compact features (the ``Validation`` object)."""
    table = panel_jobs.compact_training_table(spark, data_dir)
    est = trees.forest(preset, COMPACT)
    return cross_validate(table, {"random_forest": est}, year_splits(_fold_years(table)))


def random_forest_year_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of each fold of whole years; the final forest, fitted on all rows, is saved."""
    refit_forest_and_save(spark, data_dir)
    v = forest_year_cv(spark, data_dir)
    years = [(fold, list(ys)) for (_, fold), ys in v.test_years.items()]
    yt = spark.createDataFrame(years, "fold int, test_years array<int>")
    return v.scores.join(yt, "fold").select("fold", "test_years", "n_train", "n_test", "rmse", "mae", "r2")


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every compact row once, with its out-of-fold forest prediction and fold."""
    return forest_year_cv(spark, data_dir).predictions.select(
        "date", "lat", "lon", "label", "prediction", "fold")


def oof_residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = out_of_fold_predictions(spark, data_dir)
    r = F.col("label") - F.col("prediction")
    return p.agg(F.count(F.lit(1)).alias("n"),
                 F.least(F.min("label"), F.min("prediction")).alias("lo"),
                 F.greatest(F.max("label"), F.max("prediction")).alias("hi"),
                 F.avg(r).alias("resid_mean"), F.stddev_pop(r).alias("resid_std"))


def residual_histogram(residuals: DataFrame, bins: int = 60, col: str = "r") -> DataFrame:
    """Equal-width bins from min to max; the last bin is closed; empty bins kept with n 0."""
    spark = residuals.sparkSession
    stats = residuals.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).head()
    lo, hi = stats["lo"], stats["hi"]
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return spine.select("bin", F.lit(None).cast("double").alias("lo"),
                            F.lit(None).cast("double").alias("hi"), F.lit(0).cast("bigint").alias("n"))
    width = (hi - lo) / bins
    if width > 0:
        # The division may land one bin off at an edge, so it is corrected against the edges that are returned.
        near = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
        idx = (F.when(F.col(col) < F.lit(lo) + (near - 1) * F.lit(width), near - 1)
               .when((near < bins) & (F.col(col) >= F.lit(lo) + near * F.lit(width)), near + 1).otherwise(near))
    else:
        idx = F.lit(1)
    counts = residuals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = spine.select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"))
    return edges.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def oof_residual_histogram(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    p = out_of_fold_predictions(spark, data_dir)
    return residual_histogram(p.select((F.col("label") - F.col("prediction")).alias("r")), bins)


def _fit(estimator, rows: DataFrame):
    """Fit on a persisted copy of ``rows`` sized for repeated passes, then release it."""
    train = training_rows(rows)
    try:
        return estimator.fit(train)
    finally:
        train.unpersist()


def _save(model, spark: SparkSession, name: str) -> str:
    path = shared_dir(spark, f"models/{name}")
    model.write().save(path)
    return path


def refit_forest_and_save(spark: SparkSession, data_dir: str, preset: str = "forest_main") -> str:
    """The final forest on all compact rows, saved; returns its folder."""
    model = _fit(trees.forest(preset, COMPACT), panel_jobs.compact_training_table(spark, data_dir))
    return _save(model, spark, "forest_compact")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    table = panel_jobs.compact_training_table(spark, data_dir)
    model = _fit(trees.forest("forest_main", COMPACT), table)
    imp = model.stages[-1].featureImportances.toArray().tolist()
    rows = sorted(zip(COMPACT, [float(x) for x in imp]), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def saved_model_scoring(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Fit on rows up to the cutoff, save, reload in a fresh step, and score the later rows."""
    table = panel_jobs.compact_training_table(spark, data_dir)
    day = F.lit(cutoff).cast("date")
    model = _fit(trees.forest("forest_validation", COMPACT), table.filter(F.col("date") <= day))
    path = _save(model, spark, "forest_holdout")
    reloaded = PipelineModel.load(path)
    return reloaded.transform(table.filter(F.col("date") > day)).select(
        "date", "lat", "lon", "label", "prediction")


# ---------------------------------------------------------------- three-step-ahead forecast

def horizon_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_by_position(panel_jobs.horizon_training_table(spark, data_dir))


def horizon_model(spark: SparkSession, data_dir: str):
    split = horizon_split(spark, data_dir)
    model = _fit(trees.forest("forest_horizon", HORIZON), split.filter(F.col("role") == "train"))
    return model, split


def horizon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for the held-out rows; the fitted forest is saved."""
    model, split = horizon_model(spark, data_dir)
    _save(model, spark, "forest_horizon")
    return model.transform(split.filter(F.col("role") == "test")).select(
        "pos", "date", "lat", "lon", "label", "prediction")


def horizon_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out skill of the three-step-ahead forest: n, RMSE, MAE, bias, R2, ubRMSE, SMAPE, NSE and MHE.

    The forecast report names two scores of its own: the Nash-Sutcliffe
    efficiency, which over one test set is the R2 above, and the mean
    hydrological error, the mean of prediction minus observation (the bias).
    """
    model, split = horizon_model(spark, data_dir)
    scores = regression_metrics(model.transform(split.filter(F.col("role") == "test")))
    return scores.withColumn("nse", F.col("r2")).withColumn("mhe", F.col("bias"))


def horizon_forecast_report(spark: SparkSession, data_dir: str) -> dict:
    """Test metrics (RMSE, MAE, R2, SMAPE and the rest) and the saved model's folder."""
    model, split = horizon_model(spark, data_dir)
    pred = model.transform(split.filter(F.col("role") == "test"))
    return {"metrics": regression_metrics(pred), "model_path": _save(model, spark, "forest_horizon")}


# ---------------------------------------------------------------- probe calibration

def _calibration_estimator(samples: DataFrame, n_trees: int = 300):
    """Forest on the single reading, with a bin for every distinct reading so each can split."""
    distinct = samples.agg(F.count_distinct("sensor").alias("k")).head()["k"]
    if distinct > MOST_BINS:
        raise ValueError(f"{distinct} distinct readings; each can have its own split only up to {MOST_BINS}")
    return trees.forest("forest_calibration", ["sensor"], label="label", seed=14,
                        numTrees=n_trees, maxBins=max(32, int(distinct)))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration rows with the moisture content as ``label`` and the shuffled fold."""
    return (calibration_samples(spark, data_dir).withColumnRenamed("moisture_pct", "label")
            .withColumn("fold", splits.shuffled_fold("sample_id")))


def sensor_calibration_cv(spark: SparkSession, data_dir: str):
    samples = calibration_table(spark, data_dir)
    return cross_validate(samples, {"forest": _calibration_estimator(samples)},
                          column_splits("fold", [0, 1, 2, 3, 4]), keep=("sample_id",))


def sensor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of each fold; the final calibration forest, fitted on all samples, is saved."""
    calibrate_and_save(spark, data_dir)
    return sensor_calibration_cv(spark, data_dir).scores.select("fold", "n_train", "n_test", "rmse", "r2")


def sensor_calibration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of RMSE and R2 over the five folds."""
    s = sensor_calibration_cv(spark, data_dir).scores
    return s.agg(F.avg("rmse").alias("rmse_mean"), F.stddev_pop("rmse").alias("rmse_std"),
                 F.avg("r2").alias("r2_mean"), F.stddev_pop("r2").alias("r2_std"))


def calibrate_and_save(spark: SparkSession, data_dir: str) -> str:
    samples = calibration_table(spark, data_dir)
    model = _fit(_calibration_estimator(samples), samples)
    return _save(model, spark, "probe_calibration")


# ---------------------------------------------------------------- boosted and stacked models

def next_moisture_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's moisture on the day after its latest row, by a boosted model that is saved."""
    panel = panel_jobs.panel(spark, data_dir)
    fits = {"next": ("true", trees.BOOSTED_PRESETS["gbt_classic"])}
    model = boost(series.wide_training_table(panel), WIDE, fits)["next"]
    model.save(spark, shared_dir(spark, "models/next_moisture"))
    return model.transform(series.next_observation(panel)).select(
        "lat", "lon", "date", "sm_lag_1", "rain_sum_4", "temp_mean_4", "prediction")


def boosting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error on unseen years after every boosting round; ``best`` marks the round with the lowest."""
    rules = trees.BOOSTED_PRESETS["gbt_classic"]
    data = stored_table(panel_jobs.wide_train_rows(spark, data_dir, CUTOFF), "boosting-rounds")
    folds = splits.expanding_year_folds(data).collect()
    models = boost(data, WIDE, {r["fold"]: (f"year(date) in ({','.join(map(str, r['train_years']))})", rules) for r in folds})
    tested = {r["test_year"]: models[r["fold"]] for r in folds}
    errors = staged_errors(data.withColumn("year", F.year("date")).where(F.col("year").isin(list(tested))), tested, "year")
    n = F.col("n")
    scored = errors.groupBy("round").agg(*[F.sum(c).alias(c) for c in ("n", "squared", "absolute", "error")]).select(
        "round", "n", F.sqrt(F.col("squared") / n).alias("rmse"), (F.col("absolute") / n).alias("mae"), (F.col("error") / n).alias("bias"))
    lowest = scored.agg(F.min(F.struct("rmse", "round")).alias("lowest"))
    return scored.join(F.broadcast(lowest)).select("round", "n", "rmse", "mae", "bias", (F.col("round") == F.col("lowest.round")).alias("best"))


def stacked_moisture_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four tree models and their weighted combination, for training and held-out rows."""
    data = stored_table(splits.split_by_date(panel_jobs.wide_training_table(spark, data_dir), CUTOFF), "stacked-model")
    model = StackedRegressor(WIDE).fit(data.where("role = 'train'"))
    unseen = model.transform(data.where("role = 'test'"), "stacked", keep_bases=True).withColumn("fold", F.lit(None).cast("int"))
    train = model.final.transform(model.out_of_fold, "stacked").withColumn("fold", F.col("inner") + 1)
    columns = ["date", "lat", "lon", "label", "role", "fold", *model.bases, "stacked"]
    return train.select(columns).unionByName(unseen.select(columns))


# ---------------------------------------------------------------- seven-model comparison

def fit_models(train: DataFrame, names=MODEL_ORDER) -> dict:
    """The named models with their presets, fitted on ``train``; the fits run side by side."""
    boosted = [name for name in names if name in trees.BOOSTED_PRESETS]
    others = {"random_forest": lambda: _fit(trees.forest("forest_main", WIDE), train),
              "ridge": lambda: RidgeRegressor(WIDE, 1.0).fit(train),
              "elastic_net": lambda: ElasticNetRegressor(WIDE, 0.01, 0.5, 5000).fit(train),
              "stacking": lambda: StackedRegressor(WIDE).fit(train)}
    with ThreadPoolExecutor(max_workers=4) as pool:
        running = {name: pool.submit(others[name]) for name in names if name in others}
        fitted = boost(train, WIDE, {name: ("true", trees.BOOSTED_PRESETS[name]) for name in boosted}) if boosted else {}
        return fitted | {name: job.result() for name, job in running.items()}


def comparison_folds(data: DataFrame) -> list[Split]:
    """Year-grouped and expanding-year folds."""
    expanding = [(r["fold"], list(r["train_years"]), r["test_year"]) for r in splits.expanding_year_folds(data).collect()]
    return year_splits(_fold_years(data), "group_kfold") + expanding_splits(expanding, "expanding_year")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, seconds and scores of seven models in each fold of two validation schemes.

    Test predictions are kept for every fold under the panel's files and the
    presets, so a run that was stopped goes on with the folds that are missing,
    and other presets are never mixed up with them.
    """
    data = stored_table(panel_jobs.wide_train_rows(spark, data_dir, CUTOFF), "comparison")
    presets = repr((trees.BOOSTED_PRESETS, trees.FOREST_PRESETS, BOOSTED_BASES))
    key = input_fingerprint(spark, table_path(data_dir, "panel_sheets")) + hashlib.sha256(presets.encode()).hexdigest()[:12]
    return validate_resumably(data, comparison_folds(data), fit_models, key)


def leaderboard(scores: DataFrame, order=MODEL_ORDER) -> DataFrame:
    """Per model and scheme: fold count and mean, median and deviation of r2 and rmse; ``best`` marks one model."""
    summary = fold_summary(scores, ["model", "scheme"])
    overall = scores.groupBy("model").agg(F.avg("r2").alias("__r2"))
    pos = F.coalesce(F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model")),
                     F.lit(len(order) + 1))
    ranked = overall.withColumn("__rank", F.row_number().over(
        Window.orderBy(F.desc_nulls_last("__r2"), pos, F.col("model"))))
    best = ranked.select("model", (F.col("__rank") == 1).alias("best"))
    return summary.join(best, "model").select(
        "model", "scheme", "folds", "r2_mean", "r2_median", "r2_std",
        "rmse_mean", "rmse_median", "rmse_std", "best")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboard(model_comparison(spark, data_dir))


def holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven models and plain persistence, judged once on the rows after the cutoff.

    The models are saved, and their held-out predictions are stored by model.
    """
    data = stored_table(splits.split_by_date(panel_jobs.wide_training_table(spark, data_dir), CUTOFF), "holdout")
    train, test = data.where("role = 'train'"), data.where("role = 'test'")
    models = fit_models(train)
    folder = shared_dir(spark, "models/holdout")
    for name, model in models.items():
        save_model(spark, model, f"{folder}/{name}")
    scored = [model.transform(test).select(F.lit(name).alias("model"), "date", "lat", "lon", "label", "prediction")
              for name, model in models.items()]
    scored.append(test.select(F.lit("persistence").alias("model"), "date", "lat", "lon", "label", F.col("sm_lag_1").alias("prediction")))
    predictions = stored_table(reduce(DataFrame.unionByName, scored), "holdout-predictions")
    names = spark.createDataFrame([(name,) for name in (*MODEL_ORDER, "persistence")], "model string")
    scores = names.join(regression_metrics(predictions, by=["model"]), "model", "left")
    return scores.select(
        "model", F.lit(train.count()).cast("long").alias("n_train"), F.coalesce("n", F.lit(0)).cast("long").alias("n_test"),
        "rmse", "mae", "bias", "r2", "ubrmse",
        F.row_number().over(Window.orderBy(F.asc_nulls_last("rmse"), "model")).alias("rank"))  # eight rows


def save_model(spark: SparkSession, model, folder: str) -> None:
    """Write any fitted model below ``folder``."""
    if isinstance(model, StackedModel):
        for name, base in model.bases.items():
            save_model(spark, base, f"{folder}/{name}")
        model = model.final
        folder = f"{folder}/final"
    if isinstance(model, BoostedModel):
        model.save(spark, folder)
    elif isinstance(model, PipelineModel):
        model.write().save(folder)
    else:
        _terms(spark, model).coalesce(1).write.parquet(folder)

"""Linear fits against independent numpy solutions; tree models on a planted signal."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gridpanel.models import trees
from gridpanel.models.validation import cross_validate, training_partitions, training_rows, year_splits
from gridpanel.operators import series, splits
from gridpanel.plans import model_jobs, panel_jobs
from gridpanel.session import shared_dir


@pytest.fixture(scope="module")
def wide(spark, sf001):
    rows = panel_jobs.wide_train_rows(spark, sf001).toPandas()
    return rows


def _standardise(x):
    mu, sd = x.mean(axis=0), x.std(axis=0)
    return np.where(sd > 0, (x - mu) / np.where(sd > 0, sd, 1), 0.0)


def test_ridge_equals_normal_equations(spark, sf001, wide):
    feats = list(series.WIDE_FEATURES)
    z = _standardise(wide[feats].to_numpy())
    y = wide["label"].to_numpy()
    zc = np.column_stack([np.ones(len(y)), z])
    pen = np.eye(zc.shape[1])
    pen[0, 0] = 0.0
    exact = np.linalg.solve(zc.T @ zc + 1.0 * pen, zc.T @ y)
    got = dict((r.term, r.coefficient) for r in model_jobs.ridge_fit(spark, sf001).collect())
    assert np.allclose([got[f] for f in feats], exact[1:], atol=1e-8)
    assert np.isclose(got["intercept"], exact[0], atol=1e-10)


def test_elastic_net_equals_proximal_gradient(spark, sf001, wide):
    feats = list(series.WIDE_FEATURES)
    z = _standardise(wide[feats].to_numpy())
    y = wide["label"].to_numpy() - wide["label"].mean()
    n = len(y)
    alpha, rho = 0.01, 0.5
    step = 1.0 / (np.linalg.eigvalsh(z.T @ z / n).max() + alpha * (1 - rho))
    w = np.zeros(len(feats))
    for _ in range(200000):
        grad = -(z.T @ (y - z @ w)) / n + alpha * (1 - rho) * w
        v = w - step * grad
        w_new = np.sign(v) * np.maximum(np.abs(v) - step * alpha * rho, 0.0)
        if np.max(np.abs(w_new - w)) < 1e-15:
            w = w_new
            break
        w = w_new
    got = dict((r.term, r.coefficient) for r in model_jobs.elastic_net_fit(spark, sf001).collect())
    assert np.allclose([got[f] for f in feats], w, atol=1e-6)
    for f, exact in zip(feats, w):
        if exact == 0:
            assert abs(got[f]) < 1e-6


def _planted(spark, n=600):
    # Made-up rows: the label is a noisy linear function of x1; x2 is noise.
    rng = np.random.default_rng(7)
    x1, x2 = rng.uniform(0, 1, n), rng.uniform(0, 1, n)
    y = 3 * x1 + 0.05 * rng.normal(size=n)
    years = 2020 + np.arange(n) % 5
    rows = [(f"{int(yr)}-03-01", float(a), float(b), float(c)) for yr, a, b, c in zip(years, x1, x2, y)]
    return spark.createDataFrame(rows, "d string, x1 double, x2 double, label double").select(
        F.to_date("d").alias("date"), F.lit(20.0).alias("lat"), F.lit(85.0).alias("lon"), "x1", "x2", "label")


def test_forest_beats_the_mean_and_ranks_the_signal(spark):
    df = _planted(spark)
    est = trees.forest("forest_validation", ["x1", "x2"], numTrees=20)
    folds = {r["fold"]: [] for r in splits.group_kfold(df).collect()}
    for r in splits.group_kfold(df).collect():
        folds[r["fold"]].append(r["year"])
    v = cross_validate(df, {"forest": est}, year_splits(folds))
    scores = v.scores.collect()
    assert all(s.r2 > 0.9 for s in scores)
    assert sum(s.n_test for s in scores) == df.count()
    assert v.predictions.count() == df.count()
    model = est.fit(df)
    imp = model.stages[-1].featureImportances.toArray()
    assert imp[0] > imp[1]


def test_reloaded_model_scores_identically(spark):
    df = _planted(spark, 200)
    model = trees.forest("forest_validation", ["x1", "x2"], numTrees=10).fit(df)
    path = shared_dir(spark, "test-model")
    model.write().save(path)
    before = [r.prediction for r in model.transform(df).orderBy("x1").collect()]
    after = [r.prediction for r in PipelineModel.load(path).transform(df).orderBy("x1").collect()]
    assert before == after


def test_shuffled_folds_ignore_partitioning(spark, sf001):
    a = model_jobs.shuffled_folds(spark, sf001)
    b = a.repartition(7).select("sample_id", splits.shuffled_fold("sample_id").alias("again"))
    joined = a.join(b, "sample_id")
    assert joined.filter(F.col("fold") != F.col("again")).count() == 0
    assert set(r.fold for r in a.select("fold").distinct().collect()) <= {0, 1, 2, 3, 4}


def test_train_and_test_never_overlap(spark, sf001):
    table = panel_jobs.compact_training_table(spark, sf001)
    years = {r["year"]: r["fold"] for r in splits.group_kfold(table).collect()}
    for fold in set(years.values()):
        test = {y for y, f in years.items() if f == fold}
        train = {y for y, f in years.items() if f != fold}
        assert not test & train
    split = panel_jobs.position_split(spark, sf001)
    n = split.count()
    assert split.filter(F.col("role") == "train").count() == int(0.8 * n)
    assert split.select("pos").distinct().count() == n


def test_leaderboard_marks_one_best_model(spark):
    rows = [("ridge", "group_kfold", 1, 0.5, 1.0), ("ridge", "group_kfold", 2, 0.7, 1.0),
            ("random_forest", "group_kfold", 1, 0.6, 1.0), ("random_forest", "group_kfold", 2, 0.6, 2.0)]
    scores = spark.createDataFrame(rows, "model string, scheme string, fold int, r2 double, rmse double")
    lb = {r.model: r for r in model_jobs.leaderboard(scores).collect()}
    assert lb["random_forest"].best and not lb["ridge"].best
    assert np.isclose(lb["ridge"].r2_std, 0.1) and lb["ridge"].folds == 2


def test_training_partitions_follow_the_rows_alone():
    # Tiny tables stay in one task; small ones are spread with at least two
    # thousand rows per task; large ones get half a million rows per partition.
    assert [training_partitions(n) for n in (0, 99, 15_000, 200_000, 11_000_000, 100_000_000)] == [1, 1, 8, 32, 32, 200]


def test_training_rows_keep_every_row_and_lie_alike_whatever_the_input_partitions(spark):
    df = (spark.range(0, 9_001).withColumn("label", F.col("id") % 7)
          .union(spark.range(0, 3_000).select(F.lit(5).alias("id"), F.lit(1).alias("label"))))
    laid = []
    for upstream in (df.repartition(3), df.repartition(7, "label")):
        out = training_rows(upstream)
        assert out.rdd.getNumPartitions() == training_partitions(12_001)
        laid.append(out.select(F.spark_partition_id().alias("part"), "id", "label").collect())
        out.unpersist()
    assert laid[0] == laid[1]
    assert sorted(r["id"] for r in laid[0]) == sorted([*range(9_001), *[5] * 3_000])


def test_training_rows_take_feature_vectors(spark):
    from pyspark.ml.feature import VectorAssembler

    df = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (3.0, None)], "x double, label double")
    out = training_rows(VectorAssembler(inputCols=["x"], outputCol="features").transform(df))
    assert sorted((r.x, r.features[0]) for r in out.collect()) == [(1.0, 1.0), (1.0, 1.0), (3.0, 3.0)]
    out.unpersist()


def test_horizon_forecast_stays_in_the_training_range_and_scores_agree(spark, sf0001):
    split = model_jobs.horizon_split(spark, sf0001)
    lo, hi = split.filter(F.col("role") == "train").agg(F.min("label"), F.max("label")).head()
    pred = model_jobs.horizon_forecast(spark, sf0001).toPandas()
    n_test = split.filter(F.col("role") == "test").count()
    assert len(pred) == n_test and pred["pos"].is_unique
    assert pred["prediction"].between(lo - 1e-12, hi + 1e-12).all()
    m = model_jobs.horizon_forecast_metrics(spark, sf0001).head()
    err = pred["prediction"] - pred["label"]
    assert m["n"] == n_test
    assert m["mhe"] == m["bias"] and abs(m["mhe"] - err.mean()) < 1e-9
    assert m["nse"] == m["r2"]
    assert abs(m["rmse"] - float(np.sqrt((err ** 2).mean()))) < 1e-9

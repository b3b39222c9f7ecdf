"""Stacking without leaks, validation that resumes, and the jobs built on them."""

import math

import numpy as np
import pytest

from gridpanel.models import trees, validation
from gridpanel.models.boosting import BoostRules, boost
from gridpanel.operators import series
from gridpanel.plans import model_jobs

ROWS = "date date, lat double, lon double, label double, a double, b double"


@pytest.fixture(scope="module")
def rows(spark):
    import datetime

    draw = np.random.default_rng(3)
    return spark.createDataFrame(
        [(datetime.date(2020 + k % 3, 1, 1 + k % 28), float(k // 10), 0.0, float(x + draw.normal()), float(x), float(draw.normal()))
         for k, x in enumerate(draw.normal(size=40))], ROWS).persist()


def test_a_stopped_validation_goes_on_with_the_missing_folds(spark, rows):
    fitted = []
    folds = validation.year_splits({0: [2020], 1: [2021], 2: [2022]})

    def fit(train, stop=False):
        years = {r[0].year for r in train.select("date").collect()}
        if stop and 2020 in years and 2021 in years:
            raise RuntimeError("stopped")
        fitted.append(frozenset(years))
        return {"m": boost(train, ["a"], {"m": ("true", BoostRules(rounds=2))})["m"]}

    with pytest.raises(RuntimeError):
        validation.validate_resumably(rows, folds, lambda train: fit(train, True), "a key of this test", workers=1)
    assert len(fitted) == 2
    scores = validation.validate_resumably(rows, folds, fit, "a key of this test").toPandas()
    assert len(fitted) == len(set(fitted)) == 3
    assert sorted(scores.fold) == [0, 1, 2] and scores.n_test.sum() == 40 and (scores.n_train + scores.n_test == 40).all()


def test_error_by_round_follows_the_models(spark, sf001, monkeypatch):
    monkeypatch.setitem(trees.BOOSTED_PRESETS, "gbt_classic", BoostRules(rounds=6, least_rows=10))
    got = model_jobs.boosting_rounds(spark, sf001).orderBy("round").toPandas()
    data = model_jobs.panel_jobs.wide_train_rows(spark, sf001, model_jobs.CUTOFF).toPandas()
    years = [d.year for d in data.date]
    folds = model_jobs.expanding_year_folds(spark, sf001).collect()
    errors = []
    for fold in folds:
        train = data.label[[y in fold.train_years for y in years]]
        errors += list(train.mean() - data.label[[y == fold.test_year for y in years]])
    assert list(got["round"]) == list(range(7)) and set(got.n) == {len(errors)} and got.best.sum() == 1
    assert got.rmse[0] == pytest.approx(math.sqrt(np.mean(np.square(errors)))) and got.bias[0] == pytest.approx(np.mean(errors))
    assert got.rmse[got.best].item() == got.rmse.min() < got.rmse[0]


def test_every_location_gets_its_next_day(spark, sf001, monkeypatch):
    monkeypatch.setitem(trees.BOOSTED_PRESETS, "gbt_classic", BoostRules(rounds=3))
    panel = model_jobs.panel_jobs.panel(spark, sf001)
    got = model_jobs.next_moisture_forecast(spark, sf001).toPandas()
    last = panel.toPandas().groupby(["lat", "lon"]).date.max()
    assert len(got) == len(last)
    assert all((row.date - last[row.lat, row.lon]).days == 1 for row in got.itertuples())
    ahead = series.next_observation(panel).toPandas().set_index(["lat", "lon"])
    for row in got.itertuples():
        complete = ahead.loc[(row.lat, row.lon), series.WIDE_FEATURES].notna().all()
        assert complete == (not math.isnan(row.prediction))

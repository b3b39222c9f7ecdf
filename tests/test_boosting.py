"""Histogram boosting against exhaustive split search, over one block and many."""

import os

import numpy as np
import pytest

from gridpanel.models.boosting import BoostedModel, BoostRules, boost


def made_up_rows(n=90, seed=1):
    draw = np.random.default_rng(seed)
    x = draw.integers(0, 25, (n, 3)).astype(float)
    y = np.where(x[:, 0] > 11, 3.0, 0.0) + 0.1 * x[:, 1] + draw.normal(0, 0.2, n)
    return [(*map(float, a), float(b), k % 3) for k, (a, b) in enumerate(zip(x, y))]


def exhaustive(x, y, rules):
    """Boosting by trying every cut of every node; returns the last predictions."""
    predicted = np.full(len(y), y.mean())

    def grow(rows, depth):
        residual = (y - predicted)[rows]
        best = None
        for f in range(x.shape[1]) if depth else ():
            for cut in np.unique(x[rows, f])[:-1]:
                left = x[rows, f] <= cut
                if min(left.sum(), (~left).sum()) >= rules.least_rows:
                    gain = residual[left].sum() ** 2 / left.sum() + residual[~left].sum() ** 2 / (~left).sum()
                    if best is None or gain > best[0] + 1e-9:
                        best = gain, rows[left], rows[~left]
        if best is None or best[0] - residual.sum() ** 2 / len(rows) < 1e-11:
            step[rows] = residual.mean()
            return
        grow(best[1], depth - 1)
        grow(best[2], depth - 1)

    for _ in range(rules.rounds):
        step = np.zeros(len(y))
        grow(np.arange(len(y)), rules.depth)
        predicted = predicted + rules.rate * step
    return predicted


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(made_up_rows(), "a double, b double, c double, label double, fold int").persist()


@pytest.mark.parametrize("block_rows", [1000, 40])
def test_boosting_equals_exhaustive_search(spark, table, block_rows):
    rules = BoostRules(rounds=4, depth=3, rate=0.3, least_rows=4)
    models = boost(table, ["a", "b", "c"], {"all": ("true", rules), "some": ("fold <> 1", rules), "none": ("fold > 5", rules)},
                   block_rows=block_rows)
    for name, keep in (("all", lambda r: True), ("some", lambda r: r.fold != 1)):
        rows = [r for r in models[name].transform(table).collect() if keep(r)]
        x, y = np.array([r[:3] for r in rows]), np.array([r.label for r in rows])
        assert np.allclose([r.prediction for r in rows], exhaustive(x, y, rules))
    assert {r.prediction for r in models["none"].transform(table).collect()} == {None}


def test_blocks_and_stored_predictions_change_nothing(spark, table, monkeypatch):
    monkeypatch.setattr("gridpanel.models.boosting.STORE_EVERY", 2)
    fits = {"deep": ("true", BoostRules(rounds=5, depth=3, rate=0.5, feature_share=0.67)), "short": ("true", BoostRules(rounds=2, depth=1))}
    one, many = (boost(table, ["a", "b", "c"], fits, block_rows=n) for n in (1000, 30))
    for name in fits:
        got = [np.array([node[3:] for node in m[name].nodes()], float) for m in (one, many)]
        assert np.allclose(*got, equal_nan=True)


def test_several_blocks_in_one_task_give_the_same_trees(spark, table, monkeypatch):
    monkeypatch.setattr("gridpanel.models.boosting.ROWS_PER_PARTITION", 30)
    fits = {"sampled": ("fold <> 1", BoostRules(rounds=4, depth=3, row_sample=0.7))}
    apart = boost(table, ["a", "b", "c"], fits, block_rows=30)["sampled"].nodes()
    monkeypatch.setattr("gridpanel.models.boosting._boost_blocks", None)  # a job for each tree level is not wanted here
    together = boost(table, ["a", "b", "c"], fits)["sampled"].nodes()
    assert np.allclose(*(np.array([node[3:] for node in nodes], float) for nodes in (together, apart)), equal_nan=True)


def test_a_saved_model_predicts_the_same(spark, table, tmp_path):
    model = boost(table, ["a", "b", "c"], {"m": ("true", BoostRules(rounds=6, row_sample=0.8))})["m"]
    path = os.path.join(tmp_path, "model")
    model.save(spark, path)
    odd = table.unionByName(spark.createDataFrame([(None, 1.0, 2.0, 0.0, 0), (-1e9, 1e9, 3.5, 0.0, 0)], table.schema))
    wanted, got = (m.transform(odd).orderBy(*odd.columns).collect() for m in (model, BoostedModel.load(spark, path)))
    assert wanted == got and sum(r.prediction is None for r in got) == 1

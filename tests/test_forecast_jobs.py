"""Hand-computed cases of the calendar trees, completed histories, later weather and the CSV export."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from demandcast.models import calendar as cal, covariate, linear
from demandcast.operators import cleaning, requests as req
from demandcast.plans import data, inputs, models
from tests.oracle import assert_same


def test_first_tree_splits_where_means_differ_most():
    cells = pd.DataFrame(0.0, index=range(4), columns=cal.FEATURES)
    cells["zone_id"], cells["rows"], cells["mean"] = [1, 2, 3, 9], [5, 5, 5, 10], [1.0, 2.0, 3.0, 20.0]
    settings = {**cal.TREE_PARAMS, "trees": 1, "step": 1.0, "depth": 1, "row_fraction": 1.0, "feature_fraction": 1.0}
    trees = cal.boost(cells, settings)
    model = cal.BoostedTrees(*[np.array(trees[c].tolist()) for c in ("feature", "threshold", "gain", "value")])
    assert trees["threshold"][1] == [6.0] and model.feature[1][0] == cal.FEATURES.index("zone_id")
    assert np.allclose(model.predict(cells[cal.FEATURES].to_numpy(float)), [2.0, 2.0, 2.0, 20.0])
    few = cal.boost(cells, {**settings, "least_rows": 13})
    assert np.isinf(few["threshold"][1][0])


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    cells = pd.DataFrame(0.0, index=range(600), columns=cal.FEATURES)
    cells["zone_id"], cells["hour_of_day"] = rng.integers(1, 30, 600), rng.integers(0, 24, 600)
    cells["rows"] = 10
    cells["mean"] = np.where((cells["zone_id"] > 15) & (cells["hour_of_day"] > 11), 10.0, 1.0)
    trees = cal.boost(cells, {**cal.TREE_PARAMS, "trees": 60, "step": 0.2})
    model = cal.BoostedTrees(*[np.array(trees[c].tolist()) for c in ("feature", "threshold", "gain", "value")])
    assert np.abs(model.predict(cells[cal.FEATURES].to_numpy(float)) - cells["mean"]).max() < 0.2


def test_complete_history(spark):
    sent = {"a": [1.0, 2.0], "b": [float(k) for k in range(30)], "c": [], "d": [None, 5.0, None], "A": [7.0]}
    df = spark.createDataFrame([(1, sent), (2, None)], "id int, h map<string, array<double>>")
    arrays, lacking = req.complete_history(F.col("h"), ["a", "b", "c", "d", "e"], 4)
    full, none = df.select(lacking.alias("lacking"), *[v.alias(k) for k, v in arrays.items()]).orderBy("id").collect()
    assert tuple(full) == (["c", "e"], [1, 2, 2, 2], [26, 27, 28, 29], [0] * 4, [0, 5, 0, 0], [0] * 4)
    assert tuple(none) == (["a", "b", "c", "d", "e"], *[[0] * 4] * 5)


def test_weather_from(spark):
    hour = dt.datetime(2024, 7, 1)
    rows = [(hour + dt.timedelta(hours=h), float(h)) for h in (-9, -3, 1, 2, 5)]
    weather = spark.createDataFrame(rows, "hour timestamp_ntz, temp double")
    got = cleaning.weather_from(weather, "2024-07-01 00:00:00", 4, ["temp"]).orderBy("hour").collect()
    assert [tuple(r) for r in got] == [(hour + dt.timedelta(hours=h), t) for h, t in enumerate([-3.0, 1.0, 2.0, 2.0])]


def test_csv_export_loses_nothing(spark, small_dir):
    assert_same(data.export_features_csv(spark, small_dir), inputs.feature_table(spark, small_dir).toPandas(), tol=0,
                key=["zone_id", "hour"])


def test_covariate_forecast_has_a_day_per_zone(spark, small_dir):
    out = models.predict_covariate_demand(spark, small_dir).toPandas()
    zones = inputs.feature_table(spark, small_dir).groupBy("zone_id").count().where("count >= 100").toPandas()["zone_id"]
    assert set(out["zone_id"]) == set(zones) and len(out) == 24 * len(zones)
    assert np.isfinite(out["demand"]).all() and out["hour"].min() == pd.Timestamp("2024-07-01")


def test_partial_requests(spark, small_dir):
    out = models.predict_partial_requests(spark, small_dir).toPandas()
    assert len(out) and out["request_id"].is_unique and np.isfinite(out["demand"]).all()
    answered = models.predict_requests(spark, small_dir).where("model_used = 'lstm'").toPandas()["request_id"]
    assert not set(out["request_id"]) & set(answered)


def test_history_window_has_a_row_per_hour(spark):
    """The numbers are made up. Each hour's row follows the asked order, and a feature without an array is 0."""
    sent = spark.createDataFrame([(1, [1.0, None, 3.0], [4.0, 5.0, 6.0])], "id int, temp array<double>, rain array<double>")
    window = req.history_window({c: F.slice(c, -2, 2) for c in ("rain", "temp")}, ["temp", "demand", "rain"])
    assert sent.select(window.alias("w")).first().w == [[None, 0.0, 5.0], [3.0, 0.0, 6.0]]


def _invented_statistics(seed: int, n: int = 400) -> linear.Gram:
    """Statistics of rows with two inputs and an intercept; the output depends on both inputs."""
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=(n, 2)) * [3, 1], np.ones(n)])
    y = x @ [[1.0], [-2.0], [5.0]] + rng.normal(size=(n, 1)) / 10
    return linear.Gram(x.T @ x, x.T @ y, (y * y).sum(axis=0), n)


def test_descent_equals_single_steps():
    g = _invented_statistics(1)
    a, b = g.xtx / g.n, g.xty[:, 0] / g.n
    w = np.array([0, 0, b[-1]])
    for _ in range(70):
        w = w - 0.01 / np.linalg.eigvalsh(a)[-1] * (a @ w - b)
    fit = covariate.DescentFit([np.arange(3)], 3, learning_rate=0.01)
    assert fit(g, 70)[:, 0] == pytest.approx(w)
    assert fit(g, 10**9)[:, 0] == pytest.approx(np.linalg.solve(a, b))


def test_learning_rate_and_batch_size_change_a_fit(spark):
    """One zone whose demand follows the first covariate of the hour to forecast."""
    rng = np.random.default_rng(2)
    values = rng.normal(size=(120, covariate.N_COV))
    rows = [(1, [values[i].tolist()], [values[i + 1].tolist()], [3.0 + float(values[i + 1, 0])],
             "train" if i < 90 else "validation") for i in range(119)]
    windows = spark.createDataFrame(rows, "zone_id int, past array<array<double>>, future array<array<double>>, "
                                          "target array<double>, split string")
    losses = [covariate.train(windows, 1, 1, [1], learning_rate=rate, batch_size=size)["curve"][-1][2]
              for rate, size in ((0.01, 16), (0.01, 64), (0.001, 16))]
    assert losses[0] < losses[1] < losses[2]
    unchecked = covariate.train(windows.where("split = 'train'"), 1, 1, [1])["curve"]
    assert {row[2] for row in unchecked} == {None}, "a training loss is no validation loss"

"""Models: saved bundles reload to the same predictions, and fits beat a constant forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from demandcast.models import calendar as cal
from demandcast.models import linear, seasonal, var as var_model
from demandcast.plans import models
from demandcast.plans.reports import stored_features
from demandcast.session import fresh_path


def _planted_panel(spark):
    rows = []
    start = dt.datetime(2024, 1, 1)
    for zone in (1, 2, 3):
        for i in range(24 * 21):
            t = start + dt.timedelta(hours=i)
            rows.append((zone, t, int(zone * 3 + (5 if 7 <= t.hour <= 9 else 0))))
    return spark.createDataFrame(rows, "zone_id int, hour timestamp_ntz, demand bigint")


def test_calendar_model_roundtrip(spark):
    panel = cal.with_features(_planted_panel(spark))
    path = fresh_path(spark, "test_calendar")
    cal.save(spark, cal.fit(panel, params={"trees": 20, "step": 0.5}), path, {"note": "test"})
    (model, meta), (again, _) = cal.load(spark, path), cal.load(spark, path)
    scored = cal.predict(model, panel)
    assert scored.select("demand_pred").collect() == cal.predict(again, panel).select("demand_pred").collect()
    assert meta["features"] == cal.FEATURES
    rmse = scored.agg(F.sqrt(F.avg((F.col("demand") - F.col("demand_pred")) ** 2))).first()[0]
    assert rmse < 0.1 * panel.agg(F.stddev_pop("demand")).first()[0]


def test_missing_model_path_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        cal.load(spark, fresh_path(spark, "absent"))


def test_seasonal_weekly_only_is_weekday_mean(spark):
    days = pd.date_range("2024-01-01", periods=56, freq="D")
    rng = np.random.default_rng(1)
    y = 10 + days.dayofweek.to_numpy() * 2 + rng.normal(scale=0.5, size=56)
    df = spark.createDataFrame(pd.DataFrame({"zone_id": 1, "ds": days.date, "y": y}))
    coefs = seasonal.fit(df, periods=(seasonal.WEEKLY,), ridge=0.0)
    out = seasonal.forecast(coefs, "2024-03-01", 14, periods=(seasonal.WEEKLY,)).toPandas()
    means = pd.Series(y).groupby(days.dayofweek).mean()
    for _, r in out.iterrows():
        assert r["yhat"] == pytest.approx(means[pd.Timestamp(r["ds"]).dayofweek], abs=1e-6)
        assert r["yhat_upper"] - r["yhat"] == pytest.approx(r["yhat"] - r["yhat_lower"])


def test_var_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(2)
    k, n = 2, 400
    a = np.array([[0.5, 0.1], [-0.2, 0.3]])
    series = np.zeros((n, k))
    for t in range(1, n):
        series[t] = series[t - 1] @ a.T + rng.normal(scale=0.1, size=k)
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(hours=t), [float(v) for v in series[t]]) for t in range(n)]
    df = var_model.positions(spark.createDataFrame(rows, "hour timestamp_ntz, v array<double>"))
    stats = var_model.order_statistics(var_model.regression_rows(df, k, 2), k, 2)
    b, sigma, aic = var_model.fit_order(stats[1], 1, k, 2)
    x = np.column_stack([np.ones(n - 1), series[:-1]])
    ref = np.linalg.lstsq(x, series[1:], rcond=None)[0]
    assert np.allclose(b, ref, atol=1e-9)
    resid = series[1:] - x @ ref
    assert aic == pytest.approx(np.linalg.slogdet(resid.T @ resid / (n - 1))[1] + 2 * (k * k + k) / (n - 1))
    assert np.allclose(b[1:].T, a, atol=0.1)


def test_nowcast_scores_every_hour_with_a_full_window(spark, mid_dir):
    report = {r.split: r.windows for r in models.train_nowcast(spark, mid_dir).collect()}
    assert report["train"] > 0
    feats = stored_features(spark, mid_dir)
    scored = models._nowcast_next_hours(spark, feats, models.nowcast_bundle(spark, mid_dir))
    per_zone = [r["count"] for r in feats.groupBy("zone_id").count().collect()]
    assert scored.where("nowcast is not null").count() == sum(max(0, n - 24) for n in per_zone)


def test_series_without_a_model_is_an_error(spark):
    coefs = spark.createDataFrame([(4, [1.0]), (None, [2.0]), (7, [3.0])], "zone_id int, coef array<double>")
    assert {r.zone_id for r in seasonal.models_of(coefs, [4, None]).collect()} == {4, None}
    with pytest.raises(KeyError, match="5"):
        seasonal.models_of(coefs, [4, 5])
    with pytest.raises(KeyError):
        seasonal.models_of(coefs.where("zone_id > 0"), [None])


def test_trees_score_all_values_as_a_walk_through_them():
    rng = np.random.default_rng(1)
    shape = (50, 63)
    threshold = np.where(rng.random(shape) < 0.2, np.inf, rng.integers(0, 9, shape) + 0.5)
    trees = cal.BoostedTrees(rng.integers(0, 11, shape), threshold, rng.random(shape), rng.random((50, 64)))
    x = rng.integers(0, 20, (300, 11)) / 2
    x[::9, 4] = np.nan
    assert (trees.predict(x) == trees.walk(x)).all()


def test_sums_of_a_design_come_in_small_parts(spark, monkeypatch):
    """Each row that is summed stays small, however wide the design is, and the sums are those of all rows."""
    x, y = np.random.default_rng(2).random((2300, 150)), np.arange(2300.0)
    rows = spark.createDataFrame(pd.DataFrame({"x": list(x), "y": [[v] for v in y]}), "x array<double>, y array<double>")
    sizes, concatenate = [], np.concatenate

    def note_sizes(parts, *args, **kwargs):
        sizes.extend(len(p) for p in parts)
        return concatenate(parts, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(linear.np, "concatenate", note_sizes)
        got = linear.gram(rows, "x", "y", 150, 1)[None]
    assert max(sizes) <= 10_000 and got.n == 2300
    assert np.allclose(got.xtx, x.T @ x) and np.allclose(got.xty[:, 0], x.T @ y)

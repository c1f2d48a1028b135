"""Small hand-built cases for the operators, including the odd rows the rules must handle."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.functions.calendar import full_calendar
from demandcast.functions.holidays import holiday_dates, is_holiday
from demandcast.functions.scores import demand_score, rule_score_long
from demandcast.models import linear
from demandcast.operators import cleaning, evaluation, features, splits

H = dt.datetime


def _panel(spark, rows):
    return spark.createDataFrame(rows, "zone_id int, hour timestamp_ntz, demand bigint")


def test_lags_and_rolling_count_rows(spark):
    p = _panel(spark, [(1, H(2024, 1, 1, 0), 2), (1, H(2024, 1, 1, 1), 4), (1, H(2024, 1, 1, 5), 9)])
    got = features.demand_trends(p).orderBy("hour").collect()
    assert [r["demand_lag_1h"] for r in got] == [None, 2, 4]
    assert [r["demand_rolling_mean_24h"] for r in got] == pytest.approx([2, 3, 5])
    assert got[0]["demand_rolling_std_24h"] is None
    assert got[1]["demand_rolling_std_24h"] == pytest.approx(1.414214, abs=1e-6)
    assert got[2]["demand_rolling_std_24h"] == pytest.approx(3.605551, abs=1e-6)


def test_fill_per_zone_and_global(spark):
    rows = [(1, H(2024, 1, 1, 0), None), (1, H(2024, 1, 1, 1), 2.0), (1, H(2024, 1, 1, 5), 4.0),
            (2, H(2024, 1, 1, 0), None), (2, H(2024, 1, 1, 2), 7.0)]
    df = spark.createDataFrame(rows, "zone_id int, hour timestamp_ntz, v double")
    per_zone = [r["v"] for r in features.fill_per_zone(df, ["v"]).orderBy("zone_id", "hour").collect()]
    table = [r["v"] for r in features.fill_global(df, ["v"]).orderBy("zone_id", "hour").collect()]
    assert per_zone == [2.0, 2.0, 4.0, 7.0, 7.0]
    assert table == [2.0, 2.0, 4.0, 4.0, 7.0]


def test_amount_per_distance_rules(spark):
    df = spark.createDataFrame([(0.0, 0.0), (5.0, 0.0), (0.0, 2.0), (-5.0, 0.0)], "t double, d double")
    got = [r[0] for r in df.select(cleaning.amount_per_distance("t", "d")).collect()]
    assert got[0] is None and got[1] == float("inf") and got[2] == 0.0 and got[3] == float("-inf")


def test_only_both_unknown_ends_dropped(spark):
    df = spark.createDataFrame([(264, 265), (264, 1), (1, 265)], "PULocationID int, DOLocationID int")
    assert df.where(~cleaning.both_ends_unknown()).count() == 2


def test_known_calendar_values(spark):
    df = spark.createDataFrame([(H(2024, 1, 1, 8),), (H(2024, 1, 6, 12),), (H(2024, 1, 5, 18),),
                                (H(2024, 12, 30, 10),)], "hour timestamp_ntz")
    cal = full_calendar("hour")
    got = df.select(*[cal[k].alias(k) for k in ("day_of_week", "is_weekend", "is_rush_hour", "week_of_year",
                                                 "period", "period_live", "is_rush_hour_live")]).collect()
    assert [tuple(r)[:3] for r in got[:3]] == [(0, 0, 1), (5, 1, 0), (4, 0, 1)]
    assert got[3]["week_of_year"] == 1
    assert got[2]["period"] == "afternoon" and got[2]["period_live"] == "evening"
    assert got[0]["is_rush_hour_live"] == 1


def test_holiday_rule_with_observed_days(spark):
    df = spark.createDataFrame([(2021,), (2022,)], "year int")
    dates = {r[0] for r in holiday_dates(df).collect()}
    assert dt.date(2021, 12, 31) in dates            # Saturday 2022-01-01, observed on the Friday
    assert dt.date(2022, 6, 20) in dates             # Sunday June 19, observed on the Monday
    assert dt.date(2021, 6, 18) in dates
    assert dt.date(2022, 11, 24) in dates            # fourth Thursday of November
    day = spark.createDataFrame([(dt.date(2019, 6, 19),)], "d date")
    assert day.select(is_holiday("d")).first()[0] is False


def test_demand_scores(spark):
    df = spark.createDataFrame([(0.0,), (7.44,), (7.46,), (100.0,)], "d double")
    assert [r[0] for r in df.select(demand_score("d")).collect()] == [1, 2, 3, 10]


def test_rule_score_long_terms(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 7, 4, 8, 0), 161), (dt.datetime(2024, 3, 5, 5, 0), 1)],
                               "t timestamp, z int")
    # July 4, 08:00, Thursday, busy zone: 7 + 0.5 + 1.5 + 1 = 10; March, 05:00: 4.
    assert [r[0] for r in df.select(rule_score_long("t", "z")).collect()] == [10, 4]


def test_quantile_split_example(spark):
    df = spark.createDataFrame([(1, H(2024, 1, 1, i)) for i in range(10)], "zone_id int, hour timestamp_ntz")
    got = {r["split"]: r["count"] for r in splits.split_by_quantile(df).groupBy("split").count().collect()}
    assert got == {"train": 8, "validation": 1, "test": 1}


def test_stratified_example(spark):
    rows = [(1, H(2024, 1, 1) + dt.timedelta(hours=i)) for i in range(102)]
    rows += [(2, H(2024, 1, 1) + dt.timedelta(hours=i)) for i in range(103)]
    df = spark.createDataFrame(rows, "zone_id int, hour timestamp_ntz")
    got = {r["zone_id"]: r["count"] for r in
           splits.stratified_sample(df, "zone_id", ["zone_id", "hour"]).groupBy("zone_id").count().collect()}
    assert got == {1: 20, 2: 21}


def test_covariate_window_counts(spark):
    from demandcast.operators.sequences import covariate_windows
    rows = []
    for zone, n in [(1, 47), (2, 48), (3, 50)]:
        rows += [(zone, H(2024, 1, 1) + dt.timedelta(hours=i), float(i)) for i in range(n)]
    df = spark.createDataFrame(rows, "zone_id int, hour timestamp_ntz, demand double")
    win = covariate_windows(df, ["demand"], 24, 24, source=lambda n: F.col(n))
    got = {r["zone_id"]: r["count"] for r in win.groupBy("zone_id").count().collect()}
    assert got == {2: 1, 3: 3}


def test_histogram_single_value(spark):
    df = spark.createDataFrame([("m", 1, H(2024, 1, 1), 2.0, 2.0)] * 3,
                               "model string, zone_id int, hour timestamp_ntz, actual double, predicted double")
    hist = evaluation.residual_histogram(evaluation.residuals(df)).collect()
    assert len(hist) == 1 and hist[0]["count"] == 3


def test_gram_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 4))
    x[:, -1] = 1.0
    coef = np.array([[1.5, -2.0], [0.3, 0.0], [-1.0, 4.0], [2.0, 1.0]])
    y = x @ coef + rng.normal(scale=0.01, size=(500, 2))
    df = spark.createDataFrame([(list(map(float, a)), list(map(float, b))) for a, b in zip(x, y)],
                               "x array<double>, y array<double>").repartition(3)
    g = linear.gram(df, "x", "y", 4, 2)[None]
    w = linear.solve(g, 0.0, np.zeros(4))
    ref = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.allclose(w, ref, atol=1e-8)
    assert g.n == 500

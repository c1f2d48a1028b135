"""Cases worked out by hand for functions and operators, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from demandcast.functions.calendar import full_calendar, live_time_flags
from demandcast.functions.scores import rule_score_short
from demandcast.functions.weather import is_precipitation
from demandcast.operators import evaluation, features, profile, requests, scaling, sequences
from demandcast.sources.schemas import WEATHER_BODY

T = dt.datetime


def hours(n: int, start: dt.datetime = T(2024, 1, 1)) -> list[dt.datetime]:
    return [start + dt.timedelta(hours=i) for i in range(n)]


@pytest.fixture(scope="module")
def feature_row(spark):
    """Feature columns of 200 rows in one zone, with demand 1, 2, ... and weather for the first hour only."""
    at = hours(200)
    panel = spark.createDataFrame(
        [(t, 7, 1, 2.0 * i, 4.0, 0, i) for i, t in enumerate(at, 1)],
        "hour timestamp_ntz, zone_id int, unique_vendors bigint, avg_distance double, total_distance double, "
        "is_holiday int, demand bigint")
    weather = spark.createDataFrame([(at[0], 5.0, 4.0, 3.0, 6.0, 2.0, 0.5, 1)], "hour timestamp_ntz, "
                                    + ", ".join(f"{c} double" for c in features.WEATHER_VALUES) + ", weather_rain int")
    built = features.build_features(panel, weather, ["weather_rain"]).orderBy("hour").collect()
    assert len(built) == 200
    return lambda demand: built[demand - 1]


def test_feature_table_lags(feature_row):
    r = feature_row(200)
    assert [r.lags[f"demand_lag_{k}h"] for k in (1, 3, 24, 168)] == [199, 197, 176, 32]
    assert r.lags["avg_distance_lag_3h"] == 394
    assert r.lags["demand_log_lag_24h"] == pytest.approx(math.log(177))
    assert r.lags["demand_change_1h"] == 1
    assert r.lags["demand_log_change_1h"] == pytest.approx(math.log(201 / 200))
    assert feature_row(1).lags["demand_lag_168h"] == 1, "leading gaps take the first value of the zone"


def test_feature_table_rolling_values(feature_row):
    r = feature_row(200)
    assert r.rolling["demand_rolling_mean_3h"] == 199
    assert r.rolling["demand_rolling_std_3h"] == 1
    assert r.rolling["avg_distance_rolling_mean_6h"] == 395
    assert (r.demand_rolling_min, r.demand_rolling_max, r.demand_rolling_mean) == (33, 200, 116.5)
    # The sample deviation of n values in steps of one is the root of n (n + 1) / 12.
    std = math.sqrt(168 * 169 / 12)
    assert r.demand_rolling_std == pytest.approx(std)
    assert r.demand_zscore == pytest.approx(83.5 / std)
    assert r.demand_minmax == pytest.approx(1)


def test_feature_table_keeps_weather_and_calendar(feature_row):
    first, last = feature_row(1), feature_row(200)
    assert first.weather == last.weather, "weather is carried forward over hours without any"
    assert last.weather["temp"] == 5 and last.conditions == {"weather_rain": 1}
    assert last.hour == T(2024, 1, 9, 7)
    assert (last.calendar["hour_of_day"], last.calendar["day_of_week"], last.calendar["is_rush_hour"]) == (7, 1, 1)
    assert last.demand_log == pytest.approx(math.log(201))


def test_season_and_cyclical_calendar(spark):
    df = spark.createDataFrame([(T(2024, 7, 3, 6),), (T(2024, 12, 2, 18),), (T(2024, 4, 1, 0),)], "hour timestamp_ntz")
    summer, winter, neither = df.select(*[c.alias(k) for k, c in full_calendar("hour").items()]).collect()
    assert [(r.is_summer, r.is_winter) for r in (summer, winter, neither)] == [(1, 0), (0, 1), (0, 0)]
    assert (summer.hour_sin, summer.hour_cos) == pytest.approx((1, 0))
    assert (winter.hour_sin, winter.hour_cos) == pytest.approx((-1, 0))
    assert (summer.day_sin, summer.day_cos) == pytest.approx((math.sin(4 * math.pi / 7), math.cos(4 * math.pi / 7)))


def test_live_time_flags(spark):
    df = spark.createDataFrame([(T(2024, 7, 4, 10),), (T(2024, 7, 6, 17),)], "t timestamp_ntz")
    thursday, saturday = [{k for k, v in r.asDict().items() if v and k not in ("hour_of_day", "day_of_week")}
                          for r in df.select(*[c.alias(k) for k, c in live_time_flags("t").items()]).collect()]
    assert thursday == {"is_holiday", "is_rush_hour", "is_morning", "day_3"}
    assert saturday == {"is_weekend", "is_rush_hour", "is_evening_rush", "is_afternoon", "day_5"}


def test_precipitation_groups(spark):
    df = spark.createDataFrame([(200,), (301,), (500,), (601,), (741,), (800,)], "id int")
    assert [r[0] for r in df.select(is_precipitation("id")).collect()] == [1, 1, 1, 1, 0, 0]


def test_short_range_rule_score(spark):
    """At noon on a Monday the score starts at 4; zone 161 adds 1."""
    rows = [(161, None), (1, {"temp": [5.0], "rain_1h": [0.0, 1.0]}), (1, {"temp": [5.0, 31.0], "is_rush_hour": [0.0, 1.0]}),
            (1, {"rain_1h": [0.0], "is_rush_hour": [1.0, 0.0]})]
    df = spark.createDataFrame([(T(2024, 4, 1, 12), *r) for r in rows],
                               "t timestamp_ntz, zone int, history map<string,array<double>>")
    # 4 + 1; 4 - 0.5 - 1 = 2.5, rounded up; 4 + 0.5 + 1 = 5.5, rounded up; 4.
    assert [r[0] for r in df.select(rule_score_short("t", "zone", "history")).collect()] == [5, 3, 6, 4]


@pytest.fixture(scope="module")
def errors(spark):
    """Residuals of two forecasts: one off by 1, -2 and 3, and one always right but once absent."""
    rows = [("a", 1, T(2023, 1, 1, 5), 4, 3.0), ("a", 1, T(2024, 1, 1, 5), 0, 2.0), ("a", 1, T(2024, 2, 1, 5), 5, 2.0),
            ("b", 1, T(2024, 1, 1, 5), 4, 4.0), ("b", 1, T(2024, 2, 1, 5), 6, 6.0), ("b", 1, T(2024, 3, 1, 5), 6, None)]
    return evaluation.residuals(spark.createDataFrame(
        rows, "model string, zone_id int, hour timestamp_ntz, actual bigint, predicted double"))


def test_regression_metrics(errors):
    a, b = evaluation.regression_metrics(errors).orderBy("model").collect()
    # Squared errors 1 + 4 + 9 over actuals 4, 0 and 5, whose mean is 3 and squared deviations 1 + 9 + 4.
    assert (a.n, a.mse, a.mae) == (3, pytest.approx(14 / 3), 2)
    assert a.rmse == pytest.approx(math.sqrt(14 / 3)) and a.r2 == pytest.approx(0)
    assert a.mape == pytest.approx(100 * (1 / 4 + 3 / 5) / 2), "an actual of zero has no relative error"
    assert (b.n, b.mse, b.r2, b.mape) == (2, 0, 1, 0)


def test_monthly_rmse_pools_years(errors):
    got = {(r.model, r.month): (r.n, r.rmse) for r in evaluation.monthly_rmse(errors).collect()}
    assert got == {("a", 1): (2, pytest.approx(math.sqrt(2.5))), ("a", 2): (1, 3), ("b", 1): (1, 0), ("b", 2): (1, 0)}


def test_error_spread_by_hour(spark):
    rows = [("a", 1, T(2024, 1, k + 1, 5), 0, float(v)) for k, v in enumerate([1, -2, 3, 4, 100])]
    pairs = spark.createDataFrame(rows, "model string, zone_id int, hour timestamp_ntz, actual bigint, predicted double")
    [r] = evaluation.error_by_hour(evaluation.residuals(pairs)).collect()
    assert tuple(r) == ("a", 5, 5, 2, 3, 4, 1, 4, 1)


def test_forecast_summary_and_ranking(errors):
    a, b = evaluation.forecast_summary(errors).orderBy("model").collect()
    assert (a.actual_mean, a.actual_min, a.actual_max, a.predicted_min, a.predicted_max) == (3, 0, 5, 2, 3)
    assert a.predicted_mean == pytest.approx(7 / 3) and a.predicted_std == pytest.approx(math.sqrt(2) / 3)
    assert b.predicted_std == 1
    assert {r.model: r["rank"] for r in evaluation.ranked_comparison(errors).collect()} == {"b": 1, "a": 2}


def test_forecasts_are_aligned_by_key(spark):
    df = spark.createDataFrame([(1, T(2024, 1, 1), 5, 4.0), (2, T(2024, 1, 1), 7, None)],
                               "zone_id int, hour timestamp_ntz, demand bigint, guess double")
    got = evaluation.residuals(evaluation.forecast_pairs(df, {"guess": F.col("guess"), "twice": F.col("demand") * 2}))
    assert {(r.model, r.zone_id): (r.residual, r.abs_error) for r in got.collect()} == {
        ("guess", 1): (1, 1), ("twice", 1): (-5, 5), ("twice", 2): (-7, 7)}


def test_null_profile(spark):
    tables = {"t": spark.createDataFrame([(1, None), (None, None), (3, "x")], "a int, `b.c` string")}
    assert [tuple(r) for r in profile.null_profile(tables).collect()] == [("t", "a", 3, 1, True), ("t", "b.c", 3, 2, True)]


def test_quality_report_counts_bad_rows(spark):
    rows = [(1, T(2024, 1, 1), 3), (1, None, -1), (None, T(2024, 1, 1), None), (99, T(2024, 1, 1), 1), (264, T(2024, 1, 1), 1)]
    table = spark.createDataFrame(rows, "zone_id int, hour timestamp_ntz, demand bigint")
    report = profile.quality_report(table, spark.createDataFrame([(1,)], "LocationID int"))
    assert {r.check: r.failing_rows for r in report.collect()} == {
        "required_columns": 0, "zone_id_integral": 1, "demand_numeric": 1, "demand_non_negative": 1, "hour_parses": 1,
        "zone_known": 2}


def test_zone_stats_round_to_even(spark):
    table = spark.createDataFrame([(1, 0.125), (1, 0.125), (2, 3.0)], "zone_id int, v double")
    one, two = profile.zone_stats(table, ["v"]).orderBy("zone_id").collect()
    assert tuple(one) == (1, "v", 0.12, 0, 0.12, 0.12)
    assert tuple(two) == (2, "v", 3, None, 3, 3)


def test_scaled_values(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (5.0, 5.0), (None, None)], "x double, same double")
    values = {c: F.col(c) for c in df.columns}
    scaler = scaling.fit_minmax(df, values)
    got = [tuple(r) for r in scaling.apply_scaler(df, scaler, values, []).collect()]
    assert got == [(0, 0), (0.5, 0), (1, 0), (None, None)]


def test_nulls_take_the_zone_or_table_mean(spark):
    df = spark.createDataFrame([(1, 2.0, 1.0), (1, None, None), (1, 4.0, 1.0), (2, None, 4.0)],
                               "zone_id int, demand_lag double, temp double")
    out, filled = scaling.impute_mean_frame(df, {c: F.col(c) for c in ("demand_lag", "temp")})
    got = [tuple(r) for r in out.select("zone_id", *[v.alias(k) for k, v in filled.items()]).collect()]
    assert sorted(got, key=str) == [(1, 2, 1), (1, 3, 2), (1, 4, 1), (2, None, 4)]


def test_windows_hold_the_right_rows(spark):
    df = spark.createDataFrame([(1, t, i) for i, t in enumerate(hours(6))] + [(2, T(2024, 1, 1), 9)],
                               "zone_id int, hour timestamp_ntz, demand bigint")
    first, last = sequences.nowcast_windows(df, ["demand"], L=3, H=2).orderBy("end_hour").collect()
    assert (first.inputs, first.target) == ([[0], [1], [2]], [3, 4])
    assert (last.inputs, last.target, last.end_hour) == ([[1], [2], [3]], [4, 5], T(2024, 1, 1, 3))
    [every_second] = sequences.covariate_windows(df, ["demand"], L=3, H=2, stride=2).collect()
    assert (every_second.past, every_second.future, every_second.target) == ([[0], [1], [2]], [[3], [4]], [3, 4])
    [latest] = sequences.latest_windows(df, ["demand"], L=3).collect()
    assert tuple(latest) == (1, T(2024, 1, 1, 5), [[3], [4], [5]])


def stored_response(at: int, temp: float, condition: int) -> str:
    return json.dumps({"data": [{"dt": at, "temp": temp, "feels_like": temp - 1, "wind_speed": 2.0,
                                 "weather": [{"id": condition}]}]})


def test_weather_payloads_and_live_features(spark):
    """A made-up call asks for two hours; one of them was fetched twice, and one response is broken."""
    eight = int(T(2024, 1, 1, 8, tzinfo=dt.timezone.utc).timestamp())
    nine = eight + 3600
    rows = [(1, 10, 5, eight, T(2024, 1, 1, 7), 200, stored_response(eight, 35.0, 500)),
            (2, 10, 5, eight, T(2024, 1, 1, 8), 200, stored_response(eight, 99.0, 800)),
            (3, 10, 5, nine, T(2024, 1, 1, 7), 200, stored_response(nine, 50.0, 800)),
            (4, 11, 5, eight, T(2024, 1, 1, 7), 200, "{broken"),
            (5, 12, 6, eight, T(2024, 1, 1, 7), 503, None),
            (6, 13, 5, eight, T(2024, 1, 1, 7), 200, '{"data": []}')]
    payloads = spark.createDataFrame(rows, "payload_id long, call_id long, zone_id int, requested_dt long, "
                                           "fetched_at timestamp, http_status int, body string")
    parsed = requests.parse_weather_payloads(payloads, WEATHER_BODY)
    seen = {r.payload_id: r for r in parsed.collect()}
    assert [seen[k].parse_error for k in range(1, 7)] == [None, None, None, "bad_json", "http_503", "no_data"]
    assert (seen[1].temp, seen[1].feels_like, seen[1].condition_id, seen[4].temp) == (35, 34, 500, None)

    zones = spark.createDataFrame([(5,)], "zone_id int")
    recent = spark.createDataFrame([(5, T(2024, 1, 1, 9), *map(float, range(2, 8)))], "zone_id int, hour timestamp_ntz, "
                                   + ", ".join(f"{c} double" for c in requests.DEMAND_FALLBACK))
    calls = {r.call_id: r for r in requests.live_features(parsed, zones, recent, length=4).collect()}
    assert [calls[k].error for k in (10, 11, 12, 13)] == [None, "no_weather", "unknown_zone", "no_weather"]
    sent = calls[10].features
    assert set(sent) == set(requests.LIVE_KEYS) and calls[10].timestamp == "2024-01-01 09:00:00"
    assert sent["temp"] == [35, 50, 50, 50], "the earliest fetch counts, and the last hour is repeated"
    assert sent["rain_1h"] == sent["rain_rush_interaction"] == sent["is_cold"] == [1, 0, 0, 0]
    assert sent["zone_hour_interaction"] == [40, 45, 45, 45] and sent["zone_day_interaction"] == [0] * 4
    assert sent["demand_lag_1h"] == [1, 2, 2, 2] and sent["demand_rolling_std_24h"] == [0.2, 6, 6, 6]

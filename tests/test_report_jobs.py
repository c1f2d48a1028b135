"""Profiles, splits and request jobs against their DuckDB statements, and the laws they promise."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from demandcast.plans import reports, requests
from tests.oracle import assert_same, run_sql

CASES = [
    (reports, "load_zones", ["zone_id"]),
    (reports, "orphan_zones", ["zone_id"]),
    (reports, "zone_coverage", None),
    (reports, "cap_outliers", ["zone_id", "ds"]),
    (reports, "describe_daily_demand", ["zone_id"]),
    (reports, "eligible_zones", ["zone_id"]),
    (reports, "zone_demand_map", ["zone_id"]),
    (reports, "top_demand_hours", ["rank"]),
    (reports, "split_by_quantile", ["zone_id", "hour"]),
    (reports, "dataset_summary", ["scope"]),
    (reports, "split_by_position", ["hour"]),
    (reports, "split_by_date", ["zone_id", "ds"]),
    (requests, "validate_requests", ["request_id"]),
    (requests, "route_requests", ["request_id"]),
    (requests, "rule_score_long", ["request_id"]),
]


@pytest.mark.parametrize("module,name,key", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, mid_dir, module, name, key):
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(job(spark, mid_dir), run_sql(mid_dir, sql), key=key)


def test_sample_sizes_are_exact(spark, mid_dir):
    rows = reports.stored_features(spark, mid_dir).count()
    sample = reports.sample_rows(spark, mid_dir)
    assert sample.count() == min(10_000, rows)
    assert sample.select("zone_id", "hour").distinct().count() == sample.count()


def test_sample_is_reproducible(spark, mid_dir):
    a = {tuple(r) for r in reports.sample_rows(spark, mid_dir, n=500).select("zone_id", "hour").collect()}
    b = {tuple(r) for r in reports.sample_rows(spark, mid_dir, n=500).select("zone_id", "hour").collect()}
    assert a == b and len(a) == 500


def test_stratified_counts_round_half_even(spark, mid_dir):
    got = reports.stratified_sample(spark, mid_dir).groupBy("zone_id").count()
    sizes = reports.eligible_zones(spark, mid_dir)
    for r in got.join(sizes, "zone_id").collect():
        assert r["count"] == round(0.2 * r["rows"])


def test_split_random_test_share(spark, mid_dir):
    df = reports.split_random(spark, mid_dir)
    n = df.count()
    assert df.where(F.col("split") == "test").count() == math.ceil(0.2 * n)


def test_window_counts_follow_formula(spark, mid_dir):
    per_zone = {r["zone_id"]: r["rows"] for r in
                reports.stored_features(spark, mid_dir).groupBy("zone_id").agg(F.count("*").alias("rows")).collect()}
    expected = sum(max(0, n - 47) for n in per_zone.values())
    assert reports.nowcast_windows(spark, mid_dir).count() == expected
    assert reports.covariate_windows(spark, mid_dir).count() == expected


def test_residual_histogram_counts_sum_to_rows(spark, mid_dir):
    hist = reports.residual_histogram(spark, mid_dir)
    res = reports.forecast_residuals(spark, mid_dir).groupBy("model").count()
    totals = {r["model"]: r["s"] for r in hist.groupBy("model").agg(F.sum("count").alias("s")).collect()}
    for r in res.collect():
        assert totals[r["model"]] == r["count"]


def test_inverse_scale_restores_demand(spark, mid_dir):
    df = reports.inverse_scale(spark, mid_dir)
    feats = reports.stored_features(spark, mid_dir).select("zone_id", "hour", "demand")
    worst = df.join(feats, ["zone_id", "hour"]).agg(F.max(F.abs(F.col("demand_restored") - F.col("demand")))).first()[0]
    assert worst < 1e-9


def test_standard_scale_train_moments(spark, mid_dir):
    scaled = reports.standard_scale(spark, mid_dir)
    split = reports.split_by_quantile(spark, mid_dir)
    train = scaled.join(split.where(F.col("split") == "train"), ["zone_id", "hour"])
    row = train.agg(F.avg("temp").alias("m"), F.stddev_pop("temp").alias("s")).first()
    assert abs(row["m"]) < 1e-9 and abs(row["s"] - 1) < 1e-9


def test_quality_report_passes(spark, mid_dir):
    checks = {r["check"]: r for r in reports.quality_report(spark, mid_dir).collect()}
    assert len(checks) == 6
    assert checks["required_columns"]["passed"] and checks["demand_non_negative"]["passed"]


def test_history_errors(spark, mid_dir):
    rows = requests.validate_history(spark, mid_dir).collect()
    errors = {r["error"] for r in rows}
    assert None in errors
    for r in rows:
        if r["error"] is None:
            assert r["history_length"] >= 24 and r["n_keys"] >= 33

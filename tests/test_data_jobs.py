"""Data jobs against their DuckDB statements, plus the laws they promise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demandcast.plans import data
from tests.oracle import assert_same, run_sql

KEYED = {
    "hourly_zone_demand": ["zone_id", "hour"],
    "demand_trends": ["zone_id", "hour"],
    "daily_demand": ["zone_id", "ds"],
    "demand_scores": ["zone_id", "hour"],
    "holiday_calendar": ["holiday_date"],
    "merge_backfill": ["zone_id", "hour"],
}


@pytest.mark.parametrize("name", ["union_trip_batches", "clean_trips", "trip_rejects", "hourly_weather",
                                  "hourly_zone_demand", "demand_trends", "daily_demand", "holiday_calendar",
                                  "demand_scores", "merge_backfill"])
def test_matches_sql(spark, mid_dir, name):
    job = getattr(data, name)
    sql = getattr(data, f"{name.upper()}_SQL")
    assert_same(job(spark, mid_dir), run_sql(mid_dir, sql), key=KEYED.get(name))


def test_clean_weather_matches_sql(spark, mid_dir):
    from demandcast.plans.sql import CLEAN_WEATHER_SQL
    assert_same(data.clean_weather(spark, mid_dir), run_sql(mid_dir, CLEAN_WEATHER_SQL))


def test_clean_and_rejects_partition_the_input(spark, mid_dir):
    raw = data.union_trip_batches(spark, mid_dir).count()
    assert data.clean_trips(spark, mid_dir).count() + data.trip_rejects(spark, mid_dir).count() == raw


def test_panel_demand_sums_to_kept_trips(spark, mid_dir):
    panel = data.hourly_zone_demand(spark, mid_dir)
    kept = (data.clean_trips(spark, mid_dir)
            .where(F.col("tpep_pickup_datetime").between("2024-01-01 00:00:00", "2024-07-01 00:00:00")).count())
    assert panel.agg(F.sum("demand")).first()[0] == kept


def test_known_holidays_in_span(spark, mid_dir):
    dates = {r[0].isoformat() for r in data.holiday_calendar(spark, mid_dir).collect()}
    for d in ["2024-01-01", "2024-01-15", "2024-02-19", "2024-05-27", "2024-06-19", "2024-07-04"]:
        assert d in dates

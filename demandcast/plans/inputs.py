"""Inputs shared by the jobs: raw tables of a source folder and the stages derived from them.

Each function takes the session and the folder holding the raw tables and
returns a lazy DataFrame, so a job that chains several stages is still one
plan for Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import cleaning, features, panel as panel_ops
from demandcast.session import use_utc
from demandcast.sources.readers import read_table, read_trip_batches

SPAN_START = "2024-01-01 00:00:00"
SPAN_END = "2024-07-01 00:00:00"


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, source_dir, name)


def raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_trip_batches(spark, source_dir)


def clean_trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned trips for demand counting.

    Which columns the first cleaning step drops does not change which rows
    survive (a dropped column is never tested, a kept one never holds a
    null), so counting jobs use the fixed optional-column list and skip the
    extra null-scan pass over the trips.
    """
    return cleaning.clean_trip_rows(raw_trips(spark, source_dir))


def clean_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_weather(raw(spark, source_dir, "weather_history"))


def hourly_weather(spark: SparkSession, source_dir: str,
                   start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    return cleaning.hourly_weather(clean_weather(spark, source_dir), start, end)


def panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return panel_ops.hourly_zone_demand(clean_trip_rows(spark, source_dir), SPAN_START, SPAN_END)


def condition_columns(weather: DataFrame) -> list[str]:
    return [c for c in weather.columns if c.startswith("weather_") and c != "weather_id"
            and c != "weather_description"]


def feature_bundle(spark: SparkSession, source_dir: str, fill: str = "zone") -> tuple[DataFrame, list[str]]:
    """The feature table and the names of its condition flags."""
    weather = hourly_weather(spark, source_dir)
    conditions = condition_columns(weather)
    one_per_hour = cleaning.one_weather_row_per_hour(weather)
    return features.build_features(panel(spark, source_dir), one_per_hour, conditions, fill=fill), conditions


def feature_table(spark: SparkSession, source_dir: str, fill: str = "zone") -> DataFrame:
    """The feature table: panel joined to one weather row per hour, windows, then the gap fill."""
    return feature_bundle(spark, source_dir, fill)[0]

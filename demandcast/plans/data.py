"""Data jobs: trip and weather cleaning, the demand panel, the feature table and its series.

Each public function of ``(spark, source_dir)`` is one named job. The
``*_SQL`` constants state the same result in DuckDB SQL over the raw
tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.calendar import full_calendar
from demandcast.functions.holidays import holiday_dates
from demandcast.functions.scores import demand_score, score_category
from demandcast.operators import cleaning, features as feature_ops, panel as panel_ops
from demandcast.operators.requests import parse_request_time
from demandcast.operators.panel_table import PanelTable
from demandcast.plans import inputs
from demandcast.plans.sql import CLEAN_TRIP_ROWS_SQL, CLEAN_WEATHER_SQL, PANEL_SQL, TRIP_UNION_SQL, holiday_sql
from demandcast.session import fresh_path, materialize
from demandcast.sources.readers import canonical_trip_columns, read_csv
from demandcast.sources.writers import write_table


def union_trip_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip batch as one raw table, columns matched by name, nothing dropped."""
    return inputs.raw_trips(spark, source_dir)


UNION_TRIP_BATCHES_SQL = TRIP_UNION_SQL


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean all trip batches and write the cleaned trip table; returns the written table.

    The columns dropped for holding nulls are decided over the whole union
    by one aggregate before any row filter.
    """
    cleaned = cleaning.clean_trips(inputs.raw_trips(spark, source_dir))
    return materialize(cleaned, spark, "clean_trips")


CLEAN_TRIPS_SQL = f"""
SELECT VendorID::INT AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
       PULocationID::INT AS PULocationID, DOLocationID::INT AS DOLocationID,
       CASE WHEN trip_distance = 0 THEN CASE WHEN total_amount > 0 THEN 'Infinity'::DOUBLE
            ELSE '-Infinity'::DOUBLE END ELSE total_amount / trip_distance END AS dist_avg_amt,
       ({holiday_sql('tpep_pickup_datetime::DATE')}) OR isodow(tpep_pickup_datetime) >= 6
         AS is_holiday_or_weekend
FROM ({CLEAN_TRIP_ROWS_SQL}) c
"""


def trip_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips removed by cleaning, with the first rule that removed each; written as a quarantine."""
    rejected = cleaning.trip_rejects(inputs.raw_trips(spark, source_dir))
    return materialize(rejected, spark, "trip_rejects")


TRIP_REJECTS_SQL = f"""
SELECT VendorID::INT AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID::INT AS RatecodeID, store_and_fwd_flag, PULocationID::INT AS PULocationID,
       DOLocationID::INT AS DOLocationID, payment_type::INT AS payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
       CASE WHEN PULocationID IN (264, 265) AND DOLocationID IN (264, 265) THEN 'both_zones_unknown'
            WHEN total_amount = 0 AND trip_distance = 0 THEN 'zero_over_zero'
            ELSE 'before_2023_12_31' END AS reject_reason
FROM ({TRIP_UNION_SQL}) u
WHERE (PULocationID IN (264, 265) AND DOLocationID IN (264, 265))
   OR (total_amount = 0 AND trip_distance = 0)
   OR tpep_pickup_datetime < TIMESTAMP '2023-12-31 00:00:00'
"""


def clean_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the hourly weather export and write it; returns the written table."""
    return materialize(inputs.clean_weather(spark, source_dir), spark, "clean_weather")


def hourly_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned weather in the span with its hour and one 0/1 column per condition."""
    return inputs.hourly_weather(spark, source_dir)


def _hourly_weather_sql(levels: list[str]) -> str:
    flags = ", ".join(f"CASE WHEN weather_main = '{lv}' THEN 1 ELSE 0 END AS weather_{lv}" for lv in levels)
    return f"""
SELECT date_trunc('hour', dt_iso) AS hour, dt_iso, temp, feels_like, temp_min, temp_max, wind_speed, rain_1h,
       weather_id, weather_description, {flags}
FROM ({CLEAN_WEATHER_SQL}) w
WHERE dt_iso BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-07-01 00:00:00'
"""


# Condition levels present in the weather export.
WEATHER_LEVELS = ["Clear", "Clouds", "Drizzle", "Fog", "Haze", "Mist", "Rain", "Snow", "Thunderstorm"]
HOURLY_WEATHER_SQL = _hourly_weather_sql(WEATHER_LEVELS)


def hourly_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sparse hourly demand panel per pickup zone."""
    return inputs.panel(spark, source_dir)


HOURLY_ZONE_DEMAND_SQL = PANEL_SQL


def merge_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the late-reported trips into the written panel; returns every zone-hour that they change."""
    table = PanelTable(spark, fresh_path(spark, "panel_table"))
    for batch in ("trip_records", "trip_backfill"):
        trips = canonical_trip_columns(inputs.raw(spark, source_dir, batch))
        table.merge(batch, cleaning.clean_trip_rows(trips))
    return table.changes("trip_backfill")


MERGE_BACKFILL_SQL = f"""
WITH late AS (
  SELECT PULocationID::INT AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS hour, count(VendorID) AS late
  FROM trip_backfill
  WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-07-01 00:00:00'
    AND NOT (PULocationID IN (264, 265) AND DOLocationID IN (264, 265))
    AND NOT (total_amount = 0 AND trip_distance = 0)
  GROUP BY 1, 2
)
SELECT zone_id, hour, CASE WHEN demand = late THEN 'added' ELSE 'changed' END AS change,
       nullif(demand - late, 0)::BIGINT AS demand_before, demand::BIGINT AS demand_after, unique_vendors, avg_distance,
       total_distance
FROM late JOIN ({PANEL_SQL}) p USING (zone_id, hour)
"""


def demand_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand per zone and hour beside the previous panel row and the trailing 24-row mean and spread."""
    return feature_ops.demand_trends(inputs.panel(spark, source_dir))


DEMAND_TRENDS_SQL = f"""
SELECT zone_id, hour, demand, hour(hour)::INT AS hour_of_day, (isodow(hour) - 1)::INT AS day_of_week,
       lag(demand) OVER w AS demand_lag_1h, demand - lag(demand) OVER w AS demand_change_1h,
       avg(demand) OVER w24 AS demand_rolling_mean_24h, stddev_samp(demand) OVER w24 AS demand_rolling_std_24h
FROM ({PANEL_SQL}) p
WINDOW w AS (PARTITION BY zone_id ORDER BY hour),
       w24 AS (PARTITION BY zone_id ORDER BY hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
"""


def build_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the hourly feature table per zone, gaps filled per zone, and write it."""
    return materialize(inputs.feature_table(spark, source_dir), spark, "features")


def export_features_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the feature table as CSV files with a header; returns what the files hold."""
    features, conditions = inputs.feature_bundle(spark, source_dir)
    flat = feature_ops.flatten_maps(features, conditions)
    text = flat.withColumn("hour", F.date_format("hour", "yyyy-MM-dd HH:mm:ss"))
    path = write_table(text, fresh_path(spark, "features_csv"), fmt="csv")
    return feature_ops.rebuild_features(read_csv(spark, path))


def fill_gaps_global(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table with the table-wide gap fill in (zone_id, hour) order."""
    return inputs.feature_table(spark, source_dir, fill="global")


def daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily demand per zone and for the whole city (zone_id null)."""
    return panel_ops.daily_demand(inputs.panel(spark, source_dir))


DAILY_DEMAND_SQL = f"""
SELECT zone_id, hour::DATE AS ds, sum(demand)::DOUBLE AS y FROM ({PANEL_SQL}) p GROUP BY 1, 2
UNION ALL
SELECT NULL::INT AS zone_id, hour::DATE AS ds, sum(demand)::DOUBLE AS y FROM ({PANEL_SQL}) p GROUP BY 2
"""


def city_hourly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """One city-wide row per hour with the eight variables of the vector autoregression."""
    return panel_ops.city_hourly_series(inputs.feature_table(spark, source_dir))


def holiday_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holiday dates, with observed days, inside every year the jobs look up."""
    year = F.col("y")
    trips = inputs.raw_trips(spark, source_dir).select(F.year("tpep_pickup_datetime").alias("y"))
    payloads = inputs.raw(spark, source_dir, "weather_payloads").select(
        F.year(F.timestamp_seconds("requested_dt")).alias("y"))
    requests = inputs.raw(spark, source_dir, "forecast_requests").select(
        F.year(parse_request_time("timestamp")).alias("y"))
    years = trips.union(payloads).union(requests).where(year.isNotNull()).distinct()
    return holiday_dates(years, "y")


HOLIDAY_CALENDAR_SQL = f"""
WITH years AS (
  SELECT DISTINCT y FROM (
    SELECT year(tpep_pickup_datetime) AS y FROM trip_records
    UNION ALL SELECT year(tpep_pickup_datetime) FROM trip_backfill
    UNION ALL SELECT year(to_timestamp(requested_dt) AT TIME ZONE 'UTC') FROM weather_payloads
    UNION ALL SELECT year(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) FROM forecast_requests
      WHERE regexp_full_match("timestamp", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
  ) WHERE y IS NOT NULL
), days AS (
  SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS d
  FROM years
)
SELECT d AS holiday_date FROM days WHERE {holiday_sql('d')}
"""


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar feature, under both profiles, for each distinct panel hour."""
    hours = inputs.panel(spark, source_dir).select("hour").distinct()
    return hours.select("hour", *[v.alias(k) for k, v in full_calendar("hour").items()])


def demand_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each zone-hour's demand as the 1-10 score and five-level category users see."""
    p = inputs.panel(spark, source_dir)
    return p.select("zone_id", "hour", "demand", demand_score("demand").alias("score")).withColumn(
        "category", score_category("score"))


DEMAND_SCORES_SQL = f"""
SELECT zone_id, hour, demand, score,
       CASE WHEN score <= 2 THEN 'Very Low' WHEN score <= 4 THEN 'Low' WHEN score <= 6 THEN 'Moderate'
            WHEN score <= 8 THEN 'High' ELSE 'Very High' END AS category
FROM (
  SELECT zone_id, hour, demand,
         least(greatest(floor(floor(demand * 10.0 + 0.5) / 10.0 / 3.0 + 0.5), 1), 10)::INT AS score
  FROM ({PANEL_SQL}) p
) s
"""

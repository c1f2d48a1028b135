"""Shared pieces of the check SQL that tests run in DuckDB beside each job.

Each job module holds its own SQL constant; these helpers only spell out
rules that several of them repeat, such as the holiday calendar.
"""

from __future__ import annotations


def holiday_sql(d: str) -> str:
    """DuckDB boolean expression: the DATE expression ``d`` is a holiday or observed day."""
    def fixed(x: str) -> str:
        return (f"((month({x})=1 AND day({x})=1) OR (month({x})=6 AND day({x})=19 AND year({x})>=2021) "
                f"OR (month({x})=7 AND day({x})=4) OR (month({x})=11 AND day({x})=11) "
                f"OR (month({x})=12 AND day({x})=25))")
    wd = f"(isodow({d})-1)"
    floating = (f"((month({d})=1 AND {wd}=0 AND day({d}) BETWEEN 15 AND 21) "
                f"OR (month({d})=2 AND {wd}=0 AND day({d}) BETWEEN 15 AND 21) "
                f"OR (month({d})=5 AND {wd}=0 AND day({d}) >= 25) "
                f"OR (month({d})=9 AND {wd}=0 AND day({d}) <= 7) "
                f"OR (month({d})=10 AND {wd}=0 AND day({d}) BETWEEN 8 AND 14) "
                f"OR (month({d})=11 AND {wd}=3 AND day({d}) BETWEEN 22 AND 28))")
    observed = (f"(({wd}=4 AND {fixed(f'(({d}) + INTERVAL 1 DAY)::DATE')}) "
                f"OR ({wd}=0 AND {fixed(f'(({d}) - INTERVAL 1 DAY)::DATE')}))")
    return f"({fixed(d)} OR {floating} OR {observed})"


# The two trip batches as one table, ids widened to BIGINT.
TRIP_UNION_SQL = """
SELECT VendorID::BIGINT AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       passenger_count::DOUBLE AS passenger_count, trip_distance, RatecodeID::BIGINT AS RatecodeID,
       store_and_fwd_flag, PULocationID::BIGINT AS PULocationID, DOLocationID::BIGINT AS DOLocationID,
       payment_type::BIGINT AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
FROM trip_records
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee AS Airport_fee
FROM trip_backfill
"""

# Row rules of trip cleaning over the union.
CLEAN_TRIP_ROWS_SQL = f"""
SELECT * FROM ({TRIP_UNION_SQL}) u
WHERE NOT (PULocationID IN (264, 265) AND DOLocationID IN (264, 265))
  AND NOT (total_amount = 0 AND trip_distance = 0)
  AND tpep_pickup_datetime >= TIMESTAMP '2023-12-31 00:00:00'
"""

# The hourly demand panel.
PANEL_SQL = f"""
SELECT zone_id, hour, demand, demand AS trip_count, unique_vendors, avg_distance, total_distance,
       CASE WHEN {holiday_sql('hour::DATE')} THEN 1 ELSE 0 END AS is_holiday
FROM (
  SELECT PULocationID::INT AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS hour,
         count(VendorID) AS demand, count(DISTINCT VendorID) AS unique_vendors,
         avg(trip_distance) AS avg_distance, coalesce(sum(trip_distance), 0) AS total_distance
  FROM ({CLEAN_TRIP_ROWS_SQL}) c
  WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-07-01 00:00:00'
    AND PULocationID IS NOT NULL
  GROUP BY 1, 2
) p
"""

# Weather cleaned: UTC wall clock from the offset text, ten columns, amounts filled with 0.
CLEAN_WEATHER_SQL = """
SELECT * FROM (
  SELECT (strptime(replace(dt_iso, ' UTC', ''), '%Y-%m-%d %H:%M:%S %z') AT TIME ZONE 'UTC') AS dt_iso,
         coalesce(temp, 0) AS temp, coalesce(feels_like, 0) AS feels_like, coalesce(temp_min, 0) AS temp_min,
         coalesce(temp_max, 0) AS temp_max, coalesce(wind_speed, 0) AS wind_speed,
         coalesce(rain_1h, 0) AS rain_1h, coalesce(weather_id, 0) AS weather_id, weather_main,
         weather_description
  FROM weather_history
) w
WHERE dt_iso >= TIMESTAMP '2002-12-31 00:00:00' AND dt_iso < TIMESTAMP '2026-01-01 00:00:00'
"""

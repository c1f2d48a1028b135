"""The hourly demand panel per zone, and the daily and city series built from it.

The panel is the one place where trip volume is reduced: every later step
works on at most one row per zone and hour, so the trip scan and this
aggregate carry the cost of the whole pipeline. Spark splits the aggregate
into a map-side partial step and a final step, so a hot pickup zone is
combined before the shuffle and its hours spread over many reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import floor_hour
from demandcast.functions.holidays import holiday_flag

SPAN_START = "2024-01-01 00:00:00"
SPAN_END = "2024-07-01 00:00:00"


def vendor_counts(trips: DataFrame, start: str = SPAN_START, end: str = SPAN_END,
                  time_col: str = "tpep_pickup_datetime", zone_col: str = "PULocationID") -> DataFrame:
    """Trips in ``[start, end]`` per zone, hour and vendor, with their distances: sums that add up over batches.

    The filter is on the raw pickup time so it reaches the Parquet scan.
    """
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    kept = (trips.where((F.col(time_col) >= lo) & (F.col(time_col) <= hi) & F.col(zone_col).isNotNull())
            .select(F.col(zone_col).cast("int").alias("zone_id"),
                    floor_hour(F.col(time_col)).alias("hour"),
                    F.col("VendorID").cast("long").alias("vendor"),
                    F.col("trip_distance").alias("distance")))
    return kept.groupBy("zone_id", "hour", "vendor").agg(
        F.count("vendor").alias("demand"), F.count("distance").alias("measured"), F.sum("distance").alias("distance"))


def panel_of_counts(counts: DataFrame) -> DataFrame:
    """The panel of vendor counts with one row per zone, hour and vendor."""
    agg = counts.groupBy("zone_id", "hour").agg(
        F.sum("demand").alias("demand"),
        F.count("vendor").alias("unique_vendors"),
        F.try_divide(F.sum("distance"), F.sum("measured")).alias("avg_distance"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("total_distance"),
    )
    return agg.select(
        "zone_id", "hour", "demand", F.col("demand").alias("trip_count"), "unique_vendors",
        "avg_distance", "total_distance", holiday_flag("hour").alias("is_holiday"),
    )


def hourly_zone_demand(trips: DataFrame, start: str = SPAN_START, end: str = SPAN_END,
                       time_col: str = "tpep_pickup_datetime", zone_col: str = "PULocationID") -> DataFrame:
    """One row per (zone_id, hour) with at least one trip in ``[start, end]``.

    ``demand`` and ``trip_count`` count non-null vendors. Trips are first
    reduced to one row per zone, hour and vendor, so only plain sums and
    counts touch them and the second shuffle carries a few rows per hour. The holiday flag is
    derived from the hour after aggregating, so it costs one expression per
    panel row, not per trip.
    """
    return panel_of_counts(vendor_counts(trips, start, end, time_col, zone_col))


def daily_demand(panel: DataFrame) -> DataFrame:
    """Daily demand per zone plus one city row per day (zone_id null), as ``(zone_id, ds, y)``.

    A rollup over the zone: one shuffle computes both levels.
    """
    daily = panel.select("zone_id", F.to_date("hour").alias("ds"), "demand")
    out = daily.rollup("ds", "zone_id").agg(F.sum("demand").cast("double").alias("y"),
                                            F.grouping_id().alias("g"))
    return out.where(F.col("ds").isNotNull()).select("zone_id", "ds", "y")


def city_hourly_series(features: DataFrame) -> DataFrame:
    """One city row per hour with the eight variables of the vector autoregression."""
    return (features.groupBy("hour").agg(
        F.sum("demand").cast("double").alias("demand"),
        F.avg(F.col("weather")["temp"]).alias("temp"),
        F.avg(F.col("weather")["feels_like"]).alias("feels_like"),
        F.avg(F.col("weather")["wind_speed"]).alias("wind_speed"),
        F.avg(F.col("weather")["rain_1h"]).alias("rain_1h"),
        F.sum("total_distance").alias("total_distance"),
        F.count("zone_id").alias("unique_pickup_locs"),
    ).select("hour", "demand", "temp", "feels_like", "wind_speed", "rain_1h",
             F.try_divide(F.col("total_distance"), F.col("demand")).alias("avg_distance"),
             "total_distance", "unique_pickup_locs"))

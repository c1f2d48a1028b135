"""Fixed schemas of the raw tables. No job infers a schema from the data."""

from __future__ import annotations

from pyspark.sql import types as T

_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
          "improvement_surcharge", "total_amount", "congestion_surcharge"]


def _trip_schema(id_type: T.DataType, passenger_type: T.DataType, airport_fee_name: str) -> T.StructType:
    return T.StructType([
        T.StructField("VendorID", id_type),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", passenger_type),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", id_type),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", id_type),
        T.StructField("DOLocationID", id_type),
        T.StructField("payment_type", id_type),
        *[T.StructField(name, T.DoubleType()) for name in _MONEY],
        T.StructField(airport_fee_name, T.DoubleType()),
    ])


# Current trip layout: INT ids and codes.
TRIP_RECORDS = _trip_schema(T.IntegerType(), T.IntegerType(), "Airport_fee")
# Older layout of late-reported batches: BIGINT ids, DOUBLE passenger count.
TRIP_BACKFILL = _trip_schema(T.LongType(), T.DoubleType(), "airport_fee")

# Column order and spelling of the unioned trip table.
TRIP_COLUMNS = [f.name for f in TRIP_RECORDS.fields]

WEATHER_HISTORY = T.StructType([
    T.StructField("dt", T.LongType()),
    T.StructField("dt_iso", T.StringType()),
    T.StructField("timezone", T.IntegerType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("visibility", T.IntegerType()),
    T.StructField("dew_point", T.DoubleType()),
    T.StructField("feels_like", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("pressure", T.IntegerType()),
    T.StructField("sea_level", T.DoubleType()),
    T.StructField("grnd_level", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_deg", T.IntegerType()),
    T.StructField("wind_gust", T.DoubleType()),
    T.StructField("rain_1h", T.DoubleType()),
    T.StructField("rain_3h", T.DoubleType()),
    T.StructField("snow_1h", T.DoubleType()),
    T.StructField("snow_3h", T.DoubleType()),
    T.StructField("clouds_all", T.IntegerType()),
    T.StructField("weather_id", T.IntegerType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_description", T.StringType()),
    T.StructField("weather_icon", T.StringType()),
])

ZONE_LOOKUP = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

ZONE_POINTS = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("Latitude", T.StringType()),
    T.StructField("Longitude", T.StringType()),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("call_id", T.LongType()),
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("requested_dt", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("historical_features", T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))),
])

# Body of one stored weather API response.
WEATHER_CONDITION = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("main", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("icon", T.StringType()),
])

WEATHER_BODY = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("timezone_offset", T.IntegerType()),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("dt", T.LongType()),
        T.StructField("sunrise", T.LongType()),
        T.StructField("sunset", T.LongType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("dew_point", T.DoubleType()),
        T.StructField("uvi", T.DoubleType()),
        T.StructField("clouds", T.IntegerType()),
        T.StructField("visibility", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_deg", T.IntegerType()),
        T.StructField("weather", T.ArrayType(WEATHER_CONDITION)),
    ]))),
])

RAW_TABLES = {
    "trip_records": TRIP_RECORDS,
    "trip_backfill": TRIP_BACKFILL,
    "weather_history": WEATHER_HISTORY,
    "zone_lookup": ZONE_LOOKUP,
    "zone_points": ZONE_POINTS,
    "weather_payloads": WEATHER_PAYLOADS,
    "forecast_requests": FORECAST_REQUESTS,
}

"""Cleaning of raw trips and weather.

Trip cleaning applies, in order: drop columns that hold a null anywhere,
drop the payment columns, add the amount per mile, drop trips with both
ends in the unknown-zone codes, drop rows holding a null (the 0/0 trips),
drop the total, keep pickups from a lower bound, and add the
holiday-or-weekend flag. ``trip_rejects`` gives the rows removed, with the
first rule that removed them, so the two outputs partition the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import floor_hour
from demandcast.functions.holidays import is_holiday
from demandcast.functions.weather import parse_offset_time

UNKNOWN_ZONES = [264, 265]
PAYMENT_COLUMNS = ["payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                   "improvement_surcharge"]
# Columns a trip may lack: a whole optional block is null together.
OPTIONAL_TRIP_COLUMNS = ["passenger_count", "RatecodeID", "store_and_fwd_flag", "congestion_surcharge",
                         "Airport_fee"]
ID_COLUMNS = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID", "payment_type"]
TRIP_LOWER_BOUND = "2023-12-31 00:00:00"
WEATHER_KEEP = ["dt_iso", "temp", "feels_like", "temp_min", "temp_max", "wind_speed", "rain_1h",
                "weather_id", "weather_main", "weather_description"]
WEATHER_RANGE = ("2002-12-31 00:00:00", "2026-01-01 00:00:00")


def columns_with_nulls(df: DataFrame) -> list[str]:
    """Names of the columns that hold at least one null, decided by one aggregate pass."""
    row = df.agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in df.columns]).first()
    return [c for c in df.columns if row[c]]


def drop_null_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop every column holding a null; ``columns`` fixes the list instead of scanning."""
    drop = columns_with_nulls(df) if columns is None else [c for c in columns if c in df.columns]
    return df.drop(*drop)


def amount_per_distance(total: Column | str = "total_amount", distance: Column | str = "trip_distance") -> Column:
    """Total over distance: 0/0 is null and x/0 is +/- infinity by the sign of x."""
    t = F.col(total) if isinstance(total, str) else total
    d = F.col(distance) if isinstance(distance, str) else distance
    return (F.when(d == 0, F.when(t > 0, F.lit(float("inf"))).when(t < 0, F.lit(float("-inf"))))
            .otherwise(F.try_divide(t, d)))


def both_ends_unknown(pu: str = "PULocationID", do: str = "DOLocationID") -> Column:
    return F.coalesce(F.col(pu).isin(*UNKNOWN_ZONES) & F.col(do).isin(*UNKNOWN_ZONES), F.lit(False))


def cast_ids(df: DataFrame) -> DataFrame:
    """Ids and codes as INT, the type of the current trip layout."""
    return df.withColumns({c: F.col(c).cast("int") for c in ID_COLUMNS if c in df.columns})


def clean_trips(raw: DataFrame, null_columns: list[str] | None = None,
                lower_bound: str = TRIP_LOWER_BOUND) -> DataFrame:
    """Cleaned trips, one row per surviving raw row (repeats kept).

    ``null_columns`` is the list of columns to drop in the first step. When
    it is None the list is decided over the whole input by one aggregate,
    before any row filter, as the rule requires.
    """
    df = cast_ids(raw)
    df = drop_null_columns(df, null_columns)
    df = df.drop(*PAYMENT_COLUMNS)
    df = df.withColumn("dist_avg_amt", amount_per_distance())
    df = df.where(~both_ends_unknown())
    df = df.where(_all_not_null(df.columns))
    df = df.drop("total_amount")
    df = df.where(F.col("tpep_pickup_datetime") >= F.lit(lower_bound).cast("timestamp_ntz"))
    pickup_date = F.to_date("tpep_pickup_datetime")
    return df.withColumn("is_holiday_or_weekend",
                         F.coalesce(is_holiday(pickup_date), F.lit(False)) | (F.weekday(pickup_date) >= 5))


def _all_not_null(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def reject_reason(lower_bound: str = TRIP_LOWER_BOUND) -> Column:
    """The first cleaning rule a raw trip fails, or null when it is kept."""
    zero_over_zero = (F.col("total_amount") == 0) & (F.col("trip_distance") == 0)
    return (F.when(both_ends_unknown(), F.lit("both_zones_unknown"))
            .when(F.coalesce(zero_over_zero, F.lit(False)), F.lit("zero_over_zero"))
            .when(F.coalesce(F.col("tpep_pickup_datetime") < F.lit(lower_bound).cast("timestamp_ntz"),
                             F.lit(True)), F.lit("before_2023_12_31")))


def trip_rejects(raw: DataFrame, lower_bound: str = TRIP_LOWER_BOUND) -> DataFrame:
    """Raw trips that cleaning removes, with raw values and ``reject_reason``."""
    df = cast_ids(raw).withColumn("passenger_count", F.col("passenger_count").cast("double"))
    return df.withColumn("reject_reason", reject_reason(lower_bound)).where(F.col("reject_reason").isNotNull())


def clean_trip_rows(raw: DataFrame, lower_bound: str = TRIP_LOWER_BOUND) -> DataFrame:
    """Row rules of trip cleaning with the fixed optional columns dropped.

    For inputs seen in pieces, such as a stream of files, where the columns
    holding nulls cannot be known in advance.
    """
    return clean_trips(raw, null_columns=OPTIONAL_TRIP_COLUMNS, lower_bound=lower_bound)


def clean_weather(raw: DataFrame, time_range: tuple[str, str] = WEATHER_RANGE) -> DataFrame:
    """Parsed UTC time, the ten model columns, missing amounts as 0, rows in the range."""
    df = raw.withColumn("dt_iso", parse_offset_time("dt_iso")).select(*WEATHER_KEEP)
    numeric = [c for c, t in df.dtypes if t in ("double", "int", "bigint", "float")]
    df = df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(t)) for c, t in df.dtypes if c in numeric})
    lo, hi = time_range
    return df.where((F.col("dt_iso") >= F.lit(lo).cast("timestamp_ntz"))
                    & (F.col("dt_iso") < F.lit(hi).cast("timestamp_ntz")))


def distinct_levels(df: DataFrame, col: str, max_levels: int = 1000) -> list[str]:
    """Sorted distinct non-null values of a categorical column, with a size check."""
    rows = df.select(col).where(F.col(col).isNotNull()).distinct().limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"{col} has more than {max_levels} levels")
    return sorted(r[0] for r in rows)


def one_hot(df: DataFrame, col: str, prefix: str | None = None, levels: list[str] | None = None) -> DataFrame:
    """Replace ``col`` with one 0/1 INT column per level, levels sorted, none dropped.

    A null value gives zeros everywhere. ``levels`` fixes the level list;
    otherwise the distinct values are read from the data.
    """
    levels = distinct_levels(df, col) if levels is None else sorted(levels)
    prefix = col if prefix is None else prefix
    flags = {f"{prefix}_{lv}": F.coalesce((F.col(col) == F.lit(lv)).cast("int"), F.lit(0)) for lv in levels}
    return df.withColumns(flags).drop(col)


def hourly_weather(clean: DataFrame, start: str = "2024-01-01 00:00:00", end: str = "2024-07-01 00:00:00",
                   levels: list[str] | None = None) -> DataFrame:
    """Weather rows in ``[start, end]`` with their hour and one flag column per condition."""
    df = clean.where(F.col("dt_iso").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))
    df = df.select(floor_hour("dt_iso").alias("hour"), *clean.columns)
    return one_hot(df, "weather_main", "weather", levels)


def one_weather_row_per_hour(hourly: DataFrame) -> DataFrame:
    """Keep one weather row per hour: the lowest weather_id, ties broken by every other column."""
    others = [c for c in hourly.columns if c not in ("hour", "weather_id")]
    best = F.min(F.struct(F.col("weather_id"), *[F.col(c) for c in others])).alias("w")
    return hourly.groupBy("hour").agg(best).select("hour", "w.*").select(*hourly.columns)


def weather_from(weather: DataFrame, start: str, hours: int, columns: list[str]) -> DataFrame:
    """``columns`` of ``weather`` for each of the ``hours`` from ``start`` on.

    An hour without weather takes that of the latest earlier hour, also from before ``start``. ``weather`` has one
    row per hour at most. Only its last row before ``start`` and those of the asked hours are put in order.
    """
    first = F.lit(start).cast("timestamp_ntz")
    step = F.expr("INTERVAL '1' HOUR")
    grid = weather.sparkSession.range(hours).select((first + step * F.col("id")).alias("hour"), F.lit(True).alias("asked"))
    values = F.struct(*columns).alias("values")
    earlier = weather.where(F.col("hour") < first).agg(F.max("hour").alias("hour"), F.max_by(values, "hour").alias("values"))
    known = weather.where(F.col("hour") >= first).select("hour", values)
    rows = grid.join(known, "hour", "left").unionByName(earlier, allowMissingColumns=True)
    latest = F.last("values", ignorenulls=True).over(Window.orderBy(F.col("hour").asc_nulls_first()))
    return rows.select("hour", "asked", latest.alias("values")).where("asked").select("hour", "values.*")

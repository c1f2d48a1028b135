"""Window features of the panel and the wide feature table.

All offsets count a zone's rows in hour order, not hours: the panel is
sparse, so ``lag 24`` is 24 rows back. Every window shares one key, so
Spark plans one exchange by zone and one sort, and evaluates all frames of
a layer in one ``Window`` operator. Parallelism follows the zone count, and
a zone holds at most one row per hour, so a hot zone does not make a hot
task here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import day_of_week, hour_of_day, training_calendar

LAGS = [1, 3, 24, 168]
ROLLING = [3, 6, 12, 24]
LONG_WINDOW = 168
LAGGED = ["demand", "demand_log", "avg_distance"]
WEATHER_VALUES = ["temp", "feels_like", "temp_min", "temp_max", "wind_speed", "rain_1h"]
CALENDAR_KEYS = ["hour_of_day", "day_of_week", "month", "day_of_month", "week_of_year", "is_weekend",
                 "is_rush_hour", "period_night", "period_morning", "period_afternoon", "period_evening"]
LAG_KEYS = [f"{c}_lag_{k}h" for c in LAGGED for k in LAGS] + ["demand_change_1h", "demand_log_change_1h"]
ROLLING_KEYS = ([f"{c}_rolling_mean_{n}h" for c in LAGGED for n in ROLLING]
                + [f"demand_rolling_std_{n}h" for n in ROLLING])
TOP_COLUMNS = ["hour", "zone_id", "unique_vendors", "avg_distance", "total_distance", "is_holiday", "demand",
               "demand_log", "demand_rolling_mean", "demand_rolling_std", "demand_rolling_min",
               "demand_rolling_max", "demand_zscore", "demand_minmax"]
EPS = 1e-8


def zone_window(zone: str = "zone_id", order: str = "hour"):
    return Window.partitionBy(zone).orderBy(order)


def demand_trends(panel: DataFrame) -> DataFrame:
    """Demand with its previous row, the change, and the trailing 24-row mean and sample std."""
    w = zone_window()
    w24 = w.rowsBetween(-23, 0)
    lag1 = F.lag("demand", 1).over(w)
    return panel.select(
        "zone_id", "hour", "demand",
        hour_of_day("hour").alias("hour_of_day"), day_of_week("hour").alias("day_of_week"),
        lag1.alias("demand_lag_1h"), (F.col("demand") - lag1).alias("demand_change_1h"),
        F.avg("demand").over(w24).alias("demand_rolling_mean_24h"),
        F.stddev_samp("demand").over(w24).alias("demand_rolling_std_24h"),
    )


def recent_features(panel: DataFrame, carry: list[str] = ()) -> DataFrame:
    """The six short-range demand features from a zone's rows in hour order, before any fill."""
    w = zone_window()
    w24 = w.rowsBetween(-23, 0)
    d = F.col("demand")
    lag1 = F.lag(d, 1).over(w).cast("double")
    return panel.select(
        "zone_id", "hour", "demand", lag1.alias("demand_lag_1h"),
        F.lag(d, 24).over(w).cast("double").alias("demand_lag_24h"),
        F.lag(d, 168).over(w).cast("double").alias("demand_lag_168h"),
        F.avg(d).over(w24).alias("demand_rolling_mean_24h"),
        F.stddev_samp(d).over(w24).alias("demand_rolling_std_24h"),
        (d - lag1).alias("demand_change_1h"), *carry)


def flat_features(panel: DataFrame, weather: DataFrame, condition_columns: list[str]) -> DataFrame:
    """Panel, normalised demand, weather, calendar, lags, rolling and changes as flat columns, unfilled.

    ``weather`` must hold at most one row per hour; it is broadcast after a
    size check, since it grows with the hours of the span, not with trips.
    """
    w = zone_window()
    wl = w.rowsBetween(1 - LONG_WINDOW, 0)
    base = panel.select("hour", "zone_id", "unique_vendors", "avg_distance", "total_distance", "is_holiday",
                        "demand", F.log1p(F.col("demand").cast("double")).alias("demand_log"))
    weather_cols = ["hour", *WEATHER_VALUES, *condition_columns]
    joined = base.join(weather.select(*weather_cols), on="hour", how="left")
    calendar = training_calendar("hour")
    windowed: dict[str, Column] = {
        "demand_rolling_mean": F.avg("demand").over(wl),
        "demand_rolling_std": F.stddev_samp("demand").over(wl),
        "demand_rolling_min": F.min("demand").over(wl).cast("double"),
        "demand_rolling_max": F.max("demand").over(wl).cast("double"),
    }
    for c in LAGGED:
        for k in LAGS:
            windowed[f"{c}_lag_{k}h"] = F.lag(F.col(c).cast("double"), k).over(w)
    for c in LAGGED:
        for n in ROLLING:
            windowed[f"{c}_rolling_mean_{n}h"] = F.avg(c).over(w.rowsBetween(1 - n, 0))
    for n in ROLLING:
        windowed[f"demand_rolling_std_{n}h"] = F.stddev_samp("demand").over(w.rowsBetween(1 - n, 0))
    layer = joined.select(*joined.columns, *[v.alias(k) for k, v in calendar.items()],
                          *[v.alias(k) for k, v in windowed.items()])
    d = F.col("demand")
    return layer.withColumns({
        "demand_zscore": (d - F.col("demand_rolling_mean")) / (F.col("demand_rolling_std") + EPS),
        "demand_minmax": (d - F.col("demand_rolling_min"))
                         / (F.col("demand_rolling_max") - F.col("demand_rolling_min") + EPS),
        "demand_change_1h": d - F.col("demand_lag_1h"),
        "demand_log_change_1h": F.col("demand_log") - F.col("demand_log_lag_1h"),
    })


def fill_per_zone(df: DataFrame, columns: list[str]) -> DataFrame:
    """Forward fill in hour order within each zone, then backward fill the leading nulls.

    The backward step only meets leading nulls, so it is the zone's first
    non-null value, computed once per zone rather than per row.
    """
    w = zone_window()
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(run), F.first(c, ignorenulls=True).over(whole))
              for c in columns}
    return df.withColumns(filled)


def fill_global(df: DataFrame, columns: list[str]) -> DataFrame:
    """Table-wide fill in (zone_id, hour) order without a window over the whole table.

    Each zone is filled forward on its own. The first and last non-null
    value of each zone go to a table with one row per zone, where the value
    carried into each zone's leading nulls is the last value of the nearest
    earlier zone, or the table's first value when no earlier zone has one.
    That small table is joined back by zone.
    """
    w = zone_window()
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    forward = df.withColumns({c: F.last(c, ignorenulls=True).over(run) for c in columns})
    per_zone = df.groupBy("zone_id").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("hour"))).alias(f"_first_{c}") for c in columns],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("hour"))).alias(f"_last_{c}") for c in columns],
    )
    zones = Window.orderBy("zone_id")
    before = zones.rowsBetween(Window.unboundedPreceding, -1)
    everything = zones.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = per_zone.select("zone_id", *[
        F.coalesce(F.last(f"_last_{c}", ignorenulls=True).over(before),
                   F.first(f"_first_{c}", ignorenulls=True).over(everything)).alias(f"_carry_{c}")
        for c in columns])
    joined = forward.join(carry, on="zone_id", how="left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_carry_{c}")) for c in columns}).drop(
        *[f"_carry_{c}" for c in columns])


def pack_maps(df: DataFrame, condition_columns: list[str]) -> DataFrame:
    """Group the wide columns into the feature table's five maps."""
    def as_map(keys: list[str], cast: str) -> Column:
        if not keys:
            return F.create_map().cast(f"map<string,{cast}>")
        return F.create_map(*[x for k in keys for x in (F.lit(k), F.col(k).cast(cast))])
    return df.select(
        *TOP_COLUMNS,
        as_map(WEATHER_VALUES, "double").alias("weather"),
        as_map(condition_columns, "int").alias("conditions"),
        as_map(CALENDAR_KEYS, "int").alias("calendar"),
        as_map(LAG_KEYS, "double").alias("lags"),
        as_map(ROLLING_KEYS, "double").alias("rolling"),
    )


def fillable_columns(condition_columns: list[str]) -> list[str]:
    """Columns that may hold nulls before the fill; keys and calendar parts never do."""
    return ([c for c in TOP_COLUMNS if c not in ("hour", "zone_id")] + WEATHER_VALUES + condition_columns
            + LAG_KEYS + ROLLING_KEYS)


def build_features(panel: DataFrame, weather: DataFrame, condition_columns: list[str],
                   fill: str = "zone") -> DataFrame:
    """The feature table: one row per panel row, gaps filled per zone (or table-wide with ``fill='global'``)."""
    flat = flat_features(panel, weather, condition_columns)
    cols = fillable_columns(condition_columns)
    if fill == "zone":
        filled = fill_per_zone(flat, cols)
    elif fill == "global":
        filled = fill_global(flat, cols)
    else:
        raise ValueError(f"unknown fill scope {fill!r}")
    return pack_maps(filled, condition_columns)


# Where each named feature lives in the feature table.
FEATURE_LOCATION = {
    **{k: "weather" for k in WEATHER_VALUES},
    **{k: "calendar" for k in CALENDAR_KEYS},
    **{k: "lags" for k in LAG_KEYS},
    **{k: "rolling" for k in ROLLING_KEYS},
}


def feature(name: str) -> Column:
    """A named feature of the feature table, whether a column or a map entry."""
    if name.startswith("weather_"):
        return F.col("conditions")[name]
    where = FEATURE_LOCATION.get(name)
    return F.col(where)[name] if where else F.col(name)


def flatten_maps(features: DataFrame, condition_columns: list[str]) -> DataFrame:
    """The feature table with every map entry as a column of its own, named by its key."""
    keys = [*WEATHER_VALUES, *condition_columns, *CALENDAR_KEYS, *LAG_KEYS, *ROLLING_KEYS]
    return features.select(*TOP_COLUMNS, *[feature(k).alias(k) for k in keys])


def rebuild_features(flat: DataFrame) -> DataFrame:
    """The feature table from flat columns in any order and of any type, text too; ``flatten_maps`` undone.

    Text parses to the number or time it was written from, and an absent value stays null.
    """
    whole = {"zone_id": "int", "is_holiday": "int", "unique_vendors": "bigint", "demand": "bigint", "hour": "timestamp_ntz"}
    conditions = sorted(c for c in flat.columns if c.startswith("weather_"))
    return pack_maps(flat.withColumns({c: F.col(c).cast(whole.get(c, "double")) for c in TOP_COLUMNS}), conditions)

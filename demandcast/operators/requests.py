"""Prediction requests and live weather payloads as tables.

A bad row gets an error value and stays in the output; no row fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import floor_hour

# The service's exact timestamp format, as a pattern and as a Spark datetime format.
REQUEST_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
REQUEST_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
LONG_RANGE_DAYS = 14


def parse_request_time(text: Column | str) -> Column:
    """The text as a TIMESTAMP read in the session zone (UTC), or null unless it matches exactly."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(REQUEST_TIME_PATTERN), F.try_to_timestamp(t, F.lit(REQUEST_TIME_FORMAT)))

# The 33 live model features, in the order the service sends them.
NOWCAST_KEYS = ["temp", "feels_like", "wind_speed", "rain_1h", "hour_of_day", "day_of_week", "is_weekend",
                "is_holiday", "is_rush_hour", "demand_lag_1h", "demand_lag_24h", "demand_lag_168h",
                "demand_rolling_mean_24h", "demand_rolling_std_24h", "demand_change_1h"]
LIVE_KEYS = NOWCAST_KEYS + ["is_morning_rush", "is_evening_rush", "is_morning", "is_afternoon", "is_evening",
                            "is_night", "day_0", "day_1", "day_2", "day_3", "day_4", "day_5", "day_6",
                            "zone_hour_interaction", "zone_day_interaction", "is_cold", "is_hot",
                            "rain_rush_interaction"]
HISTORY_LENGTH = 24
# Demand features used when the panel has no row for the zone and hour.
DEMAND_FALLBACK = {"demand_lag_1h": 1.0, "demand_lag_24h": 1.0, "demand_lag_168h": 1.0,
                   "demand_rolling_mean_24h": 1.0, "demand_rolling_std_24h": 0.2, "demand_change_1h": 0.0}


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id with the parsed time and the first validation error, if any."""
    distinct = requests.dropDuplicates(["request_id"])
    ts = F.col("timestamp")
    parsed = parse_request_time(ts)
    error = (F.when(ts.isNull(), "missing_timestamp")
             .when(F.col("zone_id").isNull(), "missing_zone")
             .when(parsed.isNull(), "bad_timestamp"))
    return distinct.select("request_id", "received_at", "zone_id", parsed.alias("requested_at"),
                           error.alias("error"))


def route_requests(valid: DataFrame, long_range_days: int = LONG_RANGE_DAYS) -> DataFrame:
    """Route 'long' when the requested time is strictly more than ``long_range_days`` after arrival."""
    secs = (F.unix_micros("requested_at") - F.unix_micros("received_at")) / F.lit(1_000_000.0)
    days = secs / F.lit(86400.0)
    return valid.select("request_id", "zone_id", "requested_at", days.alias("days_ahead"),
                        F.when(days > long_range_days, "long").otherwise("short").alias("route"))


def history_checks(history: Column | str, required: list[str] = LIVE_KEYS,
                   min_length: int = HISTORY_LENGTH) -> dict[str, Column]:
    """``n_keys``, ``history_length`` and the first history error of a feature map."""
    m = F.col(history) if isinstance(history, str) else history
    lens = F.transform(F.map_values(m), lambda a: F.coalesce(F.size(a), F.lit(0)))
    common = F.when(F.array_min(lens) == F.array_max(lens), F.array_min(lens))
    missing = F.size(F.array_except(F.array(*[F.lit(k) for k in required]), F.map_keys(m))) > 0
    error = (F.when(m.isNull(), "missing_history")
             .when(missing, "missing_features")
             .when(common.isNull(), "unequal_lengths")
             .when(common < min_length, "too_short"))
    return {"n_keys": F.when(m.isNotNull(), F.size(F.map_keys(m))).cast("int"),
            "history_length": F.when(m.isNotNull(), common).cast("int"),
            "error": error}


def complete_history(history: Column, names: list[str],
                     length: int = HISTORY_LENGTH) -> tuple[dict[str, Column], Column]:
    """The last ``length`` values of each named feature of a map, and the names of those it lacks.

    A feature that is absent, null or empty is 0 throughout, and so is a null value. A
    short array repeats its last value.
    """
    def complete(name: str) -> Column:
        sent = F.transform(F.coalesce(history[name], F.array().cast("array<double>")),
                           lambda v: F.coalesce(v, F.lit(0.0)))
        last = F.coalesce(F.try_element_at(sent, F.lit(-1)), F.lit(0.0))
        padded = F.concat(sent, F.array_repeat(last, F.greatest(F.lit(length) - F.size(sent), F.lit(0))))
        return F.slice(padded, -length, length)

    lacking = F.array(*[F.when(F.coalesce(F.array_size(history[n]), F.lit(0)) == 0, F.lit(n)) for n in names])
    return {n: complete(n) for n in names}, F.array_compact(lacking)


def history_window(arrays: dict[str, Column], columns: list[str]) -> Column:
    """The model input of a request: for each hour the values of ``columns``, 0 for one without an array.

    All arrays have the same length. They are zipped first, so each is taken from the request once and not once an hour.
    """
    hours = F.arrays_zip(*[a.alias(c) for c, a in arrays.items()])
    return F.transform(hours, lambda hour: F.array(*[hour[c] if c in arrays else F.lit(0.0) for c in columns]))


def parse_weather_payloads(payloads: DataFrame, body_schema) -> DataFrame:
    """One typed observation per stored response, or a parse error; no row fails the job."""
    body = F.from_json(F.col("body"), body_schema)
    first = F.try_element_at(body["data"], F.lit(1))
    cond = F.try_element_at(first["weather"], F.lit(1))
    values = {"obs_time": F.timestamp_seconds(first["dt"]), "temp": first["temp"],
              "feels_like": first["feels_like"], "wind_speed": first["wind_speed"],
              "condition_id": cond["id"].cast("int")}
    missing = F.lit(False)
    for v in values.values():
        missing = missing | v.isNull()
    error = (F.when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
             .when(F.col("body").isNull(), "no_body")
             .when(F.try_parse_json(F.col("body")).isNull(), "bad_json")
             .when(F.coalesce(F.size(body["data"]), F.lit(0)) <= 0, "no_data")
             .when(missing, "missing_field"))
    with_error = payloads.withColumn("parse_error", error)
    ok = F.col("parse_error").isNull()
    return with_error.select("payload_id", "call_id", "zone_id", "requested_dt", "fetched_at",
                             *[F.when(ok, v).alias(k) for k, v in values.items()], "parse_error")


def live_features(observations: DataFrame, zones: DataFrame, recent: DataFrame,
                  length: int = HISTORY_LENGTH) -> DataFrame:
    """The 33 live features as ``length``-value arrays per live-features call.

    ``observations`` is the parsed payload table, ``zones`` the loaded zone
    table and ``recent`` the demand features by ``(zone_id, hour)``. Each
    requested instant keeps its earliest usable fetch; the usable instants
    of a call, in time order, are padded to ``length`` by repeating the
    last. A call gathers at most a few dozen rows, so the per-call group is
    bounded whatever the table size.
    """
    from demandcast.functions.calendar import live_time_flags
    from demandcast.functions.weather import COLD_BELOW, HOT_ABOVE, is_precipitation

    calls = observations.groupBy("call_id").agg(F.first("zone_id").alias("zone_id"),
                                                 F.max("requested_dt").alias("dt"))
    usable = observations.where(F.col("parse_error").isNull())
    best = usable.groupBy("call_id", "requested_dt").agg(
        F.min_by(F.struct("temp", "feels_like", "wind_speed", "condition_id"),
                 F.struct("fetched_at", "payload_id")).alias("o"),
        F.first("zone_id").alias("zone_id"))
    t = F.timestamp_seconds("requested_dt")
    flags = live_time_flags(t)
    rain = is_precipitation(F.col("o.condition_id"))
    zone = F.col("zone_id").cast("double")
    per_instant = {
        "temp": F.col("o.temp"), "feels_like": F.col("o.feels_like"), "wind_speed": F.col("o.wind_speed"),
        "rain_1h": rain, **flags,
        "zone_hour_interaction": zone * flags["hour_of_day"],
        "zone_day_interaction": zone * flags["day_of_week"],
        "is_cold": (F.col("o.temp") < COLD_BELOW).cast("double"),
        "is_hot": (F.col("o.temp") > HOT_ABOVE).cast("double"),
        "rain_rush_interaction": rain * flags["is_rush_hour"],
    }
    instants = best.select("call_id", "zone_id", "requested_dt",
                           floor_hour(t).alias("hour"),
                           *[v.cast("double").alias(k) for k, v in per_instant.items()])
    demand_cols = list(DEMAND_FALLBACK)
    joined = instants.join(recent.select("zone_id", "hour", *demand_cols), ["zone_id", "hour"], "left")
    joined = joined.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(v))
                                 for c, v in DEMAND_FALLBACK.items()})
    rows = joined.groupBy("call_id").agg(F.sort_array(F.collect_list(
        F.struct("requested_dt", *[F.col(k) for k in LIVE_KEYS]))).alias("_rows"))
    n = F.size("_rows")
    padded = (F.when(n >= length, F.slice("_rows", 1, length))
              .otherwise(F.concat("_rows", F.array_repeat(F.element_at("_rows", -1), F.lit(length) - n))))
    rows = rows.select("call_id", padded.alias("_rows"))
    def field_of(name):
        return lambda r: r[name]
    feats = F.create_map(*[x for k in LIVE_KEYS for x in (F.lit(k), F.transform("_rows", field_of(k)))])
    known = zones.select("zone_id").distinct().withColumn("_known", F.lit(True))
    out = calls.join(known, "zone_id", "left").join(rows, "call_id", "left")
    error = F.when(F.col("_known").isNull(), "unknown_zone").when(F.col("_rows").isNull(), "no_weather")
    return out.select(
        "call_id", "zone_id",
        F.date_format(F.timestamp_seconds("dt"), REQUEST_TIME_FORMAT).alias("timestamp"),
        F.when(error.isNull(), feats).alias("features"), error.alias("error"))

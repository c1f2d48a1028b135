"""Request jobs: stored weather payloads, validation, routing, history checks and rule scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.scores import rule_score_long as long_score
from demandcast.functions.scores import rule_score_short as short_score
from demandcast.operators import profile, requests as req
from demandcast.operators.features import feature
from demandcast.plans import inputs
from demandcast.sources.schemas import WEATHER_BODY


def parse_weather_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored weather API responses as typed observations, with a parse error where unusable."""
    parsed = req.parse_weather_payloads(inputs.raw(spark, source_dir, "weather_payloads"), WEATHER_BODY)
    return parsed.drop("fetched_at")


def validated(spark: SparkSession, source_dir: str) -> DataFrame:
    return req.validate_requests(inputs.raw(spark, source_dir, "forecast_requests"))


def validate_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct request with its parsed time and first validation error."""
    return validated(spark, source_dir)


VALIDATE_REQUESTS_SQL = r"""
SELECT request_id, received_at, zone_id, requested_at,
       CASE WHEN "timestamp" IS NULL THEN 'missing_timestamp' WHEN zone_id IS NULL THEN 'missing_zone'
            WHEN requested_at IS NULL THEN 'bad_timestamp' END AS error
FROM (
  SELECT DISTINCT request_id, received_at, "timestamp", zone_id,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS requested_at
  FROM forecast_requests
) r
"""


def routed(spark: SparkSession, source_dir: str) -> DataFrame:
    return req.route_requests(validated(spark, source_dir).where(F.col("error").isNull()))


def route_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid requests routed long when more than 14 days ahead of arrival, otherwise short."""
    return routed(spark, source_dir)


ROUTE_REQUESTS_SQL = f"""
SELECT request_id, zone_id, requested_at, days_ahead,
       CASE WHEN days_ahead > 14 THEN 'long' ELSE 'short' END AS route
FROM (
  SELECT request_id, zone_id, requested_at,
         (epoch_us(requested_at) - epoch_us(received_at)) / 1e6 / 86400.0 AS days_ahead
  FROM ({VALIDATE_REQUESTS_SQL}) v WHERE error IS NULL
) r
"""


def short_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short-route requests with the feature map they were sent with."""
    hist = (inputs.raw(spark, source_dir, "forecast_requests").dropDuplicates(["request_id"])
            .select("request_id", "historical_features"))
    return routed(spark, source_dir).where(F.col("route") == "short").join(hist, "request_id", "left")


def validate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks of the feature arrays sent with short-range requests."""
    checks = req.history_checks("historical_features")
    return short_requests(spark, source_dir).select("request_id", *[v.alias(k) for k, v in checks.items()])


def rule_score_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """The long-range fallback score of every valid request."""
    v = validated(spark, source_dir).where(F.col("error").isNull())
    return v.select("request_id", "zone_id", "requested_at",
                    long_score("requested_at", "zone_id").alias("score"))


RULE_SCORE_LONG_SQL = f"""
SELECT request_id, zone_id, requested_at,
       least(greatest(floor(base + extra + season + 0.5), 1), 10)::INT AS score
FROM (
  SELECT request_id, zone_id, requested_at,
         CASE WHEN h BETWEEN 7 AND 10 THEN 7.0 WHEN h BETWEEN 16 AND 19 THEN 8.0
              WHEN h >= 22 OR h <= 3 THEN CASE WHEN wk THEN 9.0 ELSE 5.0 END ELSE 4.0 END AS base,
         (CASE WHEN wk AND h BETWEEN 11 AND 21 THEN 1.0 ELSE 0.0 END)
           + (CASE WHEN zone_id IN (161, 162, 230, 236, 237, 239) THEN 1.0 ELSE 0.0 END) AS extra,
         (CASE WHEN mo BETWEEN 6 AND 9 THEN 0.5 ELSE 0.0 END) + (CASE WHEN mo IN (12, 1) THEN 1.0 ELSE 0.0 END)
           + (CASE WHEN mo = 7 AND dd = 4 THEN 1.5 ELSE 0.0 END) AS season
  FROM (
    SELECT request_id, zone_id, requested_at, hour(requested_at) AS h, isodow(requested_at) >= 6 AS wk,
           month(requested_at) AS mo, day(requested_at) AS dd
    FROM ({VALIDATE_REQUESTS_SQL}) v WHERE error IS NULL
  ) a
) b
"""


def rule_score_short(spark: SparkSession, source_dir: str) -> DataFrame:
    """The short-range fallback score of every short-route request."""
    s = short_requests(spark, source_dir)
    return s.select("request_id", "zone_id", "requested_at",
                    short_score("requested_at", "zone_id", "historical_features").alias("score"))


def live_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 33 live features as 24-hour arrays per live-features call."""
    obs = req.parse_weather_payloads(inputs.raw(spark, source_dir, "weather_payloads"), WEATHER_BODY)
    zones = profile.load_zones(inputs.raw(spark, source_dir, "zone_points"))
    feats = inputs.feature_table(spark, source_dir)
    recent = feats.select("zone_id", "hour", *[feature(c).alias(c) for c in req.DEMAND_FALLBACK])
    return req.live_features(obs, zones, recent)

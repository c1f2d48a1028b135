"""Profiles, splits, samples, scalers, windows and accuracy reports as named jobs.

Jobs that read the feature table more than once (a statistic first, then a
pass that applies it) write it to the shared folder first, so the trip scan
and the window layers run once and the later passes read Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.models import store
from demandcast.operators import evaluation as ev
from demandcast.operators import profile, scaling, sequences, splits
from demandcast.operators.features import CALENDAR_KEYS, LAG_KEYS, ROLLING_KEYS, TOP_COLUMNS, WEATHER_VALUES, feature
from demandcast.operators.panel import daily_demand as daily_from_panel
from demandcast.operators.panel import city_hourly_series as city_from_features
from demandcast.plans import inputs
from demandcast.plans.sql import PANEL_SQL
from demandcast.session import fresh_path, materialize
from demandcast.sources.schemas import RAW_TABLES


def stored_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table written once to the shared folder and read back."""
    return materialize(inputs.feature_table(spark, source_dir), spark, "features")


def labelled_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return splits.split_by_quantile(stored_features(spark, source_dir))


# Profiles ------------------------------------------------------------------------------------------------

def load_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed zones from the coordinate table, skipping rows whose coordinates do not parse."""
    return profile.load_zones(inputs.raw(spark, source_dir, "zone_points"))


LOAD_ZONES_SQL = r"""
SELECT * FROM (
  SELECT LocationID::INT AS zone_id, coalesce(Zone, 'Unknown Zone') AS zone_name,
         coalesce(Borough, 'Unknown Borough') AS borough,
         CASE WHEN regexp_full_match(trim(Latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN trim(Latitude)::DOUBLE END AS latitude,
         CASE WHEN regexp_full_match(trim(Longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN trim(Longitude)::DOUBLE END AS longitude
  FROM zone_points
) z WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts for every column of the seven raw tables, each read whole."""
    tables = {name: inputs.raw(spark, source_dir, name) for name in RAW_TABLES}
    return profile.null_profile(tables)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing rows per data-quality check of the feature table."""
    return profile.quality_report(inputs.feature_table(spark, source_dir),
                                  inputs.raw(spark, source_dir, "zone_lookup"))


def orphan_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel zones with no coordinate row, other than the unknown-zone codes."""
    return profile.orphan_zones(inputs.panel(spark, source_dir), inputs.raw(spark, source_dir, "zone_points"))


ORPHAN_ZONES_SQL = f"""
SELECT zone_id, count(*) AS panel_rows FROM ({PANEL_SQL}) p
WHERE zone_id NOT IN (264, 265) AND zone_id NOT IN (SELECT LocationID FROM zone_points)
GROUP BY zone_id
"""


def zone_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per zone summarised over zones."""
    return profile.zone_coverage(inputs.panel(spark, source_dir))


ZONE_COVERAGE_SQL = f"""
SELECT count(*) AS zones, min(n) AS min_rows, max(n) AS max_rows, avg(n) AS mean_rows,
       median(n)::DOUBLE AS median_rows
FROM (SELECT zone_id, count(*) AS n FROM ({PANEL_SQL}) p GROUP BY zone_id) z
"""


def zone_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone mean, spread and range of demand and its normalised forms, rounded to 2 places."""
    return profile.zone_stats(inputs.feature_table(spark, source_dir))


def describe_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, spread, range and quartiles of each capped daily demand series."""
    capped = scaling.cap_outliers(daily_from_panel(inputs.panel(spark, source_dir)))
    return profile.describe_series(capped, "zone_id", "y")


def cap_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each daily demand series clipped to its mean plus or minus three sample std."""
    return scaling.cap_outliers(daily_from_panel(inputs.panel(spark, source_dir)))


_DAILY_SQL = f"""
SELECT zone_id, hour::DATE AS ds, sum(demand)::DOUBLE AS y FROM ({PANEL_SQL}) p GROUP BY 1, 2
UNION ALL
SELECT NULL::INT, hour::DATE, sum(demand)::DOUBLE FROM ({PANEL_SQL}) p GROUP BY 2
"""

CAP_OUTLIERS_SQL = f"""
SELECT zone_id, ds,
       CASE WHEN s IS NULL THEN y ELSE least(greatest(y, m - 3 * s), m + 3 * s) END AS y
FROM (SELECT zone_id, ds, y, avg(y) OVER (PARTITION BY zone_id) AS m,
             stddev_samp(y) OVER (PARTITION BY zone_id) AS s FROM ({_DAILY_SQL}) d) t
"""

DESCRIBE_DAILY_DEMAND_SQL = f"""
SELECT zone_id, count(y) AS count, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min,
       quantile_cont(y, 0.25) AS p25, quantile_cont(y, 0.5) AS p50, quantile_cont(y, 0.75) AS p75,
       max(y) AS max
FROM ({CAP_OUTLIERS_SQL}) c GROUP BY zone_id
"""


def weather_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours in the span with no weather row or more than one."""
    return profile.weather_coverage(inputs.clean_weather(spark, source_dir), spark,
                                    inputs.SPAN_START, inputs.SPAN_END)


def eligible_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zones with at least 100 feature rows; an error when none qualifies."""
    return profile.eligible_zones(inputs.feature_table(spark, source_dir), 100)


ELIGIBLE_ZONES_SQL = f"""
SELECT zone_id, count(*) AS rows FROM ({PANEL_SQL}) p GROUP BY zone_id HAVING count(*) >= 100
"""


def zone_demand_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total demand per pickup zone with names and coordinates, marking zones without a location."""
    return profile.zone_demand_map(inputs.panel(spark, source_dir), load_zones(spark, source_dir))


ZONE_DEMAND_MAP_SQL = f"""
SELECT t.zone_id, z.zone_name, z.borough, z.latitude, z.longitude, t.total_demand,
       z.zone_id IS NOT NULL AS known
FROM (SELECT zone_id, sum(demand)::BIGINT AS total_demand FROM ({PANEL_SQL}) p GROUP BY zone_id) t
LEFT JOIN ({LOAD_ZONES_SQL}) z ON t.zone_id = z.zone_id
"""


def demand_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand of the usual week per borough, for the map's time slider."""
    return profile.demand_heatmap(inputs.panel(spark, source_dir), inputs.raw(spark, source_dir, "zone_lookup"))


def top_demand_hours(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The k busiest zone-hours, by demand, then hour, then zone."""
    order = [F.col("demand").desc(), F.col("hour").asc(), F.col("zone_id").asc()]
    return profile.top_rows(inputs.panel(spark, source_dir), k, order, ["zone_id", "hour", "demand"])


TOP_DEMAND_HOURS_SQL = f"""
SELECT (row_number() OVER (ORDER BY demand DESC, hour, zone_id))::INT AS rank, zone_id, hour, demand
FROM ({PANEL_SQL}) p ORDER BY demand DESC, hour, zone_id LIMIT 100
"""


def dataset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, zones and first and last hour overall and per quantile split."""
    return profile.dataset_summary(labelled_features(spark, source_dir), spark)


# Splits and samples --------------------------------------------------------------------------------------

def split_by_quantile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows labelled by the 0.8 and 0.9 quantiles of the hour."""
    return labelled_features(spark, source_dir).select("zone_id", "hour", "split")


_QUANTILE_SQL = f"""
WITH f AS (SELECT zone_id, hour, epoch(hour) AS s FROM ({PANEL_SQL}) p),
     c AS (SELECT quantile_cont(s, 0.8) AS c1, quantile_cont(s, 0.9) AS c2 FROM f)
SELECT zone_id, hour, CASE WHEN s <= c1 THEN 'train' WHEN s <= c2 THEN 'validation' ELSE 'test' END AS split
FROM f, c
"""
SPLIT_BY_QUANTILE_SQL = _QUANTILE_SQL

DATASET_SUMMARY_SQL = f"""
WITH l AS ({_QUANTILE_SQL}),
     scopes AS (SELECT * FROM (VALUES ('all', 0), ('train', 1), ('validation', 2), ('test', 3)) v(scope, o)),
     stats AS (
       SELECT 'all' AS scope, count(*) AS rows, count(DISTINCT zone_id) AS zones, min(hour) AS first_hour,
              max(hour) AS last_hour FROM l
       UNION ALL
       SELECT split, count(*), count(DISTINCT zone_id), min(hour), max(hour) FROM l GROUP BY split)
SELECT s.scope, coalesce(rows, 0) AS rows, coalesce(zones, 0) AS zones, first_hour, last_hour
FROM scopes s LEFT JOIN stats USING (scope)
"""


def approx_split_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated 0.8 and 0.9 hour cutoffs within a small rank error, and the split sizes they give."""
    feats = stored_features(spark, source_dir)
    c1, c2 = splits.approx_quantile_cutoffs(feats)
    c2 = max(c1, c2)
    labelled = splits.label_by_cutoffs(feats, float(c1), float(c2))
    sizes = labelled.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    cut = {"train": c1, "validation": c2}
    cutoffs = spark.createDataFrame([(s, cut.get(s)) for s in ["train", "validation", "test"]],
                                    "split string, secs long")
    return (cutoffs.join(sizes, "split", "left").select(
        "split", F.timestamp_seconds("secs").cast("timestamp_ntz").alias("upper_cutoff"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def split_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """The city hourly series split by position: the first 80% of hours train."""
    city = city_from_features(inputs.feature_table(spark, source_dir))
    return splits.split_by_position(city).select("hour", "split")


SPLIT_BY_POSITION_SQL = f"""
WITH h AS (SELECT DISTINCT hour FROM ({PANEL_SQL}) p),
     r AS (SELECT hour, row_number() OVER (ORDER BY hour) AS pos, count(*) OVER () AS n FROM h)
SELECT hour, CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r
"""


def split_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily demand labelled train before 2024-03-01, validation in March 2024, else unused."""
    return splits.split_by_date(daily_from_panel(inputs.panel(spark, source_dir))).select("zone_id", "ds", "split")


SPLIT_BY_DATE_SQL = f"""
SELECT zone_id, ds, CASE WHEN ds < DATE '2024-03-01' THEN 'train'
                         WHEN strftime(ds, '%Y-%m') = '2024-03' THEN 'validation' ELSE 'unused' END AS split
FROM ({_DAILY_SQL}) d
"""


def sample_rows(spark: SparkSession, source_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) feature rows chosen by a seeded hash of the key."""
    feats = stored_features(spark, source_dir).select("zone_id", "hour", "demand")
    return splits.sample_rows(feats, ["zone_id", "hour"], n, seed)


def stratified_sample(spark: SparkSession, source_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """round(0.2 * c) rows from each eligible zone, by a seeded hash of the key."""
    feats = stored_features(spark, source_dir)
    zones = profile.eligible_zones(feats, 100).select("zone_id")
    kept = feats.join(zones, "zone_id", "left_semi").select("zone_id", "hour")
    return splits.stratified_sample(kept, "zone_id", ["zone_id", "hour"], fraction, seed)


def split_random(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Short-range windows split 80/20 by a seeded hash of (zone_id, end_hour)."""
    windows = materialize(sequences.nowcast_windows(stored_features(spark, source_dir))
                          .select("zone_id", "end_hour"), spark, "window_keys")
    return splits.split_random(windows, ["zone_id", "end_hour"], 0.2, seed)


# Scalers and imputation ----------------------------------------------------------------------------------

def _train_scaled(spark, source_dir, names, kind):
    labelled = labelled_features(spark, source_dir)
    values = {n: feature(n).cast("double") for n in names}
    train = labelled.where(F.col("split") == "train")
    scaler = scaling.fit_standard(train, values) if kind == "standard" else scaling.fit_minmax(train, values)
    store.save_meta(spark, fresh_path(spark, f"{kind}_scaler"), {"kind": kind, "scaler": scaler.to_json()})
    return labelled, values, scaler


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine covariates standardised with train-row mean and population std."""
    labelled, values, scaler = _train_scaled(spark, source_dir, sequences.COVARIATES, "standard")
    return scaling.apply_scaler(labelled, scaler, values, ["zone_id", "hour"])


def minmax_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sixteen short-range inputs scaled with train-row minimum and range."""
    labelled, values, scaler = _train_scaled(spark, source_dir, sequences.NOWCAST_INPUTS, "minmax")
    return scaling.apply_scaler(labelled, scaler, values, ["zone_id", "hour"])


def inverse_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scaled demand and demand restored with the demand column's own minimum and range."""
    labelled, values, scaler = _train_scaled(spark, source_dir, sequences.NOWCAST_INPUTS, "minmax")
    scaled = scaler.apply("demand", values["demand"])
    return labelled.select("zone_id", "hour", scaled.alias("demand_scaled"),
                           scaler.invert("demand", scaled).alias("demand_restored"))


def impute_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remaining feature nulls filled with the zone mean (demand columns) or the global mean."""
    feats, conditions = inputs.feature_bundle(spark, source_dir)
    feats = materialize(feats, spark, "features")
    groups = {"weather": WEATHER_VALUES, "conditions": conditions, "calendar": CALENDAR_KEYS,
              "lags": LAG_KEYS, "rolling": ROLLING_KEYS}
    top = [c for c in TOP_COLUMNS if c not in ("hour", "zone_id")]
    values = {c: F.col(c) for c in top}
    for group, keys in groups.items():
        for k in keys:
            values[f"{group}.{k}"] = F.col(group)[k]
    joined, filled = scaling.impute_mean_frame(feats, values)
    def as_map(group, keys):
        return F.create_map(*[x for k in keys for x in (F.lit(k), filled[f"{group}.{k}"])]).alias(group)
    return joined.select("zone_id", "hour", *[filled[c].alias(c) for c in top],
                         *[as_map(g, keys) for g, keys in groups.items()])


# Windows -------------------------------------------------------------------------------------------------

def nowcast_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping 24-row input windows with the next 24 demands, per zone."""
    return sequences.nowcast_windows(inputs.feature_table(spark, source_dir))


def covariate_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past and future covariate windows with future demand and the zone, per zone."""
    return sequences.covariate_windows(inputs.feature_table(spark, source_dir))


def latest_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each zone's last 24 feature rows as one model input."""
    return sequences.latest_windows(inputs.feature_table(spark, source_dir))


# Accuracy reports ----------------------------------------------------------------------------------------

NAIVE_FORECASTS = {"lag_1h": "demand_lag_1h", "lag_24h": "demand_lag_24h"}


def _naive_residuals(feats: DataFrame) -> DataFrame:
    pairs = ev.forecast_pairs(feats, {m: feature(c) for m, c in NAIVE_FORECASTS.items()})
    return ev.residuals(pairs)


def forecast_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residuals and absolute errors of the two naive lag forecasts, paired by zone and hour."""
    return _naive_residuals(inputs.feature_table(spark, source_dir))


def _residuals_once(spark, source_dir):
    return materialize(forecast_residuals(spark, source_dir), spark, "residuals")


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """MSE, RMSE, MAE, R-squared and MAPE per forecast."""
    return ev.regression_metrics(forecast_residuals(spark, source_dir))


def monthly_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE per forecast and calendar month, years pooled."""
    return ev.monthly_rmse(forecast_residuals(spark, source_dir))


def error_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Absolute-error quartiles, whiskers and outliers per forecast and hour of day."""
    return ev.error_by_hour(_residuals_once(spark, source_dir))


def residual_histogram(spark: SparkSession, source_dir: str, bins: int = 20) -> DataFrame:
    """Residual counts in 20 equal-width bins per forecast."""
    return ev.residual_histogram(_residuals_once(spark, source_dir), bins)


def forecast_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Means and extremes of actual and predicted values, and the population spread of predictions."""
    return ev.forecast_summary(forecast_residuals(spark, source_dir))


def approx_error_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate absolute-error quartiles per forecast and hour of day, with exact counts."""
    return ev.approx_error_quartiles(forecast_residuals(spark, source_dir))


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Naive forecasts and the zone-hour training mean, scored side by side on the test hours."""
    labelled = labelled_features(spark, source_dir).withColumn("_h", F.hour("hour"))
    means = (labelled.where(F.col("split") == "train").groupBy("zone_id", "_h")
             .agg(F.avg("demand").alias("_zone_hour_mean")))
    test = labelled.where(F.col("split") == "test").join(means, ["zone_id", "_h"], "left")
    forecasts = {m: feature(c) for m, c in NAIVE_FORECASTS.items()}
    forecasts["zone_hour_mean"] = F.col("_zone_hour_mean")
    return ev.ranked_comparison(ev.residuals(ev.forecast_pairs(test, forecasts)))

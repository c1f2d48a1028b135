"""Model jobs: training, saving, loading, forecasting, request answering and model comparison.

Trained bundles are written under the session's shared folder. Within one
application a bundle trained for a source folder is reused by later jobs
(each job still loads it from storage), so the request jobs load each
saved model once per job instead of refitting it.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import training_calendar
from demandcast.functions.holidays import holiday_flag
from demandcast.functions.scores import demand_score, score_category
from demandcast.models import calendar as cal
from demandcast.models import covariate as cov
from demandcast.models import nowcast as nc
from demandcast.models import seasonal, store
from demandcast.models import var as var_model
from demandcast.operators import evaluation as ev
from demandcast.operators import requests as req
from demandcast.operators import cleaning, scaling, sequences, splits
from demandcast.operators.features import WEATHER_VALUES, feature
from demandcast.operators.panel import city_hourly_series, daily_demand
from demandcast.operators.profile import eligible_zones
from demandcast.plans import inputs
from demandcast.plans import requests as req_plans
from demandcast.plans.reports import stored_features
from demandcast.session import fresh_path, materialize

logger = logging.getLogger(__name__)

_BUNDLES: dict[tuple, str] = {}


def _bundle(spark: SparkSession, kind: str, source_dir: str, build) -> str:
    key = (spark.sparkContext.applicationId, kind, source_dir)
    if key not in _BUNDLES:
        _BUNDLES[key] = build()
    return _BUNDLES[key]


def _split_metrics(scored: DataFrame, actual: str, predicted: str, splits_order=("train", "validation", "test"),
                   count_name: str = "rows") -> DataFrame:
    res = scored.select("split", (F.col(actual) - F.col(predicted)).alias("r"), F.col(actual).alias("a"))
    agg = res.groupBy("split").agg(
        F.count(F.lit(1)).alias(count_name), F.sqrt(F.avg(F.col("r") * F.col("r"))).alias("rmse"),
        F.avg(F.abs("r")).alias("mae"),
        F.when(F.var_pop("a") > 0, 1 - F.avg(F.col("r") * F.col("r")) / F.var_pop("a")).alias("r2"))
    order = F.array_position(F.array(*[F.lit(s) for s in splits_order]), F.col("split"))
    return agg.orderBy(order)


# Calendar model -------------------------------------------------------------------------------------------

def _calendar_training(spark, source_dir, params=None):
    panel = materialize(inputs.panel(spark, source_dir), spark, "panel")
    labelled = cal.with_features(splits.split_by_quantile(panel))
    path = fresh_path(spark, "calendar_model")
    cal.save(spark, cal.fit(labelled.where(F.col("split") == "train"), params=params), path,
             {"params": {**cal.TREE_PARAMS, **(params or {})}})
    metrics = _split_metrics(cal.predict(cal.load(spark, path)[0], labelled), "demand", "demand_pred")
    store.save_meta(spark, path + "/report", {"metrics": [r.asDict() for r in metrics.collect()]})
    return path


def calendar_bundle(spark: SparkSession, source_dir: str) -> str:
    return _bundle(spark, "calendar", source_dir, lambda: _calendar_training(spark, source_dir))


def train_calendar_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, save and report the long-range calendar model per split (rows, rmse, mae, r2)."""
    report = store.load_meta(spark, calendar_bundle(spark, source_dir) + "/report")
    rows = [(m["split"], m["rows"], m["rmse"], m["mae"], m["r2"]) for m in report["metrics"]]
    return spark.createDataFrame(rows, "split string, rows bigint, rmse double, mae double, r2 double")


def predict_calendar_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand for valid long-range requests from the saved calendar model."""
    model, _ = cal.load(spark, calendar_bundle(spark, source_dir))
    long = req_plans.routed(spark, source_dir).where(F.col("route") == "long")
    feats = cal.with_features(long, F.col("requested_at").cast("timestamp_ntz"), "zone_id")
    return cal.predict(model, feats).select("request_id", "zone_id", "requested_at",
                                           F.col("demand_pred").alias("demand"))


def calendar_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split-gain importance of each calendar-model feature, ranked."""
    model, _ = cal.load(spark, calendar_bundle(spark, source_dir))
    return cal.importances(spark, model)


# Short-range model ----------------------------------------------------------------------------------------

def _nowcast_training(spark, source_dir):
    feats = stored_features(spark, source_dir)
    c1, c2 = splits.quantile_cutoffs(feats)
    labelled = splits.label_by_cutoffs(feats, c1, c2)
    values = {n: feature(n).cast("double") for n in sequences.NOWCAST_INPUTS}
    scaler = scaling.fit_minmax(labelled.where(F.col("split") == "train"), values)
    w = Window.partitionBy("zone_id").orderBy("hour")
    rows = labelled.select("zone_id", "hour", F.lead("hour", 1).over(w).alias("_next"),
                           *[feature(n).cast("double").alias(n) for n in sequences.NOWCAST_INPUTS])
    rows = materialize(rows, spark, "nowcast_rows")
    secs = F.unix_micros(F.col("_next").cast("timestamp")) / 1e6
    def windows(source):
        win = sequences.nowcast_windows(rows, sequences.NOWCAST_INPUTS, nc.L, nc.H, source=source,
                                        carry=["_next"])
        return win.withColumn("split", F.when(secs <= c1, "train").otherwise("validation"))
    scaled_source = lambda n: scaler.apply(n, F.col(n))
    fitted = nc.train(windows(scaled_source))
    score = nc.scorer(fitted["coef"], scaler, sequences.NOWCAST_INPUTS)
    raw = windows(lambda n: F.col(n)).select("split", F.posexplode(F.arrays_zip(
        score("inputs").alias("p"), F.col("target").alias("t"))).alias("step", "pt"))
    pt = raw.select("split", F.col("pt.p").alias("p"), F.col("pt.t").alias("t"))
    metrics = (pt.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                       F.sqrt(F.avg((F.col("t") - F.col("p")) ** 2)).alias("rmse"),
                                       F.avg(F.abs(F.col("t") - F.col("p"))).alias("mae")).collect())
    out = [{"split": m["split"], "windows": int(m["n"]) // nc.H, "rmse": m["rmse"], "mae": m["mae"]}
           for m in metrics]
    path = fresh_path(spark, "nowcast_model")
    nc.save(spark, path, fitted, scaler, sequences.NOWCAST_INPUTS,
            {"metrics": out, "cutoffs": [c1, c2], "curve": fitted["curve"]})
    return path


def nowcast_bundle(spark: SparkSession, source_dir: str) -> str:
    return _bundle(spark, "nowcast", source_dir, lambda: _nowcast_training(spark, source_dir))


def train_nowcast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and save the short-range model with its scaler; windows, rmse and mae per split."""
    meta, _ = nc.load(spark, nowcast_bundle(spark, source_dir))
    order = {"train": 0, "validation": 1}
    rows = sorted([(m["split"], m["windows"], m["rmse"], m["mae"]) for m in meta["metrics"]],
                  key=lambda r: order.get(r[0], 9))
    return spark.createDataFrame(rows, "split string, windows bigint, rmse double, mae double")


def predict_nowcast(spark: SparkSession, source_dir: str) -> DataFrame:
    """24 hourly forecasts per zone from its latest 24 feature rows."""
    meta, scaler = nc.load(spark, nowcast_bundle(spark, source_dir))
    score = nc.scorer(meta["coef"], scaler, meta["columns"])
    latest = sequences.latest_windows(inputs.feature_table(spark, source_dir), meta["columns"], nc.L)
    preds = latest.select("zone_id", "last_hour", F.posexplode(score("inputs")).alias("i", "demand"))
    return preds.select("zone_id", (F.col("i") + 1).cast("int").alias("step"),
                        (F.col("last_hour") + F.make_dt_interval(F.lit(0), F.col("i") + 1)).alias("hour"),
                        "demand")


# Covariate model -----------------------------------------------------------------------------------------

def _covariate_prepared(spark, source_dir, min_records: int = 100):
    feats = stored_features(spark, source_dir)
    zones = eligible_zones(feats, min_records).select("zone_id")
    kept = feats.join(zones, "zone_id", "left_semi")
    values = {n: feature(n).cast("double") for n in sequences.COVARIATES}
    joined, filled = scaling.impute_mean_frame(kept, values)
    rows = joined.select("zone_id", "hour", F.col("demand").cast("double").alias("demand"),
                         *[filled[n].alias(n) for n in sequences.COVARIATES])
    labelled = splits.split_by_quantile(rows)
    scaler = scaling.fit_standard(labelled.where(F.col("split") == "train"),
                                  {n: F.col(n) for n in sequences.COVARIATES})
    scaled = labelled.select("zone_id", "hour", "split", "demand",
                             *[scaler.apply(n).alias(n) for n in sequences.COVARIATES])
    prepared = materialize(scaled, spark, "covariate_rows")
    zone_list = sorted(r[0] for r in zones.collect())
    return prepared, scaler, zone_list


def _covariate_windows(prepared, L, H, require=True):
    return sequences.covariate_windows(prepared, sequences.COVARIATES, L, H, 1, "demand",
                                       source=lambda n: F.col(n), require=require, by=["zone_id", "split"])


def _covariate_training(spark, source_dir):
    prepared, scaler, zones = _covariate_prepared(spark, source_dir)
    windows = materialize(_covariate_windows(prepared, 24, 24), spark, "covariate_windows")
    fitted = cov.train(windows, 24, 24, zones)
    x, _, _ = cov.design(24, 24, zones)
    score = cov.scorer(fitted["coef"])
    pt = windows.select("split", F.explode(F.arrays_zip(score(x).alias("p"), F.col("target").alias("t"))).alias("pt"))
    pt = pt.select("split", F.col("pt.p").alias("p"), F.col("pt.t").alias("t"))
    m = _split_metrics(pt, "t", "p", count_name="n").collect()
    out = [{"split": r["split"], "windows": int(r["n"]) // 24, "rmse": r["rmse"], "mae": r["mae"], "r2": r["r2"]}
           for r in m]
    path = fresh_path(spark, "covariate_model")
    cov.save(spark, path, fitted, scaler.to_json(), sequences.COVARIATES)
    store.save_meta(spark, path + "/report", {"metrics": out, "curve": fitted["curve"],
                                              "best_iteration": fitted["best_iteration"]})
    return path


def covariate_bundle(spark: SparkSession, source_dir: str) -> str:
    return _bundle(spark, "covariate", source_dir, lambda: _covariate_training(spark, source_dir))


def train_covariate_forecaster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and save the covariate model; windows, rmse, mae and r2 per split."""
    report = store.load_meta(spark, covariate_bundle(spark, source_dir) + "/report")
    order = {"train": 0, "validation": 1, "test": 2}
    rows = sorted([(m["split"], m["windows"], m["rmse"], m["mae"], m["r2"]) for m in report["metrics"]],
                  key=lambda r: order.get(r[0], 9))
    return spark.createDataFrame(rows, "split string, windows bigint, rmse double, mae double, r2 double")


def forecast_covariates(spark: SparkSession, path: str, features: DataFrame, weather: DataFrame,
                        start: str) -> DataFrame:
    """Hourly demand of every zone of a saved covariate model from ``start`` on.

    Past covariates are those of a zone's last rows before ``start``. The future ones are the calendar's
    and those of ``weather``. They are the same for all zones: a row per hour of the forecast, which goes into the plan as a constant.
    """
    meta = store.load_meta(spark, path)
    scaler, names, L, H = scaling.Scaler.from_json(meta["scaler"]), meta["covariates"], meta["L"], meta["H"]
    known = [n for n in names if n in WEATHER_VALUES]
    calendar = {**training_calendar("hour"), "is_holiday": holiday_flag("hour")}
    coming = cleaning.weather_from(weather, start, H, known)
    future = coming.select("hour", *[scaler.apply(n, F.col(n) if n in known else calendar[n]).cast("double").alias(n)
                                     for n in names]).orderBy("hour").collect()
    past = sequences.latest_windows(features.where(F.col("hour") < F.lit(start).cast("timestamp_ntz")), names, L,
                                    source=lambda n: scaler.apply(n, feature(n)))
    x, _, _ = cov.design(L, H, meta["zones"])
    rows = past.where(F.col("zone_id").isin(meta["zones"])).select("zone_id", F.col("inputs").alias("past"), F.array(
        *[F.array(*[F.lit(row[n]).cast("double") for n in names]) for row in future]).alias("future"))
    hour = F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("i"))
    return rows.select("zone_id", F.posexplode(cov.scorer(meta["coef"])(x)).alias("i", "demand")).select(
        "zone_id", hour.alias("hour"), "demand")


def predict_covariate_demand(spark: SparkSession, source_dir: str, start: str = inputs.SPAN_END) -> DataFrame:
    """The next day's demand per eligible zone and hour from the saved covariate model."""
    weather = inputs.hourly_weather(spark, source_dir, "1900-01-01 00:00:00", "9999-12-31 00:00:00")
    return forecast_covariates(spark, covariate_bundle(spark, source_dir), inputs.feature_table(spark, source_dir),
                               cleaning.one_weather_row_per_hour(weather), start)


def covariate_learning_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and validation loss per iteration of the covariate model, with the best iteration marked."""
    report = store.load_meta(spark, covariate_bundle(spark, source_dir) + "/report")
    best = report["best_iteration"]
    rows = [(int(k), float(tl), None if vl is None else float(vl), int(k) == best) for k, tl, vl, _ in report["curve"]]
    return spark.createDataFrame(rows, "iteration int, train_loss double, val_loss double, is_best boolean")


def tune_covariate_forecaster(spark: SparkSession, source_dir: str, trials: int = 8, seed: int = 42) -> DataFrame:
    """Seeded random search over covariate-model settings on 20% of each zone's windows.

    The prepared splits are written once and every trial reads them. Learning
    rate and batch size set how far gradient descent gets in a pass over the
    windows. A trial whose settings leave no windows to train or validate on
    has failed; the reason is logged. The winner is refit on all windows with
    every chosen setting and saved.
    """
    prepared, scaler, zones = _covariate_prepared(spark, source_dir)
    rng = np.random.default_rng(seed)
    rows, best = [], None
    for t in range(1, min(trials, 30) + 1):
        L = int(rng.choice([12, 24, 48]))
        H = int(rng.choice([12, 24]))
        L = max(L, H)
        lr = float(10 ** rng.uniform(-4, -2))
        batch = int(rng.choice([16, 32, 64]))
        chosen = {"learning_rate": lr, "batch_size": batch}
        try:
            win = _covariate_windows(prepared, L, H, require=False)
            sample = splits.stratified_sample(win, "zone_id", ["zone_id", "start_hour", "split"], 0.2, seed)
            fitted = cov.train(sample, L, H, zones, max_iter=20, patience=3, **chosen)
            if fitted["curve"][0][2] is None:
                raise ValueError("no validation windows")
            val = min(c[2] for c in fitted["curve"])
            status = "completed"
        except ValueError as reason:
            logger.warning("trial %d failed: %s", t, reason)
            val, status = None, "failed"
        rows.append([t, L, H, lr, batch, val, status])
        if val is not None and (best is None or val < best[1]):
            best = (t, val, L, H, chosen)
    for r in rows:
        r.append(best is not None and r[0] == best[0])
    if best is not None:
        _, _, L, H, chosen = best
        windows = _covariate_windows(prepared, L, H)
        fitted = cov.train(windows, L, H, zones, max_iter=20, patience=3, **chosen)
        cov.save(spark, fresh_path(spark, "covariate_tuned"), fitted, scaler.to_json(), sequences.COVARIATES)
    return spark.createDataFrame([tuple(r) for r in rows],
                                 "trial int, input_seq_len int, output_seq_len int, learning_rate double, "
                                 "batch_size int, val_loss double, status string, is_best boolean")


# Seasonal model ------------------------------------------------------------------------------------------

def seasonal_forecast(spark: SparkSession, source_dir: str, days: int = 365,
                      series: list[int | None] | None = None) -> DataFrame:
    """Daily forecasts with 95% intervals from capped training days, for every zone and the city.

    ``series`` asks for certain zones (None is the city); one that has no model is an error.
    """
    daily = daily_demand(inputs.panel(spark, source_dir))
    train = scaling.cap_outliers(splits.split_by_date(daily).where(F.col("split") == "train"))
    coefs = materialize(seasonal.fit(train), spark, "seasonal_coefficients")
    return seasonal.forecast(coefs if series is None else seasonal.models_of(coefs, series), "2024-03-01", days)


# Vector autoregression -----------------------------------------------------------------------------------

def _var_fit(spark, source_dir, max_p: int = 24):
    city = city_hourly_series(inputs.feature_table(spark, source_dir))
    labelled = materialize(splits.split_by_position(city), spark, "city_series")
    train = labelled.where(F.col("split") == "train")
    k = len(var_model.VARIABLES)
    scaler = scaling.fit_standard(train, {v: F.col(v).cast("double") for v in var_model.VARIABLES})
    scaled = var_model.positions(train).select(
        "pos", "hour", F.array(*[scaler.apply(v) for v in var_model.VARIABLES]).alias("v"))
    scaled = materialize(scaled, spark, "city_scaled")
    rows = var_model.regression_rows(scaled, k, max_p)
    stats = var_model.order_statistics(rows, k, max_p)
    n_train = scaled.count()
    results = []
    for p in range(1, max_p + 1):
        g = stats.get(p)
        b, sigma, aic = var_model.fit_order(g, p, k, max_p) if g is not None else (None, None, None)
        results.append((p, n_train - p, aic, b))
    return results, scaler, scaled


def var_order_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """AIC of VAR orders 1 to 24 on the scaled city series, with the lowest marked."""
    results, scaler, _ = _var_fit(spark, source_dir)
    valid = [(aic, p) for p, _, aic, _ in results if aic is not None]
    chosen = min(valid)[1] if valid else None
    path = fresh_path(spark, "var_model")
    sel = next((r for r in results if r[0] == chosen), None)
    store.save_meta(spark, path, {"kind": "var", "variables": var_model.VARIABLES, "p": chosen,
                                  "scaler": scaler.to_json(),
                                  "coef": None if sel is None else sel[3].tolist()})
    rows = [(p, int(t), aic, p == chosen) for p, t, aic, _ in results]
    return spark.createDataFrame(rows, "p int, t_rows bigint, aic double, selected boolean")


def var_forecast(spark: SparkSession, source_dir: str, steps: int = 24) -> DataFrame:
    """24 recursive hourly city forecasts from the selected VAR, demand in original units."""
    results, scaler, scaled = _var_fit(spark, source_dir)
    valid = [(aic, p) for p, _, aic, _ in results if aic is not None]
    if not valid:
        raise ValueError("no VAR order could be estimated")
    p = min(valid)[1]
    b = next(r[3] for r in results if r[0] == p)
    last = scaled.orderBy(F.col("pos").desc()).limit(p).collect()
    last = sorted(last, key=lambda r: r["pos"])
    history = np.array([r["v"] for r in last], dtype=float)
    preds = var_model.forecast(b, history, p, steps)
    last_hour = last[-1]["hour"]
    m, s = scaler.offset["demand"], scaler.scale["demand"]
    rows = [(i + 1, float(preds[i][0]) * s + m) for i in range(steps)]
    df = spark.createDataFrame(rows, "step int, demand double")
    return df.select("step", (F.lit(last_hour) + F.make_dt_interval(F.lit(0), F.col("step"))).cast("timestamp_ntz").alias("hour"),
                     "demand")


# Requests --------------------------------------------------------------------------------------------------

def predict_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate, route and answer every request; errors stay in the output with null demand."""
    cal_model, _ = cal.load(spark, calendar_bundle(spark, source_dir))
    meta, scaler = nc.load(spark, nowcast_bundle(spark, source_dir))
    return answer_requests(inputs.raw(spark, source_dir, "forecast_requests"), cal_model, meta, scaler)


def answer_requests(requests: DataFrame, cal_model, meta: dict, scaler) -> DataFrame:
    """Answers for a table of requests with loaded models; a bad row gets an error, never a failure."""
    raw = requests.dropDuplicates(["request_id"])
    valid = req.validate_requests(raw)
    routed = req.route_requests(valid.where(F.col("error").isNull())).select("request_id", "route")
    base = raw.select("request_id", "timestamp", "historical_features").join(valid, "request_id").join(
        routed, "request_id", "left")
    checks = req.history_checks("historical_features")
    base = base.withColumn("_herr", F.when(F.col("route") == "short", checks["error"]))
    long_part = cal.predict(cal_model, cal.with_features(
        base.where(F.col("route") == "long"), F.col("requested_at").cast("timestamp_ntz"), "zone_id"))
    long_part = long_part.select("request_id", F.col("demand_pred").alias("_long"))
    score = nc.scorer(meta["coef"], scaler, meta["columns"])
    hist = F.col("historical_features")
    win = req.history_window({c: F.slice(hist[c], -nc.L, nc.L) for c in meta["columns"] if c != "demand"}, meta["columns"])
    short_part = (base.where((F.col("route") == "short") & F.col("_herr").isNull())
                  .select("request_id", F.element_at(score(win), 1).alias("_short")))
    out = base.join(long_part, "request_id", "left").join(short_part, "request_id", "left")
    error = F.coalesce(F.col("error"), F.col("_herr"))
    demand = F.when(error.isNull(), F.when(F.col("route") == "long", F.col("_long")).otherwise(F.col("_short")))
    model_used = F.when(error.isNull(), F.when(F.col("route") == "long", "xgboost").otherwise("lstm"))
    return out.select("request_id", "timestamp", "zone_id", demand.alias("demand"),
                      model_used.alias("model_used"), error.alias("error"))


def predict_partial_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answers to short-range requests whose history was refused, from a history completed with defaults."""
    meta, scaler = nc.load(spark, nowcast_bundle(spark, source_dir))
    short = req_plans.short_requests(spark, source_dir)
    refused = short.where(req.history_checks("historical_features")["error"].isNotNull())
    names = [c for c in meta["columns"] if c != "demand"]
    arrays, defaulted = req.complete_history(F.col("historical_features"), names)
    window = req.history_window(arrays, meta["columns"])
    score = nc.scorer(meta["coef"], scaler, meta["columns"])
    return refused.select("request_id", "zone_id", defaulted.alias("defaulted"),
                          F.element_at(score(window), 1).alias("demand"))


def score_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user-facing score of every valid request: from the model's demand, else the rule score."""
    answered = predict_requests(spark, source_dir)
    routed = req_plans.routed(spark, source_dir).select("request_id", "route")
    long_rule = req_plans.rule_score_long(spark, source_dir).select("request_id", F.col("score").alias("_lr"))
    short_rule = req_plans.rule_score_short(spark, source_dir).select("request_id", F.col("score").alias("_sr"))
    df = (routed.join(answered, "request_id").join(long_rule, "request_id", "left")
          .join(short_rule, "request_id", "left"))
    model = F.col("demand").isNotNull()
    score = F.when(model, demand_score("demand")).when(F.col("route") == "long", F.col("_lr")).otherwise(F.col("_sr"))
    return df.select("request_id", "zone_id", F.when(model, "model").otherwise("rule").alias("source"),
                     score.cast("int").alias("score")).withColumn("category", score_category("score"))


# Comparison ----------------------------------------------------------------------------------------------

def _nowcast_next_hours(spark, feats, bundle):
    """The short-range model's forecast of every hour that has a full window of rows before it."""
    meta, scaler = nc.load(spark, bundle)
    score = nc.scorer(meta["coef"], scaler, meta["columns"])
    w = Window.partitionBy("zone_id").orderBy("hour")
    rows = feats.select("zone_id", "hour", F.lead("hour", 1).over(w).alias("_next"),
                        *[feature(n).cast("double").alias(n) for n in meta["columns"]])
    windows = sequences.nowcast_windows(rows, meta["columns"], nc.L, nc.H, source=lambda n: F.col(n),
                                        carry=["_next"], least_future=1)
    return windows.select("zone_id", F.col("_next").alias("hour"), F.element_at(score("inputs"), 1).alias("nowcast"))


def compare_trained_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trained model and the naive baselines scored one hour ahead on the same test hours."""
    feats = stored_features(spark, source_dir)
    c1, c2 = splits.quantile_cutoffs(feats)
    labelled = splits.label_by_cutoffs(feats, c1, c2)
    test = labelled.where(F.col("split") == "test").select(
        "zone_id", "hour", F.col("demand").cast("double").alias("actual"),
        *[feature(c).alias(m) for m, c in {"lag_1h": "demand_lag_1h", "lag_24h": "demand_lag_24h"}.items()])
    cal_model, _ = cal.load(spark, calendar_bundle(spark, source_dir))
    calendar_pred = cal.predict(cal_model, cal.with_features(test.select("zone_id", "hour"))).select(
        "zone_id", "hour", F.col("demand_pred").alias("calendar"))
    nowcast_pred = _nowcast_next_hours(spark, feats, nowcast_bundle(spark, source_dir))
    cbundle = covariate_bundle(spark, source_dir)
    cmeta = store.load_meta(spark, cbundle)
    cscaler = scaling.Scaler.from_json(cmeta["scaler"])
    all_rows = feats.select("zone_id", "hour", *[cscaler.apply(n, feature(n)).alias(n) for n in cmeta["covariates"]])
    all_rows = all_rows.na.fill(0.0)
    cwin = sequences.covariate_windows(all_rows, cmeta["covariates"], cmeta["L"], cmeta["H"], 1, "zone_id",
                                       source=lambda n: F.col(n), require=False, least_future=1)
    x, _, _ = cov.design(cmeta["L"], cmeta["H"], cmeta["zones"])
    wpos = Window.partitionBy("zone_id").orderBy("hour")
    first_future = all_rows.select("zone_id", "hour", F.lead("hour", cmeta["L"]).over(wpos).alias("_f"))
    cscore = cov.scorer(cmeta["coef"])
    covariate_pred = (cwin.join(first_future.withColumnRenamed("hour", "start_hour"), ["zone_id", "start_hour"])
                      .where(F.col("zone_id").isin(*cmeta["zones"]))
                      .select("zone_id", F.col("_f").alias("hour"), F.element_at(cscore(x), 1).alias("covariate")))
    scored = (test.join(calendar_pred, ["zone_id", "hour"], "left").join(nowcast_pred, ["zone_id", "hour"], "left")
              .join(covariate_pred, ["zone_id", "hour"], "left"))
    scored = materialize(scored, spark, "compared")
    forecasts = {m: F.col(m) for m in ["calendar", "covariate", "lag_1h", "lag_24h", "nowcast"]}
    pairs = ev.forecast_pairs(scored.withColumnRenamed("actual", "demand"), forecasts)
    return ev.ranked_comparison(ev.residuals(pairs))

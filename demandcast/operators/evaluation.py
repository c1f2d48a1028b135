"""Forecast accuracy: residuals keyed by zone and hour, metrics, and error distributions.

Forecasts are paired with actuals by key, never by position. Every report
is an aggregate by model (and month, hour or bin), so each is one shuffle
of a few rows per group after map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def residuals(pairs: DataFrame) -> DataFrame:
    """``(model, zone_id, hour, actual, predicted)`` rows with a prediction, plus residual and abs_error."""
    return (pairs.where(F.col("predicted").isNotNull())
            .select("model", "zone_id", "hour", F.col("actual").cast("double").alias("actual"),
                    F.col("predicted").cast("double").alias("predicted"))
            .withColumn("residual", F.col("actual") - F.col("predicted"))
            .withColumn("abs_error", F.abs(F.col("residual"))))


def forecast_pairs(features: DataFrame, forecasts: dict[str, Column]) -> DataFrame:
    """One ``(model, zone_id, hour, actual, predicted)`` row per feature row and named forecast."""
    parts = [features.select(F.lit(name).alias("model"), "zone_id", "hour",
                             F.col("demand").alias("actual"), expr.alias("predicted"))
             for name, expr in forecasts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metric_columns(with_mape: bool = True) -> list[Column]:
    se = F.col("residual") * F.col("residual")
    mse = F.avg(se)
    var = F.var_pop("actual")
    cols = [F.count(F.lit(1)).alias("n"), mse.alias("mse"), F.sqrt(mse).alias("rmse"),
            F.avg("abs_error").alias("mae"),
            F.when(var > 0, F.lit(1.0) - mse / var).alias("r2")]
    if with_mape:
        cols.append((F.lit(100.0) * F.avg(F.when(F.col("actual") != 0,
                                                 F.col("abs_error") / F.abs(F.col("actual"))))).alias("mape"))
    return cols


def regression_metrics(res: DataFrame, by: list[str] | None = None) -> DataFrame:
    """MSE, RMSE, MAE, R-squared and MAPE (zero actuals skipped) per model."""
    return res.groupBy(*(by or ["model"])).agg(*metric_columns())


def monthly_rmse(res: DataFrame) -> DataFrame:
    return (res.groupBy("model", F.month("hour").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse")))


def error_by_hour(res: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts of abs_error per model and hour of day."""
    df = res.select("model", F.hour("hour").alias("hour_of_day"), "abs_error")
    q = df.groupBy("model", "hour_of_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("abs_error", 0.25).alias("q1"), F.percentile("abs_error", 0.5).alias("median"),
        F.percentile("abs_error", 0.75).alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    bounds = q.select("model", "hour_of_day", "_lo", "_hi")
    e = F.col("abs_error")
    w = df.join(bounds, ["model", "hour_of_day"]).groupBy("model", "hour_of_day").agg(
        F.min(F.when(e >= F.col("_lo"), e)).alias("lower_whisker"),
        F.max(F.when(e <= F.col("_hi"), e)).alias("upper_whisker"),
        F.count_if((e < F.col("_lo")) | (e > F.col("_hi"))).alias("outliers"))
    return q.join(w, ["model", "hour_of_day"]).select(
        "model", "hour_of_day", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def residual_histogram(res: DataFrame, bins: int = 20) -> DataFrame:
    """Residual counts in equal-width bins from min to max per model; empty bins have count 0."""
    stats = res.groupBy("model").agg(F.min("residual").alias("lo"), F.max("residual").alias("hi"))
    stats = stats.withColumn("nb", F.when(F.col("hi") == F.col("lo"), 1).otherwise(bins)).withColumn(
        "width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    b = stats
    joined = res.select("model", "residual").join(b, "model")
    r, lo, width, nb = F.col("residual"), F.col("lo"), F.col("width"), F.col("nb")
    guess = F.when(width == 0, F.lit(1)).otherwise(F.floor((r - lo) / width).cast("int") + 1)
    fixed = (F.when((guess > 1) & (r < lo + (guess - 1) * width), guess - 1)
             .when((guess <= nb) & (r >= lo + guess * width), guess + 1).otherwise(guess))
    binned = joined.select("model", F.least(F.greatest(fixed, F.lit(1)), nb).alias("bin"))
    counts = binned.groupBy("model", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("model", "lo", "hi", "nb", "width",
                        F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin"))
    return grid.join(counts, ["model", "bin"], "left").select(
        "model", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        F.when(F.col("bin") == F.col("nb"), F.col("hi"))
        .otherwise(F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def forecast_summary(res: DataFrame) -> DataFrame:
    return res.groupBy("model").agg(
        F.avg("actual").alias("actual_mean"), F.min("actual").alias("actual_min"),
        F.max("actual").alias("actual_max"), F.avg("predicted").alias("predicted_mean"),
        F.min("predicted").alias("predicted_min"), F.max("predicted").alias("predicted_max"),
        F.stddev_pop("predicted").alias("predicted_std"))


def ranked_comparison(res: DataFrame) -> DataFrame:
    """n, RMSE, MAE and R-squared per model with rank 1 for the lowest RMSE (ties by model name)."""
    m = res.groupBy("model").agg(*metric_columns(with_mape=False)).drop("mse")
    return m.withColumn("rank", F.row_number().over(Window.orderBy("rmse", "model")).cast("int")).select(
        "model", "n", "rmse", "mae", "r2", "rank")


def approx_error_quartiles(res: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """abs_error quartiles per model and hour of day within rank error ``1/accuracy``; exact counts."""
    df = res.select("model", F.hour("hour").alias("hour_of_day"), "abs_error")
    agg = df.groupBy("model", "hour_of_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("abs_error", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return agg.select("model", "hour_of_day", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q3"))

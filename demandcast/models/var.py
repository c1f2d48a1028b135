"""Vector autoregression of the city hourly series: order selection by AIC and recursive forecasts.

The series is cut into regression rows on the executors: each row sends
its values forward to the next ``max_p`` positions (an explode and a
grouped collect), so every row gathers its own lags without a window over
the whole series. One pass then sums ``zᵀz`` for z = (1, lags, current
values), grouped by the row's position up to ``max_p + 1``; the statistics
of order p are the sum over positions above p, so every order is fitted on
its own rows from one pass. Only these (1 + 8 * max_p + 8)-square matrices
reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.models import linear

VARIABLES = ["demand", "temp", "feels_like", "wind_speed", "rain_1h", "avg_distance", "total_distance",
             "unique_pickup_locs"]


def positions(df: DataFrame, time_col: str = "hour") -> DataFrame:
    """1-based position of each row in time order, from per-day counts (no single-task window).

    Days are counted first (one row per day), turned into running offsets
    on that small table, and each day's rows are ranked in their own
    partition.
    """
    day = F.to_date(time_col)
    counts = df.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_day", (F.sum("_n").over(Window.orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_off"))
    ranked = df.withColumn("_day", day).join(offsets, "_day")
    w = Window.partitionBy("_day").orderBy(time_col)
    return ranked.withColumn("pos", F.coalesce(F.col("_off"), F.lit(0)) + F.row_number().over(w)).drop(
        "_day", "_off")


def regression_rows(scaled: DataFrame, k: int, max_p: int) -> DataFrame:
    """Per position: ``z`` = (1, values 1..max_p steps back (0 where absent), current values)."""
    sent = scaled.select("pos", "v", F.explode(F.sequence(F.lit(1), F.lit(max_p))).alias("_lag")).select(
        (F.col("pos") + F.col("_lag")).alias("pos"), "_lag", "v")
    gathered = sent.groupBy("pos").agg(F.map_from_entries(F.collect_list(F.struct("_lag", "v"))).alias("_m"))
    zero = F.array_repeat(F.lit(0.0), k)
    lags = F.flatten(F.array(*[F.coalesce(F.col("_m")[i], zero) for i in range(1, max_p + 1)]))
    joined = scaled.join(gathered, "pos", "left")
    return joined.select("pos", F.concat(F.array(F.lit(1.0)), lags, F.col("v")).alias("z"),
                         F.array(F.lit(0.0)).alias("_y"),
                         F.least(F.col("pos"), F.lit(max_p + 1)).cast("string").alias("_g"))


def order_statistics(rows: DataFrame, k: int, max_p: int) -> dict[int, linear.Gram]:
    """Summed ``zᵀz`` of the rows usable by each order p (positions above p)."""
    d = 1 + k * max_p + k
    by_pos = linear.gram(rows, "z", "_y", d, 1, group="_g")
    out = {}
    for p in range(1, max_p + 1):
        parts = [g for key, g in by_pos.items() if int(key) >= p + 1]
        if parts:
            total = parts[0]
            for g in parts[1:]:
                total = total + g
            out[p] = total
    return out


def fit_order(g: linear.Gram, p: int, k: int, max_p: int):
    """OLS coefficients (1 + k*p, k), residual covariance and AIC of order p, or None when not estimable."""
    T = g.n
    x_idx = np.arange(1 + k * p)
    y_idx = np.arange(1 + k * max_p, 1 + k * max_p + k)
    if T <= p * k + 1:
        return None, None, None
    sxx = g.xtx[np.ix_(x_idx, x_idx)]
    sxy = g.xtx[np.ix_(x_idx, y_idx)]
    syy = g.xtx[np.ix_(y_idx, y_idx)]
    try:
        b = np.linalg.solve(sxx, sxy)
    except np.linalg.LinAlgError:
        b = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    sigma = (syy - sxy.T @ b) / T
    sign, logdet = np.linalg.slogdet(sigma)
    if sign <= 0 or not math.isfinite(logdet):
        return b, sigma, None
    return b, sigma, float(logdet + 2.0 * (p * k * k + k) / T)


def forecast(b: np.ndarray, history: np.ndarray, p: int, steps: int) -> np.ndarray:
    """Feed each forecast back in: ``history`` holds at least the last p scaled rows, oldest first."""
    if len(history) < p:
        raise ValueError(f"need {p} rows to forecast, got {len(history)}")
    buf = [row for row in history[-p:]]
    out = []
    for _ in range(steps):
        z = np.concatenate([[1.0]] + [buf[-i] for i in range(1, p + 1)])
        nxt = z @ b
        out.append(nxt)
        buf.append(nxt)
    return np.array(out)

"""Daily seasonal model per series: a level plus weekly and yearly Fourier terms, fitted by ridge.

Each series (a zone or the city) is fitted in its own group with
``applyInPandas``; a group holds one row per training day, so its size
follows the length of the history, not the trip volume. The fit returns
coefficients only. Forecasts are Spark expressions: the date grid is
generated per series and the Fourier terms are dotted with the joined
coefficients.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKLY = (7.0, 3)
YEARLY = (365.25, 10)
RIDGE = 1.0


def fourier_terms(t_days, periods):
    cols = []
    for period, order in periods:
        for k in range(1, order + 1):
            a = 2.0 * math.pi * k / period
            cols.append(("sin", a))
            cols.append(("cos", a))
    return cols


def _terms_numpy(t: np.ndarray, periods) -> np.ndarray:
    cols = [np.ones_like(t, dtype=float)]
    for kind, a in fourier_terms(t, periods):
        cols.append(np.sin(a * t) if kind == "sin" else np.cos(a * t))
    return np.stack(cols, axis=1)


def terms_column(t_days: Column, periods) -> Column:
    """The design row (1, sin, cos, ...) of a day number as an array expression."""
    parts = [F.lit(1.0)]
    for kind, a in fourier_terms(None, periods):
        parts.append(F.sin(t_days * a) if kind == "sin" else F.cos(t_days * a))
    return F.array(*parts)


def day_number(ds: Column) -> Column:
    return F.datediff(ds, F.lit("1970-01-01").cast("date")).cast("double")


def fit_series(periods=(WEEKLY, YEARLY), ridge: float = RIDGE, key: str = "zone_id"):
    """A grouped-map function fitting one series: returns its coefficients and residual std."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        t = (pd.to_datetime(pdf["ds"]) - pd.Timestamp("1970-01-01")).dt.days.to_numpy(dtype=float)
        y = pdf["y"].to_numpy(dtype=float)
        x = _terms_numpy(t, periods)
        pen = np.full(x.shape[1], ridge)
        pen[0] = 0.0
        a = x.T @ x + np.diag(pen)
        try:
            beta = np.linalg.solve(a, x.T @ y)
        except np.linalg.LinAlgError:
            beta = np.linalg.lstsq(a, x.T @ y, rcond=None)[0]
        resid = y - x @ beta
        sigma = float(np.std(resid)) if len(resid) else 0.0
        return pd.DataFrame({key: [pdf[key].iloc[0]], "coef": [beta.tolist()], "sigma": [sigma],
                             "n_days": [len(y)]})
    return fit


def fit(train: DataFrame, periods=(WEEKLY, YEARLY), ridge: float = RIDGE, key: str = "zone_id") -> DataFrame:
    """Coefficients per series from ``(key, ds, y)`` training rows."""
    schema = f"{key} int, coef array<double>, sigma double, n_days int"
    return train.groupBy(key).applyInPandas(fit_series(periods, ridge, key), schema)


def models_of(coefs: DataFrame, series: list[int | None], key: str = "zone_id") -> DataFrame:
    """The fitted models of the named series (None is the city); a series without one is an error."""
    found = coefs.where(F.col(key).isin([s for s in series if s is not None]) | (F.col(key).isNull() & F.lit(None in series)))
    missing = set(series) - {r[0] for r in found.select(key).collect()}
    if missing:
        raise KeyError(f"no seasonal model for {sorted(missing, key=str)}")
    return found


def forecast(coefs: DataFrame, start: str, days: int, periods=(WEEKLY, YEARLY), key: str = "zone_id") -> DataFrame:
    """``days`` daily forecasts from ``start`` per series, with 95% intervals."""
    grid = coefs.select(key, "coef", "sigma", F.explode(F.sequence(
        F.lit(start).cast("date"), F.date_add(F.lit(start).cast("date"), days - 1))).alias("ds"))
    x = terms_column(day_number(F.col("ds")), periods)
    yhat = F.aggregate(F.zip_with(x, F.col("coef"), lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return grid.select(key, "ds", yhat.alias("yhat"), "sigma").select(
        key, "ds", "yhat", (F.col("yhat") - 1.96 * F.col("sigma")).alias("yhat_lower"),
        (F.col("yhat") + 1.96 * F.col("sigma")).alias("yhat_upper"))

"""The short-range model: the next 24 demands from a zone's last 24 rows of 16 scaled inputs.

A multi-output linear map from the 24 x 16 scaled window (plus an
intercept) to the 24 scaled targets, fitted on the ridge path of
``models.linear`` from statistics summed on the executors. Scoring runs in
Arrow batches: each task multiplies its windows by the 385 x 24
coefficient matrix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from demandcast.models import linear, store
from demandcast.operators.scaling import Scaler

L = 24
H = 24


class Fit:
    """Ridge fit and per-value loss on the scaled targets."""

    def __init__(self, penalize: np.ndarray, m: int):
        self.penalize, self.m = penalize, m

    def __call__(self, g, lam):
        return linear.solve(g, lam, self.penalize)

    def loss(self, g, w):
        return linear.sse(g, w) / max(g.n * self.m, 1)


def design(inputs: Column) -> Column:
    """Flattened window values (missing as 0) followed by a constant 1 for the intercept."""
    flat = F.transform(F.flatten(inputs), lambda v: F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0)))
    return F.concat(flat, F.array(F.lit(1.0)))


def train(windows: DataFrame, split_col: str = "split", max_iter: int = 60, patience: int = 10,
          lam0: float = 1000.0, ratio: float = 0.5) -> dict:
    """Fit on 'train' windows, stop on 'validation' loss; windows hold scaled ``inputs`` and ``target``."""
    d = L * 16 + 1
    stats = linear.gram(windows.select(design(F.col("inputs")).alias("x"), F.col("target").alias("y"),
                                       F.col(split_col)), "x", "y", d, H, group=split_col)
    tr, va = stats.get("train"), stats.get("validation")
    if tr is None:
        raise ValueError("no training windows")
    penalize = np.ones(d)
    penalize[-1] = 0.0
    curve, best_iter, w = linear.ridge_path(tr, va, Fit(penalize, H), max_iter, patience, lam0, ratio)
    return {"coef": w.tolist(), "curve": curve, "best_iteration": best_iter}


def scorer(coef: list, scaler: Scaler, columns: list[str], demand_col: str = "demand"):
    """A vectorised UDF from raw 24 x 16 windows to 24 demands in demand units.

    Inputs are scaled with the training minimum and range; missing values
    count as 0 (a missing demand input is 0 before scaling).
    """
    w = np.asarray(coef)
    lo = np.array([scaler.offset[c] for c in columns])
    rng = np.array([scaler.scale[c] for c in columns])
    d_idx = columns.index(demand_col)
    d_lo, d_rng = scaler.offset[demand_col], scaler.scale[demand_col]

    @pandas_udf("array<double>")
    def score(windows: pd.Series) -> pd.Series:
        if not len(windows):
            return pd.Series([], dtype=object)
        x = np.stack([np.asarray(v, dtype=float) for v in windows]).reshape(len(windows), -1, len(columns))
        x[:, :, d_idx] = np.nan_to_num(x[:, :, d_idx], nan=0.0)
        xs = np.nan_to_num((x - lo) / rng, nan=0.0).reshape(len(windows), -1)
        return pd.Series(list((xs @ w[:-1] + w[-1]) * d_rng + d_lo))

    return lambda inputs: score(F.flatten(inputs))


def save(spark: SparkSession, path: str, fitted: dict, scaler: Scaler, columns: list[str], extra: dict) -> None:
    store.save_meta(spark, path, {"kind": "nowcast", "L": L, "H": H, "columns": columns,
                                  "scaler": scaler.to_json(), "coef": fitted["coef"],
                                  "best_iteration": fitted["best_iteration"], **extra})


def load(spark: SparkSession, path: str):
    meta = store.load_meta(spark, path)
    return meta, Scaler.from_json(meta["scaler"])

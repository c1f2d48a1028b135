"""The covariate model: demand at each of H future steps from covariates and zone, never past demand.

Step h sees the L past covariate rows, the future covariate rows of steps
1 to h and the zone (one indicator per eligible zone). One pass sums the
statistics of the full design; each step's model is a ridge solve on the
block of the features it may see, so the 24 models cost one pass over the
windows. Targets stay in demand units.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from demandcast.models import linear, store

N_COV = 9


def design(L: int, H: int, zones: list[int]):
    """Design-array expression and the per-step visible feature indices."""
    zone_ind = F.array(*[(F.col("zone_id") == z).cast("double") for z in zones]) if zones else F.array()
    def filled(c):
        return F.transform(F.flatten(c), lambda v: F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0)))
    x = F.concat(filled("past"), filled("future"), zone_ind, F.array(F.lit(1.0)))
    past = np.arange(L * N_COV)
    zone_idx = np.arange(L * N_COV + H * N_COV, L * N_COV + H * N_COV + len(zones) + 1)
    steps = [np.concatenate([past, L * N_COV + np.arange((h + 1) * N_COV), zone_idx]) for h in range(H)]
    return x, steps, L * N_COV + H * N_COV + len(zones) + 1


class StepFit:
    """One ridge model per step on its visible block; loss is the mean over steps."""

    def __init__(self, steps, d, n_past_future):
        self.steps = steps
        self.penalize = np.ones(d)
        self.penalize[-1] = 0.0
        self.d = d

    def __call__(self, g, lam):
        w = np.zeros((self.d, len(self.steps)))
        for h, cols in enumerate(self.steps):
            w[cols, h] = linear.solve(g, lam, self.penalize, cols=cols, out=h)[:, 0]
        return w

    def loss(self, g, w):
        return linear.sse(g, w) / max(g.n * len(self.steps), 1)


class DescentFit(StepFit):
    """Mean weights of mini-batch gradient descent after a number of steps, for each forecast step.

    For a linear model, the mean over all random draws of mini-batches is what the
    same number of steps with the whole gradient gives. That follows from the summed
    statistics, so no step reads the windows again. Descent starts at the mean
    demand; ``learning_rate`` is a share of the longest step that is sure to converge.
    """

    def __init__(self, steps, d, learning_rate: float):
        super().__init__(steps, d, None)
        self.learning_rate = learning_rate
        self.parts = None

    def _decompose(self, g, h: int, cols: np.ndarray):
        a, b = g.xtx[np.ix_(cols, cols)] / g.n, g.xty[cols, h] / g.n
        start = np.zeros(len(cols))
        start[-1] = b[-1]
        curvature, directions = np.linalg.eigh(a)
        longest = curvature[-1]
        return start, np.clip(curvature / longest, 0, 1), directions, directions.T @ (b - a @ start) / longest

    def __call__(self, g, n_steps):
        if self.parts is None:
            self.parts = [self._decompose(g, h, cols) for h, cols in enumerate(self.steps)]
        w = np.zeros((self.d, len(self.steps)))
        for h, (start, curvature, directions, slope) in enumerate(self.parts):
            flat = curvature < 1e-12
            gone = -np.expm1(n_steps * np.log1p(-self.learning_rate * curvature))
            w[self.steps[h], h] = start + directions @ (slope * np.where(flat, 0, gone / np.where(flat, 1, curvature)))
        return w


def train(windows: DataFrame, L: int, H: int, zones: list[int], max_iter: int = 20, patience: int = 5,
          lam0: float = 1000.0, ratio: float = 0.5, split_col: str = "split",
          learning_rate: float | None = None, batch_size: int = 32) -> dict:
    """Fit on 'train' windows with early stopping on 'validation' loss.

    An iteration is one penalty of a ridge path or, with a ``learning_rate``, one
    pass of gradient descent over all windows in batches of ``batch_size``.
    """
    x, steps, d = design(L, H, zones)
    stats = linear.gram(windows.select(x.alias("x"), F.col("target").alias("y"), F.col(split_col)),
                        "x", "y", d, H, group=split_col)
    tr, va = stats.get("train"), stats.get("validation")
    if tr is None or tr.n == 0:
        raise ValueError("no training windows")
    if learning_rate is None:
        curve, best_iter, w = linear.ridge_path(tr, va, StepFit(steps, d, None), max_iter, patience, lam0, ratio)
    else:
        passes = [k * -(-tr.n // batch_size) for k in range(1, max_iter + 1)]
        curve, best_iter, w = linear.early_stopping(tr, va, DescentFit(steps, d, learning_rate), passes, patience)
    return {"coef": w.tolist(), "curve": curve, "best_iteration": best_iter, "zones": zones, "L": L, "H": H}


def scorer(coef: list):
    """Vectorised UDF from the design array to the H step predictions."""
    w = np.asarray(coef)

    @pandas_udf("array<double>")
    def score(x: pd.Series) -> pd.Series:
        parts = [np.stack(x.iloc[at:at + linear.ROWS].map(np.asarray).to_numpy()) @ w
                 for at in range(0, len(x), linear.ROWS)]
        return pd.Series([row for part in parts for row in part], dtype=object)

    return score


def save(spark: SparkSession, path: str, fitted: dict, scaler_json: str, covariates: list[str]) -> None:
    store.save_meta(spark, path, {"kind": "covariate", "covariates": covariates, "scaler": scaler_json,
                                  **{k: fitted[k] for k in ("coef", "best_iteration", "zones", "L", "H")}})

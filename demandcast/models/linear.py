"""Multi-output linear models fitted from distributed sufficient statistics.

One pass over the rows computes ``XᵀX``, ``XᵀY``, the per-output sums of
``Y²`` and the row count. Each task sums its own rows with NumPy inside
``mapInPandas``; the partial matrices are cut into fixed-size chunks and
summed per chunk by a grouped aggregation, so no single task or the
driver ever receives more than one chunk per partition. Only the summed
matrices, whose size depends on the feature count and not on the rows,
reach the driver.

Training then walks a ridge path: iteration k solves the normal equations
with penalty ``lam0 * ratio**(k-1)``. Train and validation loss come from
the statistics of each split without another pass, and training stops
after ``patience`` iterations without a strictly lower validation loss,
keeping the best iteration.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values of a partial matrix in one row; a task that sums them holds this many from every partition.
CHUNK = 8_192
#: Rows that are multiplied at once.
ROWS = 1_000


@dataclass
class Gram:
    xtx: np.ndarray
    xty: np.ndarray
    yty: np.ndarray
    n: int

    def __add__(self, other: "Gram") -> "Gram":
        return Gram(self.xtx + other.xtx, self.xty + other.xty, self.yty + other.yty, self.n + other.n)


def gram(df: DataFrame, x_col: str, y_col: str, d: int, m: int, group: str | None = None) -> dict:
    """Sufficient statistics of rows with ``x_col`` (d values) and ``y_col`` (m values), per ``group`` value."""
    size = d * d + d * m + m + 1
    n_chunks = (size + CHUNK - 1) // CHUNK
    cols = [x_col, y_col] + ([group] if group else [])

    def partials(batches):
        acc = {}
        for pdf in (b.iloc[at:at + ROWS] for b in batches for at in range(0, len(b), ROWS)):
            keys = pdf[group] if group else pd.Series([None] * len(pdf))
            for g in keys.unique():
                part = pdf[keys == g] if group else pdf
                x = (np.stack(part[x_col].map(lambda a: np.asarray(a, dtype=float)).to_numpy())
                     if len(part) else np.zeros((0, d)))
                y = (np.stack(part[y_col].map(lambda a: np.asarray(a, dtype=float)).to_numpy())
                     if len(part) else np.zeros((0, m)))
                x, y = np.nan_to_num(x), np.nan_to_num(y)
                vec = np.concatenate([(x.T @ x).ravel(), (x.T @ y).ravel(), (y * y).sum(axis=0), [len(part)]])
                acc[g] = acc[g] + vec if g in acc else vec
        for g, vec in acc.items():
            for c in range(n_chunks):
                yield pd.DataFrame({"g": [g], "chunk": [c], "v": [vec[c * CHUNK:(c + 1) * CHUNK]]})

    schema = f"g {'string' if group else 'string'}, chunk int, v array<double>"
    src = df.select(*[F.col(c) for c in cols])
    if group:
        src = src.withColumn(group, F.col(group).cast("string"))
    parts = src.mapInPandas(partials, schema)

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.sum(np.stack(pdf["v"].map(np.asarray).to_numpy()), axis=0)
        return pd.DataFrame({"g": [pdf["g"].iloc[0]], "chunk": [int(pdf["chunk"].iloc[0])], "v": [total]})

    summed = parts.groupBy("g", "chunk").applyInPandas(add, schema).collect()
    by_group: dict = {}
    for r in summed:
        by_group.setdefault(r["g"], {})[r["chunk"]] = np.asarray(r["v"])
    out = {}
    for g, chunks in by_group.items():
        vec = np.concatenate([chunks[c] for c in sorted(chunks)])
        xtx = vec[:d * d].reshape(d, d)
        xty = vec[d * d:d * d + d * m].reshape(d, m)
        yty = vec[d * d + d * m:d * d + d * m + m]
        out[g] = Gram(xtx.astype(float), xty.astype(float), yty.astype(float), int(round(vec[-1])))
    return out


def solve(g: Gram, lam: float, penalize: np.ndarray, cols: np.ndarray | None = None,
          out: int | None = None) -> np.ndarray:
    """Ridge coefficients on the feature subset ``cols`` for output ``out`` (all outputs if None)."""
    idx = np.arange(g.xtx.shape[0]) if cols is None else cols
    a = g.xtx[np.ix_(idx, idx)] / max(g.n, 1) + lam * np.diag(penalize[idx])
    b = (g.xty[idx] if out is None else g.xty[idx, out:out + 1]) / max(g.n, 1)
    try:
        return np.linalg.solve(a, b)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, b, rcond=None)[0]


def sse(g: Gram, w: np.ndarray, cols: np.ndarray | None = None, out: int | None = None) -> float:
    """Sum of squared errors of coefficients ``w`` on the rows summarised by ``g``."""
    idx = np.arange(g.xtx.shape[0]) if cols is None else cols
    xtx = g.xtx[np.ix_(idx, idx)]
    xty = g.xty[idx] if out is None else g.xty[idx, out:out + 1]
    yty = g.yty.sum() if out is None else g.yty[out]
    return float(yty - 2.0 * np.sum(w * xty) + np.sum(w * (xtx @ w)))


def ridge_path(train: Gram, val: Gram | None, fit, max_iter: int, patience: int, lam0: float,
               ratio: float = 0.5):
    """``early_stopping`` over penalties that start at ``lam0`` and shrink by ``ratio``."""
    return early_stopping(train, val, fit, [lam0 * ratio ** k for k in range(max_iter)], patience)


def early_stopping(train: Gram, val: Gram | None, fit, settings: list[float], patience: int):
    """Fit with one setting after another until the validation loss no longer falls.

    ``fit(gram, setting)`` returns coefficients and ``fit.loss(gram, w)`` the mean
    squared error. Returns the curve rows, the best iteration and its coefficients.
    Without validation rows that loss is None, and the training loss decides.
    """
    curve, best_iter, best_w, least = [], 0, None, None
    for k, setting in enumerate(settings, 1):
        w = fit(train, setting)
        train_loss, val_loss = fit.loss(train, w), fit.loss(val, w) if val is not None and val.n else None
        curve.append((k, train_loss, val_loss, setting))
        loss = train_loss if val_loss is None else val_loss
        if least is None or loss < least:
            best_iter, best_w, least = k, w, loss
        elif k - best_iter >= patience:
            break
    return curve, best_iter, best_w

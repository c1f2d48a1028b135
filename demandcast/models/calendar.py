"""The long-range model: boosted regression trees from calendar features and zone.

All features follow from the hour of day, weekday, month, holiday and zone, so
any number of rows falls into a bounded number of feature cells, about a million for
265 zones. Spark reduces the rows to one per cell with its count and mean, which
is all that squared loss needs, and the trees are grown from these cells.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import calendar_model_features
from demandcast.models import store

# Inputs of the model, in training order.
FEATURES = ["hour_of_day", "day_of_week", "month", "hour_sin", "hour_cos", "day_sin", "day_cos", "is_weekend",
            "is_holiday", "is_rush_hour", "zone_id"]
# Boosting settings of the long-range model.
TREE_PARAMS = {"trees": 1000, "step": 0.01, "depth": 6, "least_rows": 5, "row_fraction": 0.8, "feature_fraction": 0.8,
               "seed": 42}
TREES = "tree int, feature array<int>, threshold array<double>, gain array<double>, value array<double>"


@dataclass(frozen=True)
class BoostedTrees:
    """Trees as arrays with a row per tree: inner nodes level by level, then the values of the leaves.

    A row of data goes right where its feature is above the threshold. The first tree holds the mean.
    """

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @cached_property
    def open_leaves(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each feature that splits a node: its thresholds, and the leaves still open above the first k of them.

        The leaves of a tree are the bits of an integer. A value above a node's threshold closes
        all leaves on the node's left.
        """
        inner, (n_trees, n_leaves) = self.feature.shape[1], self.value.shape
        width = n_leaves >> np.floor(np.log2(np.arange(1, inner + 1))).astype(int)
        first = (np.arange(1, inner + 1) * width) - n_leaves
        left = np.array([((1 << int(w) // 2) - 1) << int(f) for w, f in zip(width, first)], np.uint64)
        out = []
        for f in np.unique(self.feature):
            tree, node = np.nonzero((self.feature == f) & (self.threshold < np.inf))
            if len(tree):
                thresholds, rank = np.unique(self.threshold[tree, node], return_inverse=True)
                still = np.full((len(thresholds) + 1, n_trees), ~np.uint64(0))
                np.bitwise_and.at(still, (rank + 1, tree), ~left[node])
                out.append((int(f), thresholds, np.bitwise_and.accumulate(still, axis=0)))
        return out

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Sum over all trees of the leaf that each row of ``x`` falls into: the first one left open."""
        if self.value.shape[1] > 64:
            return self.walk(x)
        leaves = np.full((len(x), len(self.value)), ~np.uint64(0))
        for f, thresholds, still in self.open_leaves:
            passed = np.searchsorted(thresholds, x[:, f])
            leaves &= still[np.where(np.isnan(x[:, f]), 0, passed)]
        leaf = np.bitwise_count(~leaves & (leaves - np.uint64(1)))
        return self.value.ravel().take(leaf + np.arange(0, self.value.size, self.value.shape[1])).sum(axis=1)

    def walk(self, x: np.ndarray) -> np.ndarray:
        """The same sum, for trees of any depth, from node to node."""
        trees, rows = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), int)
        while node.size and node[0, 0] < self.feature.shape[1]:
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return self.value[trees, node - self.feature.shape[1]].sum(axis=1)


def with_features(df: DataFrame, time_col: Column | str = "hour", zone_col: Column | str = "zone_id") -> DataFrame:
    return df.withColumns(calendar_model_features(time_col, zone_col))


def grow_tree(codes: np.ndarray, sizes: list[int], residual: np.ndarray, weight: np.ndarray, usable: np.ndarray,
              depth: int, least_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature, last code on the left and gain of each inner node, and the leaf of each cell.

    ``codes`` holds a row per feature: the rank of each cell's value among the feature's ``sizes`` values.
    """
    node, cells, weighted = np.zeros(codes.shape[1], int), np.arange(codes.shape[1]), weight * residual
    levels = []
    for level in range(depth):
        n = 2**level
        feature, split, best = np.zeros(n, int), np.full(n, max(sizes)), np.zeros(n)
        for f in usable:
            place = node * sizes[f] + codes[f]
            rows, total = (np.bincount(place, v, n * sizes[f]).reshape(n, -1).cumsum(axis=1) for v in (weight, weighted))
            right, rest = rows[:, -1:] - rows, total[:, -1:] - total
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = total**2 / rows + rest**2 / right - total[:, -1:]**2 / rows[:, -1:]
            gain[(rows < least_rows) | (right < least_rows)] = 0
            at = gain.argmax(axis=1)
            most = gain[np.arange(n), at]
            better = most > best
            feature[better], split[better], best[better] = f, at[better], most[better]
        levels.append((feature, split, best))
        node = 2 * node + (codes[feature[node], cells] > split[node])
    return *map(np.concatenate, zip(*levels)), node


def boost(cells: pd.DataFrame, params: dict) -> pd.DataFrame:
    """All trees fitted to the cells, which have ``FEATURES``, ``rows`` and ``mean``; a row per tree."""
    rng, inner, leaves = np.random.default_rng(params["seed"]), 2**params["depth"] - 1, 2**params["depth"]
    cells = cells.sort_values(FEATURES)
    values, codes = zip(*[np.unique(cells[f], return_inverse=True) for f in FEATURES])
    codes, sizes = np.stack(codes), [len(v) for v in values]
    rows, mean = cells["rows"].to_numpy(), cells["mean"].to_numpy(float)
    base = np.average(mean, weights=rows)
    fitted = np.full(len(cells), base)
    out = [(0, np.zeros(inner, int), np.full(inner, np.inf), np.zeros(inner), np.full(leaves, base))]
    for tree in range(1, params["trees"] + 1):
        weight = rng.binomial(rows, params["row_fraction"]).astype(float)
        usable = rng.choice(len(FEATURES), round(params["feature_fraction"] * len(FEATURES)), replace=False)
        residual = mean - fitted
        feature, split, gain, leaf = grow_tree(codes, sizes, residual, weight, usable, params["depth"], params["least_rows"])
        total, n = (np.bincount(leaf, v, leaves) for v in (weight * residual, weight))
        value = params["step"] * np.divide(total, n, out=np.zeros(leaves), where=n > 0)
        fitted += value[leaf]
        # Halfway between the neighbouring values; a node that nothing splits sends all to the left.
        threshold = [(values[f][s] + values[f][s + 1]) / 2 if g > 0 else np.inf for f, s, g in zip(feature, split, gain)]
        out.append((tree, feature, threshold, gain, value))
    return pd.DataFrame(out, columns=["tree", "feature", "threshold", "gain", "value"])


def fit(train: DataFrame, label: str = "demand", params: dict | None = None) -> DataFrame:
    """The trees fitted on ``train``, which must hold the feature columns, as a table with a row per tree."""
    settings = {**TREE_PARAMS, **(params or {})}
    cells = train.groupBy(*FEATURES).agg(F.count(label).alias("rows"), F.avg(label).alias("mean")).where("rows > 0")
    return cells.groupBy().applyInPandas(lambda pdf: boost(pdf, settings), TREES)


def save(spark: SparkSession, trees: DataFrame, path: str, meta: dict) -> None:
    trees.write.parquet(f"{path}/trees")
    store.save_meta(spark, path, {"features": FEATURES, **meta})


def load(spark: SparkSession, path: str) -> tuple[BoostedTrees, dict]:
    """The saved model and its metadata; a missing path is an error."""
    meta = store.load_meta(spark, path)
    rows = spark.read.parquet(f"{path}/trees").orderBy("tree").collect()
    return BoostedTrees(*[np.array([r[c] for r in rows]) for c in ("feature", "threshold", "gain", "value")]), meta


def scorer(model: BoostedTrees) -> Callable[..., Column]:
    """Vectorised UDF from the feature columns, in training order, to demand."""
    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        x = np.stack([c.to_numpy(float) for c in columns], axis=1)
        # Few rows at a time: each takes a number per tree.
        parts = [model.predict(x[at:at + 100]) for at in range(0, len(x), 100)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return score


def predict(model: BoostedTrees, df: DataFrame, out: str = "demand_pred") -> DataFrame:
    """``df``, which must hold the feature columns, with the predicted demand."""
    return df.withColumn(out, scorer(model)(*FEATURES))


def importances(spark: SparkSession, model: BoostedTrees) -> DataFrame:
    """Split-gain importance per feature, normalised to sum to 1, with rank (ties in training order)."""
    gains = np.bincount(model.feature.ravel(), model.gain.ravel(), len(FEATURES))
    rows = [(name, float(v), i) for i, (name, v) in enumerate(zip(FEATURES, gains / max(gains.sum(), 1e-300)))]
    df = spark.createDataFrame(rows, "feature string, importance double, _order int")
    return df.select("feature", "importance", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), "_order")).cast("int").alias("rank"))

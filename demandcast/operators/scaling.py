"""Scalers fitted on training rows, their inverse, mean imputation and outlier capping.

Fitting is one aggregate; the statistics are a few numbers per column,
collected and applied as literals, so applying a scaler is a projection.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



@dataclass
class Scaler:
    """Per-column ``offset`` and ``scale``: scaled = (x - offset) / scale."""
    kind: str
    columns: list[str]
    offset: dict[str, float] = field(default_factory=dict)
    scale: dict[str, float] = field(default_factory=dict)

    def apply(self, col: str, value: Column | None = None) -> Column:
        v = F.col(col) if value is None else value
        return (v.cast("double") - F.lit(self.offset[col])) / F.lit(self.scale[col])

    def invert(self, col: str, value: Column) -> Column:
        return value * F.lit(self.scale[col]) + F.lit(self.offset[col])

    def to_json(self) -> str:
        return json.dumps({"kind": self.kind, "columns": self.columns, "offset": self.offset,
                           "scale": self.scale})

    @staticmethod
    def from_json(text: str) -> "Scaler":
        d = json.loads(text)
        return Scaler(d["kind"], d["columns"], d["offset"], d["scale"])


def _fix(offset, scale):
    offset = 0.0 if offset is None else float(offset)
    scale = 1.0 if scale is None or float(scale) == 0.0 else float(scale)
    return offset, scale


def fit_standard(df: DataFrame, columns: dict[str, Column]) -> Scaler:
    """Mean and population std per column over ``df``, ignoring nulls; a zero std becomes 1."""
    aggs = []
    for i, (name, value) in enumerate(columns.items()):
        aggs += [F.avg(value).alias(f"m{i}"), F.stddev_pop(value).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    s = Scaler("standard", list(columns))
    for i, name in enumerate(columns):
        s.offset[name], s.scale[name] = _fix(row[f"m{i}"], row[f"s{i}"])
    return s


def fit_minmax(df: DataFrame, columns: dict[str, Column]) -> Scaler:
    """Minimum and range per column over ``df``; a zero range becomes 1, so constants map to 0."""
    aggs = []
    for i, (name, value) in enumerate(columns.items()):
        aggs += [F.min(value).alias(f"lo{i}"), F.max(value).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    s = Scaler("minmax", list(columns))
    for i, name in enumerate(columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        rng = None if lo is None or hi is None else float(hi) - float(lo)
        s.offset[name], s.scale[name] = _fix(lo, rng)
    return s


def apply_scaler(df: DataFrame, scaler: Scaler, values: dict[str, Column], keep: list[str]) -> DataFrame:
    """``keep`` columns followed by each scaled value under its own name."""
    return df.select(*keep, *[scaler.apply(n, v).alias(n) for n, v in values.items()])


def impute_mean_frame(df: DataFrame, values: dict[str, Column], zone: str = "zone_id",
                      zone_mean_if=lambda name: "demand" in name) -> tuple[DataFrame, dict[str, Column]]:
    """Join per-zone means and return the filled expressions for every value.

    Zone means come from one aggregate by zone (one row per zone, broadcast
    after a size check); global means from one aggregate row, applied as
    literals. A null stays null when the mean does not exist.
    """
    zone_names = [n for n in values if zone_mean_if(n)]
    global_names = [n for n in values if not zone_mean_if(n)]
    out = df
    if zone_names:
        zmeans = df.groupBy(zone).agg(*[F.avg(values[n]).alias(f"_zm_{i}") for i, n in enumerate(zone_names)])
        out = out.join(zmeans, zone, "left")
    gmeans = {}
    if global_names:
        row = df.agg(*[F.avg(values[n]).alias(f"g{i}") for i, n in enumerate(global_names)]).first()
        gmeans = {n: row[f"g{i}"] for i, n in enumerate(global_names)}
    filled = {}
    for i, n in enumerate(zone_names):
        filled[n] = F.coalesce(values[n].cast("double"), F.col(f"_zm_{i}"))
    for n in global_names:
        g = gmeans[n]
        filled[n] = values[n].cast("double") if g is None else F.coalesce(values[n].cast("double"), F.lit(float(g)))
    return out, filled


def cap_outliers(df: DataFrame, series: str = "zone_id", value: str = "y", k: float = 3.0) -> DataFrame:
    """Clip each series to mean +/- k sample standard deviations; one-row series are unchanged.

    A window over the series key computes the statistics in place; the
    null key (the city series) is one partition like any other.
    """
    w = Window.partitionBy(series)
    m, s = F.avg(value).over(w), F.stddev_samp(value).over(w)
    v = F.col(value)
    capped = F.when(s.isNull(), v).otherwise(F.least(F.greatest(v, m - k * s), m + k * s))
    return df.withColumn(value, capped)

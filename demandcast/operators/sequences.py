"""Training and scoring windows cut from each zone's rows in hour order.

Windows are built with sliding row frames over ``zone_id`` ordered by
``hour``: one exchange and one sort by zone, then each frame collects its
rows. The output is L + H times the input by nature, so columns are pruned
to the model inputs before the windows are built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.operators.features import feature

COVARIATES = ["temp", "feels_like", "wind_speed", "rain_1h", "hour_of_day", "day_of_week", "is_weekend",
              "is_holiday", "is_rush_hour"]
NOWCAST_INPUTS = COVARIATES + ["demand_lag_1h", "demand_lag_24h", "demand_lag_168h", "demand_rolling_mean_24h",
                               "demand_rolling_std_24h", "demand_change_1h", "demand"]


def value_array(names: list[str], source=feature) -> Column:
    """The named values of a row as one ARRAY<DOUBLE>, in the given order."""
    return F.array(*[source(n).cast("double") for n in names])


def nowcast_windows(features: DataFrame, inputs: list[str] = NOWCAST_INPUTS, L: int = 24, H: int = 24,
                    target: str = "demand", source=feature, carry: list[str] = (),
                    least_future: int | None = None) -> DataFrame:
    """One window per zone and row i with L <= i <= n - H: the L rows up to i and the next H targets.

    ``carry`` names columns of row i to keep beside the window. For scoring,
    ``least_future`` lowers the number of next rows that a window needs.
    """
    w = Window.partitionBy("zone_id").orderBy("hour")
    rows = features.select("zone_id", "hour", *carry, value_array(inputs, source).alias("_v"),
                           source(target).cast("double").alias("_t"))
    out = rows.select(
        "zone_id", F.col("hour").alias("end_hour"), *carry,
        F.collect_list("_v").over(w.rowsBetween(1 - L, 0)).alias("inputs"),
        F.collect_list("_t").over(w.rowsBetween(1, H)).alias("target"),
    )
    return out.where((F.size("inputs") == L) & (F.size("target") >= (H if least_future is None else least_future)))


def covariate_windows(features: DataFrame, covariates: list[str] = COVARIATES, L: int = 24, H: int = 24,
                      stride: int = 1, target: str = "demand", source=feature,
                      require: bool = True, by: list[str] = ("zone_id",),
                      least_future: int | None = None) -> DataFrame:
    """Windows starting at 0-based rows s = 0, stride, ... while s + L + H <= n.

    ``past`` holds rows s..s+L-1, ``future`` rows s+L..s+L+H-1 (covariates),
    ``target`` the demand of the future rows and ``static`` the zone id.
    With ``require`` an empty result is an error. ``by`` lists the keys
    windows may not cross (the zone, and for example a split label). For
    scoring, ``least_future`` lowers the number of future rows that a window
    needs; the missing ones are filled with zeros.
    """
    w = Window.partitionBy(*by).orderBy("hour")
    extra = [c for c in by if c != "zone_id"]
    rows = features.select("zone_id", "hour", *extra, value_array(covariates, source).alias("_v"),
                           source(target).cast("double").alias("_t"))
    out = rows.select(
        "zone_id", F.col("hour").alias("start_hour"), *extra,
        (F.row_number().over(w) - 1).alias("_s"),
        F.collect_list("_v").over(w.rowsBetween(0, L - 1)).alias("past"),
        F.collect_list("_v").over(w.rowsBetween(L, L + H - 1)).alias("future"),
        F.collect_list("_t").over(w.rowsBetween(L, L + H - 1)).alias("target"),
        F.array(F.col("zone_id").cast("double")).alias("static"),
    )
    least = H if least_future is None else least_future
    if least < H:
        nothing = F.array(*[F.lit(0.0)] * len(covariates))
        out = out.where(F.size("future") >= least).withColumn(
            "future", F.concat("future", F.array_repeat(nothing, H - F.size("future"))))
    out = out.where((F.size("past") == L) & (F.size("future") == H) & (F.col("_s") % stride == 0)).drop("_s")
    if require and out.isEmpty():
        raise ValueError("no zone has enough rows for one window")
    return out


def latest_windows(features: DataFrame, inputs: list[str] = NOWCAST_INPUTS, L: int = 24,
                   source=feature) -> DataFrame:
    """Each zone's last L rows, oldest first, as one input; zones with fewer rows are left out."""
    w = Window.partitionBy("zone_id").orderBy(F.col("hour").desc())
    last = (features.select("zone_id", "hour", value_array(inputs, source).alias("_v"))
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= L))
    grouped = last.groupBy("zone_id").agg(
        F.max("hour").alias("last_hour"),
        F.sort_array(F.collect_list(F.struct("hour", "_v"))).alias("_rows"))
    return (grouped.where(F.size("_rows") == L)
            .select("zone_id", "last_hour", F.transform("_rows", lambda r: r["_v"]).alias("inputs")))

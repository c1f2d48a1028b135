"""Time splits, reproducible samples and seeded random splits.

Seeded choices hash the row key, so they do not depend on row order or
partitioning. Exact global sizes are reached without a single-task sort:
hash values are counted in 65,536 buckets, the bucket holding the k-th
value is found from those counts, and only that bucket is ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def key_hash(key_cols: list[str], seed: int) -> Column:
    """A 64-bit hash of the key and the seed, as a non-negative BIGINT."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]).bitwiseAND(F.lit((1 << 62) - 1))


def mark_lowest(df: DataFrame, key_cols: list[str], k: int, seed: int, flag: str = "selected") -> DataFrame:
    """Flag exactly ``min(k, rows)`` rows: those with the lowest key hash, ties broken by key."""
    h = key_hash(key_cols, seed)
    shift = 62 - BUCKET_BITS
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), shift))
    counts = {r["_b"]: r["n"] for r in hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect()}
    running, boundary, before = 0, None, 0
    for b in sorted(counts):
        if running + counts[b] >= k:
            boundary, before = b, running
            break
        running += counts[b]
    if boundary is None:
        return hashed.withColumn(flag, F.lit(True)).drop("_h", "_b")
    need = k - before
    w = Window.partitionBy("_b").orderBy("_h", *key_cols)
    ranked = hashed.withColumn("_r", F.when(F.col("_b") == boundary, F.row_number().over(w)))
    chosen = (F.col("_b") < boundary) | ((F.col("_b") == boundary) & (F.col("_r") <= need))
    return ranked.withColumn(flag, chosen).drop("_h", "_b", "_r")


def sample_rows(df: DataFrame, key_cols: list[str], n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows chosen by a seeded hash of the key."""
    return mark_lowest(df, key_cols, n, seed).where("selected").drop("selected")


def split_random(df: DataFrame, key_cols: list[str], test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Label exactly ``ceil(test_fraction * n)`` rows 'test' and the rest 'train', by key hash."""
    n = df.count()
    k = math.ceil(test_fraction * n)
    marked = mark_lowest(df, key_cols, k, seed, "_test")
    return marked.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_test")


def stratified_sample(df: DataFrame, group: str, key_cols: list[str], fraction: float = 0.2,
                      seed: int = 42) -> DataFrame:
    """Exactly ``round(fraction * c)`` rows per group (halves to even), by key hash."""
    w = Window.partitionBy(group).orderBy("_h", *key_cols)
    size = Window.partitionBy(group)
    ranked = df.withColumn("_h", key_hash(key_cols, seed)).withColumns({
        "_r": F.row_number().over(w), "_c": F.count(F.lit(1)).over(size)})
    return ranked.where(F.col("_r") <= F.bround(F.col("_c") * fraction, 0)).drop("_h", "_r", "_c")


def quantile_cutoffs(df: DataFrame, time_col: str = "hour", qs: tuple[float, ...] = (0.8, 0.9)) -> list:
    """Exact interpolated quantiles of a time column over all rows, as TIMESTAMP_NTZ values.

    Spark's exact ``percentile`` keeps one counter per distinct value, and
    an hourly column has one value per hour, so memory stays bounded.
    """
    secs = F.unix_micros(F.col(time_col).cast("timestamp")) / F.lit(1_000_000.0)
    row = df.agg(F.percentile(secs, list(qs)).alias("q")).first()
    return list(row["q"])


def approx_quantile_cutoffs(df: DataFrame, time_col: str = "hour", qs: tuple[float, ...] = (0.8, 0.9),
                            accuracy: int = 100_000) -> list:
    """Quantiles of a time column within rank error ``1/accuracy``; each is a value of the column."""
    secs = F.unix_seconds(F.col(time_col).cast("timestamp"))
    row = df.agg(F.percentile_approx(secs, list(qs), accuracy).alias("q")).first()
    return list(row["q"])


def label_by_cutoffs(df: DataFrame, c1: float, c2: float, time_col: str = "hour") -> DataFrame:
    """'train' up to ``c1``, 'validation' up to ``c2``, else 'test'; cutoffs in epoch seconds."""
    secs = F.unix_micros(F.col(time_col).cast("timestamp")) / F.lit(1_000_000.0)
    return df.withColumn("split", F.when(secs <= c1, "train").when(secs <= c2, "validation").otherwise("test"))


def split_by_quantile(df: DataFrame, time_col: str = "hour", qs: tuple[float, float] = (0.8, 0.9)) -> DataFrame:
    c1, c2 = quantile_cutoffs(df, time_col, qs)
    return label_by_cutoffs(df, c1, c2, time_col)


def split_by_position(df: DataFrame, time_col: str = "hour", fraction: float = 0.8) -> DataFrame:
    """The first ``floor(fraction * n)`` rows in time order train, the rest test.

    The input is a series with one row per time step, so the ranking
    window holds one row per step whatever the size of the trip data.
    """
    n = df.count()
    cut = math.floor(fraction * n)
    ranked = df.withColumn("_pos", F.row_number().over(Window.orderBy(time_col)))
    return ranked.withColumn("split", F.when(F.col("_pos") <= cut, "train").otherwise("test")).drop("_pos")


def split_by_date(df: DataFrame, cutoff: str = "2024-03-01", validation_month: str = "2024-03",
                  date_col: str = "ds") -> DataFrame:
    """'train' before the cutoff date, 'validation' in the given calendar month, else 'unused'."""
    d = F.col(date_col)
    month = F.date_format(d, "yyyy-MM")
    return df.withColumn("split", F.when(d < F.lit(cutoff).cast("date"), "train")
                         .when(month == validation_month, "validation").otherwise("unused"))

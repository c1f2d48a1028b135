"""Profiles and data-quality reports over raw tables, the panel and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.functions.calendar import floor_hour
from demandcast.operators.cleaning import UNKNOWN_ZONES

# Decimal text with an optional sign and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MEASURES = ["demand", "demand_log", "demand_zscore", "demand_minmax"]


def parse_decimal(col: str):
    text = F.trim(F.col(col))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def load_zones(points: DataFrame) -> DataFrame:
    """Typed zones; rows whose coordinates do not parse are skipped; absent names get defaults."""
    df = points.select(
        F.col("LocationID").cast("int").alias("zone_id"),
        F.coalesce(F.col("Zone"), F.lit("Unknown Zone")).alias("zone_name"),
        F.coalesce(F.col("Borough"), F.lit("Unknown Borough")).alias("borough"),
        parse_decimal("Latitude").alias("latitude"),
        parse_decimal("Longitude").alias("longitude"),
    )
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts of every column of every table, one aggregate pass per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
        row = df.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
            for i, c in enumerate(df.columns)])).alias("s")
        parts.append(row.select(F.lit(name).alias("table_name"), F.col("__rows").alias("rows"), stack))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "s.column_name", "rows", "s.null_count",
                      (F.col("s.null_count") > 0).alias("has_null"))


def quality_report(features: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Failing rows per data-quality check, in one aggregate pass over the feature table."""
    required = ["hour", "zone_id", "demand"]
    missing = sum(1 for c in required if c not in features.columns)
    known = (zone_lookup.select(F.col("LocationID").cast("int").alias("zone_id"))
             .distinct().withColumn("_known", F.lit(True)))
    df = features.join(known, "zone_id", "left")
    zone_integral = F.col("zone_id").isNull() | (F.col("zone_id").cast("double") != F.floor(F.col("zone_id")))
    unknown = F.col("_known").isNull() & ~F.coalesce(F.col("zone_id").isin(*UNKNOWN_ZONES), F.lit(False))
    counts = df.agg(
        F.count_if(zone_integral).alias("zone_id_integral"),
        F.count_if(F.col("demand").isNull()).alias("demand_numeric"),
        F.count_if(F.col("demand") < 0).alias("demand_non_negative"),
        F.count_if(F.col("hour").isNull()).alias("hour_parses"),
        F.count_if(unknown).alias("zone_known"),
    )
    checks = ["zone_id_integral", "demand_numeric", "demand_non_negative", "hour_parses", "zone_known"]
    stack = F.explode(F.array(
        F.struct(F.lit("required_columns").alias("check"), F.lit(missing).cast("bigint").alias("failing_rows")),
        *[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("failing_rows")) for c in checks]))
    return counts.select(stack.alias("s")).select("s.check", "s.failing_rows",
                                                  (F.col("s.failing_rows") == 0).alias("passed"))


def orphan_zones(panel: DataFrame, points: DataFrame) -> DataFrame:
    """Panel zones without a coordinate row, excluding the unknown-zone codes."""
    rows = panel.groupBy("zone_id").agg(F.count(F.lit(1)).alias("panel_rows"))
    ids = points.select(F.col("LocationID").cast("int").alias("zone_id")).distinct()
    return (rows.where(~F.col("zone_id").isin(*UNKNOWN_ZONES))
            .join(ids, "zone_id", "left_anti").select("zone_id", "panel_rows"))


def zone_coverage(panel: DataFrame) -> DataFrame:
    """Rows per zone summarised over zones: count, min, max, mean and median."""
    per_zone = panel.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n"))
    return per_zone.agg(
        F.count(F.lit(1)).alias("zones"), F.min("n").alias("min_rows"), F.max("n").alias("max_rows"),
        F.avg("n").alias("mean_rows"), F.median("n").cast("double").alias("median_rows"))


def zone_stats(features: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Per zone and measure: mean, sample std, min and max, rounded half to even at 2 places."""
    long = features.select("zone_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])).alias("s"))
    agg = long.groupBy("zone_id", "s.measure").agg(
        F.avg("s.v").alias("mean"), F.stddev_samp("s.v").alias("std"),
        F.min("s.v").alias("min"), F.max("s.v").alias("max"))
    return agg.select("zone_id", "measure", *[F.bround(c, 2).alias(c) for c in ["mean", "std", "min", "max"]])


def describe_series(df: DataFrame, key: str, value: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per series."""
    return df.groupBy(key).agg(
        F.count(value).alias("count"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.percentile(value, 0.25).alias("p25"), F.percentile(value, 0.5).alias("p50"),
        F.percentile(value, 0.75).alias("p75"), F.max(value).alias("max"))


def weather_coverage(clean_weather: DataFrame, spark: SparkSession, start: str, end: str) -> DataFrame:
    """Whole hours in ``[start, end]`` whose number of weather rows is not one."""
    hours = spark.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"),
        F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    counts = (clean_weather.select(floor_hour("dt_iso").alias("hour"), "weather_id")
              .groupBy("hour").agg(F.count(F.lit(1)).alias("rows"),
                                   F.count_distinct("weather_id").alias("conditions")))
    out = hours.join(counts, "hour", "left").select(
        "hour", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("conditions", F.lit(0)).cast("bigint").alias("conditions"))
    return out.where(F.col("rows") != 1)


def eligible_zones(features: DataFrame, min_records: int = 100) -> DataFrame:
    """Zones with at least ``min_records`` feature rows; fails when none qualifies."""
    out = (features.groupBy("zone_id").agg(F.count(F.lit(1)).alias("rows"))
           .where(F.col("rows") >= min_records))
    if out.isEmpty():
        raise ValueError(f"no zone has at least {min_records} rows")
    return out


def zone_demand_map(panel: DataFrame, zones: DataFrame) -> DataFrame:
    """Total demand per panel zone with its name and coordinates, marking zones with no loaded row."""
    totals = panel.groupBy("zone_id").agg(F.sum("demand").alias("total_demand"))
    z = zones.withColumn("_known", F.lit(True))
    return totals.join(z, "zone_id", "left").select(
        "zone_id", "zone_name", "borough", "latitude", "longitude", "total_demand",
        F.coalesce("_known", F.lit(False)).alias("known"))


def top_rows(df: DataFrame, k: int, order: list, columns: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank; Spark keeps a top-k per task, then merges."""
    from pyspark.sql import Window
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def dataset_summary(labelled: DataFrame, spark: SparkSession) -> DataFrame:
    """Rows, zones and first and last hour overall and per split; empty scopes give zeros."""
    scopes = spark.createDataFrame([("all", 0), ("train", 1), ("validation", 2), ("test", 3)],
                                   T.StructType([T.StructField("scope", T.StringType()),
                                                 T.StructField("_order", T.IntegerType())]))
    def summary(df):
        return [F.count(F.lit(1)).alias("rows"), F.count_distinct("zone_id").alias("zones"),
                F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour")]
    per_split = labelled.groupBy(F.col("split").alias("scope")).agg(*summary(labelled))
    overall = labelled.agg(*summary(labelled)).select(F.lit("all").alias("scope"), "*")
    stats = per_split.unionByName(overall)
    return (scopes.join(stats, "scope", "left").orderBy("_order").select(
        "scope", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("zones", F.lit(0)).alias("zones"),
        "first_hour", "last_hour"))


def demand_heatmap(panel: DataFrame, zone_lookup: DataFrame, weeks: int = 26) -> DataFrame:
    """Demand per borough, weekday (Monday 0) and hour of day, with every hour of the week of each borough.

    Zones without a borough or without a lookup row share a null borough. Hours
    without trips come in as zeros of the borough's week, so no join fills them.
    ``avg_demand`` is the mean per week over ``weeks`` weeks.
    """
    zones = (zone_lookup.groupBy(F.col("LocationID").cast("int").alias("zone_id"))
             .agg(F.min("Borough").alias("borough")))
    cells = (panel.groupBy("zone_id", F.weekday("hour").alias("day_of_week"), F.hour("hour").alias("hour_of_day"))
             .agg(F.sum("demand").alias("demand")).join(zones, "zone_id", "left")
             .select("borough", "day_of_week", "hour_of_day", "demand"))
    week = F.explode(F.sequence(F.lit(0), F.lit(167))).alias("k")
    zeros = cells.select("borough").distinct().select("borough", week).select(
        "borough", F.floor(F.col("k") / 24).cast("int").alias("day_of_week"),
        (F.col("k") % 24).alias("hour_of_day"), F.lit(0).cast("bigint").alias("demand"))
    return (cells.union(zeros).groupBy("borough", "day_of_week", "hour_of_day")
            .agg(F.sum("demand").alias("total_demand"))
            .withColumn("avg_demand", F.col("total_demand") / weeks))

"""Readers for the raw tables, each with its fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.sources import schemas


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table by name with its fixed schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(source_dir, name))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header row; every column is text under its header's name."""
    return spark.read.option("header", True).csv(path)


def canonical_trip_columns(df: DataFrame) -> DataFrame:
    """Rename trip columns to the canonical spelling, matching names regardless of case."""
    canon = {name.lower(): name for name in schemas.TRIP_COLUMNS}
    renames = {c: canon[c.lower()] for c in df.columns if c.lower() in canon and canon[c.lower()] != c}
    return df.withColumnsRenamed(renames) if renames else df


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Union all by column name after canonical renaming; absent columns become null.

    Spark widens each column to a type holding every batch (INT and BIGINT
    give BIGINT, INT and DOUBLE give DOUBLE).
    """
    frames = [canonical_trip_columns(f) for f in frames]
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def read_trip_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both trip batches as one raw table, matched by column name.

    The current layout and the older backfill layout each keep their own
    fixed schema; the union widens ids to BIGINT and passenger counts to
    DOUBLE and spells the airport fee ``Airport_fee``.
    """
    current = read_table(spark, source_dir, "trip_records")
    backfill = read_table(spark, source_dir, "trip_backfill")
    return union_by_name([current, backfill]).select(*schemas.TRIP_COLUMNS)

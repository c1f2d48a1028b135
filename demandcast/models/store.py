"""Saving and loading model bundles in the shared storage folder.

A bundle is a folder: ``meta`` holds a JSON document (feature order,
scaler statistics, lengths, metrics) and ``model`` an MLlib model or a
coefficient table. Spark writes both, so the folder may live on any file
system the cluster reads.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def save_meta(spark: SparkSession, path: str, meta: dict) -> None:
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("errorifexists").text(
        f"{path}/meta")


def load_meta(spark: SparkSession, path: str) -> dict:
    """The bundle's metadata; a missing bundle is an error."""
    try:
        rows = spark.read.text(f"{path}/meta").collect()
    except Exception as exc:
        raise FileNotFoundError(f"no model bundle at {path}") from exc
    if not rows:
        raise FileNotFoundError(f"no model bundle at {path}")
    return json.loads(rows[0][0])

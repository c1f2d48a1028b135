"""Structured Streaming jobs: trip ingest, the live demand panel, recent demand features and request answers.

The jobs are built from ``demandcast.streaming.core``: file streams with
fixed schemas, checkpoints under the shared folder and idempotent
per-batch sinks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import fresh_path, use_utc
from demandcast.sources import schemas
from demandcast.streaming.core import (
    BATCH_BYTES, RECENT_COLUMNS, batch_writer, follow_panel, ingest_trips, latest_by_key, run_available, stream_glob,
)


def stream_trip_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Ingest arriving trip files as a stream; returns the cleaned trip table.

    ``root`` is the stream's folder; a run with the same one goes on where the last stopped. So it is with all streams here.
    """
    use_utc(spark)
    root = root or fresh_path(spark, "stream_trips")
    ingest_trips(spark, source_dir, f"{root}/clean", f"{root}/rejects", f"{root}/_ingest_checkpoint")
    return spark.read.parquet(f"{root}/clean").drop("batch_id")


def stream_hourly_demand(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The hourly zone panel maintained over trips arriving as a stream."""
    use_utc(spark)
    return follow_panel(spark, source_dir, root or fresh_path(spark, "stream_panel")).panel().drop("day")


def stream_recent_features(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The six demand features of every panel row, kept current as late trips revise the panel.

    The panel's revisions are read as a stream. Each micro-batch writes a new version of the rows within
    reach of the revised days and reads no other part of a zone's history. It computes them from the panel as it stands, so
    a revision that is read twice does no harm.
    """
    use_utc(spark)
    root = root or fresh_path(spark, "stream_recent")
    table, write = follow_panel(spark, source_dir, root), batch_writer(f"{root}/feature_updates")
    revisions = spark.readStream.schema("zone_id int, day date").parquet(f"{root}/revisions")
    run_available(revisions.writeStream.foreachBatch(
        lambda batch, batch_id: write(table.recent_features(batch.select("zone_id", "day").distinct()), batch_id)),
        f"{root}/_feature_checkpoint")
    return latest_by_key(spark.read.parquet(f"{root}/feature_updates"), ["zone_id", "hour"]).select(
        "zone_id", "hour", "demand", *RECENT_COLUMNS)


def stream_predictions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Answers to prediction requests arriving as a stream, each request answered exactly once."""
    from demandcast.models import calendar as cal
    from demandcast.models import nowcast as nc
    from demandcast.plans import models as model_plans
    use_utc(spark)
    cal_model, _ = cal.load(spark, model_plans.calendar_bundle(spark, source_dir))
    meta, scaler = nc.load(spark, model_plans.nowcast_bundle(spark, source_dir))
    root = root or fresh_path(spark, "stream_answers")
    answers = f"{root}/answers"
    write = batch_writer(answers)

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = batch
        try:
            earlier = spark.read.parquet(answers).where(F.col("batch_id") < F.lit(batch_id)).select("request_id")
            fresh = batch.join(earlier, "request_id", "left_anti")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        write(model_plans.answer_requests(fresh, cal_model, meta, scaler), batch_id)

    stream = (spark.readStream.schema(schemas.FORECAST_REQUESTS).option("maxBytesPerTrigger", BATCH_BYTES)
              .parquet(stream_glob(source_dir, "forecast_requests")))
    run_available(stream.writeStream.foreachBatch(each), f"{root}/_checkpoint")
    return spark.read.parquet(answers).drop("batch_id")

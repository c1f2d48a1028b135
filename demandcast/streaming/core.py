"""Streaming building blocks: fixed-schema file streams, idempotent batch sinks and the panel that follows them.

Every stream reads files with a fixed schema, keeps its progress in a
checkpoint under the shared folder and writes through ``foreachBatch``
into one folder per batch id, overwritten when a batch is replayed. A
restart after a failure therefore neither loses nor doubles rows. Tables
whose rows are revised are read back as the latest version of each key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import cleaning
from demandcast.operators.panel_table import PanelTable
from demandcast.sources import schemas
from demandcast.sources.readers import canonical_trip_columns

RECENT_COLUMNS = ["demand_lag_1h", "demand_lag_24h", "demand_lag_168h", "demand_rolling_mean_24h",
                  "demand_rolling_std_24h", "demand_change_1h"]


#: Size of the files that one micro-batch takes. Every batch revises days all over the panel, so small files go together.
BATCH_BYTES = 2**30


def stream_glob(source_dir: str, name: str) -> str:
    """Files of table ``name`` as they arrive: the table file and any later files named after it."""
    return f"{source_dir.rstrip('/')}/{name}*.parquet"


def _trip_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both trip layouts as one stream of files, each with its own fixed schema, matched by name."""
    def one(name, schema):
        s = (spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
             .parquet(stream_glob(source_dir, name)))
        return canonical_trip_columns(s).select(*[F.col(c).cast(t) for c, t in _UNION_TYPES])
    return one("trip_records", schemas.TRIP_RECORDS).unionByName(one("trip_backfill", schemas.TRIP_BACKFILL))


_UNION_TYPES = [(f.name, "bigint" if f.dataType.typeName() in ("integer", "long") else f.dataType.simpleString())
                for f in schemas.TRIP_RECORDS.fields]
_UNION_TYPES = [(c, "double" if c == "passenger_count" else t) for c, t in _UNION_TYPES]


def batch_writer(base: str, fmt: str = "parquet"):
    """Write each micro-batch to its own folder, replacing it when the batch is replayed."""
    def write(df: DataFrame, batch_id: int, sub: str = "") -> None:
        target = f"{base}{sub}/batch_id={batch_id}"
        df.write.mode("overwrite").format(fmt).save(target)
    return write


def run_available(query_builder, checkpoint: str):
    """Run a stream over all available input, then stop; progress is kept in ``checkpoint``."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def ingest_trips(spark: SparkSession, source_dir: str, clean_path: str, reject_path: str, checkpoint: str,
                 then: Callable[[DataFrame, int], None] | None = None):
    """Stream the trip files into the cleaned trip table and its quarantine.

    ``then`` gets the written clean rows of every batch and the batch id. After a failure the whole batch
    comes again under the same id, so ``then`` must replace what it did for it.
    """
    clean_write = batch_writer(clean_path)
    reject_write = batch_writer(reject_path)

    def each(batch: DataFrame, batch_id: int) -> None:
        # The files are read for each of the two writes: that takes less time and memory than to cache every column.
        clean = cleaning.clean_trip_rows(batch)
        clean_write(clean, batch_id)
        reject_write(cleaning.trip_rejects(batch), batch_id)
        if then is not None:
            then(spark.read.schema(clean.schema).parquet(f"{clean_path}/batch_id={batch_id}"), batch_id)

    run_available(_trip_stream(spark, source_dir).writeStream.foreachBatch(each), checkpoint)


def follow_panel(spark: SparkSession, source_dir: str, root: str) -> PanelTable:
    """Ingest trips under ``root`` and merge each batch into the panel table there.

    The zones and days that a batch touches are written as its revisions, for streams
    that follow the panel.
    """
    table, revise = PanelTable(spark, f"{root}/table"), batch_writer(f"{root}/revisions")
    ingest_trips(spark, source_dir, f"{root}/clean", f"{root}/rejects", f"{root}/_ingest_checkpoint",
                 lambda clean, batch_id: revise(table.merge(str(batch_id), clean), batch_id))
    return table


def latest_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch."""
    others = [c for c in df.columns if c not in keys and c != "batch_id"]
    best = F.max_by(F.struct(*others), F.col("batch_id")).alias("r")
    return df.groupBy(*keys).agg(best).select(*keys, "r.*")

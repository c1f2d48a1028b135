"""Exact deduplication against a digest index that outlives the run.

The index is a table bucketed and sorted by digest. New documents are grouped
by digest, matched with the index by a sort-merge anti-join, and the digests
not yet known are appended.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.documents import UPPER, read_documents
from demandcast.session import fresh_path, materialize

INDEX_COLUMNS = "digest STRING, keep_id BIGINT, batch STRING"


@dataclass(frozen=True)
class DigestIndex:
    """A digest table and its number of buckets, which is fixed when it is created."""

    table: str
    buckets: int


def open_index(spark: SparkSession, table: str, path: str, buckets: int = 64) -> DigestIndex:
    """Create the index at ``path``, or register the one that is there."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({INDEX_COLUMNS}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
    return DigestIndex(table, buckets)


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 after A to Z are put in lower case; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), 256)


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Decide for every row of ``docs`` whether it stays, and add new digests to the index.

    ``batch`` names these documents for good: a batch that is run again, after a failure or not, gives the same rows again and
    adds nothing. Of equal texts within ``docs`` the row with the largest ``doc_id`` stays;
    a text that the index holds from another batch never stays, and ``keep_id`` then names
    the document there. Of rows that repeat the same id and text
    one stays. ``group_size`` counts the rows of this batch. Null ids rank last.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select(
        "doc_id", text_digest(F.col("text")).alias("digest"),
        F.monotonically_increasing_id().alias("row")), spark, "digests")
    groups = (rows.groupBy("digest")
              .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")))
    known = spark.table(index.table)
    fresh = groups.join(known.select("digest").hint("merge"), "digest", "left_anti")
    (fresh.select("digest", F.col("keep.doc_id").alias("keep_id"), F.lit(batch).alias("batch"))
     .repartition(index.buckets, "digest")
     .write.mode("append").format("parquet")
     .bucketBy(index.buckets, "digest").sortBy("digest").saveAsTable(index.table))
    own = F.col("batch") == batch
    return (rows.join(spark.table(index.table).join(groups, "digest"), "digest")
            .select("doc_id", F.when(own, F.col("keep.doc_id")).otherwise(F.col("keep_id")).alias("keep_id"), "group_size",
                    (own & (F.col("row") == F.col("keep.row"))).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def deduplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the whole table of documents into a new index."""
    name = f"digest_index_{uuid.uuid4().hex[:12]}"
    index = open_index(spark, name, fresh_path(spark, "digest-index"))
    return deduplicate(read_documents(spark, source_dir), index, "documents")

"""Reading documents and cutting their texts into words."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What separates words: the blank and the control characters from tab to carriage return.
SEPARATORS = r"[\x20\x09-\x0D]+"
WORD_BYTES = re.compile(rb"[^\x20\x09-\x0D]+")


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of documents in a folder of Parquet tables."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of document labels in a folder of Parquet tables."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")


def word_array(text: Column) -> Column:
    """Words of a text as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def word_count(text: Column) -> Column:
    """Number of words, without keeping them; 0 for null."""
    text = F.coalesce(text, F.lit(""))
    parts = F.split(text, SEPARATORS)
    blank_ends = F.when(parts[0] == "", 1).otherwise(0) + F.when(
        (F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
    return (F.size(parts) - blank_ends).cast("long")


def lower_words(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8, with only A to Z put in lower case."""
    return WORD_BYTES.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []


def row_keys() -> list[Column]:
    """Two 64-bit hashes that tell a row's id and whole text, to join results back to texts."""
    return [F.xxhash64("doc_id", "text").alias("key_a"),
            F.xxhash64(F.lit(1), "text", "doc_id").alias("key_b")]


def learning_part(parts: int) -> Column:
    """A fixed part number for each document id, to keep some labels out of a fit."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Texts with their labels, about ``most`` documents at random if more are labelled.

    ``labels`` has ``doc_id, label``; rows without either are left out, and of
    several labels of a document the largest counts.
    """
    known = labels.dropna().groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    share = min(1.0, most / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

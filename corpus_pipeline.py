"""From raw documents to packed training sequences, in stages that are written one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.llm import line_alignment, near_duplicates, packing, source_mixing, toxicity
from demandcast.llm.documents import read_documents, read_labels
from demandcast.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.drop_toxic(docs, read_labels(spark, sf_dir))


def delete_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines copied from earlier ones; those of which nothing is left go."""
    return line_alignment.drop_copied_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, over shingles of five words."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks."""
    return source_mixing.mix_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 4096 tokens, which follow the training order."""
    return packing.pack_texts(docs, ordered=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_copied_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the table of documents; each but the last is written and read again."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), spark, name)
    return STAGES[-1][1](spark, docs, sf_dir)

"""Exact histogram of encoded lengths, with the sums that answer every context limit."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from functools import cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.documents import read_documents
from demandcast.session import materialize

#: How the byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the split pattern knows it, for a character class.
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs of so much white space are encoded by themselves.
LONG_BLANKS = re.compile(f"[{BLANKS}]{{10000,}}")
#: Lengths are summed in blocks of this many first.
BLOCK = 1024


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def load_ranks(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text, with runs of white space of any length.

    The split pattern needs stack for every blank in a run and fails on about a
    million. It takes a run without its last blank as one piece, or all of it at
    the end of a text; long runs are cut out here by the same rule.
    """
    ids, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at:run.start()])
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode_ordinary(text[at:]) if ids else encoding.encode_ordinary(text)


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of each whole text; null has none."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_ranks(path)
        for texts in batches:
            yield pd.Series([len(encode_text(encoding, t)) if t else 0 for t in texts], dtype="int64")

    return count(text)


def length_histogram(docs: DataFrame, path: str) -> DataFrame:
    """One row per encoded length, with sums over all longer documents.

    ``documents_at_least`` and ``tokens_at_least`` are suffix sums from this
    length on; ``share_up_to`` is the share of documents no longer than it.
    ``truncated_total`` is the number of tokens left when every document is cut
    at this length. An empty table gives no rows.
    """
    lengths = (docs.select(token_count(F.col("text"), path).alias("n_tokens"))
               .groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_documents")))
    counts = (materialize(lengths, docs.sparkSession, "length-counts")
              .withColumn("tokens", F.col("n_tokens") * F.col("n_documents"))
              .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = Window.partitionBy()
    blocks = (counts.groupBy("block").agg(F.sum("n_documents").alias("d"), F.sum("tokens").alias("t"))
              .select("block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
                      F.sum("d").over(all_blocks).alias("all_documents"),
                      F.sum("t").over(all_blocks).alias("all_tokens")))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    return (counts.join(blocks, "block")
            .withColumn("documents_at_least", F.sum("n_documents").over(longer) + F.col("later_documents"))
            .withColumn("tokens_at_least", F.sum("tokens").over(longer) + F.col("later_tokens"))
            .select("n_tokens", "n_documents", "documents_at_least", "tokens_at_least",
                    (F.col("all_tokens") - F.col("tokens_at_least")
                     + F.col("n_tokens") * F.col("documents_at_least")).alias("truncated_total"),
                    (1 - (F.col("documents_at_least") - F.col("n_documents")) / F.col("all_documents"))
                    .alias("share_up_to")))


def at_limits(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Documents cut and tokens left for any context limits, read off the suffix sums.

    The first length at or above a limit holds the sums for it. A limit above
    every length cuts nothing, and the longest length gives the total.
    """
    asked = histogram.select("*", F.explode(F.array(*[F.lit(int(x)) for x in limits])).alias("limit"))
    at = F.when(F.col("n_tokens") >= F.col("limit"), F.col("n_tokens"))
    left = F.col("truncated_total") - (F.col("n_tokens") - F.col("limit")) * F.col("documents_at_least")
    longer = F.col("documents_at_least") - F.when(F.col("n_tokens") == F.col("limit"),
                                                  F.col("n_documents")).otherwise(0)
    return asked.groupBy("limit").agg(
        F.coalesce(F.min_by(longer, at), F.lit(0)).alias("documents_cut"),
        F.coalesce(F.min_by(left, at), F.max("truncated_total")).alias("tokens_left"))


def count_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length histogram of all documents under the byte-level vocabulary."""
    return length_histogram(read_documents(spark, source_dir), vocabulary_path("byte_bpe_50k.tiktoken"))

"""Alignment of the tokens of two tokenizers over the same texts.

Each text is encoded whole by a byte-level vocabulary (A) and a piece vocabulary
(B). The bytes where tokens of both end are found for all tokens of a text at
once, and nothing is kept from one text to the next.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.documents import read_documents
from demandcast.llm.token_lengths import encode_text, load_ranks, vocabulary_path
from demandcast.session import materialize

#: A linked pair of ids is stored as one number: the id of A, shifted by so many bits, plus the id of B.
PAIR_BITS = 15
#: Documents whose links a Python worker holds at a time.
ALIGNED_ROWS = 500

ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class Aligner:
    """Both tokenizers, with the bytes of every token and the text of every id."""

    def __init__(self, ranks_path: str, pieces_path: str):
        self.encoding = load_ranks(ranks_path)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        self.b_tokens = [bytes.fromhex(m[1]) if (m := BYTE_PIECE.fullmatch(n)) else n.replace("▁", " ").encode()
                         for n in names]
        a_tokens = [self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.n_vocab)]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in tokens]) for tokens in (a_tokens, self.b_tokens))
        # Every id with what may follow it, as eight bytes filled up with zeros.
        ids = range(max(len(a_tokens), len(names)))
        self.within, self.a_last, self.b_last = (np.array([f"{i}{mark}" for i in ids], "S8").view(np.int64) for mark in ",|;")

    def align(self, text: str | None) -> tuple[int, int, str, np.ndarray]:
        """Numbers of tokens of A and B, the digest of all groups, and all links of a whole text.

        The groups are text, ``a1,a2|b1;a3|b2,b3``; the last ids of each group, which
        end together, are its link. The byte-level vocabulary spells every text; the other may not.
        """
        b_ids = self.pieces.encode(text) if text else []
        if not text or b"".join([self.b_tokens[i] for i in b_ids]) != b" " + text.encode():
            return 0, 0, "", np.empty(0, np.int32)
        a, b = np.array(encode_text(self.encoding, " " + text), np.int32), np.array(b_ids, np.int32)
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        ended = np.zeros(a_ends[-1] + 1, np.int8)
        ended[a_ends] = 1
        ended[b_ends] += 1
        a_shared, b_shared = ended[a_ends] == 2, ended[b_ends] == 2
        sizes = np.stack([np.diff(np.flatnonzero(x), prepend=-1) for x in (a_shared, b_shared)], axis=1).ravel()
        of_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        groups = np.empty(len(of_b), np.int64)
        groups[~of_b] = np.where(a_shared, self.a_last[a], self.within[a])
        groups[of_b] = np.where(b_shared, self.b_last[b], self.within[b])
        written = groups.tobytes().translate(None, b"\0")
        return (len(a), len(b), hashlib.sha256(memoryview(written)[:-1]).hexdigest(),
                (a[a_shared] << PAIR_BITS) + b[b_shared])


@cache
def load_aligner(ranks_path: str, pieces_path: str) -> Aligner:
    """The aligner of a Python worker."""
    return Aligner(ranks_path, pieces_path)


def align_texts(docs: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """Token groups and links of each document, one row per row of ``docs``.

    A group is the shortest run of tokens of A and of B that begin and end at the
    same bytes. A link is a token of A and one of B that end together. Null and empty texts, and
    those that either vocabulary cannot spell exactly, have no tokens.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(ranks_path, pieces_path)
        for batch in batches:
            for at in range(0, len(batch), ALIGNED_ROWS):
                rows = batch.slice(at, ALIGNED_ROWS)
                n_a, n_b, groups, links = zip(*[aligner.align(text) for text in rows["text"].to_pylist()])
                ends = np.cumsum([0, *map(len, links)])
                yield pa.record_batch({
                    "doc_id": rows["doc_id"], "n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()),
                    "n_groups": pa.array(np.diff(ends), pa.int64()), "groups_sha256": pa.array(groups, pa.string()),
                    "links": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(links)))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED_SCHEMA)


def pair_counts(links: DataFrame) -> DataFrame:
    """How many ``links`` hold each pair of ids, and whether no other id of A is linked more with its id of B."""
    counts = materialize(links.groupBy("pair").agg(F.count(F.lit(1)).alias("n")), links.sparkSession, "pair-counts")
    b = F.col("pair").bitwiseAND(2**PAIR_BITS - 1).alias("b")
    most = counts.groupBy(b).agg(F.max("n").alias("most"))
    return counts.select("*", b).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """Each document's token groups, and how common its links are in the whole corpus.

    ``n_best`` counts the links whose pair is the most frequent one of its id of
    B, ties included; ``count_sum`` adds up the counts of all links. The pair
    counts are broadcast: of two tokens that end together one is the end of the
    other, so there are fewer pairs than the vocabularies have bytes, however
    many documents there are.
    """
    spark = docs.sparkSession
    aligned = materialize(align_texts(docs, ranks_path, pieces_path)
                          .withColumn("row", F.monotonically_increasing_id()), spark, "aligned")
    links = aligned.select("row", F.explode("links").alias("pair"))
    common = (links.join(F.broadcast(materialize(pair_counts(links), spark, "pairs")), "pair").groupBy("row")
              .agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum")))
    return aligned.join(common, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256")


def align_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align the byte-level and the piece vocabulary over the whole table of documents."""
    return align_tokenizers(read_documents(spark, source_dir), vocabulary_path("byte_bpe_50k.tiktoken"),
                            vocabulary_path("piece_bpe_32k.model"))

"""Packing tokenised documents into sequences of a fixed length by best-two-fit."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandcast.llm.documents import read_documents
from demandcast.llm.token_lengths import vocabulary_path
from demandcast.session import materialize

#: Tokens in a sequence.
SEQUENCE_LENGTH = 4096
#: The token id that closes every document.
END_ID = 1
#: Pieces that are packed together. Each such group leaves one sequence partly filled at most.
GROUP_PIECES = 20_000
#: The same for documents in training order: fewer, so that sequences stay close to that order.
ORDERED_PIECES = 2_000
#: A document's place in training order is its file's number, shifted by so many bits, plus its row there.
FILE_BITS = 40
#: Documents in a row that are dealt together, as a power of two.
CELL_BITS = 6
#: Words whose ids a Python worker remembers at most.
CACHED_WORDS = 1_000_000

PIECE_SCHEMA = "place long, doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
PACKED_SCHEMA = ("row long, doc_id long, piece int, start long, length long, ids_crc32 long, "
                 "sequence_id long, offset long")

#: A word of plain Latin letters, with one mark behind it or none.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte.

    Printable bytes stand for themselves; the others follow from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, found once per word.

    The vocabulary never joins characters across blanks, so a text's ids are
    those of its words in order. Plain words go straight to the merge model in
    lower case; all others pass through the whole tokenizer.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.stems: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if plain:
            stem, mark = plain[1].lower(), plain[2]
            ids = self.stems.get(stem)
            if ids is None:
                written = stem if stem.isascii() else "".join(map(self.letters.get, stem.encode()))
                ids = self.stems[stem] = _pack_ids([t.id for t in self.model.tokenize(written)])
            if mark:
                ids += self._whole(mark)
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids

    def _whole(self, word: str) -> bytes:
        return _pack_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; null and empty texts have none."""
        if not text:
            return b""
        if len(self) > CACHED_WORDS:
            self.clear()
            self.stems.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


@cache
def word_ids(path: str) -> WordIds:
    """The word table of a Python worker."""
    return WordIds(path)


def cut_pieces(docs: DataFrame, path: str, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise documents and cut those longer than ``size`` into pieces of that many tokens.

    Every document ends with ``END_ID``, so a null or empty text is one piece
    of one token. ``ids_crc32`` is the checksum of the piece's 32-bit ids. Pieces
    keep the ``place`` of their document, if ``docs`` has that column.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = word_ids(path), _pack_ids([END_ID])
        for batch in batches:
            out = defaultdict(list)
            ends, parts = [0], []
            for place, doc_id, text in zip(*[batch[c].to_pylist() for c in ("place", "doc_id", "text")], strict=True):
                ids = table.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    for name, value in (("place", place), ("doc_id", doc_id), ("piece", piece), ("start", at // 4),
                                        ("length", len(part) // 4), ("ids_crc32", zlib.crc32(part))):
                        out[name].append(value)
                    parts.append(part)
                    ends.append(ends[-1] + len(part) // 4)
            if parts:
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                               pa.array(np.frombuffer(b"".join(parts), dtype="<i4")))
                yield pa.record_batch({
                    name: pa.array(values, pa.int32() if name == "piece" else pa.int64())
                    for name, values in out.items()} | {"ids": ids})

    place = F.col("place") if "place" in docs.columns else F.lit(None)
    return docs.select(place.cast("long").alias("place"), F.col("doc_id").cast("long"), "text") \
        .mapInArrow(cut, PIECE_SCHEMA)


def best_two_fit(lengths: np.ndarray, size: int = SEQUENCE_LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each length, none of which exceeds ``size``.

    A bin takes the longest piece that still fits until none does. If a gap is
    left, its smallest piece gives way to the two unpacked pieces that fill its
    place and the gap best, if they fill more.
    """
    waiting: dict[int, list[int]] = defaultdict(list)
    for k in np.argsort(lengths, kind="stable")[::-1].tolist():
        waiting[int(lengths[k])].append(k)
    there = sum(1 << n for n in waiting)  # bit n is set while a piece of n tokens waits

    def longest(most: int) -> int:
        return (there & ((2 << most) - 1)).bit_length() - 1 if most > 0 else -1

    def take(n: int) -> int:
        nonlocal there
        k = waiting[n].pop()
        if not waiting[n]:
            there ^= 1 << n
        return k

    bins, offsets, number = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    while there:
        packed, gap = [], size
        while (n := longest(gap)) > 0:
            packed.append((n, take(n)))
            gap -= n
        if gap and there:
            least, k = packed[-1]
            room, best, a = gap + least, (least, 0, 0), longest(gap + least - 1)
            while a > 0 and 2 * a > best[0] and best[0] < room:
                b = longest(min(a, room - a))
                if b == a and len(waiting[a]) < 2:
                    b = longest(a - 1)
                if b > 0 and a + b > best[0]:
                    best = (a + b, a, b)
                a = longest(a - 1)
            if best[1]:
                packed[-1:] = [(best[1], take(best[1])), (best[2], take(best[2]))]
                waiting[least].append(k)
                there |= 1 << least
        at = 0
        for n, k in packed:
            bins[k], offsets[k] = number, at
            at += n
        number += 1
    return bins, offsets


def in_written_order(docs: DataFrame) -> DataFrame:
    """Ids and texts of a table read from Parquet, with the ``place`` at which each row was written.

    Spark reads large files first, so the order of a sorted table is only in
    the numbered names of its files and in the rows' places there.
    """
    rows = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"),
                       F.col("_metadata.row_index").alias("index"))
    files = (rows.select("file").distinct()
             .withColumn("number", F.row_number().over(Window.orderBy(F.length("file"), "file"))))
    return rows.join(F.broadcast(files), "file").select(
        "doc_id", "text", (F.shiftleft(F.col("number").cast("long"), FILE_BITS) + F.col("index")).alias("place"))


def deal_in_order(pieces: DataFrame) -> DataFrame:
    """Give each piece a ``group``: ranges of about ``ORDERED_PIECES`` pieces that follow each other by ``place``."""
    file, cell = F.shiftright("place", FILE_BITS).alias("file"), F.shiftright("place", CELL_BITS).alias("cell")
    before = (Window.unboundedPreceding, -1)
    cells = pieces.groupBy(file, cell).agg(F.count(F.lit(1)).alias("n"))
    files = (cells.groupBy("file").agg(F.sum("n").alias("n"))
             .select("file", F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(*before)), F.lit(0))
                     .alias("file_start")))
    within = F.coalesce(F.sum("n").over(Window.partitionBy("file").orderBy("cell").rowsBetween(*before)), F.lit(0))
    starts = cells.withColumn("within", within).join(files, "file")
    groups = starts.select("cell", F.floor((F.col("file_start") + F.col("within")) / ORDERED_PIECES).alias("group"))
    return pieces.withColumn("cell", cell).join(groups, "cell").drop("cell")


def pack(pieces: DataFrame, size: int = SEQUENCE_LENGTH, ordered: bool = False) -> DataFrame:
    """Give each piece a sequence and its offset there.

    ``pieces`` has a distinct ``row`` number. Pieces are dealt at random into
    groups of about ``GROUP_PIECES``, so groups are alike and one task packs
    only integers of a bounded number of pieces. ``ordered`` pieces are dealt in
    ranges of their ``place`` instead, and sequence ids rise with it: from range
    to range, and within one by the mean place of a sequence's pieces.
    """
    columns = pieces.select("place", "row", "doc_id", "piece", "start", "length", "ids_crc32")
    if ordered:
        dealt = deal_in_order(columns)
    else:
        groups = max(1, -(-pieces.count() // GROUP_PIECES))
        dealt = columns.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "piece", "row"] if ordered else "row", ignore_index=True)
        bins, offsets = best_two_fit(rows["length"].to_numpy(), size)
        if ordered:
            bins = np.argsort(np.argsort(np.bincount(bins, np.arange(len(bins))) / np.bincount(bins), kind="stable"))[bins]
        return rows.drop(columns=["group", "place"]).assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    return dealt.groupBy("group").applyInPandas(pack_group, PACKED_SCHEMA)


def tokenised_pieces(docs: DataFrame, path: str) -> DataFrame:
    """Pieces with their ids, written once, with a ``row`` number."""
    return materialize(cut_pieces(docs, path).withColumn("row", F.monotonically_increasing_id()),
                       docs.sparkSession, "token-pieces")


def pack_texts(docs: DataFrame, path: str | None = None, ordered: bool = False) -> DataFrame:
    """Packed sequences with their token ids: one row per piece.

    Sorting a sequence's rows by ``offset`` and joining their ``ids`` gives the
    training sequence. With ``ordered``, ``docs`` is a table read from Parquet that
    was written in training order, and sequence ids follow that order.
    """
    pieces = tokenised_pieces(in_written_order(docs) if ordered else docs,
                              path or vocabulary_path("word_bpe_49k.json"))
    return pack(pieces, ordered=ordered).join(pieces.select("row", "ids"), "row").drop("row")


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 4096 tokens."""
    path = vocabulary_path("word_bpe_49k.json")
    return pack(tokenised_pieces(read_documents(spark, source_dir), path)).drop("row")

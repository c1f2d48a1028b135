"""Removal of passages that an earlier document already has, by hashing sentences.

Texts are cut into units at line and sentence ends. A digest of each normalised
unit finds, over the whole corpus, the first document that has it. In all later
documents, runs of such units are removed, and the removed spans are reported
as offsets into the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.documents import read_documents
from demandcast.session import materialize

#: White space that ends a unit: behind a sentence, or with a line break in it.
UNIT_END = re.compile(r"(?<=[.!?])\s+|[^\S\n]*\n\s*")
WORD = re.compile(r"\w+")
#: A run of repeated units is removed from this many words on.
LEAST_WORDS = 12


def cut_units(text: str | None) -> list[tuple[int, int, int, int]]:
    """Units with words in a whole text, as (start, end, words, digest).

    The digest ignores case, marks and white space. It is 64 bits long, so a
    chance match of two units has odds of about one in 10 to the 19.
    """
    units, start = [], 0
    for stop, after in [m.span() for m in UNIT_END.finditer(text or "")] + [(len(text or ""),) * 2]:
        words = WORD.findall(text[start:stop].lower()) if stop > start else None
        if words:
            digest = xxhash.xxh3_64_intdigest(" ".join(words).encode("utf-8", "surrogatepass"))
            units.append((start, stop, len(words), digest - (1 << 63)))
        start = after
    return units


def repeated_spans(text: str | None, known: set[int], least_words: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Spans to remove: runs of units that are in ``known`` or came earlier in the text."""
    spans, run, words, seen = [], None, 0, set()
    for start, end, n, digest in [*cut_units(text), (0, 0, 0, None)]:
        if digest in known or digest in seen:
            run, words = (run[0] if run else start, end), words + n
        else:
            if run and words >= least_words:
                spans.append(run)
            run, words = None, 0
        seen.add(digest)
    return spans


def remove_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Texts without the passages that come earlier in the corpus: one row per input row.

    Documents rank by ``doc_id``; rows without one rank last, and rows that
    share an id never take units from each other. ``removed`` lists the spans
    cut out of the original text, so nothing is lost: a null or empty text has
    none. Repeats within a text are removed too.
    """
    last = F.lit(2**63 - 1)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [(d, i) for i, t in zip(b["rank"], b["text"], strict=True) for d in {u[3] for u in cut_units(t)}]
            yield pd.DataFrame(found, columns=["digest", "rank"])

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            spans = [repeated_spans(t, set(k) if k is not None else set(), least_words)
                     for t, k in zip(b["text"], b["known"], strict=True)]
            texts = [t if not s else "".join(t[a:z] for a, z in zip([0, *(x[1] for x in s)],
                                                                   [*(x[0] for x in s), len(t)], strict=True))
                     for t, s in zip(b["text"], spans, strict=True)]
            yield pd.DataFrame({"doc_id": b["doc_id"], "text": texts, "n_removed": [sum(z - a for a, z in s) for s in spans],
                                "removed": [[{"start": a, "end": z} for a, z in s] for s in spans]})

    ranked = docs.select("doc_id", "text", F.coalesce("doc_id", last).alias("rank"))
    units = materialize(ranked.select("rank", "text").mapInPandas(digests, "digest long, rank long"),
                        docs.sparkSession, "unit-digests")
    first = units.groupBy("digest").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
    shared = first.where(F.col("first") < F.col("last")).select("digest", "first")
    known = (units.join(shared, "digest").where(F.col("rank") > F.col("first"))
             .groupBy("rank").agg(F.collect_set("digest").alias("known")))
    return ranked.join(known, "rank", "left").select("doc_id", "text", "known").mapInPandas(
        clean, "doc_id long, text string, n_removed long, removed array<struct<start: int, end: int>>")


def deduplicate_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without passages that an earlier document has."""
    return remove_repeats(read_documents(spark, source_dir))

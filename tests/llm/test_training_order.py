"""Packed sequences follow the order in which documents were written for training."""

from __future__ import annotations

import corpus_pipeline
from demandcast.llm import packing
from demandcast.session import materialize


def test_sequences_follow_the_written_order(spark, monkeypatch):
    """The texts are made up; later ones are longer, so that the last files are the largest."""
    monkeypatch.setattr(packing, "ORDERED_PIECES", 100, raising=False)
    rows = [(k * 7919 % 1000, "word " * (300 + k)) for k in range(1000)]
    docs = materialize(spark.createDataFrame(rows, "doc_id long, text string").coalesce(4), spark, "in-order")
    place = {doc_id: k for k, (doc_id, _) in enumerate(rows)}
    packed = corpus_pipeline.pack_sequences(spark, docs, "").select("doc_id", "sequence_id", "length").collect()
    assert len(packed) == len(rows)
    found = [place[r.doc_id] for r in sorted(packed, key=lambda r: r.sequence_id)]
    assert max(abs(k - p) for k, p in enumerate(found)) < 200

"""Classifiers, token counts, mixing and packing on made-up rows with known answers."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from demandcast.llm import packing, quality_model, source_mixing, token_lengths, toxicity


def test_identity_swaps_even_out_group_terms():
    """In these invented labels one group is mentioned mostly in toxic texts."""
    words = ["muslims", "christians", "believers", "insult"]
    rows = [([1, 0, 0, 1], 1)] * 40 + [([1, 0, 0, 0], 0)] * 5 + [([0, 1, 0, 0], 0)] * 60 + [([0, 0, 0, 1], 1)] * 5 \
        + [([1, 0, 0, 0], 1)] * 10
    present, toxic = np.array([r[0] for r in rows], bool), np.array([r[1] for r in rows], float)
    gap = lambda m: abs(m.weights["muslims"] - m.weights["christians"])
    free, even = (toxicity.fit_weights(present, toxic, words, swap_penalty=p) for p in (0.0, 100.0))
    assert gap(even) < 0.2 * gap(free)
    assert even.weights["insult"] > 1


def labelled(spark):
    rng = random.Random(2)
    text = lambda: " ".join(rng.choices(["sun", "rain", "wind", "sea", "hill", "road"], k=20))
    bad = [k % 4 == 0 for k in range(400)]
    docs = [(k, text() + (" dolt ###" if b else "")) for k, b in enumerate(bad)] + [(None, "sun"), (900, None), (901, "")]
    labels = [(k, int(b)) for k, b in enumerate(bad)] + [(None, 1), (900, None), (3, 0)]
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, label int"))


def test_toxicity_finds_the_marked_texts(spark):
    docs, labels = labelled(spark)
    scores = {r.doc_id: r.s for r in docs.select(
        "doc_id", toxicity.add_score(docs, toxicity.fit(docs, labels)).alias("s")).collect()}
    assert all((s > 0.5) == (k is not None and k < 400 and k % 4 == 0) for k, s in scores.items())


def test_texts_predicted_toxic_are_dropped(spark, monkeypatch):
    """A made-up model gives every text a score of 0.4."""
    docs, labels = labelled(spark)
    monkeypatch.setattr(toxicity, "fit", lambda *_: toxicity.ToxicityModel({}, float(np.log(0.4 / 0.6))))
    assert toxicity.drop_toxic(docs, labels.withColumnRenamed("label", "toxic")).count() == 0


def test_quality_network_separates_and_handles_missing_labels(spark):
    docs, _ = labelled(spark)
    vectors = quality_model.word_vectors(docs)
    texts = [r.text for r in docs.collect()]
    x = quality_model.pool(texts, vectors, quality_model.WordRows())
    y = np.array(["dolt" in (t or "") for t in texts], float)
    assert np.mean((quality_model.train(x, y).score(x) > 0.5) == y) > 0.97
    assert np.allclose(quality_model.train(x[:0], y[:0]).score(x), 0.5)


def test_length_histogram_answers_every_limit(spark):
    texts = ["one two three", "one", None, "", "a longer text with more words in it", "one two three"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    path = token_lengths.vocabulary_path("byte_bpe_50k.tiktoken")
    n = [len(token_lengths.load_ranks(path).encode_ordinary(t)) if t else 0 for t in texts]
    histogram = token_lengths.length_histogram(docs, path).cache()
    assert {r.n_tokens: r.n_documents for r in histogram.collect()} == {k: n.count(k) for k in n}
    limits = range(0, max(n) + 2)
    for r in token_lengths.at_limits(histogram, limits).collect():
        assert (r.documents_cut, r.tokens_left) == (sum(k > r.limit for k in n), sum(min(k, r.limit) for k in n))


def test_word_ids_equal_the_whole_tokenizer():
    path = token_lengths.vocabulary_path("word_bpe_49k.json")
    tokenizer, table = Tokenizer.from_file(path), packing.WordIds(path)
    tokenizer.encode_special_tokens = True
    for text in ["Hello, World! it's 3.5%", "ÉCOLE straße\tİ ǅ é ́x", "a b c\n\n d", "<|endoftext|> x",
                 "don't, we'll...", "日本語 テスト", ""]:
        assert table.encode(text) == packing._pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def test_best_two_fit_fills_bins():
    lengths = np.random.default_rng(1).integers(1, 61, 3000)
    bins, offsets = packing.best_two_fit(lengths, 100)
    fill = np.bincount(bins, lengths)
    assert fill.max() <= 100 and len(fill) <= lengths.sum() / 100 + 2
    order = np.lexsort((offsets, bins))
    ends = (offsets + lengths)[order]
    assert all(o == (0 if k == 0 or bins[order[k - 1]] != bins[i] else ends[k - 1])
               for k, (i, o) in enumerate(zip(order, offsets[order])))


def test_packed_ids_give_back_every_text(spark):
    path = token_lengths.vocabulary_path("word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "word " * 9000), (2, None), (3, "short text"), (3, "short text")],
                                 "doc_id long, text string")
    rows = packing.pack_texts(docs, path).collect()
    ids = [i for r in sorted((r for r in rows if r.doc_id == 1), key=lambda r: r.piece) for i in r.ids]
    assert ids == Tokenizer.from_file(path).encode("word " * 9000, add_special_tokens=False).ids + [packing.END_ID]
    assert [r.ids for r in rows if r.doc_id == 2] == [[packing.END_ID]] and len(rows) == 6


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 900), ("c", 0)], "source string, source_size long")
    found = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    # a weighs 3, b 1, c 2 and null 3: a and null reach twice their size, and b takes what is left
    assert found == pytest.approx({"a": 200, "b": 1000, "c": 0, None: 1800})


def test_mix_comes_near_targets_in_schedule_order(spark):
    rng = random.Random(8)
    rows = [(k, "w " * rng.randint(0, 30), "ab"[k % 2], "x") for k in range(2000)] + [(None, None, None, "x"), (1, "w", "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position string")
    plan = source_mixing.plan_mix(docs).collect()
    assert len(plan) == len(rows)
    for source in "ab":
        of = [r for r in plan if r.source == source]
        assert abs(sum(r.taken for r in of) - of[0].target) <= 30
        assert all(r.taken <= 2 * r["size"] and all(0 <= p <= 1 for p in r.positions) for r in of)
    # the first source's demand falls over the run, so its earlier half asks for more
    early = [p < 0.5 for r in plan if r.source == "a" for p in r.positions]
    assert 0.58 < sum(early) / len(early) < 0.67
    mixed = source_mixing.mix_texts(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.positions) for r in plan)

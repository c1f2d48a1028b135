"""Copied test passages equal a plain search of every document for every window."""

from __future__ import annotations

import hashlib
import random
import re

from demandcast.llm import benchmark_overlap as bo

DOCS = "doc_id long, text string, term string"
ITEMS = "item_id long, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window):
    out = []
    for doc_id, text, _ in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            t = words(item)
            n = min(window, len(t))
            for s in range(len(t) - n + 1 if n else 0):
                for at in range(len(w) - n + 1):
                    if w[at:at + n] == t[s:s + n]:
                        hit |= set(range(at, at + n))
                        found.add("" if item_id is None else str(item_id))
        ids = ",".join(sorted(found))
        out.append((doc_id, len(w), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def odd_tables():
    rng = random.Random(5)
    vocabulary = ["the", "of", "a", "Ñu", "x1", "rare", "é", "B", "end"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", ".\n", " - "]) for _ in range(n))

    items = [(k, text(rng.choice([1, 2, 3, 5, 8, 14]))) for k in range(20)]
    items += [(None, text(6)), (3, text(5)), (7, None), (8, ""), (9, "..."), (10, "absent words only here"), items[0]]
    docs = [(k, text(rng.randint(0, 60)) + (rng.choice(items)[1] or "") + text(3), "t") for k in range(60)]
    docs += [(100, None, "t"), (101, "", None), (None, items[5][1], "t"), docs[0], (0, text(30), "t"),
             (102, "the " * 200, "t")]
    return docs, items


def test_equals_plain_search(spark):
    docs, items = odd_tables()
    got = bo.mark_copied(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), window=5)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(docs, items, 5)


def test_no_documents_or_items(spark):
    docs, items = odd_tables()
    no_items = bo.mark_copied(spark.createDataFrame(docs[:5], DOCS), spark.createDataFrame([], ITEMS))
    assert {r.contaminated for r in no_items.collect()} == {False}
    assert bo.mark_copied(spark.createDataFrame([], DOCS), spark.createDataFrame(items, ITEMS)).count() == 0


def test_words_near_each_other_in_any_order(spark):
    docs, items = odd_tables()
    docs = [d for d in dict.fromkeys(docs) if d[0] is not None]
    table = spark.createDataFrame(docs, DOCS)
    postings = bo.index_postings(table)
    found = bo.near_matches(postings, bo.phrase_terms(postings, spark.createDataFrame(items, ITEMS)), span=7)
    ids = table.select("doc_id", "text", *bo.row_keys())
    got = {(r.doc_id, r.text, r.item_id) for r in found.join(ids, bo.KEYS).collect()}
    wanted = set()
    for doc_id, text, _ in docs:
        w = words(text)
        for item_id, item in items:
            t = set(words(item))
            if t and any(t <= set(w[s:s + 7]) for s in range(len(w))):
                wanted.add((doc_id, text, None if item_id is None else str(item_id)))
    assert got == wanted

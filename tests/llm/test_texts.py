"""Corpus operators on small made-up texts, against plain Python versions.

All texts, ids and labels here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from demandcast.llm import exact_dedup, line_alignment, near_duplicates, passage_dedup, quality_rules
from demandcast.session import fresh_path

SCHEMA = "doc_id long, text string, source string, digest string, key_a string, deleted string"


def invented_texts() -> list[tuple]:
    """Random sentences with copies, near copies, odd rows and columns whose names clash."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 4)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(60)]
    for t in texts[:25]:
        words = t.split(" ")
        words[rng.randrange(len(words))] = word()
        texts += [t.upper(), " ".join(words)]
    texts += [None, "", " \t\n ", "one", "ONE", "É", "é", "a b " * 5000, "x\x0by", "tail \n", "\nhead"]
    rows = [(k, t, None if k % 5 else "s", "d", "k", "x") for k, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[0], None, None, None, None), (None, "no id", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented_texts(), SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_rule_measurements(docs):
    def expected(text):
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        often = Counter(windows)
        inside = {k for i, x in enumerate(windows) if often[x] > 1 for k in range(i, i + 8)}
        return len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(inside)

    found = quality_rules.measure(docs).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == Counter((r[0], *expected(r[1])) for r in invented_texts())


def test_ablation_counts_sole_failures(docs):
    ledger = quality_rules.build_ledger(docs).cache()
    bits = [r.failures & quality_rules.mask_of(quality_rules.POLICIES["strict"]) for r in ledger.collect()]
    for r in quality_rules.ablate(ledger, "strict").collect():
        bit = quality_rules.mask_of((r.rule,))
        assert (r.n_failed, r.n_only_this_rule) == (sum(b & bit > 0 for b in bits), bits.count(bit))


def test_exact_dedup_over_two_batches(spark, docs):
    index = exact_dedup.open_index(spark, "digests_under_test", fresh_path(spark, "index"), buckets=3)
    first = exact_dedup.deduplicate(docs, index, "first").collect()
    groups = {}
    for doc_id, text, *_ in invented_texts():
        groups.setdefault(hashlib.sha256(lower(text).encode()).hexdigest(), []).append(doc_id)
    assert len(first) == docs.count()
    for r in first:
        ids = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
    assert Counter(r.text_sha256 for r in first if r.kept) == Counter(dict.fromkeys(groups, 1))
    later = spark.createDataFrame([(900, "one"), (901, "new text"), (902, "NEW text")], "doc_id long, text string")
    for _ in range(2):
        assert {r.doc_id for r in exact_dedup.deduplicate(later, index, "later").collect() if r.kept} == {902}
    again = exact_dedup.deduplicate(docs, index, "first").collect()
    assert sorted(again, key=str) == sorted(first, key=str)
    assert spark.table(index.table).count() == len(groups) + 1


def components(rows: list[tuple], width: int) -> dict:
    """Component of each id by comparing all pairs."""
    sets = {}
    for doc_id, text, *_ in rows:
        w = words(lower(text))
        n = min(width, len(w))
        sets[doc_id] = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
    top = {i: i for i in sets}
    find = lambda i: i if top[i] == i else find(top[i])
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                top[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(docs, width):
    rows = [r for r in invented_texts() if r[0] is not None]
    found = near_duplicates.group_near_duplicates(docs.where("doc_id is not null"), width).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows, width)


def test_large_group_is_joined_across_blocks(spark, monkeypatch):
    """A chain of copies, each one word further, is one component although its ends share little."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rows = [(k, " ".join(f"w{i}" for i in range(k, k + 40))) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.group_near_duplicates(docs, 2).collect()} == {0}
    assert near_duplicates.drop_near_duplicates(docs).columns == ["doc_id", "text"]


def test_large_group_without_links_is_read_a_few_times(spark, monkeypatch):
    """Texts that are alike, but not enough, are compared in cells that do not multiply with the group's size."""
    rng, compared, find_links = random.Random(6), [], near_duplicates.find_links

    def count_and_find(cells, elements, percent):
        compared.append(cells.count())
        return find_links(cells, elements, percent)

    monkeypatch.setattr(near_duplicates, "find_links", count_and_find)
    rows = []
    for k in range(900):
        changed = set(rng.sample(range(60), 5))
        rows.append((k, " ".join(f"new{k}x{i}" if i in changed else f"w{i}" for i in range(60))))
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    assert found.where("component_id = doc_id").count() > 800
    assert len(compared) == 2 and compared[1] <= 2 * compared[0]


def test_one_document_of_a_group_stays(spark):
    """Neither missing ids nor different texts under one id let a second one stay."""
    long, other = (" ".join(f"{x}{i}" for i in range(60)) for x in "wv")
    rows = [(None, long), (None, f"{long} more"), (3, other), (3, f"{other} more"), (4, f"{other} again"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted((r.text or "-")[0] for r in kept) == ["-", "v", "w"]
    assert [r.doc_id for r in kept if r.text and r.text[0] == "v"] == [3]


def test_near_duplicates_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_patience_alignment():
    a, b = [1, 2, 3, 4, 5, 3], [9, 2, 3, 7, 5, 3]
    assert line_alignment.patience_matches(a, b) == [(1, 1), (2, 2), (4, 4), (5, 5)]
    assert line_alignment.copied_lines([1, 2, -3, 4], [8, 2, -3, 9, -3]) == [1, 2]
    assert line_alignment.copied_lines([1, 1, 1], [1, 1, 1]) == [0, 1, 2]
    assert line_alignment.copied_lines([-1], [-1]) == []


def test_repeated_and_moved_lines_are_copied_too():
    assert line_alignment.copied_lines([1, 2, 1, 3], [8, 1, 9, 1, 7]) == [1, 3]
    assert line_alignment.copied_lines([1, 2, 3, 4], [9, 3, 4, 8, 1, 2, 7]) == [1, 2, 4, 5]
    # -5 was copied together with 1, and -6 was not
    assert line_alignment.copied_lines([1, 2, 1, -5, 3, -6], [9, 1, -5, 8, 1, -6, 7]) == [1, 2, 4]
    rng = random.Random(5)
    for _ in range(500):
        a, b = ([rng.choice([1, 2, 3, 4, 5, -1, -2]) for _ in range(rng.randint(0, 12))] for _ in range(2))
        runs = {tuple(a[i:k]) for i in range(len(a)) for k in range(i + 1, len(a) + 1)}
        assert line_alignment.common_run_lengths(a, b) == [
            max((n for n in range(1, j + 2) if tuple(b[j - n + 1:j + 1]) in runs), default=0) for j in range(len(b))]
        copied = line_alignment.copied_lines(a, b)
        assert copied == sorted(set(copied)) and {j for j, x in enumerate(b) if x > 0 and x in a} <= set(copied)


def test_copied_lines_are_deleted(spark):
    block = "first line of a shared block\nand so on\nthe last line of that shared block"
    rows = [(1, f"an opening that only one has\n{block}", "x"), (2, f"{block}\nan ending that only two has", "x"),
            (3, None, "x"), (4, "", "x"), (None, block, "x"), (2, f"{block}\nan ending that only two has", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string")
    found = {r.doc_id: r for r in line_alignment.delete_copied_lines(docs).collect()}
    assert found[1].text == rows[0][1] and found[1].deleted == []
    assert found[2].text == "an ending that only two has" and found[2].deleted == [0, 1, 2]
    assert found[None].text == "" and found[3].text is None and found[4].text == ""


def test_repeated_passages_are_removed(spark):
    passage = "This passage has more than a dozen words, and it comes up again. It even has two sentences of some length."
    rows = [(5, f"Later text begins here. {passage} Later text ends here."), (1, f"{passage}\nOwn words."), (7, None),
            (8, ""), (None, passage), (9, "Own words.")]
    found = {r.doc_id: r for r in passage_dedup.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].n_removed == 0 and found[9].n_removed == 0 and found[7].text is None
    assert passage not in found[5].text and found[None].text == ""
    start, end = found[5].removed[0]
    assert rows[0][1][start:end] == passage


def test_line_dedup_keeps_columns_of_any_name(spark):
    line = "these are five copied words"
    docs = spark.createDataFrame([(1, line, 7, "x"), (2, line, 8, "y"), (3, line + "\nown words", 9, "z"), (4, None, 10, None)],
                                 "doc_id long, text string, deleted int, lines string")
    left = line_alignment.drop_copied_lines(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [(1, line, 7, "x"), (3, "own words", 9, "z"), (4, None, 10, None)]


def test_near_copies_that_share_an_id_stay_together(spark):
    text = " ".join(f"word{k}" for k in range(40))
    docs = spark.createDataFrame([(1, text), (1, text + " more"), (2, text)], "doc_id long, text string")
    found = near_duplicates.group_near_duplicates(docs, 2).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [(1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates.drop_near_duplicates(docs).count() == 1

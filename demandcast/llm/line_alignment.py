"""Removal of lines copied from earlier documents, by aligning pairs of documents.

Documents that share a line are paired through its hash, each later document
with the first one that has the line. A patience diff then aligns the two line
by line, and the common blocks are deleted from the later document. Lines that
this leaves, repeated or in another order, are looked up in the whole earlier
document again.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.documents import read_documents, row_keys
from demandcast.session import materialize

#: Lines with fewer words find no partner and are deleted only within a longer block.
LEAST_WORDS = 5
#: Matches a line as soon as it has shown that many words.
ENOUGH_WORDS = (r"^[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){%d}[^\x20\x09-\x0D]"
                % (LEAST_WORDS - 1))


def patience_matches(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Aligned positions of two sequences of line hashes, in order.

    Equal ends are aligned first. In between, lines that are unique on both
    sides and in the same order split the rest, which is aligned in turn.
    """
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at = {a[i]: i for i in range(a0, a1) if in_a[a[i]] == 1}
        unique = [(at[b[j]], j) for j in range(b0, b1) if in_b[b[j]] == 1 and b[j] in at]
        anchors = _longest_rising(unique)
        for (i, j), (k, m) in zip([(a0, b0), *anchors], [*anchors, (a1, b1)], strict=True):
            if anchors:
                todo.append((i, k, j, m))
    return sorted(found)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence whose first members rise."""
    ends, at, before = [], [], []
    for k, (i, _) in enumerate(pairs):
        place = bisect_left(ends, i)
        before.append(at[place - 1] if place else -1)
        ends[place:place + 1], at[place:place + 1] = [i], [k]
    out, k = [], at[-1] if at else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def common_run_lengths(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """For each position of ``b``, the length of the longest run ending there that ``a`` has in one piece.

    A suffix automaton of ``a`` reads ``b``, so the time is linear however often lines repeat.
    """
    steps, link, length, last = [{}], [-1], [0], 0
    for x in a:
        new, k = len(steps), last
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        while k >= 0 and x not in steps[k]:
            steps[k][x] = new
            k = link[k]
        if k >= 0:
            to = steps[k][x]
            if length[to] > length[k] + 1:
                steps.append(dict(steps[to]))
                link.append(link[to])
                length.append(length[k] + 1)
                while k >= 0 and steps[k].get(x) == to:
                    steps[k][x] = new + 1
                    k = link[k]
                link[to] = to = new + 1
            link[new] = to
        last = new
    out, state, n = [], 0, 0
    for x in b:
        while state and x not in steps[state]:
            state = link[state]
            n = length[state]
        if x in steps[state]:
            state, n = steps[state][x], n + 1
        out.append(n)
    return out


def copied_lines(earlier: Sequence[int], later: Sequence[int]) -> list[int]:
    """Positions in ``later`` of the common blocks that hold a line of substance (a positive hash).

    Aligned blocks come first. In what they leave, every run that ``earlier``
    has anywhere counts as well, so no common line of substance stays.
    """
    out, block, last = [], [], None
    for i, j in [*patience_matches(earlier, later), (-9, -9)]:
        if last != (i - 1, j - 1):
            out += block if any(later[k] > 0 for k in block) else []
            block = []
        block.append(j)
        last = (i, j)
    taken = set(out)
    rest = [0 if j in taken else x for j, x in enumerate(later)]  # no line has hash 0
    if not {x for x in rest if x > 0}.isdisjoint(earlier):
        substance, runs = -1, []
        for j, n in enumerate(common_run_lengths(earlier, rest)):
            substance = j if rest[j] > 0 else substance
            runs.append(j - n + 1 if substance > j - n else j + 1)
        start = len(rest)
        for j in range(len(rest) - 1, -1, -1):
            start = min(start, runs[j])
            if start <= j:
                out.append(j)
            else:
                start = len(rest)
    return sorted(out)


def line_hashes(docs: DataFrame) -> DataFrame:
    """Hashes of all lines of each document in order, one row per id and text.

    Lines of fewer than ``LEAST_WORDS`` words have negative hashes, all others positive ones.
    """
    def signed(line):
        hashed = F.shiftrightunsigned(F.xxhash64(F.btrim(line)), 2)
        return F.when(line.rlike(ENOUGH_WORDS), hashed + 1).otherwise(-hashed - 1)

    return docs.select("doc_id", *row_keys(), F.transform(F.split("text", "\n"), signed).alias("lines")) \
        .where(F.col("lines").isNotNull()).dropDuplicates(["key_a", "key_b"])


def delete_copied_lines(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with copied lines taken out of ``text``, and ``deleted``: their positions.

    A column of ``docs`` that has the name ``deleted`` gives way to it.

    Documents rank by id, those without one last; equal ids rank by a hash of
    the text. Every shared line pairs a document with the line's first holder
    alone, so pairs grow with the lines and not with the square of a group, and
    no line is too frequent to count. Each comparison finds all lines that the
    two share, so a line that any earlier document has is always deleted. Rows
    that repeat an id and text are one document. Null and empty texts stay.
    """
    spark = docs.sparkSession
    lines = materialize(line_hashes(docs), spark, "line-hashes")
    rank = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), "key_a", "key_b")
    posted = lines.select(rank.alias("rank"), F.explode(F.array_distinct("lines")).alias("line")).where("line > 0")
    first = (posted.groupBy("line").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n_holders"))
             .where("n_holders > 1"))
    pairs = (posted.join(first, "line").where("rank > first")
             .select(*[F.col(f"{side}.{k}").alias(f"{side}_{k}") for side in ("first", "rank") for k in ("key_a", "key_b")])
             .distinct())

    def side(name: str) -> DataFrame:
        return lines.select(F.col("key_a").alias(f"{name}_key_a"), F.col("key_b").alias(f"{name}_key_b"),
                            F.col("lines").alias(f"{name}_lines"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"key_a": b["rank_key_a"], "key_b": b["rank_key_b"], "copied": [
                copied_lines(e.tolist(), t.tolist()) for e, t in zip(b["first_lines"], b["rank_lines"], strict=True)]})

    both = (pairs.join(side("first"), ["first_key_a", "first_key_b"]).join(side("rank"), ["rank_key_a", "rank_key_b"])
            .select("rank_key_a", "rank_key_b", "first_lines", "rank_lines"))
    copied = (both.mapInPandas(align, "key_a long, key_b long, copied array<int>")
              .groupBy("key_a", "key_b").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("copied"))))
                                             .alias("deleted")))
    names = [c for c in docs.columns if c.lower() != "deleted"]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"), *row_keys())
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda _, i: ~F.array_contains("deleted", i)), "\n")
    text = F.when(F.size("deleted") > 0, kept).otherwise(F.col("doc.text")).alias("text")
    return packed.join(copied, ["key_a", "key_b"], "left").select(
        *[text if c == "text" else F.col(f"doc.`{c}`") for c in names],
        F.coalesce("deleted", F.array().cast("array<int>")).alias("deleted"))


def drop_copied_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without copied lines, and without the documents of which no word is left; all columns stay."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]).alias("own")
    left = delete_copied_lines(docs.select("doc_id", "text", own)).where(
        (F.size("deleted") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*[c if c in ("doc_id", "text") else F.col(f"own.`{c}`") for c in docs.columns])


def align_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines they copy from earlier ones, and the positions of those lines."""
    return delete_copied_lines(read_documents(spark, source_dir).select("doc_id", "text"))

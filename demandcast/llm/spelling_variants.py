"""Spelling variants of words, found by walking a trie of the vocabulary one branching at a time.

The trie is a table of edges. A search state is a word, the place reached in it,
the trie node reached and the edits made on the way. Each round joins all
states with the edges of their nodes; states that use up the word at the end of
another one after one edit give its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.documents import UPPER
from demandcast.session import materialize

LETTER = "[A-Za-zÀ-ÿ]"
#: Tries begin at nodes of so many characters: the reading direction and the first three letters.
ROOT = 4
#: States that one task advances. They are small, so partitions sized by bytes would hold too many.
STATES_IN_TASK = 20_000
EDGES = "node string, label string, is_word boolean"


def letter_runs(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """``doc_id, word`` for every run of at least ``shortest`` letters, A to Z in lower case; null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", UPPER, UPPER.lower()).alias("word"))


def common_length(a: str, b: str) -> int:
    """Number of characters that two strings share from the start."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def trie_edges(words: DataFrame) -> DataFrame:
    """Edges ``node, label, is_word`` of the tries over the different strings ``word``.

    Nodes are named by the string that leads to them and stand only where words
    branch or end, so a long word without close relatives is one edge. Words
    under a root are read in order; only the path to the last one is kept.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, last = [], ""

        def close(depth: int) -> Iterator[tuple[str, str, bool]]:
            while path and path[-1][0] > depth:
                end, is_word = path.pop()
                start = max(path[-1][0] if path else ROOT, depth)
                yield last[:start], last[start:end], is_word
                if start == depth and (not path or path[-1][0] < depth):
                    path.append((depth, False))

        for batch in batches:
            edges = []
            for word in batch["word"]:
                shared = common_length(last, word)
                edges += close(max(shared, ROOT)) if last else []
                if shared < ROOT:
                    path = [(ROOT, False)]
                path.append((len(word), True))
                last = word
            yield pd.DataFrame(edges, columns=["node", "label", "is_word"])
        yield pd.DataFrame(list(close(ROOT)) if last else [], columns=["node", "label", "is_word"])

    return (words.select("word").repartition(F.left("word", F.lit(ROOT))).sortWithinPartitions("word")
            .mapInPandas(build, EDGES))


def trie_table(words: DataFrame) -> DataFrame:
    """The written edges of ``words``, with the first ``letter`` of their label and those of the edges ``onward``."""
    spark = words.sparkSession
    edges = materialize(trie_edges(words).withColumn("letter", F.left("label", F.lit(1))), spark, "trie-edges")
    onward = edges.groupBy("node").agg(F.array_join(F.collect_list("letter"), "").alias("onward"))
    return materialize(edges.withColumn("end", F.concat("node", "label"))
                       .join(onward.withColumnRenamed("node", "end"), "end", "left").drop("end")
                       .withColumn("onward", F.coalesce("onward", F.lit(""))), spark, "trie")


def advance(joined: DataFrame) -> DataFrame:
    """The next states of states joined with the edges of their nodes.

    States that no edge of their new node continues are left out. An edge's label is read in the rest of the word as it is or, if no edit was made before, with one letter of the
    word replaced or dropped. ``found`` marks states that have used up the word at the end of another one.
    """
    size = F.length("label")
    rest = F.substring("word", F.col("at") + 1, size + 1)
    same = F.left(rest, size)
    exact = same == F.col("label")
    # At equal lengths a distance of one is a replaced letter, at one letter more a dropped one.
    edited = ~exact & (F.col("edits") == 0) & (F.col("at") + size > F.col("open"))
    replaced = edited & (F.length(same) == size) & (F.levenshtein(same, "label", 1) == 1)
    dropped = edited & (F.length(rest) == size + 1) & (F.levenshtein(rest, "label", 1) == 1)

    def way(used: Column, made: Column) -> Column:
        return F.struct(used.alias("used"), made.alias("made"))

    ways = F.array(F.when(exact, way(size, F.col("edits"))), F.when(replaced, way(size, F.lit(1))),
                   F.when(dropped, way(size + 1, F.lit(1))))
    # A word with one letter left where another one ends is that word with a letter added.
    found = F.col("is_word") & (F.length("word") - F.col("at") == 1 - F.col("edits"))
    next_letter = F.substring("word", F.col("at") + 1, F.lit(1))
    continued = F.when(F.col("edits") == 0, F.col("onward") != "").otherwise(
        (next_letter != "") & (F.instr("onward", next_letter) > 0))
    return (joined.select("*", F.explode(ways).alias("way")).where("way IS NOT NULL")
            .select("word", (F.col("at") + F.col("way.used")).alias("at"), F.concat("node", "label").alias("node"),
                    F.col("way.made").alias("edits"), "open", "is_word", "onward")
            .withColumn("found", found).where(F.col("found") | continued).drop("is_word", "onward"))


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """``word, near``, both ways round, for all words that differ by one letter added, dropped or replaced.

    ``words`` holds different words of at least seven letters. Either the first or the second half of such a
    pair is equal, so each word is searched from its start with edits in its second half, and from its end with edits in its
    first. The number of rounds is the largest number of branchings on a way, not the length of words.
    """
    spark = words.sparkSession
    half = F.floor(F.length("word") / 2)
    both = words.select(F.concat(F.lit(">"), "word").alias("word"), (half + 1).alias("open")).union(
        words.select(F.concat(F.lit("<"), F.reverse("word")), F.length("word") - half + 1))
    edges = trie_table(both)
    states = both.select("word", F.lit(ROOT).alias("at"), F.left("word", F.lit(ROOT)).alias("node"),
                         F.lit(0).alias("edits"), F.col("open").cast("int").alias("open"))
    found, n_states = spark.createDataFrame([], "word string, near string"), 2 * words.count()
    while n_states:
        ahead = states.repartition(n_states // STATES_IN_TASK + 1, "word").withColumn(
            "letter", F.substring("word", F.col("at") + 1, F.lit(1)))
        branching = ahead.where((F.col("edits") == 0) & (F.col("at") >= F.col("open"))).withColumnRenamed("letter", "not")
        joined = ahead.join(edges, ["node", "letter"]).unionByName(
            branching.join(edges, "node").where(F.col("not") != F.col("letter")).drop("not"))
        reached = materialize(advance(joined), spark, "trie-states")
        found = found.union(reached.where("found").select("word", "node"))
        states = reached.where(F.col("at") < F.length("word")).drop("found")
        n_states = states.count()
    forward = F.left("word", F.lit(1)) == ">"

    def plain(name: str):
        letters = F.substring(name, 2, 2**31 - 1)
        return F.when(forward, letters).otherwise(F.reverse(letters)).alias(name)

    pairs = found.select(plain("word"), plain("near"))
    return pairs.union(pairs.select("near", "word")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each word's chain of ``word, form``; every round doubles the steps taken."""
    spark = forms.sparkSession
    roots = materialize(forms.select("word", F.col("form").alias("root")), spark, "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), spark, "roots")
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """The spelling that each word is a variant of, from all occurrences of words in a column ``word``.

    Words have at least ``shortest`` letters (seven or more) and ``least`` occurrences. A
    word's ``form`` is its most frequent neighbour at one edit, if that occurs ``ratio`` times as often or more; of
    equally frequent ones the first in code-point order counts. ``root`` follows forms to the last one. Nulls are
    left out, and an empty table gives no rows.
    """
    if shortest < 7:
        raise ValueError("words need seven letters at least")
    spark = words.sparkSession
    counts = materialize(words.where(F.length("word") >= shortest).groupBy("word")
                         .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least), spark, "vocabulary")
    others = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (one_edit_pairs(counts.select("word")).join(others, "near").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    often = -F.col("best.n") >= ratio * F.col("n")
    judged = materialize(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("best.near")).alias("form"),
        F.when(often, -F.col("best.n")).alias("form_n")), spark, "variants")
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

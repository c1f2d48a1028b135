"""Near-duplicate documents by an inverted join over MinHash signatures.

Each distinct set of word shingles is posted under 32 keys, each made of four
MinHash values. Two sets meet in a list if they agree in all four values of a
key. That is nearly certain at a similarity of 0.8 and very rare for texts that
have only common phrases in common, so lists stay short in a large corpus. What
meets in a list is compared on full sets, and sets already known to be
connected are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.components import connected_components
from demandcast.llm.documents import lower_words, read_documents, row_keys
from demandcast.session import materialize

#: Keys of a set. At a similarity of 0.8 two sets share none once in 20 million pairs.
KEYS = 32
#: MinHash values in a key.
VALUES = 4
#: Sets that are compared with each other in one task, about.
BLOCK = 192
#: Sets on each side of a comparison within a large group, if their elements are few enough.
SIDE = 1024
#: Elements on each side of such a comparison, about.
SIDE_ELEMENTS = 300_000

LINK_SCHEMA = "a long, b long"


class WordHashes(dict):
    """64-bit hash of each word, remembered for up to a million words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, words_in_shingle: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a whole text's word shingles; a shorter text is one shingle."""
    words = np.fromiter(map(hashes.__getitem__, lower_words(text)), np.uint64)
    width = min(words_in_shingle, len(words))
    if not width:
        return words
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = _mix(mixed * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(mixed)])
    return np.unique(mixed)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


SEEDS = np.random.default_rng(3).integers(1, 2**63, (KEYS, VALUES), dtype=np.uint64) | np.uint64(1)


def signatures(joined: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys of each of several sets that lie one after another in ``joined``, none of them empty."""
    posts = np.zeros((len(starts), KEYS), np.uint64)
    for k, seeds in enumerate(SEEDS):
        key = np.full(len(starts), k, np.uint64)
        for seed in seeds:
            key = _mix(key * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(joined * seed, starts))
        posts[:, k] = key
    return posts


def sketch(docs: DataFrame, words_in_shingle: int) -> DataFrame:
    """Size, fingerprint and keys of each row's shingle set."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for b in batches:
            for part in np.array_split(np.arange(len(b)), -(-len(b) // 500)):
                rows = b.iloc[part]
                sets = [shingle_set(t, words_in_shingle, hashes) for t in rows["text"]]
                sizes = np.array([len(s) for s in sets])
                full = sizes > 0
                posts = np.zeros((len(rows), KEYS), np.uint64)
                prints = np.zeros((len(rows), 2), np.uint64)
                if full.any():
                    joined, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                    posts[full] = signatures(joined, starts)
                    for k in range(2):
                        prints[full, k] = np.add.reduceat(_mix(joined + SEEDS[k, 0]), starts)
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"], "key_a": rows["key_a"], "key_b": rows["key_b"], "n_shingles": sizes,
                    "set_a": prints[:, 0].view(np.int64), "set_b": prints[:, 1].view(np.int64),
                    "posts": list(posts.view(np.int64))})

    return docs.select("doc_id", "text", *row_keys()).mapInPandas(
        of, "doc_id long, key_a long, key_b long, n_shingles long, set_a long, set_b long, posts array<long>")


def posting_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Groups in which every candidate pair of sets meets: ``pivot, node, n_shingles``.

    Lists are kept apart by size: sets that are similar enough lie in the same
    or in neighbouring size bands, so each set is posted for its own band and
    the one below. The members of a list are grouped under the one among them
    that has the most company in its lists, which in a group of near copies is the most
    typical. Lists of the same copies share that pivot, so a group counts once
    and not once for every key.
    """
    posted = sets.select("node", "n_shingles", F.explode("posts").alias("post"))
    frequent = posted.groupBy("post").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    band = F.floor(F.log("n_shingles") / (1.0001 * np.log(100 / percent)))
    listed = materialize(
        posted.join(frequent, "post").withColumn("typical", F.sum("n").over(Window.partitionBy("node")))
        .select("post", "node", "n_shingles", "typical", F.explode(F.array(band, band - 1)).alias("band")),
        sets.sparkSession, "postings")
    pivots = (listed.groupBy("post", "band")
              .agg(F.max(F.struct("typical", "node")).alias("top"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("post", "band", F.col("top.node").alias("pivot")))
    return listed.join(pivots, ["post", "band"]).select("pivot", "node", "n_shingles").distinct()


def link_block(nodes: np.ndarray, known: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the given sets into components, leaving out those within a ``known`` component.

    Overlaps of all sets are counted at once over the elements that several of them have.
    """
    sizes = np.array([len(s) for s in sets])
    all_elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, count = np.unique(all_elements, return_inverse=True, return_counts=True)
    shared = count[element] > 1
    place = np.cumsum(count > 1) - 1
    owner, element = owner[shared], place[element[shared]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    both = np.zeros((len(sets), len(sets)), np.float64)
    step = 4096
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, step):
        a, z = np.searchsorted(element, [start, start + step])
        has = np.zeros((len(sets), step), np.float32)
        has[owner[a:z], element[a:z] - start] = 1
        both += has @ has.T
    close = np.triu(100 * both >= percent * (sizes[:, None] + sizes[None, :] - both), 1)
    close &= known[:, None] != known[None, :]
    if not close.any():
        return []
    root = {int(k): int(k) for k in known}

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    links = []
    for i, j in np.argwhere(close):
        a, b = sorted((top(int(known[i])), top(int(known[j]))))
        if a != b:
            root[b] = a
            links.append((int(nodes[i]), int(nodes[j])))
    return links


def find_links(cells: DataFrame, elements: DataFrame, percent: int) -> DataFrame:
    """Compare the sets of each cell (``pivot, block, node, component``) and return joining links."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        found = link_block(rows["node"].to_numpy(), rows["component"].to_numpy(), list(rows["elements"]), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return cells.join(elements, "node").groupBy("pivot", "block").applyInPandas(link, LINK_SCHEMA)


def group_near_duplicates(docs: DataFrame, words_in_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Component of near duplicates of each row, linked at ``percent`` Jaccard similarity or more.

    Equal sets are one node. A group of many sets is cut into blocks that all
    hold its pivot. Sets that this leaves outside the pivot's component are
    then compared with every block, so no link between two components is
    missed, while members of one component are never compared pair by pair.

    ``component_id`` is the smallest id in the component. Texts without words,
    or null, are linked with nothing. A row without an id never names a component
    that has ids, and is kept only if nothing in its component has one. All rows with the
    component's id are ``kept``; one of them, by hash, ``leads``.
    """
    spark = docs.sparkSession
    sketches = materialize(sketch(docs, words_in_shingle), spark, "sketches")
    sets = materialize(
        sketches.where("n_shingles > 0").groupBy("set_a", "set_b")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key_a", "key_b")).alias("key"),
             F.first("posts").alias("posts"), F.first("n_shingles").alias("n_shingles"))
        .withColumn("node", F.monotonically_increasing_id()), spark, "shingle-sets")
    groups = materialize(posting_groups(sets, percent), spark, "posting-groups")
    needed = groups.select("node").distinct().join(sets, "node").select("node", "key.key_a", "key.key_b")

    def elements_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for b in batches:
            yield pd.DataFrame({"node": b["node"], "elements": [
                shingle_set(t, words_in_shingle, hashes).view(np.int64) for t in b["text"]]})

    elements = materialize(
        docs.select("text", *row_keys()).join(needed, ["key_a", "key_b"])
        .dropDuplicates(["key_a", "key_b", "node"]).select("node", "text")
        .mapInPandas(elements_of, "node long, elements array<long>"), spark, "set-elements")
    blocks = groups.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = groups.join(blocks, "pivot").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    pivots = blocks.where("blocks > 1").select("pivot", F.col("pivot").alias("node"), every)
    cells = dealt.select("pivot", "node", "block").union(pivots).withColumn("component", F.col("node"))
    labels = connected_components(find_links(cells, elements, percent))

    def labelled(nodes: DataFrame, by: str, name: str) -> DataFrame:
        found = labels.select(F.col("node").alias(by), F.col("component").alias("found"))
        return nodes.join(found, by, "left").withColumn(name, F.coalesce("found", by)).drop("found")

    large = labelled(labelled(dealt.where("blocks > 1"), "node", "component"), "pivot", "pivots")
    large = materialize(large, spark, "large-groups")
    if not large.isEmpty():
        apart = large.where("component <> pivots")
        side = F.greatest(F.lit(BLOCK), F.least(F.lit(SIDE), SIDE_ELEMENTS / F.avg("n_shingles")))
        chunks = large.groupBy("pivot").agg(
            F.ceil(F.count(F.lit(1)) / side).alias("blocks"),
            F.ceil(F.count_if(F.col("component") != F.col("pivots")) / side).alias("chunks")).where("chunks > 0")
        each_chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
        cell = F.col("chunk") * F.col("blocks") + F.col("block")
        asked = (apart.drop("block", "blocks").join(chunks, "pivot")
                 .withColumn("chunk", F.pmod(F.xxhash64(F.lit(1), "node"), F.col("chunks"))).select("*", every))
        against = (large.drop("block", "blocks").join(chunks, "pivot")
                   .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))).select("*", each_chunk))
        cells = asked.select("pivot", cell.alias("block"), "node", "component").unionByName(
            against.select("pivot", cell.alias("block"), "node", "component"))
        more = find_links(cells, elements, percent)
        ends = labelled(labelled(more, "a", "x"), "b", "y").select(F.col("x").alias("a"), F.col("y").alias("b"))
        joined = connected_components(ends).select(F.col("node").alias("component"), F.col("component").alias("joined"))
        labels = (labels.select("node", "component").union(ends.select("a", "a")).union(ends.select("b", "b"))
                  .groupBy("node").agg(F.min("component").alias("component")).join(joined, "component", "left")
                  .select("node", F.coalesce("joined", "component").alias("component")))
    named = labelled(sets.select("node", "set_a", "set_b", "key"), "node", "component")
    leaders = named.groupBy("component").agg(F.min("key").alias("leader"))
    named = named.join(leaders, "component").select("set_a", "set_b", "leader")
    leads = (F.col("key_a") == F.col("leader.key_a")) & (F.col("key_b") == F.col("leader.key_b"))
    return (sketches.drop("posts").join(named, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("leader.doc_id")).otherwise(F.col("doc_id")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
            .withColumn("leads", (F.col("n_shingles") == 0) | leads)
            .select("doc_id", "n_shingles", "component_id", "kept", "leads", "key_a", "key_b"))


def drop_near_duplicates(docs: DataFrame, words_in_shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that lead their component. Of rows that repeat an id and text, one stays."""
    kept = group_near_duplicates(docs, words_in_shingle, percent).where("leads").select("key_a", "key_b")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    return (docs.select(row, *row_keys()).join(kept, ["key_a", "key_b"], "left_semi")
            .withColumn("nth", F.row_number().over(Window.partitionBy("key_a", "key_b").orderBy("key_a")))
            .where("nth = 1").select("doc.*"))


def group_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, over shingles of two words."""
    return (group_near_duplicates(read_documents(spark, source_dir), words_in_shingle=2)
            .select("doc_id", "n_shingles", "component_id", "kept"))

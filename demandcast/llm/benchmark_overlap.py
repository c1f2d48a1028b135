"""Test passages found in training texts through a positional inverted index.

The index holds one posting for every word of every document: the word, the
document and the word's place. A phrase is looked up from its rarest words: their
postings, shifted to where the phrase would begin, are intersected, and only the
documents that are left meet the lists of common words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.documents import UPPER, read_documents, row_keys
from demandcast.session import materialize

#: What separates words: all of ASCII but digits and letters.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Consecutive words of a test item that count as copied.
WINDOW = 10
#: How many of a window's rarest words are intersected before its common ones are looked up.
RAREST = 2
KEYS = ["key_a", "key_b"]


def plain_words(text: Column) -> Column:
    """Words of a text in lower case (A to Z only); null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), GAPS), "")


def index_postings(docs: DataFrame) -> DataFrame:
    """Write the index: ``term, key_a, key_b, at`` for every word, sorted by term within each file.

    A term is the 64-bit hash of a word. Each file indexes the documents of one
    partition, so no posting is shuffled, however common its word.
    """
    # The keys come first, or Spark would hash the whole text again for every word.
    words = docs.select(*row_keys(), plain_words(F.col("text")).alias("words"))
    postings = words.select(*KEYS, F.posexplode("words").alias("at", "word")).select(F.xxhash64("word").alias("term"), *KEYS, "at").sortWithinPartitions("term")
    return materialize(postings, docs.sparkSession, "postings")


def phrase_terms(postings: DataFrame, items: DataFrame) -> DataFrame:
    """``item_id, phrase, terms`` for each different item: its words in order, with their number of postings.

    ``phrase`` tells apart items that share an id. Items without words are left out.
    """
    spark = postings.sparkSession
    words = F.transform(plain_words(F.col("text")), lambda w: F.xxhash64(w))
    phrases = materialize(items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words"))
                          .where(F.size("words") > 0).distinct()
                          .withColumn("phrase", F.monotonically_increasing_id()), spark, "phrases")
    terms = phrases.select("item_id", "phrase", F.posexplode("words").alias("offset", "term"))
    found = materialize(postings.join(terms.select("term").distinct(), "term").groupBy("term")
                        .agg(F.count(F.lit(1)).alias("n")), spark, "frequencies")
    return (terms.join(found, "term", "left").groupBy("item_id", "phrase")
            .agg(F.array_sort(F.collect_list(F.struct("offset", F.coalesce("n", F.lit(0)).alias("n"), "term")))
                 .alias("terms")))


def rarest_terms(phrases: DataFrame, window: int, most: int) -> DataFrame:
    """``phrase, term, offset, needed``: the ``most`` rarest words of every window of each phrase, each word once.

    A window with a word that no document has can't occur and is left out.
    """
    length = F.least(F.size("terms"), F.lit(window))
    by_rarity = F.transform(F.sequence(F.lit(1), F.size("terms") - length + 1), lambda start: F.slice(F.array_sort(
        F.transform(F.slice("terms", start, length), lambda t: F.struct(t["n"], t["offset"], t["term"]))), 1, most))
    possible = F.filter(by_rarity, lambda w: w[0]["n"] > 0)
    return phrases.select("phrase", F.least(length, F.lit(most)).alias("needed"),
                          F.explode(F.array_distinct(F.flatten(possible))).alias("w")).select(
        "phrase", "needed", "w.term", "w.offset")


def exact_matches(postings: DataFrame, phrases: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stretches of documents that equal ``window`` or more consecutive words of a phrase, or all of a shorter one.

    Returns ``key_a, key_b, phrase, item_id, start, length``, a row per window:
    ``start`` is the place of its first word. The lists of the rarest words are intersected by counting how many of
    them agree on where the phrase begins. All words are then looked up, in the documents that are left.
    """
    spark = postings.sparkSession
    phrases = materialize(phrases, spark, "phrase-terms")
    rarest = materialize(rarest_terms(phrases, window, RAREST), spark, "rarest")
    agreeing = (postings.join(rarest, "term")
                .groupBy(*KEYS, "phrase", (F.col("at") - F.col("offset")).alias("shift"), "needed")
                .agg(F.count(F.lit(1)).alias("n")).where("n >= needed"))
    likely = materialize(agreeing.select(*KEYS, "phrase", "shift"), spark, "likely")
    terms = phrases.select("item_id", "phrase", F.size("terms").alias("size"), F.explode("terms").alias("t"))
    wanted = likely.join(terms, "phrase").select(
        *KEYS, "phrase", "item_id", "size", "shift", F.col("t.term").alias("term"), F.col("t.offset").alias("offset"),
        (F.col("shift") + F.col("t.offset")).alias("at"))
    lists = postings.join(likely.select(*KEYS).distinct(), KEYS, "left_semi")
    length = F.least("size", F.lit(window))
    # Of sorted different offsets, those from i on are consecutive if the last is i's plus the length less one.
    starts = F.filter("offsets", lambda at, i: F.get("offsets", i + length - 1) == at + length - 1)
    return (wanted.join(lists, ["term", *KEYS, "at"]).groupBy(*KEYS, "phrase", "item_id", "size", "shift")
            .agg(F.array_sort(F.collect_set("offset")).alias("offsets"))
            .select(*KEYS, "phrase", "item_id", "shift", length.alias("length"), F.explode(starts).alias("offset"))
            .select(*KEYS, "phrase", "item_id", (F.col("shift") + F.col("offset")).alias("start"), "length"))


def near_matches(postings: DataFrame, phrases: DataFrame, span: int) -> DataFrame:
    """Places where all different words of a phrase stand within ``span`` consecutive words, in any order.

    Returns ``key_a, key_b, phrase, item_id, at``: the place of the phrase's rarest
    word there. Each of its postings meets the other words' postings in the
    same and the two adjacent blocks of ``span`` words only.
    """
    spark = postings.sparkSession
    words = F.array_sort(F.array_distinct(F.transform("terms", lambda t: F.struct(t["n"], t["term"]))))
    phrases = materialize(phrases.select("item_id", "phrase", words.alias("words")).where("words[0].n > 0"),
                          spark, "phrase-words")
    rarest = phrases.select("item_id", "phrase", F.col("words")[0]["term"].alias("term"), F.size("words").alias("size"))
    block = F.floor(F.col("at") / span)
    anchors = postings.join(rarest, "term").select(
        *KEYS, "item_id", "phrase", "size", F.col("at").alias("anchor"),
        F.explode(F.array(block - 1, block, block + 1)).alias("block"))

    def nearby(anchors: DataFrame, words: Column) -> DataFrame:
        """Anchors with the places of ``words`` less than ``span`` words away."""
        others = phrases.select("phrase", F.explode(words).alias("w")).select("phrase", F.col("w.term").alias("term"))
        lists = postings.join(others.select("term").distinct(), "term", "left_semi").withColumn("block", block)
        return anchors.join(others, "phrase").join(lists, ["term", *KEYS, "block"]).where(
            F.abs(F.col("at") - F.col("anchor")) < span)

    anchors = materialize(anchors, spark, "anchors")
    second = nearby(anchors, F.slice("words", F.least(F.size("words"), F.lit(2)), F.lit(1)))
    likely = materialize(anchors.join(second.select(*KEYS, "phrase", "anchor").distinct(),
                                      [*KEYS, "phrase", "anchor"], "left_semi"), spark, "near-anchors")
    found = F.collect_set(F.struct("at", "term"))
    complete = F.exists("found", lambda first: F.size(F.array_distinct(F.transform(F.filter(
        "found", lambda w: (w["at"] >= first["at"]) & (w["at"] < first["at"] + span)), lambda w: w["term"])))
        == F.col("size"))
    return (nearby(likely, F.col("words")).groupBy(*KEYS, "item_id", "phrase", "size", "anchor")
            .agg(found.alias("found")).where(complete)
            .select(*KEYS, "phrase", "item_id", F.col("anchor").alias("at")))


def mark_copied(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every row of ``docs``, how many of its words lie in passages of ``items``, and which items these are.

    A word is hit if it lies in a copy of ``window`` consecutive words of an item,
    or of a whole shorter item. Null and empty texts have no words and aren't hit; rows
    that repeat an id and text get the same result. Items without an id count
    under the empty text; of items that repeat an id, each text is searched and the id counted once.
    """
    postings = index_postings(docs)
    matches = materialize(exact_matches(postings, phrase_terms(postings, items), window), docs.sparkSession, "matches")
    hit = (matches.select(*KEYS, F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at"))
           .distinct().groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_hit")))
    found = (matches.groupBy(*KEYS).agg(F.array_sort(F.collect_set(F.coalesce("item_id", F.lit("")))).alias("items")))
    counted = docs.select("doc_id", *row_keys(), F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(hit.join(found, KEYS), KEYS, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.array_size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def mark_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search the whole table of documents for passages of the table ``benchmark``."""
    items = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return mark_copied(read_documents(spark, source_dir), items)

"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a new policy, or the question what a policy
would do without one of its rules, is a bitwise operation over the ledger and
never reads a text again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.documents import read_documents, word_array

#: Words in the window that counts as a repetition within a text.
WINDOW = 8



def _rules() -> dict[str, Column]:
    n = F.col("n_words")
    return {
        "few_words": n < 20,
        "repeated_words": 100 * F.col("n_repeat_words") > 30 * n,
        "symbols": 10 * F.col("n_symbols") > n,
        "word_length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n),
        "repeated_lines": 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
    }


#: Rule names in the order of their bits. New rules go to the end, so old ledgers stay readable.
RULE_NAMES = ("few_words", "repeated_words", "symbols", "word_length", "repeated_lines")

#: Policies by version: the rules that reject a document.
POLICIES = {
    "length-and-repetition": ("few_words", "repeated_words"),
    "standard": ("few_words", "repeated_words", "symbols", "word_length"),
    "strict": RULE_NAMES,
}


def mask_of(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return reduce(lambda bits, rule: bits | 1 << RULE_NAMES.index(rule), rules, 0)


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of every whole text, one row per input row.

    A null text has no words, lines or symbols. ``n_repeat_words`` counts the
    words inside windows of eight words that occur at least twice in the text,
    the first occurrence included. Windows are compared by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", text.alias("text"), word_array(F.col("text")).alias("words"))
    counted = words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.when(F.size("words") > WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).alias("windows"),
    )
    flagged = counted.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    found = F.filter("sorted", lambda w, i: (w["h"] == F.get("sorted", i - 1)["h"]).eqNullSafe(True)
                     | (w["h"] == F.get("sorted", i + 1)["h"]).eqNullSafe(True))
    covered = F.aggregate(
        F.sort_array(F.transform(found, lambda w: w["at"])),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda a, at: F.struct((a["words"] + at + WINDOW - F.greatest(at, a["end"])).alias("words"),
                               (at + WINDOW).alias("end")),
        lambda a: a["words"])
    return flagged.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def build_ledger(docs: DataFrame) -> DataFrame:
    """Measurements with ``failures``: bit k is set when rule k of ``RULE_NAMES`` fails."""
    rules = _rules()
    bits = [F.when(rules[name], 1 << k).otherwise(0) for k, name in enumerate(RULE_NAMES)]
    return measure(docs).withColumn("failures", reduce(Column.__add__, bits).cast("int"))


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """Add ``kept``: no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0)


def ablate(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those only it rejects.

    Documents are first counted per combination of bits, so the rest works on
    at most 2 to the power of the number of rules rows.
    """
    mask = mask_of(POLICIES[policy])
    combos = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits"))
              .agg(F.count(F.lit(1)).alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of((r,))).alias("bit"))
                                for r in POLICIES[policy]]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (combos.select("*", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0))
                 .alias("n_only_this_rule")))


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger of all documents with the verdict of the standard policy.

    ``base_failed`` tells whether length or repetition alone rejects the
    document. One row per input row; a null text fails on length.
    """
    ledger = apply_policy(build_ledger(read_documents(spark, source_dir)), "standard")
    base = mask_of(POLICIES["length-and-repetition"])
    return ledger.withColumn("base_failed", F.col("failures").bitwiseAND(F.lit(base)) != 0)

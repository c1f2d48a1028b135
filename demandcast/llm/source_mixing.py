"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight, which sets its share of the training tokens, and a
schedule that says how its demand changes over the run. A document's place in
its source's running total of words is turned into a training time by inverting
the integral of that schedule, and the corpus is sorted by that time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.documents import read_documents, row_keys, word_count
from demandcast.session import materialize

#: Weights that sources take in turn, in the order of their names.
WEIGHTS = (3.0, 1.0, 2.0)
#: Schedules that sources take in turn: demand at evenly spaced times from start to end.
SCHEDULES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
#: Documents above this share of their source are laid out first, so that the cut falls on a small one.
LARGE_SHARE = 0.005


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   schedules: Sequence[Sequence[float]] = SCHEDULES,
                   budget: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """Words to take from each source: one row per source, with its number, target and schedule.

    ``sizes`` has ``source, source_size``. The budget, a multiple of all words,
    is shared by weight. A source never gives more than ``max_repeats`` times
    its size; what it can't give is shared among the others by weight. In the
    order of size per weight, the sources that reach their limit come first,
    so running sums find the level of all the others at once.
    """
    def in_turn(values: Sequence) -> Column:
        return F.get(F.array(*values), (F.col("source_no") - 1) % len(values))

    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    everywhere = Window.partitionBy()
    numbered = (sizes.withColumn("source_no", F.row_number().over(by_name))
                .withColumn("weight", in_turn([F.lit(float(w)) for w in weights]))
                .withColumn("schedule", in_turn([F.array(*[F.lit(float(x)) for x in s]) for s in schedules]))
                .withColumn("limit", max_repeats * F.col("source_size")))
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everywhere)
    return (numbered.withColumn("level", (budget * total - before) / rest)
            .withColumn("target", F.least("limit", F.max("level").over(everywhere) * F.col("weight")))
            .select("source", "source_no", "source_size", "target", "schedule"))


def training_time(share: Column, schedule: Column) -> Column:
    """The time, from 0 to 1, by which the schedule has asked for ``share`` of its total demand.

    Demand runs linearly between evenly spaced points, so its integral is
    quadratic in between and is inverted in closed form.
    """
    steps = F.size(schedule) - 1
    areas = F.transform(F.sequence(F.lit(0), steps - 1), lambda i: F.struct(
        i.alias("k"), ((F.get(schedule, i) + F.get(schedule, i + 1)) / 2).alias("area")))
    total = F.aggregate(areas, F.lit(0.0), lambda a, x: a + x["area"])
    start = F.struct(F.lit(0).alias("k"), (share * total).alias("left"))
    found = F.aggregate(areas, start, lambda a, x: F.when(
        (a["k"] == x["k"]) & (a["left"] > x["area"]) & (a["k"] + 1 < steps),
        F.struct((a["k"] + 1).alias("k"), (a["left"] - x["area"]).alias("left"))).otherwise(a), lambda a: F.struct(
            a["k"].alias("k"), a["left"].alias("left"), F.get(schedule, a["k"]).alias("from"),
            F.get(schedule, a["k"] + 1).alias("to")))
    return F.aggregate(F.array(found), F.lit(0.0), lambda _, s: (s["k"] + F.when(s["left"] <= 0, 0.0).otherwise(
        2 * s["left"] / (s["from"] + F.sqrt(F.greatest(
            F.lit(0.0), s["from"] * s["from"] + 2 * (s["to"] - s["from"]) * s["left"]))))) / steps)


def plan_mix(docs: DataFrame, **targets) -> DataFrame:
    """How often each document is taken and when: one row per input row.

    Documents are laid out per source in a fixed random order. A copy is taken
    when its middle lies before the source's target, so a source misses its
    target by half a document at most. ``positions`` holds the training time of
    each copy. Running totals are built from totals per hash range, so a source
    that holds most rows spreads over all tasks. A null text has size 0 and
    takes no words; null is a source of its own. Reruns give the same mix.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select(*row_keys(), "doc_id", "source", word_count(F.col("text")).alias("size"),
                                   F.xxhash64("doc_id").alias("order")), spark, "document-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    chosen = materialize(source_targets(sizes, **targets), spark, "source-targets")
    placed = (rows.alias("r").join(chosen.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
              .drop(F.col("s.source"))
              .withColumn("range", F.when(F.col("size") > LARGE_SHARE * F.col("source_size"), -1)
                          .otherwise(F.shiftrightunsigned("order", 52).cast("int"))))
    ranges = (placed.groupBy("source_no", "range").agg(F.sum("size").alias("words"))
              .select("source_no", "range", F.coalesce(F.sum("words").over(
                  Window.partitionBy("source_no").orderBy("range")
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("range_start")))
    within = (Window.partitionBy("source_no", "range").orderBy("order", "doc_id", "size", "key_a")
              .rowsBetween(Window.unboundedPreceding, -1))
    middle = F.col("range_start") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    copies = F.greatest(F.lit(0), F.floor((F.col("target") - F.col("middle")) / F.col("source_size")) + 1)
    return (placed.join(ranges, ["source_no", "range"])
            .withColumn("middle", middle)
            .withColumn("copies", F.when(F.col("source_size") > 0, copies).otherwise(0).cast("int"))
            .withColumn("positions", F.when(F.col("copies") > 0, F.transform(
                F.sequence(F.lit(0), F.col("copies") - 1), lambda k: training_time(
                    (F.col("middle") + k * F.col("source_size")) / F.col("target"), F.col("schedule"))))
                .otherwise(F.array().cast("array<double>")))
            .select("key_a", "key_b", "doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "positions"))


def mix_texts(docs: DataFrame, **targets) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, one row per copy, sorted by training time.

    Rows that repeat an id and text share out the copies planned for them.
    """
    planned = (plan_mix(docs, **targets).groupBy("key_a", "key_b")
               .agg(F.collect_list("positions").alias("planned")))
    keys = dict(zip(("key_a", "key_b"), row_keys(), strict=True))
    columns = [F.col(f"doc.`{c}`") for c in docs.columns]
    nth = F.row_number().over(Window.partitionBy("key_a", "key_b").orderBy("key_a"))
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *keys.values())
            .withColumn("nth", nth).join(planned, ["key_a", "key_b"])
            .select("doc", F.explode(F.get("planned", F.col("nth") - 1)).alias("position"))
            .orderBy("position", "doc.doc_id").select(*columns))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all documents, with 150% of their words as the budget.

    One row per document with the words taken from it, repeats counted, sorted
    by the first training time; documents that are not taken come last.
    """
    return (plan_mix(read_documents(spark, source_dir))
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
            .select("doc_id", "source", "size", "source_size", "target", "taken", "positions"))

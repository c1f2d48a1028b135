"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b); a component is named by one of its nodes.

    In each pass every node moves to its smallest neighbour, and links shrink to
    the nodes moved to, until none joins two different nodes. Smallest
    neighbours are found by a plain aggregate, so a node with very many links
    is reduced before the shuffle.
    """
    spark = links.sparkSession
    links = materialize(links.where("a <> b").distinct(), spark, "links")
    both = links.select("a", "b").union(links.select("b", "a"))
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        moves = materialize(both.groupBy("a").agg(F.min("b").alias("b")).where("b < a")
                            .select(F.col("a").alias("old"), F.col("b").alias("new")), spark, "moves")
        labels = materialize(
            labels.join(moves, F.col("component") == F.col("old"), "left")
            .select("node", F.coalesce("new", "component").alias("component")), spark, "components")
        for end in ("a", "b"):
            links = (links.join(moves, F.col(end) == F.col("old"), "left")
                     .withColumn(end, F.coalesce("new", end)).select("a", "b"))
        links = materialize(links.where("a <> b").distinct(), spark, "links")
    return labels

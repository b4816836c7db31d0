"""Connected groups of a graph given as links, by joins and grouping alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.refresh import materialize


def components(links: DataFrame) -> DataFrame:
    """The connected group of every node in ``links`` (a, b): node, component (the group's smallest node).

    Each round hangs a node's larger neighbours, then the node and its smaller ones, on the smallest node among them.
    That keeps the groups, never adds links, and shortens a chain of n links in about log n rounds. Rounds end when
    every node hangs on a smallest one alone. Links may repeat, run both ways or lead from a node to itself; NULL
    ends and nodes without a link to another one are left out.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    while True:
        again = edges.groupBy("high").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("high")
        if again.unionByName(edges.select(F.col("low").alias("high")).join(edges, "high", "left_semi")).isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        outer = materialize(both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low").distinct())
        root = outer.groupBy("high").agg(F.min("low").alias("root"))
        inner = outer.join(root, "high").where("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = materialize(inner.unionByName(root.withColumnRenamed("root", "low")).distinct())

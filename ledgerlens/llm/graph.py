"""Connected components of a graph given as pairs, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import stored


def components(pairs: DataFrame) -> DataFrame:
    """The component of every node in ``pairs`` (a, b): row, class (its smallest node).

    Each step gives a node the smallest label among its neighbours and itself, then the label of its label,
    which halves the distance to go. Steps end when no label changes.
    """
    both = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both, "graph-edges")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("row"), F.least("a", "low").alias("class")), "graph-labels")
    while True:
        near = both.join(labels.select(F.col("row").alias("b"), "class"), "b").groupBy("a").agg(F.min("class").alias("low"))
        lower = stored(
            labels.join(near.withColumnRenamed("a", "row"), "row").select("row", F.col("class").alias("old"), F.least("class", "low").alias("class")),
            "graph-labels",
        )
        jump = lower.select(F.col("row").alias("class"), F.col("class").alias("next"))
        labels = stored(lower.join(jump, "class").select("row", "old", F.col("next").alias("class")), "graph-labels")
        if labels.where("old <> class").isEmpty():
            return labels.select("row", "class")
        labels = labels.select("row", "class")

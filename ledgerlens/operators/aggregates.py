"""Aggregates that Spark has no scalable built-in for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.refresh import materialize


def exact_median_by(df: DataFrame, keys: Sequence[str], value: str | Column, out: str) -> DataFrame:
    """Exact, interpolated median of ``value`` per group of ``keys``.

    Built from a value histogram rather than ``percentile``: rows are first
    counted per (group, value) with a map-side combine, so a group holding a
    third of all rows shuffles only its distinct values. A windowed running
    count over each group's sorted distinct values then finds the two middle
    ranks; the window sort spills to disk instead of holding the group in one
    hash map. For an even count the two middle values are averaged.
    NULL values are ignored, as ``median`` does.
    """
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    hist = (
        df.select(*keys, v.cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ordered = Window.partitionBy(*keys).orderBy("_v")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = hist.select(
        *keys,
        "_v",
        F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    return ranked.groupBy(*keys).agg(
        (
            (F.min(F.when(F.col("_cum") >= lo, F.col("_v"))) + F.min(F.when(F.col("_cum") >= hi, F.col("_v"))))
            / 2
        ).alias(out)
    )


def exact_median(df: DataFrame, values: Sequence[str], steps: int = 1000) -> DataFrame:
    """One row with the exact, interpolated median of each of ``values``, however many distinct ones there are.

    Values are counted, and the counts summed up by ranges of values: ``steps`` for each factor of e, so some ten
    thousand in all. A running total over the ranges finds those that hold the middle ranks, and only their values
    are put in order. So no task ever holds all distinct values. NULLs are ignored.
    """
    stacked = F.explode(F.array(*[F.struct(F.lit(v).alias("name"), F.col(v).cast("double").alias("value")) for v in values])).alias("v")
    counts = df.select(stacked).select("v.*").where(F.col("value").isNotNull()).groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.withColumn("near", F.floor(F.signum("value") * F.log1p(F.abs("value")) * steps)))
    upto = Window.partitionBy("name").orderBy("near")
    groups = counts.groupBy("name", "near").agg(F.sum("n").alias("n")).select(
        "name", "near", (F.sum("n").over(upto) - F.col("n")).alias("before"), F.sum("n").over(upto).alias("upto"), F.sum("n").over(Window.partitionBy("name")).alias("total")
    )
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = groups.where((F.col("before") < high) & (F.col("upto") >= low)).select("name", "near", "before", "total")
    ordered = Window.partitionBy("name", "near").orderBy("value")
    ranked = counts.join(F.broadcast(middle), ["name", "near"]).withColumn("upto", F.col("before") + F.sum("n").over(ordered))
    at = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("value")))
    medians = ranked.groupBy("name").agg(((at(low) + at(high)) / 2).alias("median"))
    return medians.agg(*[F.max(F.when(F.col("name") == v, F.col("median"))).alias(v) for v in values])


def discrete_quantile(score: Column, cumulative: Column, total: Column, pct: int) -> Column:
    """Smallest score whose cumulative count reaches ``pct`` percent of the total.

    Integer arithmetic (``cum * 100 >= total * pct``) keeps the threshold exact.
    Use inside ``agg`` over rows carrying a running count.
    """
    return F.min(F.when(cumulative * 100 >= total * pct, score))

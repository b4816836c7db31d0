"""Mixing sources to target weights without sorting the corpus.

Each document draws a fixed ticket, a hash of its id. Words are summed by source and ticket range; running
totals over these histograms give each source the ticket up to which documents are taken once more. Only the
range in which a budget ends is looked at again, in finer ranges. Budgets are nested: a larger one takes all
that a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import WORD, read_documents, stored
from ledgerlens.operators.joins import bounded_broadcast

#: A histogram has 2**12 ranges; three of them in turn tell 2**36 tickets apart.
_BITS, _LEVELS = 12, 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: float = 3.0) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share the sum of all sizes. No target
    exceeds ``cap`` times its source: the excess goes to the others by weight. That is one common level, found
    by adding up sources in the order in which they reach their caps.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(float(x)) for x in weights])[(F.row_number().over(by_name) - 1) % len(weights)]
    most = F.lit(cap) * F.col("source_size")
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .select("*", weight.alias("weight"), most.alias("most"))
        .select("*", (F.col("most") / F.col("weight")).alias("ratio"), F.sum("source_size").over(everything).alias("total"))
        .select("*", ((F.col("total") - capped) / open_weight).alias("level"))
        .select("source", "source_size", F.least("most", F.col("weight") * F.max("level").over(everything)).alias("target"))
    )


def budget_ends(sizes: DataFrame, budgets: DataFrame, nearest: bool) -> DataFrame:
    """Where each source's budget ends: source, ``rest`` (what is left of it), ``ticket_end``.

    ``budgets`` has source, rest, ticket_end (the first ticket to look at) and ``largest`` (longer documents
    are passed over). With ``nearest`` the last document may exceed the budget by half its size. A source
    without such documents is left out.
    """
    state, own = budgets, sizes.withColumnRenamed("source", "_source")
    keys = ("source", "rest", "ticket_end", "largest")
    for level in reversed(range(_LEVELS)):
        # Documents below ticket_end are counted in already; the budget ends within the next ``ranges`` ranges.
        width, ranges = 1 << (_BITS * level), 1 << _BITS
        ahead = F.col("ticket") - F.col("ticket_end")
        inside = (ahead >= 0) & (ahead < width * ranges) & (F.col("size") <= F.col("largest"))
        histogram = (
            own.join(bounded_broadcast(state, 100_000), F.col("source").eqNullSafe(F.col("_source")) & inside)
            .groupBy(*keys, F.floor(ahead / width).alias("step"))
            .agg(F.sum("size").alias("n"))
        )
        upto = F.sum("n").over(Window.partitionBy("source").orderBy("step"))
        fits = F.col("upto") - (F.col("n") / 2 if nearest and level == 0 else 0) <= F.col("rest")
        below, beyond = F.max(F.when(fits, F.col("upto"))), F.min(F.when(~fits, F.col("step")))
        state = stored(
            histogram.select("*", upto.alias("upto"))
            .groupBy(*keys)
            .agg(below.alias("below"), beyond.alias("beyond"))
            .select(
                "source",
                (F.col("rest") - F.coalesce("below", F.lit(0))).alias("rest"),
                (F.col("ticket_end") + width * F.coalesce("beyond", F.lit(ranges))).alias("ticket_end"),
                "largest",
            ),
            "mix-thresholds",
        )
    return state.select("source", "rest", "ticket_end")


def tickets_taken(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the rule for each source: all its documents are taken ``rounds`` times, and once more
    those with a ticket below ``first_end``, or below ``second_end`` and not longer than ``gap``, what the
    first threshold leaves of the budget."""
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = targets.select("*", rounds.alias("rounds"))
    rest = F.greatest(F.lit(0.0), F.col("target") - F.col("rounds") * F.col("source_size"))
    begin = targets.select("source", rest.alias("rest"), F.lit(0).cast("long").alias("ticket_end"), F.lit(float("inf")).alias("largest"))
    first = budget_ends(sizes, begin, nearest=False)
    second = budget_ends(sizes, first.withColumn("largest", F.col("rest")), nearest=True)
    everything = F.lit(1 << (_BITS * _LEVELS))
    for ends, names in ((first, ("gap", "first_end")), (second, ("_", "second_end"))):
        own = ends.toDF("_source", *names)
        targets = targets.join(own, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "_")
    # A budget without an end has room for all that is left.
    return targets.withColumns({end: F.coalesce(end, everything) for end in ("first_end", "second_end")})


def _size(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def _ticket(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id), 64 - _BITS * _LEVELS)


def with_copies(sized: DataFrame, taken: DataFrame, cap: float) -> DataFrame:
    """Join rows with ``_source``, ``size`` and ``ticket`` to their source's rule and say how often each is taken."""
    more = (F.col("ticket") < F.col("first_end")) | ((F.col("ticket") < F.col("second_end")) & (F.col("size") <= F.col("gap")))
    copies = F.least(F.col("rounds") + F.coalesce(more, F.lit(False)).cast("int"), F.ceil(F.lit(cap))).cast("int")
    joined = sized.join(bounded_broadcast(taken, 100_000), F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("copies", copies)


def mix_rules(sizes: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """For each source of ``sizes`` (source, size, ticket) its target and which documents reach it."""
    return tickets_taken(sizes, source_targets(sizes, weights, cap))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: float = 3.0) -> DataFrame:
    """How often each document goes into the mix: doc_id, source, size (words), source_size, target, copies.

    NULL texts have no words, NULL sources form one source. Documents with one doc_id draw the same ticket.
    Runs over the same rows agree.
    """
    sized = docs.select("doc_id", "source", _size(F.col("text")).alias("size"), _ticket(F.col("doc_id")).alias("ticket"))
    sized = stored(sized, "mix-sizes")
    rules = mix_rules(sized.select("source", "size", "ticket"), weights, cap)
    mixed = with_copies(sized.withColumnRenamed("source", "_source"), rules, cap)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: float = 3.0) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken. Texts are not shuffled."""
    sized = docs.select(
        F.struct("*").alias("row"), F.col("source").alias("_source"), _size(F.col("text")).alias("size"), _ticket(F.col("doc_id")).alias("ticket")
    )
    sizes = stored(sized.select(F.col("_source").alias("source"), "size", "ticket"), "mix-sizes")
    mixed = with_copies(sized, mix_rules(sizes, weights, cap), cap).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of the sources takes from each row of ``documents``."""
    mixed = mix(read_documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

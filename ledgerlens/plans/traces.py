"""Where money went: accounts reached through successive transfers, and accounts tied together by them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.operators.graph import components
from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.operators.refresh import materialize
from ledgerlens.plans.cohorts import welcome_transfers


def welcome_money_trace(ft_transfers: DataFrame, sources: Sequence[str] = K.FUNDING_ACCOUNTS) -> DataFrame:
    """Every account that native coins from ``sources`` can have reached, when at the earliest and by how few transfers.

    Money moves on only by a strictly later transfer. After round n each account has the earliest time at which n
    transfers or fewer can have brought it money, so the first round that reaches an account gives its ``hops``, and
    the last change its ``reached_at``. Only accounts whose time dropped in the last round are followed in the next;
    the rounds end when none did. An account that pays very many others is joined as one row.
    """
    native = ft_transfers.where((F.col("transfer_type") == "native") & (F.col("amount") > 0))
    moves = native.where(~F.col("to_address").isin(list(sources))).select("from_address", "to_address", "block_timestamp")
    from_source = F.col("from_address").isin(list(sources))
    first = moves.where(from_source).groupBy(F.col("to_address").alias("account")).agg(F.min("block_timestamp").alias("reached_at"))
    reached = materialize(first.withColumn("hops", F.lit(1)).withColumn("moved", F.lit(True)))
    # A transfer before the first payout can carry nothing of it.
    start = reached.agg(F.min("reached_at")).first()[0]
    if start is None:
        return reached.drop("moved")
    later = materialize(moves.where(~from_source & (F.col("block_timestamp") > F.lit(start).cast("timestamp_ntz"))).distinct())
    hops = 1
    while True:
        hops += 1
        front = reached.where("moved").select(F.col("account").alias("from_address"), "reached_at")
        onward = (
            later.join(bounded_broadcast(front), "from_address")
            .where(F.col("block_timestamp") > F.col("reached_at"))
            .groupBy(F.col("to_address").alias("account"))
            .agg(F.min("block_timestamp").alias("arrived"))
        )
        joined = reached.drop("moved").join(onward, "account", "full")
        moved = F.col("arrived").isNotNull() & (F.col("reached_at").isNull() | (F.col("arrived") < F.col("reached_at")))
        reached = materialize(
            joined.select("account", F.least("reached_at", "arrived").alias("reached_at"), F.coalesce("hops", F.lit(hops)).alias("hops"), moved.alias("moved"))
        )
        if reached.where("moved").isEmpty():
            return reached.drop("moved")


def welcome_wallet_clusters(ft_transfers: DataFrame, addr_labels: DataFrame) -> DataFrame:
    """Every welcome receiver with the group of receivers it is tied to by native transfers, directly or through others.

    Receivers that pass native coins among themselves probably belong to one person, so the number of clusters
    estimates how many people the welcome money reached. Exchange addresses, which many people share, are left out,
    and transfers with accounts that are no receivers tie nothing together.
    """
    shared = addr_labels.where(F.col("label_type") == "cex").select(F.col("address").alias("receiver")).distinct()
    funded = welcome_transfers(ft_transfers).groupBy("receiver").agg(F.sum("amount").alias("amount"))
    wallets = materialize(funded.join(shared, "receiver", "left_anti"))
    known = bounded_broadcast(wallets.select("receiver"))
    moves = ft_transfers.where((F.col("transfer_type") == "native") & (F.col("amount") > 0)).select(F.col("from_address").alias("a"), F.col("to_address").alias("b"))
    links = moves.join(known.withColumnRenamed("receiver", "a"), "a", "left_semi").join(known.withColumnRenamed("receiver", "b"), "b", "left_semi")
    groups = components(links).withColumnRenamed("node", "receiver")
    placed = wallets.join(groups, "receiver", "left").select("receiver", F.coalesce("component", "receiver").alias("cluster_id"), "amount")
    totals = placed.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"), F.sum("amount").alias("welcome_amount"))
    return placed.join(totals, "cluster_id").select("receiver", "cluster_id", "cluster_size", "welcome_amount")

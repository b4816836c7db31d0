"""The daily report over the whole network."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import utc_day
from ledgerlens.operators.refresh import materialize
from ledgerlens.plans.supply import calendar


def signer_activity(near_txs: DataFrame, days: int = 7) -> DataFrame:
    """Per day: transactions, distinct signers, signers seen for the first time, and ``change``.

    ``change`` is how many signers enter the last ``days`` days less how many leave them, so its running total is the
    number of distinct signers in them. A signer enters with a transaction and leaves ``days`` later, or at their next
    active day, when they enter again. So each active day of a signer counts twice, not once for every day it covers.
    """
    active = near_txs.groupBy("signer_id", utc_day("block_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n_tx"))
    own = Window.partitionBy("signer_id").orderBy("day")
    one, none = F.col("signer_id").isNotNull().cast("int"), F.lit(0)
    first = F.when(F.lag("day").over(own).isNull(), one).otherwise(none)
    spans = active.select("day", "n_tx", one.alias("one"), first.alias("first"), F.least(F.date_add("day", days), F.lead("day").over(own)).alias("leaves"))
    enter = F.struct("day", "n_tx", F.col("one").alias("active"), "first", F.col("one").alias("change"))
    leave = F.struct(F.col("leaves").alias("day"), none.cast("long").alias("n_tx"), none.alias("active"), none.alias("first"), (-F.col("one")).alias("change"))
    return spans.select(F.explode(F.array(enter, leave)).alias("e")).groupBy("e.day").agg(
        F.sum("e.n_tx").alias("n_tx"), F.sum("e.active").alias("active_signers"), F.sum("e.first").alias("new_signers"), F.sum("e.change").alias("change")
    )


def network_daily_report(
    near_txs: DataFrame, dex_trades: DataFrame, tx_fees: DataFrame, bridge_flows: DataFrame, exchange_flows: DataFrame, nft_sales: DataFrame, supply: DataFrame
) -> DataFrame:
    """One row per day of the network: users, transactions, fees, swaps, bridges, exchanges, NFT sales and USDq supply.

    The last five inputs are the daily tables of those subjects. Days run from the first to the last one with a
    transaction, none left out. What a day lacks is 0, but the supply keeps its latest value. The ordered window runs
    in one task, over one row per day.
    """
    signers = materialize(signer_activity(near_txs))
    first, last = signers.where("n_tx > 0").agg(F.min("day"), F.max("day")).first()
    if first is None:  # no transactions: an empty report
        days = signers.select("day")
    else:
        days = calendar(near_txs.sparkSession, first, last)
    swaps = dex_trades.groupBy(utc_day("block_timestamp").alias("day")).agg(F.sum(F.coalesce("amount_out_usd", "amount_in_usd")).alias("swap_usd"))
    series = [
        days,
        swaps,
        tx_fees.select("day", F.col("total").alias("total_fees")),
        bridge_flows.select("day", F.col("net_usd").alias("bridge_net_usd")),
        exchange_flows.select("day", F.col("net_usd").alias("exchange_net_usd")),
        nft_sales.select("day", F.col("total_price").alias("nft_volume")),
        supply.select("day", F.col("circulating").alias("usdq_supply")),
    ]
    stacked = signers
    for s in series:
        stacked = stacked.unionByName(s, allowMissingColumns=True)
    counts, sums = ["n_tx", "active_signers", "change", "new_signers"], ["total_fees", "swap_usd", "bridge_net_usd", "exchange_net_usd", "nft_volume"]
    daily = stacked.groupBy("day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in sums], F.max("usdq_supply").alias("usdq_supply")
    )
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    report = daily.select(
        "day", "n_tx", "active_signers", F.sum("change").over(upto).alias("active_signers_7d"), "new_signers", *sums,
        F.last("usdq_supply", ignorenulls=True).over(upto).alias("usdq_supply"),
    )
    return report.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))

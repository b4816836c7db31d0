"""Token supply: mints and burns, treasury flows, running circulation, bridged tokens."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.functions.scalar import coins, moment, sum_if, utc_day
from ledgerlens.plans.activity import successful_calls


def args_amount(args: str = "args"):
    """The top-level ``amount`` of a JSON args text as a raw decimal; NULL when unreadable."""
    return F.get_json_object(F.col(args), "$.amount").try_cast("decimal(38,0)")


def mint_burn_supply(
    near_actions: DataFrame,
    contract: str = K.USDQ,
    scale: float = K.USDQ_UNITS,
    mint_method: str = "ft_mint",
    burn_method: str = "ft_burn",
) -> DataFrame:
    """Daily minted and burned amounts from successful mint and burn calls; burns are negative."""
    calls = successful_calls(near_actions).where(
        (F.col("receiver_id") == contract) & F.col("method_name").isin(mint_method, burn_method)
    )
    amt = args_amount()
    daily = calls.select("block_timestamp", "method_name", amt.alias("amt")).groupBy(
        utc_day("block_timestamp").alias("day")
    ).agg(
        coins(sum_if(F.col("method_name") == mint_method, F.col("amt")), scale).alias("amount_mint"),
        (F.lit(0.0) - coins(sum_if(F.col("method_name") == burn_method, F.col("amt")), scale)).alias("amount_burn"),
    )
    return daily.select(
        "day",
        F.lit(contract).alias("token"),
        "amount_mint",
        "amount_burn",
        (F.col("amount_mint") + F.col("amount_burn")).alias("net_change"),
    )


def zero_address_supply(
    ft_transfers: DataFrame,
    contract: str = K.USDQ,
    zero: str = K.ZERO_ACCOUNT,
    treasury: str = K.USDQ_TREASURY,
) -> DataFrame:
    """Daily mints (from the zero account), burns (to it, negative) and treasury flows in one scan."""
    t = ft_transfers.where(F.col("contract_address") == contract)
    frm, to, amt = F.col("from_address"), F.col("to_address"), F.col("amount")
    mint = frm == zero
    burn = ~mint & (to == zero)
    daily = t.groupBy(utc_day("block_timestamp").alias("day")).agg(
        sum_if(mint, amt).cast("double").alias("amount_mint"),
        (F.lit(0.0) - sum_if(burn, amt)).alias("amount_burn"),
        sum_if(to == treasury, amt).cast("double").alias("treasury_inflow"),
        sum_if(frm == treasury, amt).cast("double").alias("treasury_outflow"),
    )
    return daily.select(
        "day",
        "amount_mint",
        "amount_burn",
        (F.col("amount_mint") + F.col("amount_burn")).alias("net_change"),
        "treasury_inflow",
        "treasury_outflow",
    )


def authorized_supply(
    near_actions: DataFrame,
    ft_transfers: DataFrame,
    minter: str = K.USDQ_MINTER,
    contract: str = K.USDQ,
    treasury: str = K.USDQ_TREASURY,
    scale: float = K.USDQ_UNITS,
) -> DataFrame:
    """Daily amounts issued by mint calls the minter signs, beside treasury flows.

    The two daily sources are stacked and summed per day instead of full-joined;
    days where all three measures are 0 are dropped.
    """
    minted = (
        successful_calls(near_actions)
        .where((F.col("receiver_id") == contract) & (F.col("method_name") == "ft_mint") & (F.col("signer_id") == minter))
        .groupBy(utc_day("block_timestamp").alias("day"))
        .agg(coins(F.coalesce(F.sum(args_amount()), F.lit(0)), scale).alias("authorized_amount"))
        .select("day", "authorized_amount", F.lit(0.0).alias("treasury_inflow"), F.lit(0.0).alias("treasury_outflow"))
    )
    t = ft_transfers.where(F.col("contract_address") == contract)
    flows = (
        t.where((F.col("to_address") == treasury) | (F.col("from_address") == treasury))
        .groupBy(utc_day("block_timestamp").alias("day"))
        .agg(
            sum_if(F.col("to_address") == treasury, F.col("amount")).cast("double").alias("treasury_inflow"),
            sum_if(F.col("from_address") == treasury, F.col("amount")).cast("double").alias("treasury_outflow"),
        )
        .select("day", F.lit(0.0).alias("authorized_amount"), "treasury_inflow", "treasury_outflow")
    )
    daily = minted.unionByName(flows).groupBy("day").agg(
        F.sum("authorized_amount").alias("authorized_amount"),
        F.sum("treasury_inflow").alias("treasury_inflow"),
        F.sum("treasury_outflow").alias("treasury_outflow"),
    )
    return daily.where(
        (F.col("authorized_amount") != 0) | (F.col("treasury_inflow") != 0) | (F.col("treasury_outflow") != 0)
    )


def circulating_supply(
    daily: DataFrame,
    issued: str = "net_change",
    inflow: str | None = "treasury_inflow",
    outflow: str | None = "treasury_outflow",
) -> DataFrame:
    """Running issuance less running treasury inflow plus running treasury outflow.

    The window is unpartitioned, so it runs in one task: it must only be fed a
    daily series (one row per day), never fact rows.
    """
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_in = F.sum(inflow).over(w) if inflow else F.lit(0.0)
    total_out = F.sum(outflow).over(w) if outflow else F.lit(0.0)
    out = daily.select(
        "day",
        F.sum(issued).over(w).alias("total_issued"),
        total_in.alias("total_treasury_in"),
        total_out.alias("total_treasury_out"),
    )
    return out.withColumn(
        "circulating", F.col("total_issued") - F.col("total_treasury_in") + F.col("total_treasury_out")
    )


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("day")
    )


def fill_calendar(
    series: DataFrame,
    value: str,
    start: dt.date,
    end: dt.date,
    seed: bool = False,
) -> DataFrame:
    """Each calendar day in range with the latest value on or before it.

    By default only values inside the range count, so leading days before the
    first value stay NULL; with ``seed`` the latest value before ``start``
    carries into the range too. The calendar and the series are both one row
    per day, so the join and the ordered window are small.
    """
    spark = series.sparkSession
    days = calendar(spark, start, end)
    inside = series.where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end))).select("day", F.col(value).alias("_v"))
    if seed:
        before = series.where((F.col("day") < F.lit(start)) & F.col(value).isNotNull())
        prior = before.agg(F.max_by(F.col(value), F.col("day")).alias("_v")).select(
            F.date_sub(F.lit(start), 1).alias("day"), "_v"
        )
        days = days.unionByName(prior.select("day"))
        inside = inside.unionByName(prior)
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.join(inside, "day", "left").select("day", F.last("_v", ignorenulls=True).over(w).alias("value"))
    return filled.where(F.col("day") >= F.lit(start))


def bridged_circulation(bridge_moves: DataFrame) -> DataFrame:
    """Daily net bridge flow per token and its running total (which may go negative)."""
    d = F.col("direction")
    daily = (
        bridge_moves.where(F.col("succeeded"))
        .groupBy(utc_day("block_timestamp").alias("day"), "token_address", "symbol")
        .agg((sum_if(d == "inbound", F.col("amount")) - sum_if(d == "outbound", F.col("amount"))).cast("double").alias("daily_net_flow"))
    )
    w = Window.partitionBy("token_address", "symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("total_circulation", F.sum("daily_net_flow").over(w))


def listed_tokens(spark: SparkSession, tokens: Sequence[tuple[str, str]] = K.LISTED_TOKENS) -> DataFrame:
    return spark.createDataFrame(list(tokens), "contract_address string, token_name string")


def token_transfer_summary(ft_transfers: DataFrame, tokens: Sequence[tuple[str, str]] = K.LISTED_TOKENS) -> DataFrame:
    """First transfer time, first block and row count per listed token."""
    spark = ft_transfers.sparkSession
    contracts = [c for c, _ in tokens]
    agg = (
        ft_transfers.where(F.col("contract_address").isin(contracts))
        .groupBy("contract_address")
        .agg(
            F.min("block_timestamp").alias("first_transfer"),
            F.min("block_id").alias("first_block_id"),
            F.count(F.lit(1)).alias("total_transfers"),
        )
    )
    return agg.join(F.broadcast(listed_tokens(spark, tokens)), "contract_address").select(
        "contract_address", "token_name", "first_transfer", "first_block_id", "total_transfers"
    )


def first_transfer_rows(
    ft_transfers: DataFrame,
    tokens: Sequence[tuple[str, str]] = K.LISTED_TOKENS,
    before: dt.datetime = dt.datetime(2024, 7, 1),
) -> DataFrame:
    """The whole earliest transfer row per listed token before ``before``.

    ``min`` over a struct ordered (time, hash, from, to, amount, ...) picks the
    first row with a total tie order, and combines map-side like any min.
    """
    contracts = [c for c, _ in tokens]
    order = ["block_timestamp", "tx_hash", "from_address", "to_address", "amount", "block_id", "symbol", "amount_usd"]
    first = (
        ft_transfers.where(F.col("contract_address").isin(contracts) & (F.col("block_timestamp") < moment(before)))
        .groupBy("contract_address")
        .agg(F.min(F.struct(*order)).alias("r"))
    )
    return first.select(
        "contract_address",
        "r.tx_hash",
        "r.block_id",
        "r.block_timestamp",
        "r.from_address",
        "r.to_address",
        "r.symbol",
        "r.amount",
        "r.amount_usd",
    )


def bridge_activity_extract(bridge_moves: DataFrame, tokens: Sequence[str] = K.BRIDGED_STABLECOINS) -> DataFrame:
    """Successful bridge rows of listed tokens; a missing source reads 'mint', a missing destination 'burn'."""
    return bridge_moves.where(F.col("succeeded") & F.col("token_address").isin(list(tokens))).select(
        "tx_hash",
        "block_timestamp",
        "platform",
        "token_address",
        "symbol",
        "direction",
        F.coalesce("source_chain", F.lit("mint")).alias("source_chain"),
        F.coalesce("destination_chain", F.lit("burn")).alias("destination_chain"),
        "amount",
        "amount_usd",
    )


def contract_call_extract(
    near_actions: DataFrame,
    contracts: Sequence[str] = K.BRIDGED_STABLECOINS,
    start: dt.datetime = dt.datetime(2024, 3, 1),
    end: dt.datetime = dt.datetime(2024, 6, 29, 23, 59, 59, 999999),
) -> DataFrame:
    """Successful calls from or to listed contracts with ``start <= time <= end``."""
    listed = list(contracts)
    return (
        successful_calls(near_actions)
        .where(F.col("block_timestamp").between(moment(start), moment(end)))
        .where(F.col("predecessor_id").isin(listed) | F.col("receiver_id").isin(listed))
        .select("action_id", "tx_hash", "block_timestamp", "predecessor_id", "receiver_id", "method_name", "args", "deposit")
    )

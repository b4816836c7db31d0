"""Bridge and exchange flows in USD."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.functions.scalar import hour_start, sum_if, utc_day
from ledgerlens.operators.joins import bounded_broadcast, label_lookup


def bridge_flows_by_chain(bridge_moves: DataFrame) -> DataFrame:
    """Daily successful, priced bridge volume per counterparty chain.

    The counterparty is the source chain of inbound rows and the destination
    chain otherwise; chains that are NULL or contain 'null' in any case drop.
    The total includes rows without a direction, the net does not.
    """
    d = F.col("direction")
    other = F.when(d == "inbound", F.col("source_chain")).otherwise(F.col("destination_chain"))
    rows = (
        bridge_moves.where(F.col("succeeded") & F.col("amount_usd").isNotNull())
        .select("block_timestamp", "direction", "amount_usd", other.alias("other_chain"))
        .where(F.col("other_chain").isNotNull() & ~F.col("other_chain").ilike("%null%"))
    )
    daily = rows.groupBy(utc_day("block_timestamp").alias("day"), "other_chain").agg(
        sum_if(d == "inbound", F.col("amount_usd")).cast("double").alias("inbound_usd"),
        sum_if(d == "outbound", F.col("amount_usd")).cast("double").alias("outbound_usd"),
        F.sum("amount_usd").alias("total_volume_usd"),
    )
    return daily.withColumn("net_flow_usd", F.col("inbound_usd") - F.col("outbound_usd"))


def bridge_prices(
    hourly_prices: DataFrame,
    chains: Sequence[str] = K.PRICE_CHAINS,
    non_native: Sequence[str] = K.PRICED_NON_NATIVE,
) -> DataFrame:
    """One price per hour and symbol (the smallest) from the listed chains' native and listed tokens."""
    return (
        hourly_prices.where(
            F.col("blockchain").isin(list(chains)) & (F.col("is_native") | F.col("symbol").isin(list(non_native)))
        )
        .groupBy("hour", "symbol")
        .agg(F.min("price").alias("price"))
    )


def bridge_flows_by_platform(
    bridge_moves: DataFrame,
    hourly_prices: DataFrame,
    repriced_platform: str = K.REPRICED_PLATFORM,
    repriced_symbols: Sequence[str] = K.REPRICED_SYMBOLS,
    aliases: Sequence[tuple[str, str]] = K.SYMBOL_ALIASES,
    excluded_platform: str = K.EXCLUDED_BRIDGE_PLATFORM,
) -> DataFrame:
    """Daily successful bridge volume in USD per platform, one platform revalued at hourly prices.

    Revalued rows join the price of their hour and (aliased) symbol and drop
    when unpriced; all other rows use their reported USD with NULL as 0. The
    price side is one row per hour and symbol, so the join cannot multiply.
    """
    moves = bridge_moves.where(F.col("succeeded") & (F.col("platform") != excluded_platform))
    repriced = (F.col("platform") == repriced_platform) & F.col("symbol").isin(list(repriced_symbols))
    alias = F.col("symbol")
    for src, dst in reversed(aliases):
        alias = F.when(F.col("symbol") == src, F.lit(dst)).otherwise(alias)
    priced = (
        moves.where(repriced)
        .select("block_timestamp", "platform", "direction", "amount", hour_start("block_timestamp").alias("hour"), alias.alias("price_symbol"))
    )
    prices = bounded_broadcast(bridge_prices(hourly_prices).withColumnRenamed("symbol", "price_symbol"))
    valued = priced.join(prices, ["hour", "price_symbol"]).select(
        "block_timestamp", "platform", "direction", (F.col("amount") * F.col("price")).alias("usd")
    )
    reported = moves.where(~repriced).select(
        "block_timestamp", "platform", "direction", F.coalesce("amount_usd", F.lit(0.0)).alias("usd")
    )
    d = F.col("direction")
    daily = valued.unionByName(reported).groupBy(utc_day("block_timestamp").alias("day"), "platform").agg(
        sum_if(d == "inbound", F.col("usd")).cast("double").alias("inbound_usd"),
        sum_if(d == "outbound", F.col("usd")).cast("double").alias("outbound_usd"),
        F.sum("usd").alias("total_usd"),
    )
    return daily.withColumn("net_usd", F.col("inbound_usd") - F.col("outbound_usd"))


def exchange_names(labels: DataFrame, label_type: str = "cex", unknown: str = "Unknown") -> DataFrame:
    """Exchange address to name: project name ('Unknown' when NULL), smallest if several."""
    return label_lookup(
        labels,
        F.coalesce(F.col("project_name"), F.lit(unknown)),
        where=F.col("label_type") == label_type,
        out_address="address",
        out_name="exchange_name",
    )


def exchange_legs(ft_transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Transfers with exactly one exchange end, tagged inbound or outbound with the exchange's name.

    Both ends are looked up in one broadcast label table. Transfers from
    'system' and exchange-to-exchange transfers drop.
    """
    names = bounded_broadcast(exchange_names(labels))
    to_n = names.select(F.col("address").alias("_to"), F.col("exchange_name").alias("_to_name"))
    from_n = names.select(F.col("address").alias("_from"), F.col("exchange_name").alias("_from_name"))
    t = ft_transfers.where(F.col("from_address") != "system")
    t = t.join(to_n, t["to_address"] == to_n["_to"], "left").join(from_n, t["from_address"] == from_n["_from"], "left")
    inbound = F.col("_to_name").isNotNull() & F.col("_from_name").isNull()
    outbound = F.col("_from_name").isNotNull() & F.col("_to_name").isNull()
    return t.where(inbound | outbound).select(
        "block_timestamp",
        "contract_address",
        "symbol",
        "amount",
        F.coalesce("amount_usd", F.lit(0.0)).alias("usd"),
        inbound.alias("inbound"),
        F.when(inbound, F.col("_to_name")).otherwise(F.col("_from_name")).alias("exchange_name"),
    )


def exchange_flows(ft_transfers: DataFrame, labels: DataFrame, by_token: bool = False) -> DataFrame:
    """Daily USD (and, by token, amount) flows into and out of exchanges, rounded half up."""
    legs = exchange_legs(ft_transfers, labels)
    keys = [utc_day("block_timestamp").alias("day"), "exchange_name"]
    measures = [
        sum_if(F.col("inbound"), F.col("usd")).cast("double").alias("_in_usd"),
        sum_if(~F.col("inbound"), F.col("usd")).cast("double").alias("_out_usd"),
    ]
    if by_token:
        legs = legs.where(F.col("symbol").isNotNull())
        keys += ["contract_address", "symbol"]
        measures += [
            sum_if(F.col("inbound"), F.col("amount")).cast("double").alias("_in_amt"),
            sum_if(~F.col("inbound"), F.col("amount")).cast("double").alias("_out_amt"),
        ]
    daily = legs.groupBy(*keys).agg(*measures)
    cols = [F.col("day"), F.col("exchange_name")]
    if by_token:
        cols += [
            F.col("contract_address"),
            F.col("symbol"),
            F.round("_in_amt", 8).alias("inbound_amount"),
            F.round("_out_amt", 8).alias("outbound_amount"),
            F.round(F.col("_in_amt") - F.col("_out_amt"), 8).alias("net_amount"),
            F.round(F.col("_in_amt") + F.col("_out_amt"), 8).alias("total_amount"),
        ]
    cols += [
        F.round("_in_usd", 2).alias("inbound_usd"),
        F.round("_out_usd", 2).alias("outbound_usd"),
        F.round(F.col("_in_usd") - F.col("_out_usd"), 2).alias("net_usd"),
        F.round(F.col("_in_usd") + F.col("_out_usd"), 2).alias("total_usd"),
    ]
    return daily.select(*cols)

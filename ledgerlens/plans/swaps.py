"""SVM DEX swaps rebuilt from transaction logs, instructions and token transfers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.functions.scalar import first_element, hour_start, moment
from ledgerlens.operators.joins import bounded_broadcast


def dex_programs(labels: DataFrame, blockchain: str = "eclipse") -> DataFrame:
    """DEX program id (lower-cased, since labels may lower-case SVM ids) to its smallest name."""
    return (
        labels.where((F.col("label_type") == "dex") & (F.col("blockchain") == blockchain))
        .groupBy(F.lower("address").alias("_pid"))
        .agg(F.min("address_name").alias("dex_name"))
    )


def token_list(hourly_prices: DataFrame, blockchain: str = "eclipse") -> DataFrame:
    """Mint to symbol for the chain's priced tokens (smallest symbol per mint)."""
    return (
        hourly_prices.where(F.col("blockchain") == blockchain)
        .groupBy(F.col("token_address").alias("mint"))
        .agg(F.min("symbol").alias("symbol"))
    )


def hourly_token_prices(hourly_prices: DataFrame, blockchain: str = "eclipse") -> DataFrame:
    """One price per hour and mint (the smallest when a second row exists)."""
    return (
        hourly_prices.where(F.col("blockchain") == blockchain)
        .groupBy("hour", F.col("token_address").alias("mint"))
        .agg(F.min("price").alias("price"))
    )


def swap_transactions(
    svm_txs: DataFrame,
    labels: DataFrame,
    since: dt.datetime | None = None,
    succeeded_only: bool = False,
    instructions: Sequence[str] = K.SWAP_INSTRUCTIONS,
) -> DataFrame:
    """Transactions that log a swap instruction and call a labelled DEX.

    One row per transaction with its swapper (fee payer) and one DEX, the
    alphabetically first it calls, so legs are never repeated per DEX.
    """
    marks = [K.SWAP_LOG_PREFIX + name for name in instructions]
    txs = svm_txs
    if since is not None:
        txs = txs.where(F.col("block_timestamp") >= moment(since))
    if succeeded_only:
        txs = txs.where(F.col("succeeded"))
    txs = txs.where(F.exists("log_messages", lambda m: m.isin(marks)))
    called = txs.select(
        "tx_id",
        "block_timestamp",
        first_element("signers").alias("swapper"),
        F.explode(F.array_distinct(F.transform("instructions", lambda i: F.lower(i["program_id"])))).alias("_pid"),
    )
    dexes = bounded_broadcast(dex_programs(labels))
    return (
        called.join(dexes, "_pid")
        .groupBy("tx_id", "block_timestamp", "swapper")
        .agg(F.min("dex_name").alias("platform"))
    )


def swap_legs(
    swaps: DataFrame,
    svm_transfers: DataFrame,
    hourly_prices: DataFrame,
    default_decimals: int | None = None,
    since: dt.datetime | None = None,
) -> DataFrame:
    """Out and in legs of each outer instruction of the swap transactions, valued in USD.

    Per (transaction, outer instruction), the transfer at inner position 0 is
    the out leg and the last one is the in leg (a lone transfer is both). Exact
    repeated transfer rows are removed first.

    The transfers meet the swap list in one join on ``tx_id``, which also
    carries the swapper and DEX along; the repeat removal and a window over
    (transaction, instruction) then reuse that partitioning, so the transfers
    are scanned once and the swap list is read once. The window ranks the
    transfers from the last position down (a NULL position ranks below any
    real one) and each kept row is exploded into the legs it stands for.
    """
    t = svm_transfers
    if since is not None:
        t = t.where(F.col("block_timestamp") >= moment(since))
    t = (
        t.select("tx_id", "index", "inner_index", "mint", "amount", "decimal", "tx_from", "tx_to")
        .join(swaps.select("tx_id", "block_timestamp", "swapper", "platform"), "tx_id")
        .distinct()
    )
    order = [F.col(c).desc_nulls_last() for c in ("inner_index", "mint", "amount", "decimal", "tx_from", "tx_to")]
    ranked = t.withColumn("_rank", F.row_number().over(Window.partitionBy("tx_id", "index").orderBy(*order)))
    is_out, is_last = F.col("inner_index") == 0, F.col("_rank") == 1
    legs = ranked.where(is_out | is_last).select(
        "tx_id", "block_timestamp", "swapper", "platform", "mint", "amount", "decimal",
        F.explode(F.array_compact(F.array(F.when(is_out, F.lit("out")), F.when(is_last, F.lit("in"))))).alias("leg"),
    )
    decimals = F.col("decimal") if default_decimals is None else F.coalesce("decimal", F.lit(default_decimals))
    legs = legs.select(
        "tx_id",
        "block_timestamp",
        "swapper",
        "platform",
        "leg",
        "mint",
        (F.col("amount").cast("double") / F.pow(F.lit(10.0), decimals)).alias("swap_amount"),
        hour_start("block_timestamp").alias("hour"),
    )
    tokens = bounded_broadcast(token_list(hourly_prices))
    prices = bounded_broadcast(hourly_token_prices(hourly_prices))
    return (
        legs.join(tokens, "mint", "left")
        .join(prices, ["hour", "mint"], "left")
        .select(
            "tx_id", "block_timestamp", "swapper", "platform", "leg", "mint", "symbol", "swap_amount",
            (F.col("swap_amount") * F.col("price")).alias("amount_usd"),
        )
    )


def fold_swaps(legs: DataFrame) -> DataFrame:
    """One row per swap transaction: summed amounts and first text values per side."""
    o, i = F.col("leg") == "out", F.col("leg") == "in"
    return legs.groupBy("tx_id", "block_timestamp", "swapper", "platform").agg(
        F.min(F.when(o, F.col("mint"))).alias("mint_out"),
        F.min(F.when(o, F.col("symbol"))).alias("symbol_out"),
        F.sum(F.when(o, F.col("swap_amount"))).alias("amount_out"),
        F.sum(F.when(o, F.col("amount_usd"))).alias("amount_out_usd"),
        F.min(F.when(i, F.col("mint"))).alias("mint_in"),
        F.min(F.when(i, F.col("symbol"))).alias("symbol_in"),
        F.sum(F.when(i, F.col("swap_amount"))).alias("amount_in"),
        F.sum(F.when(i, F.col("amount_usd"))).alias("amount_in_usd"),
    )


def reconstruct_swaps(
    svm_txs: DataFrame,
    svm_transfers: DataFrame,
    labels: DataFrame,
    hourly_prices: DataFrame,
    since: dt.datetime | None = None,
) -> DataFrame:
    """Swaps per transaction: swapper, DEX, and mint, symbol, amount and USD of each side."""
    swaps = swap_transactions(svm_txs, labels, since=since)
    legs = swap_legs(swaps, svm_transfers, hourly_prices, since=since)
    return fold_swaps(legs).select(
        "tx_id", "block_timestamp", "swapper", "platform",
        "mint_out", "symbol_out", "amount_out", "amount_out_usd",
        "mint_in", "symbol_in", "amount_in", "amount_in_usd",
    )


def dex_stats(
    svm_txs: DataFrame,
    svm_transfers: DataFrame,
    labels: DataFrame,
    hourly_prices: DataFrame,
    as_of: dt.date = dt.date(2024, 6, 30),
    days: int = 1000,
    default_decimals: int = 9,
) -> DataFrame:
    """Per DEX over the last ``days`` days of successful swaps: swappers, swap transactions, USD.

    A swap is worth its out-side USD, else its in-side USD.
    """
    since = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    swaps = swap_transactions(svm_txs, labels, since=since, succeeded_only=True)
    legs = swap_legs(swaps, svm_transfers, hourly_prices, default_decimals=default_decimals, since=since)
    folded = fold_swaps(legs)
    return folded.groupBy(F.col("platform").alias("dex_name")).agg(
        F.count_distinct("swapper").alias("swappers"),
        F.count_distinct("tx_id").alias("swap_txs"),
        F.sum(F.coalesce("amount_out_usd", "amount_in_usd")).alias("amount_usd"),
    )

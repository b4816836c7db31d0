"""Fees: daily fee sums, the SVM fee matrix, priority fees and per-program attribution."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.functions.base58 import data_hex, opcode
from ledgerlens.functions.scalar import coins, first_element, literal_lookup, moment, sum_if, utc_day
from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.operators.refresh import materialize
from ledgerlens.plans.activity import is_vote


def daily_scaled_sum(df: DataFrame, amount: str, scale: float, where: Column | None = None) -> DataFrame:
    """Daily exact sum of a raw amount, divided once by ``scale``."""
    if where is not None:
        df = df.where(where)
    return df.groupBy(utc_day("block_timestamp").alias("day")).agg(coins(F.sum(amount), scale).alias("total"))


def daily_tx_fees(near_txs: DataFrame) -> DataFrame:
    """Daily NEAR transaction fees in coins, failed transactions included."""
    return daily_scaled_sum(near_txs, "fee", K.YOCTO_PER_COIN)


def daily_storage_deposits(near_actions: DataFrame) -> DataFrame:
    """Daily coins attached to successful ``storage_deposit`` calls."""
    cond = (F.col("action_name") == "FunctionCall") & (F.col("method_name") == "storage_deposit") & F.col("succeeded")
    return daily_scaled_sum(near_actions, "deposit", K.YOCTO_PER_COIN, cond)


def relay_daily_fees(near_txs: DataFrame, relay: str = K.STRIDE_RELAY) -> DataFrame:
    """Daily fees paid by one relay account."""
    return daily_scaled_sum(near_txs, "fee", K.YOCTO_PER_COIN, F.col("signer_id") == relay)


def fee_matrix(
    svm_txs: DataFrame,
    budget_program: str = K.BUDGET_PROGRAM,
    vote_cost: float = K.VOTE_COST,
) -> DataFrame:
    """Daily fees split by the first instruction: budget program or not, data starting with '3' or not.

    Vote fees are the day's vote transactions times a fixed cost. One scan and
    one aggregate; transaction ids are unique, so votes are counted as rows.
    """
    i0 = first_element("instructions")
    budget = F.coalesce(i0["program_id"] == budget_program, F.lit(False))
    three = F.coalesce(i0["data"].startswith("3"), F.lit(False))
    fee = F.col("fee")
    return svm_txs.groupBy(utc_day("block_timestamp").alias("day")).agg(
        coins(sum_if(budget & three, fee), K.LAMPORTS_PER_COIN).alias("budget_three_fees"),
        coins(sum_if(budget & ~three, fee), K.LAMPORTS_PER_COIN).alias("budget_other_fees"),
        coins(sum_if(~budget & three, fee), K.LAMPORTS_PER_COIN).alias("other_three_fees"),
        coins(sum_if(~budget & ~three, fee), K.LAMPORTS_PER_COIN).alias("other_other_fees"),
        (F.count_if(is_vote()) * F.lit(vote_cost)).alias("vote_fees"),
    )


def budget_opcode_tags(svm_instrs: DataFrame, budget_program: str = K.BUDGET_PROGRAM) -> DataFrame:
    """Each compute budget instruction with its first character, decoded hex and opcode.

    The program filter runs first, so only budget rows are decoded.
    """
    budget = svm_instrs.where(F.col("program_id") == budget_program).select(
        "tx_id", "block_timestamp", "index", "inner_index", "data"
    )
    tagged = budget.select(
        "tx_id", "block_timestamp", "index", "inner_index",
        F.substring("data", 1, 1).alias("first_char"),
        data_hex("data").alias("data_hex"),
    )
    return tagged.withColumn("opcode", opcode(F.col("data_hex")))


def priority_fee_tx_listing(svm_txs: DataFrame, floor: int = 100_000, budget_program: str = K.BUDGET_PROGRAM) -> DataFrame:
    """Transactions above a fee floor whose first instruction calls the budget program."""
    i0 = first_element("instructions")
    return svm_txs.where((F.col("fee") > floor) & (i0["program_id"] == budget_program)).select(
        "tx_id",
        "block_timestamp",
        coins("fee", K.LAMPORTS_PER_COIN).alias("fee"),
        i0["data"].alias("first_data"),
    )


def priority_counts(svm_instrs: DataFrame, outer_only: bool = False) -> DataFrame:
    """Per transaction, how many of its budget instructions set a priority fee (opcode 03)."""
    tags = budget_opcode_tags(svm_instrs)
    if outer_only:
        tags = tags.where(F.col("inner_index").isNull())
    return tags.where(F.col("opcode") == "03").groupBy("tx_id").agg(F.count(F.lit(1)).alias("n_priority"))


def _day_window(as_of: dt.date, days: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    return start, dt.datetime.combine(as_of, dt.time())


def priority_fee_split(
    svm_txs: DataFrame,
    svm_instrs: DataFrame,
    as_of: dt.date = dt.date(2024, 6, 30),
    days: int = 7,
    vote_cost: float = K.VOTE_COST,
) -> DataFrame:
    """Daily vote, base and priority fees over the ``days`` full days before ``as_of``.

    A transaction is priority when any of its budget instructions has opcode 03;
    its whole fee then counts as priority. Both inputs are cut to the window on
    their raw timestamps, so the bound reaches both scans.
    """
    start, end = _day_window(as_of, days)
    in_window = (F.col("block_timestamp") >= moment(start)) & (F.col("block_timestamp") < moment(end))
    txs = svm_txs.where(in_window).select("tx_id", "block_timestamp", "fee", is_vote().alias("vote"))
    flags = priority_counts(svm_instrs.where(in_window)).select("tx_id", F.lit(True).alias("priority"))
    joined = txs.join(flags, "tx_id", "left").withColumn("priority", F.coalesce("priority", F.lit(False)))
    daily = joined.groupBy(utc_day("block_timestamp").alias("day")).agg(
        coins(F.sum("fee"), K.LAMPORTS_PER_COIN).alias("tx_fees"),
        (F.count_if(F.col("vote")) * F.lit(vote_cost)).alias("vote_fees"),
        coins(sum_if(~F.col("priority"), F.col("fee")), K.LAMPORTS_PER_COIN).alias("base_fees"),
        coins(sum_if(F.col("priority"), F.col("fee")), K.LAMPORTS_PER_COIN).alias("priority_fees"),
    )
    return daily.select(
        "day",
        "tx_fees",
        "vote_fees",
        "base_fees",
        "priority_fees",
        (F.col("tx_fees") - F.col("vote_fees")).alias("non_vote_fees"),
        (F.try_divide(F.col("priority_fees"), F.col("tx_fees")) * 100).alias("priority_fee_pct"),
    )


def program_fee_attribution(
    svm_txs: DataFrame,
    svm_instrs: DataFrame,
    since: dt.datetime = dt.datetime(2024, 6, 28),
    k: int = 500,
    excluded: tuple[str, ...] = K.SYSTEM_PROGRAMS,
    bridge_program: str = K.BRIDGE_PROGRAM,
    bridge_alias: str = "bridge-callers",
    renames: Mapping[str, str] | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Top ``k`` programs by attributed fees since ``since``.

    Each transaction's fee and compute units are split evenly over all its
    outer instructions (system ones included in the count); each non-system
    outer instruction receives one share. The shares come from exploding the
    transaction's own instruction list, so no join with the instruction table
    is needed for them. A transaction is priority when exactly one of its outer
    budget instructions has opcode 03. Programs that ever called the bridge as an
    inner instruction share one name. The bridge is the address that ``labels``
    call the canonical bridge, in any casing, or ``bridge_program`` without
    labels. ``renames`` gives chosen ids a display
    name of their own, ahead of that rule.
    """
    txs = svm_txs.where(F.col("block_timestamp") >= moment(since))
    instrs = svm_instrs.where(F.col("block_timestamp") >= moment(since))
    flags = priority_counts(instrs, outer_only=True)
    bridge = F.lower("program_id") == bridge_program.lower()
    inner = svm_instrs.where(F.col("inner_index").isNotNull())
    if labels is None:
        calls = inner.where(bridge)
    else:
        named = labels.where(F.col("address_name") == K.BRIDGE_LABEL).select(F.lower("address").alias("_bridge")).distinct()
        calls = inner.join(bounded_broadcast(named), F.lower("program_id") == F.col("_bridge"), "left_semi")
    # Computed once from the instructions, then size-checked and broadcast.
    callers = bounded_broadcast(
        materialize(
            calls.select(F.col("outer_program_id").alias("_caller")).distinct()
        )
    )
    per_tx = (
        txs.select(
            "tx_id",
            "fee",
            "units_consumed",
            F.size("instructions").alias("n"),
            F.col("instructions.program_id").alias("programs"),
        )
        .where(F.col("n") > 0)
        .join(flags, "tx_id", "left")
        .select(
            "tx_id",
            (F.col("fee").cast("double") / F.lit(K.LAMPORTS_PER_COIN) / F.col("n")).alias("fee_share"),
            (F.col("units_consumed") / F.col("n")).alias("unit_share"),
            (F.coalesce("n_priority", F.lit(0)) == 1).alias("priority"),
            F.explode("programs").alias("program_id"),
        )
        .where(~F.col("program_id").isin(list(excluded)))
    )
    named = per_tx.join(callers, per_tx["program_id"] == callers["_caller"], "left").select(
        "tx_id",
        "fee_share",
        "unit_share",
        "priority",
        F.coalesce(
            literal_lookup(F.col("program_id"), renames or {}),
            F.when(F.col("_caller").isNotNull(), F.lit(bridge_alias)),
            F.col("program_id"),
        ).alias("program"),
    )
    agg = named.groupBy("program").agg(
        F.coalesce(F.sum(F.when(~F.col("priority"), F.col("fee_share"))), F.lit(0.0)).alias("base_fees"),
        F.coalesce(F.sum(F.when(F.col("priority"), F.col("fee_share"))), F.lit(0.0)).alias("priority_fees"),
        F.round(F.sum("unit_share")).cast("bigint").alias("units_consumed"),
        F.count_distinct("tx_id").alias("total_txs"),
        F.count_distinct(F.when(~F.col("priority"), F.col("tx_id"))).alias("base_txs"),
        F.count_distinct(F.when(F.col("priority"), F.col("tx_id"))).alias("priority_txs"),
    )
    return agg.orderBy((F.col("base_fees") + F.col("priority_fees")).desc(), F.col("program").asc()).limit(k)

"""Network and application activity: active accounts, program usage, deploys, projects."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.functions.scalar import (
    moment,
    coins,
    ends_with_any,
    literal_lookup,
    first_element,
    period_start,
    short_id,
    starts_with_any,
    utc_day,
)
from ledgerlens.operators.aggregates import exact_median
from ledgerlens.operators.joins import bounded_broadcast, label_lookup
from ledgerlens.operators.refresh import materialize


def is_vote(instructions: str = "instructions", vote_program: str = K.VOTE_PROGRAM) -> Column:
    """A transaction is a vote when any of its instructions calls the vote program."""
    return F.exists(F.col(instructions), lambda i: i["program_id"] == vote_program)


def active_accounts(df: DataFrame, account: Column, period: str, time_col: str = "block_timestamp") -> DataFrame:
    """Distinct accounts per day, week or month; NULL accounts are not counted.

    The distinct count shuffles on (period, account), so a busy period is spread
    over many tasks; a month's count is computed from its rows, never by adding
    daily counts.
    """
    return (
        df.select(period_start(time_col, period).alias(period), account.alias("_account"))
        .groupBy(period)
        .agg(F.count_distinct("_account").alias("n_accounts"))
    )


def daily_active_signers(svm_txs: DataFrame) -> DataFrame:
    """Distinct fee payers (first signer) per day, failed and vote transactions included."""
    return active_accounts(svm_txs, first_element("signers"), "day")


def daily_signers(near_txs: DataFrame) -> DataFrame:
    """The signers of each day, once each. Lists of days merge into exact counts of longer periods; counts don't."""
    return near_txs.select(utc_day("block_timestamp").alias("day"), "signer_id").distinct()


def monthly_active_signers(signed: DataFrame, time_col: str = "block_timestamp") -> DataFrame:
    """Distinct signers per calendar month, from transactions or from the signers of each day."""
    return active_accounts(signed, F.col("signer_id"), "month", time_col)


def app_daily_activity(svm_instrs: DataFrame, program: str = K.DEFAULT_APP_PROGRAM) -> DataFrame:
    """Daily distinct transactions and signers over one program's successful instructions."""
    return (
        svm_instrs.where((F.col("program_id") == program) & F.col("succeeded"))
        .groupBy(utc_day("block_timestamp").alias("day"))
        .agg(F.count_distinct("tx_id").alias("tx_count"), F.count_distinct("signer").alias("user_count"))
    )


def daily_tx_stats(svm_txs: DataFrame, scale: float = K.LAMPORTS_PER_COIN) -> DataFrame:
    """Daily transaction, success, block, fee and compute totals with an exact median fee.

    One scan of the transactions, which are first reduced to tallies (see ``tx_tallies``).
    """
    return tx_stats(tx_tallies(svm_txs), scale)


TALLIES = ("n", "ok", "units", "limit")


def tx_tallies(svm_txs: DataFrame) -> DataFrame:
    """Counts per day of each distinct fee and block, from which the daily totals follow exactly.

    Each transaction yields a fee row (its fee as key, carrying its count, success and compute) and a block row (its
    block id as key). Both are counted per (day, kind, key) with a map-side combine, so the shuffle carries a day's
    distinct fees and distinct blocks, never its transactions. Tallies of separate rows merge by ``merged_tallies``.
    """
    fee_row = F.struct(
        F.lit(0).alias("kind"),
        F.col("fee").cast("decimal(38,0)").alias("key"),
        F.lit(1).alias("n"),
        F.col("succeeded").cast("int").alias("ok"),
        F.col("units_consumed").alias("units"),
        F.col("units_limit").alias("limit"),
    )
    block_row = F.struct(
        F.lit(1).alias("kind"),
        F.col("block_id").cast("decimal(38,0)").alias("key"),
        F.lit(0).alias("n"),
        F.lit(0).alias("ok"),
        F.lit(None).cast("long").alias("units"),
        F.lit(None).cast("long").alias("limit"),
    )
    rows = svm_txs.select(utc_day("block_timestamp").alias("day"), F.explode(F.array(fee_row, block_row)).alias("r")).select(
        "day", "r.*"
    )
    return merged_tallies(rows)


def merged_tallies(tallies: DataFrame) -> DataFrame:
    """One tally per day, kind and key."""
    return tallies.groupBy("day", "kind", "key").agg(*[F.sum(c).alias(c) for c in TALLIES])


def tx_stats(keyed: DataFrame, scale: float = K.LAMPORTS_PER_COIN) -> DataFrame:
    """The daily totals that merged tallies stand for.

    A running count over each day's fee keys locates the two middle fees (the median, interpolated), and one final
    per-day aggregate gives every column. Fees are summed exactly as decimals and divided once.
    """
    by_day = Window.partitionBy("day")
    running = by_day.orderBy("kind", "key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = keyed.select(
        "*",
        F.sum("n").over(running).alias("_cum"),
        F.sum("n").over(by_day).alias("_total"),
    )
    fee, is_fee = F.col("key"), F.col("kind") == 0
    lo = F.min(F.when(is_fee & (F.col("_cum") >= F.floor((F.col("_total") + 1) / 2)), fee))
    hi = F.min(F.when(is_fee & (F.col("_cum") >= F.floor(F.col("_total") / 2) + 1), fee))
    return ranked.groupBy("day").agg(
        F.sum("n").alias("n_tx"),
        F.sum("ok").alias("n_succeeded"),
        F.count_if(F.col("kind") == 1).alias("n_blocks"),
        coins(F.sum(F.when(is_fee, fee * F.col("n"))), scale).alias("total_fees"),
        ((lo.cast("double") + hi.cast("double")) / 2 / F.lit(scale)).alias("median_fee"),
        F.sum("units").alias("total_compute_units"),
        F.sum("limit").alias("total_compute_limit"),
    )


def program_daily_tx(
    svm_instrs: DataFrame,
    labels: DataFrame,
    inner: bool = False,
    excluded: Sequence[str] = K.SYSTEM_PROGRAMS,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Distinct transactions per day and program, with a display name.

    ``inner`` selects instructions called inside other programs instead of the
    outer ones. Counts are aggregated before the name lookup, so the join sees
    one row per day and program; the name is the ``overrides`` entry for the
    exact id, else the smallest label whose lower-cased address equals the
    lower-cased id, else a shortened id.
    """
    level = F.col("inner_index").isNotNull() if inner else F.col("inner_index").isNull()
    counts = (
        svm_instrs.where(level & ~F.col("program_id").isin(list(excluded)))
        .groupBy(utc_day("block_timestamp").alias("day"), "program_id")
        .agg(F.count_distinct("tx_id").alias("n_tx"))
    )
    names = bounded_broadcast(label_lookup(labels, "address_name", lower_address=True, out_address="_lid"))
    return (
        counts.join(names, F.lower(counts["program_id"]) == names["_lid"], "left")
        .select(
            "day",
            "program_id",
            F.coalesce(literal_lookup(F.col("program_id"), overrides or {}), F.col("name"), short_id("program_id")).alias(
                "program_name"
            ),
            "n_tx",
        )
    )


# Program-count buckets: (label, lower bound, upper bound or None).
PROGRAM_BUCKETS = (("1", 1, 1), ("2", 2, 2), ("3-4", 3, 4), ("5-6", 5, 6), ("7-9", 7, 9), ("10+", 10, None))


def program_usage_buckets(svm_instrs: DataFrame, excluded_signers: Sequence[str] = ()) -> DataFrame:
    """Signers bucketed by how many distinct outer programs they called.

    Two aggregation levels: per signer (distinct programs and transactions),
    then per bucket. Only non-empty buckets appear.
    """
    outer = svm_instrs.where(F.col("inner_index").isNull())
    if excluded_signers:
        outer = outer.where(~F.col("signer").isin(list(excluded_signers)))
    per_signer = outer.groupBy("signer").agg(
        F.count_distinct("program_id").alias("n_programs"), F.count_distinct("tx_id").alias("n_tx")
    )
    label = short = None
    for name, lo, hi in reversed(PROGRAM_BUCKETS):
        cond = F.col("n_programs") >= lo if hi is None else F.col("n_programs").between(lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else F.when(cond, F.lit(name)).otherwise(label)
        short = F.when(cond, F.lit(lo)) if short is None else F.when(cond, F.lit(lo)).otherwise(short)
    return (
        per_signer.where(F.col("n_programs") >= 1)
        .groupBy(label.alias("bucket"), short.alias("bucket_short"))
        .agg(F.count(F.lit(1)).alias("num_signers"), F.sum("n_tx").alias("n_tx"))
    )


def signer_lifetime_summary(
    svm_txs: DataFrame,
    svm_instrs: DataFrame,
    as_of: dt.date = dt.date(2024, 6, 30),
    excluded_programs: Sequence[str] = K.SYSTEM_PROGRAMS,
    excluded_signers: Sequence[str] = (),
) -> DataFrame:
    """One row describing the average fee payer of non-vote transactions.

    Per-signer transaction statistics and per-signer program counts are built
    separately and stacked with NULLs in each other's columns; one global
    aggregate then averages each measure over the signers that have it, so no
    join between the two is needed. The exact medians are found by ``exact_median``, so no task holds the values of
    all signers.
    """
    txs = svm_txs.where(~is_vote()).select(first_element("signers").alias("signer"), utc_day("block_timestamp").alias("day"))
    if excluded_signers:
        txs = txs.where(~F.col("signer").isin(list(excluded_signers)))
    per_signer = materialize(
        txs.groupBy("signer")
        .agg(
            F.count(F.lit(1)).alias("n_tx"),
            F.count_distinct("day").alias("active_days"),
            F.min("day").alias("first_day"),
        )
        .select(
            F.col("n_tx").cast("double").alias("n_tx"),
            (F.col("n_tx") / F.col("active_days")).alias("tx_per_day"),
            F.col("active_days").cast("double").alias("active_days"),
            F.datediff(F.lit(as_of), F.col("first_day")).cast("double").alias("tenure"),
            F.lit(None).cast("double").alias("n_programs"),
        )
    )
    instrs = svm_instrs.where(F.col("inner_index").isNull() & ~F.col("program_id").isin(list(excluded_programs)))
    if excluded_signers:
        instrs = instrs.where(~F.col("signer").isin(list(excluded_signers)))
    programs = (
        instrs.groupBy("signer")
        .agg(F.count_distinct("program_id").alias("n"))
        .select(
            *[F.lit(None).cast("double").alias(c) for c in ("n_tx", "tx_per_day", "active_days", "tenure")],
            F.col("n").cast("double").alias("n_programs"),
        )
    )
    median_tx, median_tx_per_day = (F.lit(m).cast("double") for m in exact_median(per_signer, ["n_tx", "tx_per_day"]).first())
    means = per_signer.unionByName(programs).agg(
        F.avg("n_tx").alias("avg_tx"),
        F.avg("tx_per_day").alias("avg_tx_per_day"),
        F.avg("active_days").alias("avg_active_days"),
        F.avg("tenure").alias("avg_days_since_first"),
        F.avg("n_programs").alias("avg_programs"),
    )
    return means.select(
        "avg_tx", median_tx.alias("median_tx"), "avg_tx_per_day", median_tx_per_day.alias("median_tx_per_day"),
        "avg_active_days", "avg_days_since_first", "avg_programs",
    )


def wallet_brand(receiver: Column, signer: Column, rules=K.WALLET_RULES) -> Column:
    """Wallet brand of a relayed transaction: the first rule matching the receiver."""
    r = F.lower(receiver)
    out = signer
    for brand, suffixes, prefixes in reversed(rules):
        out = F.when(ends_with_any(r, suffixes) | starts_with_any(r, prefixes), F.lit(brand)).otherwise(out)
    return out


def relayed_tx_by_wallet(near_txs: DataFrame, relays: Sequence[str] = K.RELAYS) -> DataFrame:
    """Daily transactions of the relay accounts per wallet brand, failed included."""
    return (
        near_txs.where(F.col("signer_id").isin(list(relays)))
        .groupBy(utc_day("block_timestamp").alias("day"), wallet_brand(F.col("receiver_id"), F.col("signer_id")).alias("wallet"))
        .agg(F.count(F.lit(1)).alias("n_tx"))
    )


def contract_deploys(near_actions: DataFrame, period: str) -> DataFrame:
    """Successful contract deployments per period and deploying account.

    ``action_id`` is unique in the actions table, so the deploy count is a row
    count; only signers and receivers need distinct counting.
    """
    return (
        near_actions.where((F.col("action_name") == "DeployContract") & F.col("succeeded"))
        .groupBy(period_start("block_timestamp", period).alias(period), "predecessor_id")
        .agg(
            F.count("action_id").alias("num_deploys"),
            F.count_distinct("signer_id").alias("num_unique_signers"),
            F.count_distinct("receiver_id").alias("num_unique_receivers"),
        )
    )


def project_labels(labels: DataFrame, blockchain: str = "near", excluded_types: Sequence[str] = ("cex", "token")) -> DataFrame:
    """Address to project name: the smallest qualifying project per address."""
    where = (
        (F.col("blockchain") == blockchain)
        & ~F.col("label_type").isin(list(excluded_types))
        & F.col("project_name").isNotNull()
    )
    return label_lookup(labels, "project_name", where=where, out_address="address", out_name="project_name")


def successful_calls(near_actions: DataFrame) -> DataFrame:
    return near_actions.where((F.col("action_name") == "FunctionCall") & F.col("succeeded"))


def top_projects(
    near_actions: DataFrame,
    labels: DataFrame,
    start: dt.datetime = dt.datetime(2024, 3, 1),
    end: dt.datetime = dt.datetime(2024, 7, 1),
    k: int = 100,
) -> DataFrame:
    """The ``k`` labelled projects with most successful calls in ``[start, end)``.

    Calls are counted per receiver before the label join, then per project;
    ties rank by name so the cut is deterministic.
    """
    calls = (
        successful_calls(near_actions)
        .where((F.col("block_timestamp") >= moment(start)) & (F.col("block_timestamp") < moment(end)))
        .groupBy("receiver_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    projects = bounded_broadcast(project_labels(labels))
    return (
        calls.join(projects, calls["receiver_id"] == projects["address"])
        .groupBy("project_name")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.col("n").desc(), F.col("project_name").asc())
        .limit(k)
        .select("project_name")
    )


def project_daily_stats(near_actions: DataFrame, labels: DataFrame, projects: DataFrame) -> DataFrame:
    """Daily calls, transactions, signers and attached deposit per listed project."""
    # The mapping derives from the top-k over all calls: compute it once for the
    # size check and the join.
    mapping = project_labels(labels).join(F.broadcast(projects), "project_name", "left_semi")
    mapping = bounded_broadcast(materialize(mapping))
    calls = successful_calls(near_actions)
    return (
        calls.join(mapping, calls["receiver_id"] == mapping["address"])
        .groupBy(utc_day("block_timestamp").alias("day"), "project_name")
        .agg(
            F.count(F.lit(1)).alias("n_contract_calls"),
            F.count_distinct("tx_hash").alias("n_tx"),
            F.count_distinct("signer_id").alias("n_unique_signers"),
            coins(F.sum("deposit"), K.YOCTO_PER_COIN).alias("volume"),
        )
    )


def attribute_share(
    attributes: DataFrame,
    txs: DataFrame,
    base_key: str = "native_addr",
    part_key: str = "evm_addr",
    msg_type: str = "signer",
    tx_col: str = "tx_id",
    since: dt.datetime | None = None,
) -> DataFrame:
    """Monthly share of ``base_key``-tagged transactions that carry ``part_key``.

    ``attributes`` holds one row per message attribute (``tx_col``,
    ``block_timestamp``, ``msg_type``, ``attribute_key``, ``attribute_value``);
    ``txs`` is the chain's transaction table. Output per month: all distinct
    transactions, distinct transactions tagged with the base key, with the part
    key, and their ratio as a fraction. The last three are NULL in a month that
    lacks either key.

    Distinct transactions are counted per (month, key) first, so the distinct
    count shuffles on the transaction id; the per-month pivot then works on at
    most two rows per month.
    """
    if since is not None:
        attributes = attributes.where(F.col("block_timestamp") >= moment(since))
        txs = txs.where(F.col("block_timestamp") >= moment(since))
    tagged = (
        attributes.where((F.col("msg_type") == msg_type) & F.col("attribute_key").isin(base_key, part_key))
        .groupBy(period_start("block_timestamp", "month").alias("month"), "attribute_key")
        .agg(F.count_distinct(tx_col).alias("n"))
        .groupBy("month")
        .agg(
            F.max(F.when(F.col("attribute_key") == base_key, F.col("n"))).alias("_base"),
            F.max(F.when(F.col("attribute_key") == part_key, F.col("n"))).alias("_part"),
        )
    )
    both = F.col("_base").isNotNull() & F.col("_part").isNotNull()
    overall = txs.groupBy(period_start("block_timestamp", "month").alias("month")).agg(
        F.count_distinct(tx_col).alias("n_overall_tx")
    )
    return overall.join(tagged, "month", "left").select(
        "month",
        "n_overall_tx",
        F.when(both, F.col("_base")).alias("n_tx"),
        F.when(both, F.col("_part")).alias("n_part_tx"),
        F.when(both, F.col("_part") / F.col("_base")).alias("share"),
    )

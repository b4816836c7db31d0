"""First-seen tables, user cohorts and what the cohorts do.

Cohorts are sets of accounts that can grow with the data, so they are
broadcast only after a row count proves them small; otherwise they filter facts
through shuffled ``left_semi`` joins, and fact rows are aggregated per account
before such a join wherever the measure allows, so hot accounts (relays,
funding wallets) reach the join as one row per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.functions.scalar import coins, dotted_platform, first_element, moment, month_start, utc_day, week_start
from ledgerlens.operators.joins import fits_broadcast
from ledgerlens.operators.refresh import materialize
from ledgerlens.plans.activity import successful_calls
from ledgerlens.plans.supply import args_amount

# ---------------------------------------------------------------- first seen


def first_seen(df: DataFrame, entity: Column, out: str, time_col: str = "block_timestamp", out_time: str = "first_ts") -> DataFrame:
    """Earliest time per entity; NULL entities are left out."""
    return (
        df.select(entity.alias(out), F.col(time_col).alias("_t"))
        .where(F.col(out).isNotNull())
        .groupBy(out)
        .agg(F.min("_t").alias(out_time))
    )


def signer_first_tx(svm_txs: DataFrame) -> DataFrame:
    """Earliest successful transaction per fee payer."""
    return first_seen(svm_txs.where(F.col("succeeded")), first_element("signers"), "signer")


def app_first_use(svm_instrs: DataFrame, program: str = K.DEFAULT_APP_PROGRAM) -> DataFrame:
    """Earliest successful use of one program per signer, outer or inner."""
    rows = svm_instrs.where((F.col("program_id") == program) & F.col("succeeded"))
    return first_seen(rows, F.col("signer"), "signer")


def suffix_user_first_tx(near_txs: DataFrame, suffix: str = K.TEMPO_SUFFIX, relays: Sequence[str] = K.RELAYS) -> DataFrame:
    """First transaction of signers with a wallet suffix, relays excluded, failed included."""
    rows = near_txs.where(F.col("signer_id").endswith(suffix) & ~F.col("signer_id").isin(list(relays)))
    return first_seen(rows, F.col("signer_id"), "signer_id")


def token_first_seen(ft_transfers: DataFrame) -> DataFrame:
    """Earliest transfer per fungible token contract."""
    rows = ft_transfers.where(F.col("transfer_type") == "nep141")
    return first_seen(rows, F.col("contract_address"), "contract_address")


def new_entities(first: DataFrame, time_col: str = "first_ts", period: str = "month") -> DataFrame:
    """Entities first seen in each calendar month."""
    return first.groupBy(month_start(time_col).alias(period)).agg(F.count(F.lit(1)).alias("n"))


def launch_platform_counts(ft_transfers: DataFrame, nft_trades: DataFrame) -> DataFrame:
    """Token and NFT contracts per platform segment of their dotted name."""
    tokens = ft_transfers.where(F.col("transfer_type") == "nep141").select(
        F.lit("token").alias("kind"), F.col("contract_address").alias("contract")
    )
    nfts = nft_trades.select(F.lit("nft").alias("kind"), F.col("nft_address").alias("contract"))
    contracts = tokens.unionByName(nfts).distinct()
    return contracts.groupBy("kind", dotted_platform("contract").alias("platform")).agg(F.count(F.lit(1)).alias("n"))


def first_activity(
    dex_trades: DataFrame,
    near_actions: DataFrame,
    nft_trades: DataFrame,
    excluded: Sequence[str] = K.SERVICE_ACCOUNTS,
    farm: str = K.FARM_CONTRACT,
) -> DataFrame:
    """Earliest of six DeFi and NFT activities per user.

    The activities are stacked as (user, time) rows and reduced by one ``min``,
    in place of joining six per-activity tables. The three contract-call
    activities come from one scan of the actions table.
    """
    trades = dex_trades.select(F.col("trader").alias("user"), "block_timestamp")
    m = F.col("method_name")
    calls = successful_calls(near_actions).where(m.isin("deposit_and_stake", "ft_transfer_call", "claim", "withdraw_reward"))
    farm_deposit = (m == "ft_transfer_call") & (F.get_json_object("args", "$.receiver_id") == farm)
    claim = m.isin("claim", "withdraw_reward") & (F.col("receiver_id") == farm)
    stakes = calls.where((m == "deposit_and_stake") | farm_deposit | claim).select(F.col("signer_id").alias("user"), "block_timestamp")
    nft_sides = nft_trades.select(F.explode(F.array("buyer_address", "seller_address")).alias("user"), "block_timestamp")
    rows = trades.unionByName(stakes).unionByName(nft_sides)
    rows = rows.where(F.col("user").isNotNull() & ~F.col("user").isin(list(excluded)))
    return rows.groupBy("user").agg(F.min("block_timestamp").alias("first_activity"))


# ---------------------------------------------------------------- relays


def relay_usage(near_txs: DataFrame, relays: Sequence[str] = K.RELAYS) -> DataFrame:
    """Transactions a relay signs for a non-relay receiver; the receiver is the real user."""
    r = list(relays)
    return near_txs.where(F.col("signer_id").isin(r) & ~F.col("receiver_id").isin(r)).select(
        "tx_hash", "block_timestamp", "block_id", F.col("signer_id").alias("signer"), F.col("receiver_id").alias("user")
    )


def relay_cohort(near_txs: DataFrame, relay: str = K.TEMPO_RELAY, suffix: str = K.TEMPO_SUFFIX) -> DataFrame:
    """Users of a wallet family: those its relay served plus direct signers with its suffix."""
    relays = list(K.RELAYS)
    # One scan: the receiver of the family relay's transactions (unless it is a relay),
    # and the signer when it carries the family suffix (unless it is a relay).
    relayed = F.when((F.col("signer_id") == relay) & ~F.col("receiver_id").isin(relays), F.col("receiver_id"))
    direct = F.when(F.col("signer_id").endswith(suffix) & ~F.col("signer_id").isin(relays), F.col("signer_id"))
    users = near_txs.select(F.explode(F.array_compact(F.array(relayed, direct))).alias("user"))
    return users.distinct()


def active_relay_cohort(
    near_txs: DataFrame,
    cohort: DataFrame,
    as_of: dt.date = dt.date(2024, 6, 30),
    days: int = 90,
    suffix: str = K.TEMPO_SUFFIX,
    relay: str = K.TEMPO_RELAY,
    relays: Sequence[str] = K.RELAYS,
) -> DataFrame:
    """Wallet-family users active in the ``days`` days before ``as_of``.

    A transaction qualifies when its signer has the suffix, is the family's relay, or is
    a cohort user. Its user is the receiver when a relay signs, else the signer. Relays are never cohort users, so
    only accounts that sign for themselves are looked up in the cohort: transactions are first reduced to one
    row per user, and a relay that signs most of them is not a join key at all.
    """
    end = dt.datetime.combine(as_of, dt.time())
    start = end - dt.timedelta(days=days)
    txs = near_txs.where((F.col("block_timestamp") >= moment(start)) & (F.col("block_timestamp") < moment(end)))
    by_relay = F.col("signer_id").isin(list(relays))
    family = F.col("signer_id").endswith(suffix) | (F.col("signer_id") == relay)
    user = F.when(by_relay, F.col("receiver_id")).otherwise(F.col("signer_id"))
    active = txs.where(family | ~by_relay).groupBy(user.alias("user")).agg(F.bool_or(family).alias("_family"))
    known = cohort.select(F.col("user").alias("_member")).distinct()
    return active.join(known, F.col("user") == F.col("_member"), "left").where(F.col("_family") | F.col("_member").isNotNull()).select("user")


# ---------------------------------------------------------------- welcome cohort


def welcome_transfers(
    ft_transfers: DataFrame,
    funders: Sequence[str] = K.FUNDING_ACCOUNTS,
    internal: Sequence[str] = K.INTERNAL_ACCOUNTS,
    symbol: str = K.NATIVE_SYMBOL,
) -> DataFrame:
    """Native transfers from the funding accounts to outside accounts, summed per key."""
    rows = ft_transfers.where(
        (F.col("transfer_type") == "native")
        & F.col("from_address").isin(list(funders))
        & ~F.col("to_address").isin(list(internal))
    )
    return rows.groupBy("block_timestamp", "tx_hash", F.col("to_address").alias("receiver")).agg(
        F.sum("amount").alias("amount")
    ).select("block_timestamp", "tx_hash", "receiver", F.lit(symbol).alias("symbol"), "amount")


def first_touch(ft_transfers: DataFrame, welcome: DataFrame) -> DataFrame:
    """Whether each welcome receiver's first inbound transfer (any token) was a welcome transfer.

    Both sides are reduced to one row per account before they meet: the first
    welcome per receiver, and the first inbound transfer per address (a
    map-side combined ``min`` over all transfers).
    """
    firsts = materialize(welcome.groupBy("receiver").agg(F.min("block_timestamp").alias("first_welcome_ts")))
    rows = ft_transfers.select(F.col("to_address").alias("receiver"), "block_timestamp")
    if fits_broadcast(firsts):
        # A bounded receiver list filters the transfers before they are grouped,
        # so only the receivers' rows are aggregated and shuffled.
        rows = rows.join(F.broadcast(firsts.select("receiver")), "receiver", "left_semi")
    inbound = rows.groupBy("receiver").agg(F.min("block_timestamp").alias("first_receive_ts"))
    return firsts.join(inbound, "receiver", "left").select(
        "receiver",
        "first_receive_ts",
        "first_welcome_ts",
        F.coalesce((F.col("first_receive_ts") == F.col("first_welcome_ts")).cast("int"), F.lit(0)).alias("qualified"),
    )


def qualification_summary(touch: DataFrame) -> DataFrame:
    """Total, qualified and not-qualified receiver counts."""
    return touch.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("qualified") == 1).alias("qualified"),
        F.count_if(F.col("qualified") != 1).alias("not_qualified"),
    )


def qualified_members(touch: DataFrame) -> DataFrame:
    return touch.where(F.col("qualified") == 1).select(F.col("receiver").alias("user"), "first_receive_ts")


def of_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``rows`` cut to the users in ``members`` while those fit a broadcast; larger cohorts filter after grouping."""
    return rows.join(F.broadcast(members), "user", "left_semi") if fits_broadcast(members) else rows


def cohort_daily_tx(near_txs: DataFrame, members: DataFrame, relay: str = K.STRIDE_RELAY) -> DataFrame:
    """Daily transactions members sign, plus those the relay sends to members.

    A small cohort filters the transactions first. They are counted per (day, account) before the semi join with a
    larger one, so a hot signer reaches the join as one row per day.
    """
    m = members.select("user")
    # One scan: a transaction counts for its signer, and a relay transaction also for its receiver.
    roles = F.array_compact(
        F.array(
            F.struct(F.col("signer_id").alias("user"), F.lit(1).alias("direct"), F.lit(0).alias("relayed")),
            F.when(
                F.col("signer_id") == relay,
                F.struct(F.col("receiver_id").alias("user"), F.lit(0).alias("direct"), F.lit(1).alias("relayed")),
            ),
        )
    )
    per_user = (
        of_members(near_txs.select(utc_day("block_timestamp").alias("day"), F.explode(roles).alias("r")).select("day", "r.*"), m)
        .groupBy("day", "user")
        .agg(F.sum("direct").alias("n_direct_tx"), F.sum("relayed").alias("n_relay_tx"))
        .join(m, "user", "left_semi")
    )
    daily = per_user.groupBy("day").agg(F.sum("n_direct_tx").alias("n_direct_tx"), F.sum("n_relay_tx").alias("n_relay_tx"))
    return daily.withColumn("total_tx", F.col("n_direct_tx") + F.col("n_relay_tx"))


def onboarding_retention(near_txs: DataFrame, touch: DataFrame, relay: str = K.STRIDE_RELAY) -> DataFrame:
    """Share of each onboarding week's qualified members that are active in every week since.

    A member is active in a week in which it signs a transaction or the relay sends one to it. Weeks go on to that of
    the latest transaction, those without activity too. Activity is reduced to one row per account and week
    before it meets the members; a member list that fits a broadcast filters the transactions first.
    """
    members = materialize(qualified_members(touch).select("user", week_start("first_receive_ts").alias("cohort_week")))
    # The scan gives both who was active and the last week of all.
    accounts = F.array_compact(F.array(F.col("signer_id"), F.when(F.col("signer_id") == relay, F.col("receiver_id"))))
    weekly = near_txs.select(week_start("block_timestamp").alias("week"), F.explode(accounts).alias("user"))
    if fits_broadcast(members):
        weekly = weekly.join(F.broadcast(members.select("user")), "user", "left_semi")
    elapsed = (F.date_diff("week", "cohort_week") / 7).cast("int")
    active = (
        weekly.distinct()
        .join(members, "user")
        .groupBy("cohort_week", elapsed.alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    last = near_txs.agg(week_start(F.max("block_timestamp")).alias("last_week"))
    sizes = members.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("n_members"))
    # One row per cohort and week: both sides are as small as the calendar.
    grid = sizes.join(F.broadcast(last), F.col("cohort_week") <= F.col("last_week")).select(
        "cohort_week", F.explode(F.sequence(F.lit(0), (F.date_diff("last_week", "cohort_week") / 7).cast("int"))).alias("week_offset"), "n_members"
    )
    n_active = F.coalesce("n_active", F.lit(0))
    return grid.join(active, ["cohort_week", "week_offset"], "left").select(
        "cohort_week", "week_offset", "n_members", n_active.alias("n_active"), (n_active / F.col("n_members")).alias("retention")
    )


def onboarding_fees(near_txs: DataFrame, ft_transfers: DataFrame, touch: DataFrame) -> DataFrame:
    """Daily fees of the transactions that brought qualified members their first transfer.

    Matched on the transaction hash, since a transfer's time trails its
    transaction's. A transaction counts once, however many members it brought.
    """
    m = qualified_members(touch)
    first = (ft_transfers["to_address"] == m["user"]) & (ft_transfers["block_timestamp"] == m["first_receive_ts"])
    rows = near_txs.join(ft_transfers.join(m, first, "left_semi").select("tx_hash"), "tx_hash", "left_semi")
    return rows.groupBy(utc_day("block_timestamp").alias("day")).agg(coins(F.sum("fee"), K.YOCTO_PER_COIN).alias("total_tx_fee"))


def first_signed_tx_fees(near_txs: DataFrame, touch: DataFrame) -> DataFrame:
    """Per day, the sum over members of the mean fee of their first signed transaction(s).

    Two map-side combinable aggregates: fees per (signer, time), then the
    earliest (time, fee sum, count) per signer. A member list that fits a
    broadcast filters the transactions first; a larger one is applied after
    the aggregates, when each signer is one row.
    """
    m = qualified_members(touch).select("user")
    txs = near_txs
    if fits_broadcast(m):
        # A bounded member list filters the transactions before both aggregates.
        txs = txs.join(F.broadcast(m), txs["signer_id"] == m["user"], "left_semi")
    per_time = txs.groupBy("signer_id", "block_timestamp").agg(F.sum("fee").alias("fee"), F.count(F.lit(1)).alias("n"))
    first = per_time.groupBy("signer_id").agg(F.min(F.struct("block_timestamp", "fee", "n")).alias("f"))
    first = first.join(m, first["signer_id"] == m["user"], "left_semi")
    return first.groupBy(utc_day("f.block_timestamp").alias("day")).agg(
        F.sum(coins(F.col("f.fee"), K.YOCTO_PER_COIN) / F.col("f.n")).alias("total_tx_fee")
    )


# ---------------------------------------------------------------- ledgers

LEDGER_KEYS = ("day", "user", "contract_address", "symbol", "transfer_type")


def _entries(df: DataFrame, **measures: Column) -> DataFrame:
    cols = {"transfer_in": F.lit(0.0), "transfer_out": F.lit(0.0), "fees": F.lit(0.0), "sold": F.lit(0.0)}
    cols.update(measures)
    return df.select(*LEDGER_KEYS, *[c.cast("double").alias(n) for n, c in cols.items()])


def cohort_ledger(
    ft_transfers: DataFrame,
    near_txs: DataFrame,
    dex_trades: DataFrame,
    cohort: DataFrame,
    token: str,
    token_symbol: str,
    include_native: bool = True,
    drop_system: str = "inbound",
    relay: str | None = None,
    fee_cohort: DataFrame | None = None,
    net_sales: bool = True,
) -> DataFrame:
    """Daily in, out, fees and DEX sales per cohort member, token and transfer type.

    Each transfer is split into a debit leg for the sender and a credit leg for
    the receiver in one scan; legs, fees (signed and relayed, also one scan)
    and sales are all reduced per (day, account, token) first and then
    stacked, so no full outer join is needed and a sale without a transfer
    that day still gets its row.

    ``drop_system`` is 'inbound' (credits from 'system' are ignored) or 'both'
    (transfers from 'system' are ignored entirely). Fees, in coins, are booked
    on the native row; with ``relay``, fees of transactions the relay sends to
    a member are charged to that member too. Sales (``amount_in`` of trades
    selling ``token``) sit on the token's row; with ``net_sales`` they are also
    subtracted from its inflow, unless the sale's transaction lists the member
    sending the token, as the sale then counts as a transfer out already.
    """
    members = cohort.select("user").distinct()
    fee_members = members if fee_cohort is None else fee_cohort.select("user").distinct()
    contracts = [token] + ([K.NATIVE_CONTRACT] if include_native else [])
    t = ft_transfers.where(F.col("contract_address").isin(contracts) & (F.col("amount") >= 0))
    if drop_system == "both":
        t = t.where(F.col("from_address") != "system")
    base = [utc_day("block_timestamp").alias("day"), "contract_address", "symbol", "transfer_type"]
    # One scan of the transfers: each yields a debit leg for its sender and, unless
    # it comes from 'system' in inbound mode, a credit leg for its receiver.
    credit = F.col("from_address") != "system" if drop_system == "inbound" else F.lit(True)
    legs = t.select(
        *base,
        F.explode(
            F.array_compact(
                F.array(
                    F.struct(F.col("from_address").alias("user"), F.lit(0.0).alias("cr"), F.col("amount").alias("dr")),
                    F.when(credit, F.struct(F.col("to_address").alias("user"), F.col("amount").alias("cr"), F.lit(0.0).alias("dr"))),
                )
            )
        ).alias("leg"),
    )
    moved = legs.groupBy("day", "contract_address", "symbol", "transfer_type", F.col("leg.user").alias("user")).agg(
        F.sum("leg.cr").alias("cr"), F.sum("leg.dr").alias("dr")
    )
    native = [F.lit(K.NATIVE_CONTRACT).alias("contract_address"), F.lit(K.NATIVE_SYMBOL).alias("symbol"), F.lit("native").alias("transfer_type")]
    # One scan of the transactions: the fee goes to the signer and, for the relay's
    # transactions, also to the receiver it relayed for.
    payers = [F.col("signer_id")] + ([F.when(F.col("signer_id") == relay, F.col("receiver_id"))] if relay is not None else [])
    fee_rows = (
        near_txs.select(utc_day("block_timestamp").alias("day"), "fee", F.explode(F.array_compact(F.array(*payers))).alias("user"))
        .groupBy("day", "user")
        .agg(coins(F.sum("fee"), K.YOCTO_PER_COIN).alias("fee"))
        .join(fee_members, "user", "left_semi")
        .select("day", "user", *native, "fee")
    )
    sales = dex_trades.where(F.col("token_in_contract") == token).select("tx_hash", "block_timestamp", F.col("trader").alias("user"), "amount_in")
    sales = sales.join(members, "user", "left_semi").withColumn("listed", F.lit(0.0))
    if net_sales:
        sent = t.where(F.col("contract_address") == token).select("tx_hash", F.col("from_address").alias("user"))
        sent = sent.join(members, "user", "left_semi").distinct().withColumn("sent", F.lit(True))
        sales = sales.join(sent, ["tx_hash", "user"], "left").withColumn("listed", F.when(F.col("sent"), F.col("amount_in")).otherwise(F.lit(0.0)))
    sales = (
        sales.groupBy(utc_day("block_timestamp").alias("day"), "user")
        .agg(F.sum("amount_in").alias("sold"), F.sum("listed").alias("listed"))
        .select("day", "user", F.lit(token).alias("contract_address"), F.lit(token_symbol).alias("symbol"), F.lit("nep141").alias("transfer_type"), "sold", "listed")
    )
    entries = (
        _entries(moved.join(members, "user", "left_semi"), transfer_in=F.col("cr"), transfer_out=F.col("dr"))
        .unionByName(_entries(fee_rows, fees=F.col("fee")))
        # What a transfer lists is added back here, since all that was sold is subtracted below.
        .unionByName(_entries(sales, sold=F.col("sold"), transfer_in=F.col("listed")))
    )
    ledger = entries.groupBy(*LEDGER_KEYS).agg(
        F.sum("transfer_in").alias("transfer_in"),
        F.sum("transfer_out").alias("transfer_out"),
        F.sum("fees").alias("fees"),
        F.sum("sold").alias("sold"),
    )
    if net_sales:
        ledger = ledger.withColumn("transfer_in", F.col("transfer_in") - F.col("sold"))
    return ledger


def estimated_balances(
    ledger: DataFrame,
    by_user: bool = True,
    by_symbol: bool = False,
    negative_only: bool = False,
    users: Sequence[str] | None = None,
) -> DataFrame:
    """Estimated balance (in - out - fees) per token and type, optionally per user and symbol.

    ``negative_only`` keeps balances below zero (a sign of missing inflows);
    ``users`` restricts the ledger to chosen accounts before summing.
    """
    if users is not None:
        ledger = ledger.where(F.col("user").isin(list(users)))
    keys = ["contract_address", "transfer_type"] + (["symbol"] if by_symbol else []) + (["user"] if by_user else [])
    out = ledger.groupBy(*keys).agg(
        F.sum(F.col("transfer_in") - F.col("transfer_out") - F.col("fees")).alias("estimated_balance")
    )
    return out.where(F.col("estimated_balance") < 0) if negative_only else out


def capital_in_action(
    dex_trades: DataFrame,
    near_actions: DataFrame,
    cohort: DataFrame,
    relays: Sequence[str] = (K.STRIDE_RELAY,),
    token: str = K.WNEAR,
    staked: Sequence[str] = K.STAKED_NEAR_TOKENS,
    lending: str = K.LENDING_CONTRACT,
    scale: float = K.YOCTO_PER_COIN,
) -> DataFrame:
    """Daily cohort purchases of a token, its lending deposits and its swaps into staked tokens.

    Lending deposits are successful ``ft_transfer_call`` calls on the token
    whose args send an amount to the lending contract. The cohort plus the
    relay accounts filter both sources through one semi join.
    """
    spark = dex_trades.sparkSession
    actors = cohort.select("user").unionByName(spark.createDataFrame([(r,) for r in relays], "user string")).distinct()
    buys = F.col("token_out_contract") == token
    stakes = (F.col("token_in_contract") == token) & F.col("token_out_contract").isin(list(staked))
    none = F.lit(0.0)
    # Summed up per day and account before the join, so a busy account is one row a day there.
    swaps = (
        dex_trades.where(buys | stakes)
        .groupBy(utc_day("block_timestamp").alias("day"), F.col("trader").alias("user"))
        .agg(
            F.sum(F.when(buys, F.col("amount_out")).otherwise(0.0)).alias("bought"),
            F.sum(none).alias("deposited"),
            F.sum(F.when(stakes, F.col("amount_in")).otherwise(0.0)).alias("staked"),
        )
    )
    calls = successful_calls(near_actions).where(
        (F.col("receiver_id") == token)
        & (F.col("method_name") == "ft_transfer_call")
        & (F.get_json_object("args", "$.receiver_id") == lending)
    )
    deposits = calls.groupBy(utc_day("block_timestamp").alias("day"), F.col("signer_id").alias("user")).agg(
        F.sum(none).alias("bought"), F.sum(coins(args_amount(), scale)).alias("deposited"), F.sum(none).alias("staked")
    )
    daily = swaps.unionByName(deposits).join(actors, "user", "left_semi").groupBy("day").agg(
        F.coalesce(F.sum("bought"), F.lit(0.0)).alias("bought"),
        F.coalesce(F.sum("deposited"), F.lit(0.0)).alias("deposited"),
        F.coalesce(F.sum("staked"), F.lit(0.0)).alias("traded_for_staked"),
    )
    return daily.withColumn("in_action", F.col("bought") + F.col("deposited") + F.col("traded_for_staked"))


# Tokens whose outbound volume the numeraire report follows.
NUMERAIRE_TOKENS = (
    K.NATIVE_CONTRACT,
    K.WNEAR,
    K.STRIDE_TOKEN,
    K.USDQ,
    K.USDT_E,
    K.USDC_E,
    "meta-stake.near",
    "lqd.stake.near",
)


def volume_in_numeraire(
    ft_transfers: DataFrame,
    dex_trades: DataFrame,
    hourly_prices: DataFrame,
    senders: DataFrame,
    tokens: Sequence[str] = NUMERAIRE_TOKENS,
    native_chain: str = "near",
    native_symbol: str = K.NATIVE_SYMBOL,
) -> DataFrame:
    """Monthly outbound volume of a sender cohort in tokens, USD and the native coin.

    A token-day without any USD is valued at that day's mean swap-implied
    price (out USD, else in USD, over the amount out; 0 for a zero amount).
    Each day's USD is divided by the day's mean native price before the
    monthly sum. All three daily tables are small (day x token) and meet in
    equi-joins after aggregation.
    """
    listed = list(tokens)
    s = senders.select(F.col("receiver").alias("user")).distinct()
    sent = (
        ft_transfers.where(F.col("contract_address").isin(listed))
        .join(s, F.col("from_address") == s["user"], "left_semi")
        .groupBy(utc_day("block_timestamp").alias("day"), "contract_address", "symbol")
        .agg(F.sum("amount").alias("token_volume"), F.sum("amount_usd").alias("usd"))
    )
    implied = F.coalesce("amount_out_usd", "amount_in_usd")
    swap_prices = (
        dex_trades.where(F.col("token_out_contract").isin(listed))
        .groupBy(utc_day("block_timestamp").alias("day"), F.col("token_out_contract").alias("contract_address"), F.col("symbol_out").alias("symbol"))
        .agg(F.avg(F.when(F.col("amount_out") == 0, F.lit(0.0)).otherwise(implied / F.col("amount_out"))).alias("swap_price"))
    )
    native = (
        hourly_prices.where((F.col("blockchain") == native_chain) & F.col("is_native") & (F.col("symbol") == native_symbol))
        .groupBy(utc_day("hour").alias("day"))
        .agg(F.avg("price").alias("native_price"))
    )
    daily = (
        sent.join(swap_prices, ["day", "contract_address", "symbol"], "left")
        .join(native, "day", "left")
        .select(
            "day",
            "contract_address",
            "symbol",
            "token_volume",
            F.coalesce("usd", F.col("token_volume") * F.col("swap_price")).alias("usd"),
            "native_price",
        )
    )
    return daily.groupBy(month_start("day").alias("month"), "contract_address", "symbol").agg(
        F.sum("token_volume").alias("token_volume"),
        F.sum("usd").alias("total_usd_volume"),
        F.sum(F.try_divide(F.col("usd"), F.when(F.col("native_price") != 0, F.col("native_price")))).alias("volume_in_native"),
    )

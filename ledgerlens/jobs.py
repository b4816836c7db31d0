"""Runnable jobs: each builds one derived table from a folder of ledger tables.

Every job takes ``(spark, data_dir, since=None)``. Without ``since`` it computes
its table over the whole history; with it, fact inputs are cut to
``block_timestamp >= since`` (pushed to the scan) while cohorts and first-seen
inputs keep their full history. Jobs built on other derived tables also take
``upstream``, a folder of stored tables they read instead of recomputing them.
``TABLES`` declares the key, lookback and write mode of each derived table
(listed upstream first), and ``refresh_table`` keeps a stored copy current: it
reads the stored latest period, runs the job from that bound, and merges.
"""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.operators.refresh import TableSpec, append_rows, materialize, read_target, refresh
from ledgerlens.plans import activity, cohorts, fees, flows, holdings, nft, prices, report, scores, supply, swaps, traces
from ledgerlens.sources.tables import Ledger

D = dt.datetime

# ---------------------------------------------------------------- activity


def daily_active_signers(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Distinct fee payers per day on the SVM chain."""
    return activity.daily_active_signers(Ledger(spark, data_dir, since).svm_txs)


def daily_signers(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """The NEAR accounts that signed on each day."""
    return activity.daily_signers(Ledger(spark, data_dir, since).near_txs)


def monthly_active_signers(spark: SparkSession, data_dir: str, since=None, upstream: str | None = None) -> DataFrame:
    """Distinct NEAR signers per calendar month, from the stored signers of each day when given."""
    days = _stored_or(spark, upstream, "daily_signers", lambda: None)
    if days is None:
        return activity.monthly_active_signers(Ledger(spark, data_dir, since).near_txs)
    return activity.monthly_active_signers(days if since is None else days.where(F.col("day") >= F.lit(since.date())), "day")


def app_daily_activity(spark: SparkSession, data_dir: str, since=None, program: str = K.DEFAULT_APP_PROGRAM) -> DataFrame:
    """Daily transactions and users of one application program."""
    return activity.app_daily_activity(Ledger(spark, data_dir, since).svm_instrs, program)


def daily_tx_stats(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Daily SVM network totals with exact median fee."""
    return activity.daily_tx_stats(Ledger(spark, data_dir, since).svm_txs)


def program_daily_tx_outer(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Distinct transactions per day and outer program, named."""
    lg = Ledger(spark, data_dir, since)
    return activity.program_daily_tx(lg.svm_instrs, lg.addr_labels, inner=False)


def program_daily_tx_inner(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Distinct transactions per day and inner program, named."""
    lg = Ledger(spark, data_dir, since)
    return activity.program_daily_tx(lg.svm_instrs, lg.addr_labels, inner=True)


def program_usage_buckets(spark: SparkSession, data_dir: str, since=None, excluded_signers=()) -> DataFrame:
    """Signers bucketed by distinct programs called."""
    return activity.program_usage_buckets(Ledger(spark, data_dir).svm_instrs, excluded_signers)


def signer_lifetime_summary(spark: SparkSession, data_dir: str, since=None, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """One-row profile of the average SVM signer as of a date."""
    lg = Ledger(spark, data_dir)
    return activity.signer_lifetime_summary(lg.svm_txs, lg.svm_instrs, as_of)


def relayed_tx_by_wallet(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Daily relayed transactions per wallet brand."""
    return activity.relayed_tx_by_wallet(Ledger(spark, data_dir, since).near_txs)


def contract_deploys_weekly(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Weekly successful deployments per deploying account."""
    return activity.contract_deploys(Ledger(spark, data_dir, since).near_actions, "week")


def contract_deploys_monthly(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Monthly successful deployments per deploying account."""
    return activity.contract_deploys(Ledger(spark, data_dir, since).near_actions, "month")


def top_projects(spark: SparkSession, data_dir: str, since=None, start: D = D(2024, 3, 1), end: D = D(2024, 7, 1), k: int = 100) -> DataFrame:
    """The k labelled projects with most successful calls in a range."""
    lg = Ledger(spark, data_dir)
    return activity.top_projects(lg.near_actions, lg.addr_labels, start, end, k)


def project_daily_stats(spark: SparkSession, data_dir: str, since=None, upstream: str | None = None) -> DataFrame:
    """Daily usage of the top project list."""
    lg = Ledger(spark, data_dir, since)
    projects = _stored_or(spark, upstream, "top_projects", lambda: top_projects(spark, data_dir))
    return activity.project_daily_stats(lg.near_actions, lg.addr_labels, projects)


# ---------------------------------------------------------------- fees


def daily_tx_fees(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Daily NEAR transaction fees in coins."""
    return fees.daily_tx_fees(Ledger(spark, data_dir, since).near_txs)


def daily_storage_deposits(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Daily coins attached to successful storage_deposit calls."""
    return fees.daily_storage_deposits(Ledger(spark, data_dir, since).near_actions)


def relay_daily_fees(spark: SparkSession, data_dir: str, since=None, relay: str = K.STRIDE_RELAY) -> DataFrame:
    """Daily fees paid by one relay."""
    return fees.relay_daily_fees(Ledger(spark, data_dir, since).near_txs, relay)


def fee_matrix(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Daily SVM fees split by first instruction, plus vote fees."""
    return fees.fee_matrix(Ledger(spark, data_dir, since).svm_txs)


def budget_opcode_tags(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Compute budget instructions tagged with their decoded opcode."""
    return fees.budget_opcode_tags(Ledger(spark, data_dir, since).svm_instrs).drop("block_timestamp")


def priority_fee_tx_listing(spark: SparkSession, data_dir: str, since=None, floor: int = 100_000) -> DataFrame:
    """Transactions above a fee floor led by a budget instruction."""
    return fees.priority_fee_tx_listing(Ledger(spark, data_dir, since).svm_txs, floor)


def priority_fee_split(spark: SparkSession, data_dir: str, since=None, as_of: dt.date = dt.date(2024, 6, 30), days: int = 7) -> DataFrame:
    """Daily vote, base and priority fees over the last full days."""
    lg = Ledger(spark, data_dir)
    return fees.priority_fee_split(lg.svm_txs, lg.svm_instrs, as_of, days)


def program_fee_attribution(
    spark: SparkSession, data_dir: str, since=None, as_of: dt.date = dt.date(2024, 6, 30), days: int = 2, k: int = 500
) -> DataFrame:
    """Top programs by attributed fee share, from ``days`` before ``as_of`` on."""
    lg = Ledger(spark, data_dir)
    start = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    return fees.program_fee_attribution(lg.svm_txs, lg.svm_instrs, start, k, labels=lg.addr_labels)


# ---------------------------------------------------------------- supply


def usdq_mint_burn_supply(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Daily USDq minted and burned by contract calls."""
    return supply.mint_burn_supply(Ledger(spark, data_dir, since).near_actions)


def zero_address_supply(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Daily USDq mints, burns and treasury flows from transfers."""
    return supply.zero_address_supply(Ledger(spark, data_dir, since).ft_transfers)


def authorized_supply(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Daily USDq issued by the minter beside treasury flows."""
    lg = Ledger(spark, data_dir, since)
    return supply.authorized_supply(lg.near_actions, lg.ft_transfers)


def circulating_supply(spark: SparkSession, data_dir: str, since=None, upstream: str | None = None) -> DataFrame:
    """Running USDq circulation per day, from the stored daily supply table when given."""
    daily = _stored_or(spark, upstream, "zero_address_supply", lambda: zero_address_supply(spark, data_dir))
    return supply.circulating_supply(daily)


def authorized_circulation(spark: SparkSession, data_dir: str, since=None, upstream: str | None = None) -> DataFrame:
    """Running USDq issued by the minter, less treasury holdings, per day."""
    daily = _stored_or(spark, upstream, "authorized_supply", lambda: authorized_supply(spark, data_dir))
    return supply.circulating_supply(daily, issued="authorized_amount")


def supply_calendar_fill(
    spark: SparkSession,
    data_dir: str,
    since=None,
    start: dt.date = dt.date(2024, 3, 1),
    as_of: dt.date = dt.date(2024, 6, 29),
    upstream: str | None = None,
) -> DataFrame:
    """Circulating USDq on every calendar day, carried forward."""
    return supply.fill_calendar(circulating_supply(spark, data_dir, upstream=upstream), "circulating", start, as_of)


def bridged_circulation(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Daily net bridge flow and running total per token."""
    return supply.bridged_circulation(Ledger(spark, data_dir).bridge_moves)


def token_transfer_summary(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """First transfer, first block and count per listed token."""
    return supply.token_transfer_summary(Ledger(spark, data_dir).ft_transfers)


def first_transfer_rows(spark: SparkSession, data_dir: str, since=None, before: D = D(2024, 7, 1)) -> DataFrame:
    """Earliest transfer row per listed token."""
    return supply.first_transfer_rows(Ledger(spark, data_dir).ft_transfers, before=before)


def bridge_activity_extract(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Successful bridge rows of the bridged stablecoins."""
    return supply.bridge_activity_extract(Ledger(spark, data_dir, since).bridge_moves)


def contract_call_extract(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Successful calls from or to the bridged stablecoin contracts."""
    return supply.contract_call_extract(Ledger(spark, data_dir, since).near_actions)


def action_args_typing(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Typed top-level fields of contract call args."""
    a = Ledger(spark, data_dir, since).near_actions.where(F.col("action_name") == "FunctionCall")
    return a.select(
        "action_id",
        "method_name",
        F.json_tuple("args", "amount", "account_id", "receiver_id").alias("_amount", "account_id", "receiver_id"),
    ).select("action_id", "method_name", F.col("_amount").try_cast("decimal(38,0)").alias("amount"), "account_id", "receiver_id")


# ---------------------------------------------------------------- flows


def bridge_flows_by_chain(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Daily bridge USD per counterparty chain."""
    return flows.bridge_flows_by_chain(Ledger(spark, data_dir, since).bridge_moves)


def bridge_flows_by_platform(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Daily bridge USD per platform, one platform repriced hourly."""
    lg = Ledger(spark, data_dir, since)
    return flows.bridge_flows_by_platform(lg.bridge_moves, lg.hourly_prices)


def exchange_flows(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Daily USD into and out of exchanges."""
    lg = Ledger(spark, data_dir, since)
    return flows.exchange_flows(lg.ft_transfers, lg.addr_labels)


def exchange_token_flows(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Daily exchange flows per token."""
    lg = Ledger(spark, data_dir, since)
    return flows.exchange_flows(lg.ft_transfers, lg.addr_labels, by_token=True)


# ---------------------------------------------------------------- swaps


def reconstruct_swaps(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """SVM swaps rebuilt per transaction."""
    lg = Ledger(spark, data_dir)
    return swaps.reconstruct_swaps(lg.svm_txs, lg.svm_transfers, lg.addr_labels, lg.hourly_prices, since=since)


def dex_stats(spark: SparkSession, data_dir: str, since=None, as_of: dt.date = dt.date(2024, 6, 30), days: int = 1000) -> DataFrame:
    """Per-DEX swappers, swap transactions and USD volume."""
    lg = Ledger(spark, data_dir)
    return swaps.dex_stats(lg.svm_txs, lg.svm_transfers, lg.addr_labels, lg.hourly_prices, as_of, days)


# ---------------------------------------------------------------- first seen and cohorts


def signer_first_tx(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Earliest successful transaction per SVM fee payer."""
    return cohorts.signer_first_tx(Ledger(spark, data_dir, since).svm_txs)


def app_first_use(spark: SparkSession, data_dir: str, since=None, program: str = K.DEFAULT_APP_PROGRAM) -> DataFrame:
    """Earliest successful use per user of one program."""
    return cohorts.app_first_use(Ledger(spark, data_dir, since).svm_instrs, program)


def suffix_user_first_tx(spark: SparkSession, data_dir: str, since=None, suffix: str = K.TEMPO_SUFFIX) -> DataFrame:
    """First transaction of wallet-suffix accounts."""
    return cohorts.suffix_user_first_tx(Ledger(spark, data_dir, since).near_txs, suffix)


def token_first_seen(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Earliest transfer per token contract."""
    return cohorts.token_first_seen(Ledger(spark, data_dir, since).ft_transfers)


def new_tokens_monthly(spark: SparkSession, data_dir: str, since=None, upstream: str | None = None) -> DataFrame:
    """Token contracts first seen per month."""
    return cohorts.new_entities(_stored_or(spark, upstream, "token_first_seen", lambda: token_first_seen(spark, data_dir)))


def launch_platform_counts(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Token and NFT contracts per name platform."""
    lg = Ledger(spark, data_dir)
    return cohorts.launch_platform_counts(lg.ft_transfers, lg.nft_trades)


def first_activity(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Earliest DeFi or NFT activity per NEAR user."""
    lg = Ledger(spark, data_dir, since)
    return cohorts.first_activity(lg.dex_trades, lg.near_actions, lg.nft_trades)


def relay_usage(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Relayed transactions with their real user."""
    return cohorts.relay_usage(Ledger(spark, data_dir, since).near_txs)


def relay_cohort(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """All users of the relay wallet family."""
    return cohorts.relay_cohort(Ledger(spark, data_dir).near_txs)


def active_relay_cohort(spark: SparkSession, data_dir: str, since=None, as_of: dt.date = dt.date(2024, 6, 30), days: int = 90) -> DataFrame:
    """Wallet-family users active in the last days."""
    lg = Ledger(spark, data_dir)
    return cohorts.active_relay_cohort(lg.near_txs, cohorts.relay_cohort(lg.near_txs), as_of, days)


def welcome_transfers(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Native welcome transfers from the funding accounts."""
    return cohorts.welcome_transfers(Ledger(spark, data_dir, since).ft_transfers)


def first_touch_qualification(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Whether each welcome receiver was first reached by the welcome transfer."""
    t = Ledger(spark, data_dir).ft_transfers
    return cohorts.first_touch(t, cohorts.welcome_transfers(t))


def qualification_summary(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """How many welcome receivers there are, and how many did or did not qualify."""
    return cohorts.qualification_summary(first_touch_qualification(spark, data_dir))


def _stored_or(spark: SparkSession, upstream: str | None, name: str, compute) -> DataFrame:
    """The derived table ``name`` stored below ``upstream`` when there is one, else ``compute()``.

    Downstream jobs read their upstream tables as stored (as a refresh of the
    whole catalog leaves them) instead of recomputing them from full history.
    """
    if upstream is not None:
        stored = read_target(spark, f"{upstream.rstrip('/')}/{name}")
        if stored is not None:
            return stored
    return compute()


def _touch(spark: SparkSession, data_dir: str, upstream: str | None = None) -> DataFrame:
    return _stored_or(spark, upstream, "first_touch_qualification", lambda: first_touch_qualification(spark, data_dir))


def _first_activity(spark: SparkSession, data_dir: str, upstream: str | None = None) -> DataFrame:
    return _stored_or(spark, upstream, "first_activity", lambda: first_activity(spark, data_dir))


def funded_members(spark: SparkSession, data_dir: str, upstream: str | None = None) -> DataFrame:
    """Accounts that a welcome transfer reached first."""
    return cohorts.qualified_members(_touch(spark, data_dir, upstream)).select("user")


def _cohort(users: DataFrame) -> DataFrame:
    """A cohort's user column, computed once for jobs that join it several times."""
    return materialize(users.select("user"))


def cohort_daily_tx(spark: SparkSession, data_dir: str, since=None, upstream: str | None = None, members: DataFrame | None = None) -> DataFrame:
    """Daily transactions of qualified members, or of the given ones, direct and relayed."""
    lg = Ledger(spark, data_dir, since)
    return cohorts.cohort_daily_tx(lg.near_txs, members or _cohort(funded_members(spark, data_dir, upstream)))


def onboarding_fees(spark: SparkSession, data_dir: str, since=None, upstream: str | None = None) -> DataFrame:
    """Daily fees of the transactions that brought members their first transfer."""
    lg = Ledger(spark, data_dir, since)
    return cohorts.onboarding_fees(lg.near_txs, lg.full.ft_transfers, _touch(spark, data_dir, upstream))


def first_signed_tx_fees(spark: SparkSession, data_dir: str, since=None, upstream: str | None = None) -> DataFrame:
    """Daily sum of members' first signed transaction fees."""
    return cohorts.first_signed_tx_fees(Ledger(spark, data_dir).near_txs, _touch(spark, data_dir, upstream))


def cohort_ledger_funded(spark: SparkSession, data_dir: str, since=None, upstream: str | None = None, members: DataFrame | None = None) -> DataFrame:
    """Daily STRIDE and native ledger of qualified members, sales netted, relay fees charged."""
    lg = Ledger(spark, data_dir, since)
    members = members or _cohort(funded_members(spark, data_dir, upstream))
    return cohorts.cohort_ledger(
        lg.ft_transfers, lg.near_txs, lg.dex_trades, members, K.STRIDE_TOKEN, "STRIDE",
        drop_system="inbound", relay=K.STRIDE_RELAY, net_sales=True,
    )


def cohort_ledger_activity(spark: SparkSession, data_dir: str, since=None, upstream: str | None = None, members: DataFrame | None = None) -> DataFrame:
    """Daily PUP and native ledger of first-activity users, sales in their own column."""
    lg = Ledger(spark, data_dir, since)
    users = members or _cohort(_first_activity(spark, data_dir, upstream))
    return cohorts.cohort_ledger(
        lg.ft_transfers, lg.near_txs, lg.dex_trades, users, K.PUP_TOKEN, "PUP",
        drop_system="inbound", relay=None, net_sales=False,
    )


def cohort_ledger_relay(spark: SparkSession, data_dir: str, since=None, members: DataFrame | None = None) -> DataFrame:
    """Daily wNEAR and native ledger of relay-cohort users, system transfers dropped, sales netted."""
    lg = Ledger(spark, data_dir, since)
    users = members or _cohort(relay_cohort(spark, data_dir))
    return cohorts.cohort_ledger(
        lg.ft_transfers, lg.near_txs, lg.dex_trades, users, K.WNEAR, "wNEAR",
        drop_system="both", relay=None, net_sales=True,
    )


def _funded_ledger(spark: SparkSession, data_dir: str, upstream: str | None) -> DataFrame:
    return _stored_or(spark, upstream, "cohort_ledger_funded", lambda: cohort_ledger_funded(spark, data_dir, upstream=upstream))


def estimated_balances(spark: SparkSession, data_dir: str, since=None, upstream: str | None = None) -> DataFrame:
    """Estimated balance per token, type and user of the funded cohort ledger."""
    return cohorts.estimated_balances(_funded_ledger(spark, data_dir, upstream))


def negative_balances(spark: SparkSession, data_dir: str, since=None, upstream: str | None = None) -> DataFrame:
    """Funded-cohort balances that went below zero, a check of the ledger's completeness."""
    return cohorts.estimated_balances(_funded_ledger(spark, data_dir, upstream), negative_only=True)


def capital_in_action(spark: SparkSession, data_dir: str, since=None, upstream: str | None = None, members: DataFrame | None = None) -> DataFrame:
    """Daily wNEAR bought, lent and swapped to staked tokens by qualified members and their relay, or by given members alone."""
    lg = Ledger(spark, data_dir, since)
    if members is not None:
        return cohorts.capital_in_action(lg.dex_trades, lg.near_actions, members, relays=())
    return cohorts.capital_in_action(lg.dex_trades, lg.near_actions, _cohort(funded_members(spark, data_dir, upstream)))


def capital_in_action_activity(
    spark: SparkSession, data_dir: str, since=None, upstream: str | None = None, members: DataFrame | None = None
) -> DataFrame:
    """Daily wNEAR bought, lent and swapped to staked tokens by first-activity users (no relay)."""
    lg = Ledger(spark, data_dir, since)
    users = members or _cohort(_first_activity(spark, data_dir, upstream))
    return cohorts.capital_in_action(lg.dex_trades, lg.near_actions, users, relays=())


def capital_in_action_relay(
    spark: SparkSession, data_dir: str, since=None, as_of: dt.date = dt.date(2024, 6, 30), days: int = 90
) -> DataFrame:
    """The same measures for wallet-family users active in the ``days`` before ``as_of`` and their relay,
    over those days."""
    start = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    full = Ledger(spark, data_dir)
    users = _cohort(cohorts.active_relay_cohort(full.near_txs, cohorts.relay_cohort(full.near_txs), as_of, days))
    lg = Ledger(spark, data_dir, start)
    out = cohorts.capital_in_action(lg.dex_trades, lg.near_actions, users, relays=(K.TEMPO_RELAY,))
    return out.where(F.col("day") < F.lit(as_of))


def onboarding_retention(spark: SparkSession, data_dir: str, since=None, upstream: str | None = None) -> DataFrame:
    """Weekly share of each onboarding week's members that are still active."""
    return cohorts.onboarding_retention(Ledger(spark, data_dir).near_txs, _touch(spark, data_dir, upstream))


def welcome_money_trace(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Every account that welcome money can have reached, when and by how few transfers."""
    return traces.welcome_money_trace(Ledger(spark, data_dir).ft_transfers)


def welcome_wallet_clusters(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Welcome receivers grouped by the native transfers among them."""
    lg = Ledger(spark, data_dir)
    return traces.welcome_wallet_clusters(lg.ft_transfers, lg.addr_labels)


def token_holder_distribution(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Holders of every token on every day and how concentrated their holdings are."""
    return holdings.token_holder_distribution(Ledger(spark, data_dir).ft_transfers)


def trader_realized_gains(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Realized gains per trader and token, the earliest purchases sold first."""
    return holdings.trader_realized_gains(Ledger(spark, data_dir).dex_trades)


def token_price_candles(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Hourly price candles of every swapped token."""
    return prices.token_price_candles(Ledger(spark, data_dir).dex_trades)


def network_daily_report(spark: SparkSession, data_dir: str, since=None, upstream: str | None = None) -> DataFrame:
    """One row per day with the figures of the whole network, from the stored daily tables when given."""
    lg = Ledger(spark, data_dir)
    daily = lambda job: _stored_or(spark, upstream, job.__name__, lambda: job(spark, data_dir))
    return report.network_daily_report(
        lg.near_txs, lg.dex_trades, daily(daily_tx_fees), daily(bridge_flows_by_platform), daily(exchange_flows), daily(nft_platform_daily),
        circulating_supply(spark, data_dir, upstream=upstream),
    )


def volume_in_numeraire(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Monthly outbound volume of welcome receivers in tokens, USD and NEAR."""
    lg = Ledger(spark, data_dir, since)
    receivers = cohorts.welcome_transfers(Ledger(spark, data_dir).ft_transfers)
    return cohorts.volume_in_numeraire(lg.ft_transfers, lg.dex_trades, lg.hourly_prices, receivers)


# ---------------------------------------------------------------- nft and scores


def sales_with_royalty(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """NFT sales with royalty measures."""
    return nft.sales_with_royalty(Ledger(spark, data_dir, since).nft_trades).select(*nft.SALE_COLUMNS)


def nft_collection_daily(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Daily NFT sale totals per collection."""
    return nft.collection_daily(nft.sales_with_royalty(Ledger(spark, data_dir, since).nft_trades))


def nft_platform_daily(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Daily NFT sale totals per marketplace."""
    return nft.platform_daily(nft.sales_with_royalty(Ledger(spark, data_dir, since).nft_trades))


def score_distribution(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Score histogram per chain and snapshot date."""
    s = Ledger(spark, data_dir).wallet_scores
    if since is not None:
        s = s.where(F.col("score_date") >= F.lit(since.date() if isinstance(since, dt.datetime) else since))
    return scores.score_distribution(s)


def score_spread(spark: SparkSession, data_dir: str, since=None, upstream: str | None = None) -> DataFrame:
    """Weighted mean and discrete quantiles per chain and date, from the stored histogram when given."""
    hist = _stored_or(spark, upstream, "score_distribution", lambda: score_distribution(spark, data_dir))
    if since is not None:
        hist = hist.where(F.col("score_date") >= F.lit(since.date() if isinstance(since, dt.datetime) else since))
    return scores.score_spread(hist)


def top_wallet_profiles(spark: SparkSession, data_dir: str, since=None, score_date: dt.date = dt.date(2024, 6, 24), k: int = 10_000) -> DataFrame:
    """Profiles of the top-scored NEAR wallets."""
    lg = Ledger(spark, data_dir)
    return scores.top_wallet_profiles(lg.wallet_scores, lg.near_txs, lg.ft_transfers, score_date, k)


def scored_wallet_profiles(spark: SparkSession, data_dir: str, since=None, score_date: dt.date = dt.date(2024, 6, 24), k: int = 10_000) -> DataFrame:
    """Profiles of the top-scored wallets of every chain."""
    lg = Ledger(spark, data_dir)
    return scores.scored_wallet_profiles(lg.wallet_scores, lg.near_txs, lg.ft_transfers, lg.chain_txs, lg.chain_transfers, score_date, k)


# ---------------------------------------------------------------- prices


def transfer_usd_fill(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Every token transfer with a USD value, at the last known price where none was reported."""
    lg = Ledger(spark, data_dir, since)
    return prices.transfer_usd_fill(lg.ft_transfers, lg.hourly_prices)


# ---------------------------------------------------------------- table catalog

# Transaction- and sale-keyed tables are stored in day folders of their block time.
_BY_DAY = {"partition_by": "day", "partition_from": "block_timestamp"}


def _daily(name: str, keys: tuple[str, ...] = ("day",), **kw) -> TableSpec:
    return TableSpec(name=name, keys=keys, period_col="day", partition_by="day", **kw)


TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in [
        _daily("daily_active_signers"),
        # Transactions may be loaded a week late, and the months are counted from these days.
        _daily("daily_signers", ("day", "signer_id"), lookback=10),
        TableSpec("monthly_active_signers", ("month",), "month", 2, "month", partition_by="month"),
        _daily("app_daily_activity"),
        _daily("daily_tx_stats"),
        _daily("program_daily_tx_outer", ("day", "program_id")),
        _daily("program_daily_tx_inner", ("day", "program_id")),
        TableSpec("program_usage_buckets", ("bucket",), mode="reload"),
        TableSpec("signer_lifetime_summary", (), mode="reload"),
        _daily("relayed_tx_by_wallet", ("day", "wallet")),
        TableSpec("contract_deploys_weekly", ("week", "predecessor_id"), "week", 4, "week", partition_by="week"),
        TableSpec("contract_deploys_monthly", ("month", "predecessor_id"), "month", 2, "month", partition_by="month"),
        TableSpec("top_projects", ("project_name",), mode="reload"),
        _daily("project_daily_stats", ("day", "project_name")),
        _daily("daily_tx_fees"),
        _daily("daily_storage_deposits", audit=True),
        _daily("relay_daily_fees"),
        _daily("fee_matrix"),
        TableSpec("program_fee_attribution", ("program",), mode="reload"),
        TableSpec("priority_fee_split", ("day",), mode="reload"),
        _daily("usdq_mint_burn_supply", ("day", "token")),
        _daily("zero_address_supply"),
        _daily("authorized_supply"),
        _daily("bridge_flows_by_chain", ("day", "other_chain"), audit=True),
        _daily("bridge_flows_by_platform", ("day", "platform")),
        _daily("exchange_flows", ("day", "exchange_name")),
        _daily("exchange_token_flows", ("day", "exchange_name", "contract_address", "symbol")),
        TableSpec("reconstruct_swaps", ("tx_id",), "block_timestamp", 3, "day", **_BY_DAY),
        TableSpec("dex_stats", ("dex_name",), mode="reload"),
        TableSpec("signer_first_tx", ("signer",), "first_ts", 2, "day_exact", mode="insert_missing"),
        TableSpec("app_first_use", ("signer",), "first_ts", 2, "day_exact", mode="insert_missing"),
        TableSpec("suffix_user_first_tx", ("signer_id",), None, mode="keep_earliest", time_col="first_ts"),
        TableSpec("token_first_seen", ("contract_address",), None, mode="insert_missing"),
        TableSpec("first_activity", ("user",), "first_activity", 1, mode="keep_earliest", time_col="first_activity"),
        TableSpec("relay_usage", ("tx_hash",), "block_timestamp", 2, **_BY_DAY),
        TableSpec("welcome_transfers", ("block_timestamp", "tx_hash", "receiver"), "block_timestamp", 2, **_BY_DAY),
        TableSpec("first_touch_qualification", ("receiver",), None, mode="insert_missing"),
        _daily("cohort_daily_tx"),
        TableSpec("cohort_ledger_funded", cohorts.LEDGER_KEYS, "day", 3, partition_by="day"),
        TableSpec("cohort_ledger_activity", cohorts.LEDGER_KEYS, "day", 3, partition_by="day"),
        TableSpec("cohort_ledger_relay", cohorts.LEDGER_KEYS, "day", 3, partition_by="day"),
        _daily("capital_in_action"),
        _daily("capital_in_action_activity"),
        _daily("capital_in_action_relay"),
        TableSpec("sales_with_royalty", ("receipt_id", "token_id"), "block_timestamp", 2, repeated_keys=True, **_BY_DAY),
        _daily("nft_collection_daily", ("day", "nft_address")),
        _daily("nft_platform_daily", ("day", "platform_name")),
        TableSpec("score_distribution", ("chain", "score_date", "score"), "score_date", 2, partition_by="score_date", group_col="chain"),
        TableSpec("score_spread", ("chain", "score_date"), "score_date", 2, partition_by="score_date", group_col="chain"),
    ]
}


#: Tables about a cohort, and the cohort of each.
COHORTS: dict[str, Callable[..., DataFrame]] = {
    "cohort_daily_tx": funded_members,
    "cohort_ledger_funded": funded_members,
    "cohort_ledger_activity": _first_activity,
    "cohort_ledger_relay": lambda spark, data_dir, upstream=None: relay_cohort(spark, data_dir),
    "capital_in_action": funded_members,
    "capital_in_action_activity": _first_activity,
}


def restated(run: Callable[..., DataFrame], joined: DataFrame, bound: dt.datetime, per_member: bool) -> DataFrame:
    """The table's rows from ``bound`` on, and those before it that change because the accounts in ``joined`` are now members.

    ``run`` is the table's job. Where a row belongs to one member, those of new members are all there is to add.
    Where a row sums up all members, the days on which new members did something are worked out anew, so that
    running this again gives the same rows. They come from the same pass over the facts as the rows from ``bound`` on.
    """
    day = F.col("day")
    own = run(members=joined).where(day < F.lit(bound.date()))
    if per_member:
        return run(since=bound).unionByName(own)
    days = [r[0] for r in own.select("day").distinct().collect()]  # as many as the calendar has at most
    rows = run(since=dt.datetime.combine(min(days, default=bound.date()), dt.time()))
    return rows.where((day >= F.lit(bound.date())) | day.isin(days))


def refresh_table(
    spark: SparkSession,
    name: str,
    data_dir: str,
    path: str,
    now: dt.datetime | None = None,
    upstream: str | None = None,
    start: dt.datetime | None = None,
    **options: object,
) -> dt.datetime:
    """Bring the stored table ``name`` at ``path`` up to date from ``data_dir``.

    A table not stored yet is backfilled over all history, or from ``start``.
    ``now`` is the run time: jobs that describe a date take its day. ``options``
    go to the job as they are, such as the time range of ``top_projects``.
    ``upstream`` is a folder of stored derived tables (by name) that the job
    reads instead of recomputing them. Returns the lower time bound that was
    re-read.

    A cohort's table keeps the list of its members beside it. Accounts that have joined since the last refresh have
    a history before the re-read window, so the rows they change there are restated too.
    """
    job = globals()[name]
    takes = inspect.signature(job).parameters
    known = {"upstream": upstream, "as_of": now and now.date()}
    extra = {k: v for k, v in known.items() if v is not None and k in takes} | options
    run = lambda **given: job(spark, data_dir, **(extra | given))
    spec = TABLES[name]
    if name not in COHORTS:
        return refresh(spark, spec, path, lambda bound: run(since=bound), now=now, start=start)

    listed = f"{path.rstrip('/')}.members"
    members, before = COHORTS[name](spark, data_dir, upstream=upstream).select("user"), read_target(spark, listed)
    joined = materialize(members if before is None else members.join(before, "user", "left_anti"))

    def compute(bound: dt.datetime) -> DataFrame:
        if bound <= (start or spec.default_start) or joined.isEmpty():
            return run(since=bound)
        return restated(run, joined, bound, per_member="user" in spec.keys)

    bound = refresh(spark, spec, path, compute, now=now, start=start)
    # Listed only now: if the refresh failed, the next one restates these members' days again.
    append_rows(listed, joined)
    return bound

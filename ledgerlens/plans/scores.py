"""Address scores: histograms, discrete quantiles and top-wallet profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import moment, month_start
from ledgerlens.operators.aggregates import discrete_quantile
from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.operators.refresh import materialize


def score_distribution(wallet_scores: DataFrame) -> DataFrame:
    """Rows per chain, snapshot date and score; repeated address rows count each time."""
    return wallet_scores.groupBy(
        F.col("blockchain").alias("chain"), "score_date", F.col("total_score").alias("score")
    ).agg(F.count(F.lit(1)).alias("count_with_score"))


def score_spread(histogram: DataFrame) -> DataFrame:
    """Weighted mean and discrete median, p90 and p99 per chain and date, from the histogram.

    Reads the histogram, not the raw scores, so the window sorts at most 16
    scores per group. A quantile is the smallest score whose cumulative count
    reaches the share, compared in integers (no interpolation).
    """
    g = ["chain", "score_date"]
    w = Window.partitionBy(*g).orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = histogram.select(
        *g,
        "score",
        "count_with_score",
        F.sum("count_with_score").over(w).alias("_cum"),
        F.sum("count_with_score").over(Window.partitionBy(*g)).alias("_total"),
    )
    cum, total, score = F.col("_cum"), F.col("_total"), F.col("score")
    return ranked.groupBy(*g).agg(
        (F.sum(score * F.col("count_with_score")) / F.sum("count_with_score")).alias("avg_score"),
        discrete_quantile(score, cum, total, 50).alias("median_score"),
        discrete_quantile(score, cum, total, 90).alias("percentile90_score"),
        discrete_quantile(score, cum, total, 99).alias("percentile99_score"),
    )


def top_wallets(wallet_scores: DataFrame, chain: str, score_date: dt.date, k: int) -> DataFrame:
    """The ``k`` best addresses of a chain on a date: score, then address, both descending."""
    return (
        wallet_scores.where((F.col("blockchain") == chain) & (F.col("score_date") == F.lit(score_date)))
        .groupBy("user_address")
        .agg(F.max("total_score").alias("total_score"))
        .orderBy(F.col("total_score").desc(), F.col("user_address").desc())
        .limit(k)
    )


def top_wallet_profiles(
    wallet_scores: DataFrame,
    near_txs: DataFrame,
    ft_transfers: DataFrame,
    score_date: dt.date = dt.date(2024, 6, 24),
    k: int = 10_000,
    as_of: dt.date = dt.date(2024, 6, 30),
    chain: str = "near",
    months: int = 48,
) -> DataFrame:
    """Profiles of the top ``k`` wallets: max nonce and active months over ``months``
    months before ``as_of``, and all-time USD volume sent.

    The wallet list holds at most ``k`` rows: it is ranked once (checkpointed,
    since three joins read it), broadcast to both fact scans, and each fact
    side is aggregated per wallet before the inner joins.
    """
    top = F.broadcast(materialize(top_wallets(wallet_scores, chain, score_date, k)))
    start = F.add_months(F.lit(as_of), -months).cast("timestamp_ntz")
    end = moment(as_of)
    txs = near_txs.where((F.col("block_timestamp") >= start) & (F.col("block_timestamp") < end))
    tx_stats = (
        txs.join(top, txs["signer_id"] == top["user_address"], "left_semi")
        .groupBy(F.col("signer_id").alias("address"))
        .agg(
            F.max("nonce").alias("tx_count_lifetime"),
            F.count_distinct(month_start("block_timestamp")).alias("distinct_months_active"),
        )
    )
    volume = (
        ft_transfers.join(top, ft_transfers["origin_from_address"] == top["user_address"], "left_semi")
        .groupBy(F.col("origin_from_address").alias("address"))
        .agg(F.sum(F.coalesce("amount_usd", F.lit(0.0))).alias("lifetime_usd_volume"))
    )
    return (
        top.select(F.col("user_address").alias("address"), "total_score")
        .join(tx_stats, "address")
        .join(volume, "address")
        .select(
            F.lit(chain).alias("blockchain"),
            "address",
            "total_score",
            F.lit(score_date).alias("score_date"),
            "tx_count_lifetime",
            "lifetime_usd_volume",
            "distinct_months_active",
        )
    )


def best_wallets(wallet_scores: DataFrame, score_date: dt.date, k: int, parts: int = 64) -> DataFrame:
    """The ``k`` best addresses of every chain on a date: score, then address, both descending.

    All chains are ranked in one pass. A chain's addresses are first ranked in ``parts`` parts, each of which
    keeps ``k``, so the final ranking of a chain sees at most ``parts * k`` rows however many wallets it has.
    """
    scored = (
        wallet_scores.where(F.col("score_date") == F.lit(score_date))
        .groupBy("blockchain", F.col("user_address").alias("address"))
        .agg(F.max("total_score").alias("total_score"))
    )
    best = [F.desc("total_score"), F.desc("address")]
    part = F.pmod(F.xxhash64("address"), F.lit(parts))
    for keys in (["blockchain", "_part"], ["blockchain"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*best))
        scored = scored.withColumn("_part", part).withColumn("_place", place).where(F.col("_place") <= k).drop("_part", "_place")
    return scored


def scored_wallet_profiles(
    wallet_scores: DataFrame,
    near_txs: DataFrame,
    ft_transfers: DataFrame,
    chain_txs: DataFrame,
    chain_transfers: DataFrame,
    score_date: dt.date = dt.date(2024, 6, 24),
    k: int = 10_000,
    as_of: dt.date = dt.date(2024, 6, 30),
    months: int = 48,
    near: str = "near",
) -> DataFrame:
    """Profiles of the ``k`` best scored wallets of every chain: lifetime transactions, USD volume and active months.

    Transactions count over ``months`` months before ``as_of``, transfers over all time; wallets without either drop.
    One chain has tables of its own; the others share theirs. Both are stacked, cut to the listed wallets and
    reduced to one row per wallet before the profiles are joined.
    """
    top = materialize(best_wallets(wallet_scores, score_date, k))
    listed = bounded_broadcast(top.select("blockchain", "address"))
    on = ["blockchain", "address"]
    txs = near_txs.select(F.lit(near).alias("blockchain"), F.col("signer_id").alias("address"), "block_timestamp", "nonce").unionByName(
        chain_txs.where(F.col("blockchain") != near).select("blockchain", F.col("from_address").alias("address"), "block_timestamp", "nonce")
    )
    start = F.add_months(F.lit(as_of), -months).cast("timestamp_ntz")
    tx_stats = (
        txs.where((F.col("block_timestamp") >= start) & (F.col("block_timestamp") < moment(as_of)))
        .join(listed, on, "left_semi")
        .groupBy(*on)
        .agg(F.max("nonce").alias("tx_count_lifetime"), F.count_distinct(month_start("block_timestamp")).alias("distinct_months_active"))
    )
    sent = ft_transfers.select(F.lit(near).alias("blockchain"), F.col("origin_from_address").alias("address"), "amount_usd").unionByName(
        chain_transfers.where(F.col("blockchain") != near).select("blockchain", F.col("origin_from_address").alias("address"), "amount_usd")
    )
    volume = sent.join(listed, on, "left_semi").groupBy(*on).agg(F.sum(F.coalesce("amount_usd", F.lit(0.0))).alias("lifetime_usd_volume"))
    return top.join(tx_stats, on).join(volume, on).select(
        *on, "total_score", F.lit(score_date).alias("score_date"), "tx_count_lifetime", "lifetime_usd_volume", "distinct_months_active"
    )

"""NFT sales: royalties from payout maps, and daily collection and platform totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.functions.scalar import utc_day


def sales_with_royalty(
    nft_trades: DataFrame,
    fee_rates: Sequence[tuple[str, float]] = K.PLATFORM_FEE_RATES,
    scale: float = K.YOCTO_PER_COIN,
) -> DataFrame:
    """Each sale with royalty amount, fraction of price, royalty count and total fees.

    The largest payout of the map is the seller's (one only, even on ties);
    every other payout is royalty. All of it is per-row array work on the map
    (sort, slice, fold), so the step is a narrow projection with no shuffle.
    Sales with a NULL map drop.
    """
    payouts = F.array_sort(
        F.filter(
            F.transform(F.map_values("royalties"), lambda v: v.try_cast("double") / F.lit(scale)),
            lambda x: x.isNotNull(),
        ),
        lambda a, b: F.when(a > b, -1).when(a < b, 1).otherwise(0),
    )
    others = F.slice(payouts, 2, F.greatest(F.size(payouts) - 1, F.lit(0)))
    royalty = F.aggregate(others, F.lit(0.0), lambda acc, x: acc + x)
    fee = F.col("platform_fee")
    for platform, rate in fee_rates:
        fee = F.when(F.col("platform_name") == platform, F.col("price") * F.lit(rate)).otherwise(fee)
    sales = nft_trades.where(F.col("royalties").isNotNull()).select(
        "tx_hash",
        "receipt_id",
        "token_id",
        "block_timestamp",
        "platform_name",
        "nft_address",
        "price",
        "affiliate_amount",
        fee.alias("platform_fee"),
        royalty.alias("royalty_amount"),
        F.greatest(F.size("royalties") - 1, F.lit(0)).cast("int").alias("n_royalties"),
    )
    return sales.select(
        "*",
        F.when(F.col("price") == 0, F.lit(0.0)).otherwise(F.col("royalty_amount") / F.col("price")).alias("royalty_percent"),
        (
            F.col("royalty_amount")
            + F.coalesce("affiliate_amount", F.lit(0.0))
            + F.coalesce("platform_fee", F.lit(0.0))
        ).alias("total_fees_amount"),
    )


SALE_COLUMNS = (
    "receipt_id",
    "token_id",
    "block_timestamp",
    "platform_name",
    "nft_address",
    "price",
    "affiliate_amount",
    "platform_fee",
    "royalty_amount",
    "royalty_percent",
    "total_fees_amount",
    "n_royalties",
)


def collection_name(nft_address: str = "nft_address"):
    """First dotted segment after a leading 'nft.' ('nft.zoo.near' gives 'zoo')."""
    return F.split_part(F.regexp_replace(F.col(nft_address), r"^nft\.", ""), F.lit("."), F.lit(1))


def _sale_measures():
    return [
        F.sum("price").alias("total_price"),
        F.sum("affiliate_amount").alias("total_affiliate"),
        F.sum("platform_fee").alias("total_platform_fee"),
        F.sum("royalty_amount").alias("total_royalty"),
        F.count_distinct("tx_hash").alias("n_tx"),
        F.count_distinct("receipt_id").alias("n_receipts"),
    ]


def collection_daily(sales: DataFrame) -> DataFrame:
    """Daily sale sums and counts per collection, with its short name."""
    daily = sales.groupBy(utc_day("block_timestamp").alias("day"), "nft_address").agg(*_sale_measures())
    return daily.select(
        "day", "nft_address", collection_name().alias("collection_name"),
        "total_price", "total_affiliate", "total_platform_fee", "total_royalty", "n_tx", "n_receipts",
    )


def platform_daily(sales: DataFrame) -> DataFrame:
    """Daily sale sums and counts per marketplace."""
    return sales.groupBy(utc_day("block_timestamp").alias("day"), "platform_name").agg(*_sale_measures())

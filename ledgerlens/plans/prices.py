"""Token values and prices in USD."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.functions.scalar import hour_start
from ledgerlens.operators.asof import last_known
from ledgerlens.operators.refresh import materialize


def transfer_usd_fill(ft_transfers: DataFrame, hourly_prices: DataFrame, chain: str = "near", native: str = K.NATIVE_CONTRACT, wrapped: str = K.WNEAR) -> DataFrame:
    """Every transfer with a USD value: the reported one, else its amount at the last known hourly price.

    The native coin takes the price of its wrapped token. ``usd_source`` says where the value comes from:
    'reported', 'price' or 'none'.
    """
    token = F.when(F.col("contract_address") == native, F.lit(wrapped)).otherwise(F.col("contract_address"))
    kept = ["tx_hash", "block_timestamp", "from_address", "to_address", "contract_address", "amount", "amount_usd"]
    # Transfers that report a value ask for no price, so they stay out of the lookup.
    rows = ft_transfers.select(*kept, F.when(F.col("amount_usd").isNull(), token).alias("_token"))
    prices = hourly_prices.where(F.col("blockchain") == chain).select(F.col("token_address").alias("_token"), "hour", "price")
    priced = last_known(rows, prices, ["_token"], "hour", "price", "_price", rows_time="block_timestamp")
    source = F.when(F.col("amount_usd").isNotNull(), "reported").when((F.col("amount") * F.col("_price")).isNotNull(), "price").otherwise("none")
    return priced.select(*kept[:-1], F.coalesce("amount_usd", F.col("amount") * F.col("_price")).alias("amount_usd"), source.alias("usd_source"))


def token_price_candles(dex_trades: DataFrame) -> DataFrame:
    """Hourly open, high, low and close price and volume of every swapped token, also of those without a price feed.

    A swap prices the token bought at its own value, else at that of the token sold, and the other way round. Without
    a value, or with an amount of 0 or less, there is no price; identical rows count once. Prices at one time are
    averaged for open and close. Up to the latest priced hour of any token, an hour without a price repeats the
    close before it, with no trades and no volume.
    """

    def quote(token: str, amount: str, *values: str) -> Column:
        value = F.coalesce(*values)
        return F.struct(F.col(token).alias("token_address"), value.alias("value"), F.when(F.col(amount) > 0, value / F.col(amount)).alias("price"))

    sides = F.array(
        quote("token_out_contract", "amount_out", "amount_out_usd", "amount_in_usd"),
        quote("token_in_contract", "amount_in", "amount_in_usd", "amount_out_usd"),
    )
    quotes = dex_trades.distinct().select("block_timestamp", F.explode(sides).alias("q")).select("block_timestamp", "q.*").where(F.col("price").isNotNull())
    # Reduced by time first, so that a busy hour of a busy token is spread over tasks.
    moments = quotes.groupBy("token_address", "block_timestamp").agg(
        F.avg("price").alias("price"), F.max("price").alias("high"), F.min("price").alias("low"), F.sum("value").alias("volume"), F.count(F.lit(1)).alias("n")
    )
    hours = materialize(
        moments.groupBy("token_address", hour_start("block_timestamp").alias("priced")).agg(
            F.min_by("price", "block_timestamp").alias("first"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("price", "block_timestamp").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("n").alias("n"),
        )
    )
    last = F.lit(hours.agg(F.max("priced")).first()[0]).cast("timestamp_ntz")
    until = F.coalesce(F.lead("priced").over(Window.partitionBy("token_address").orderBy("priced")) - F.expr("interval 1 hour"), last)
    filled = hours.withColumn("until", until).withColumn("hour", F.explode(F.sequence("priced", "until", F.expr("interval 1 hour"))))
    own = F.col("hour") == F.col("priced")
    price = lambda c: F.when(own, F.col(c)).otherwise(F.col("close"))
    return filled.select(
        "token_address",
        "hour",
        price("first").alias("open"),
        price("high").alias("high"),
        price("low").alias("low"),
        "close",
        F.when(own, F.col("volume")).otherwise(F.lit(0.0)).alias("volume_usd"),
        F.when(own, F.col("n")).otherwise(F.lit(0)).alias("n_trades"),
    )

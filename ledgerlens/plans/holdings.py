"""What accounts hold: realized gains of traders and how holdings of a token are spread."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.functions.scalar import utc_day
from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.operators.refresh import materialize

# A balance up to this counts as nothing held.
DUST = 1e-6


def trader_realized_gains(dex_trades: DataFrame) -> DataFrame:
    """Cost, proceeds and gain in USD per trader and token when the earliest purchases are sold first, and what is left.

    A swap buys one token and sells another, each for the swap's value. What a sale lacks is unmatched: it has neither
    cost nor proceeds, and later purchases never cover it. Identical rows count once; swaps without a value, or with
    an amount of 0 or less, are left out. Purchases at one time come before sales at it.

    Sales are never paired with purchases. The unmatched amount so far is the most by which sales have ever exceeded
    purchases, which gives the matched part of each sale; the matched total then uses up purchases from the first
    one on. These running figures are taken within each day and carried over from day to day, so a trader with very
    many swaps is spread over as many tasks as there are days.
    """
    value = F.coalesce("amount_out_usd", "amount_in_usd")
    swaps = dex_trades.distinct().where((F.col("amount_in") > 0) & (F.col("amount_out") > 0) & value.isNotNull())
    none = F.lit(0.0)
    bought = F.struct(F.col("token_out_contract").alias("token"), F.col("amount_out").alias("bought"), value.alias("paid"), none.alias("sold"), none.alias("earned"))
    sold = F.struct(F.col("token_in_contract").alias("token"), none.alias("bought"), none.alias("paid"), F.col("amount_in").alias("sold"), value.alias("earned"))
    key = ["trader", "token"]
    lots = (
        swaps.select("trader", "block_timestamp", F.explode(F.array(bought, sold)).alias("s"))
        .select("trader", "block_timestamp", "s.*")
        .groupBy(*key, "block_timestamp")
        .agg(*[F.sum(c).alias(c) for c in ("bought", "paid", "sold", "earned")])
        .withColumn("day", utc_day("block_timestamp"))
    )
    today = Window.partitionBy(*key, "day").orderBy("block_timestamp")
    lots = lots.withColumns({"bought_upto": F.sum("bought").over(today), "sold_upto": F.sum("sold").over(today)})
    lots = materialize(lots.withColumn("short_upto", F.max(F.col("sold_upto") - F.col("bought_upto")).over(today)))

    days = lots.groupBy(*key, "day").agg(F.sum("bought").alias("bought"), F.sum("sold").alias("sold"), F.max("short_upto").alias("short"))
    ordered, whole = Window.partitionBy(*key).orderBy("day"), Window.partitionBy(*key)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*key, "day", "short", *[F.coalesce(F.sum(c).over(before), none).alias(f"{c}_before") for c in ("bought", "sold")], F.sum("sold").over(whole).alias("sold_total"))
    days = days.withColumn("short", F.col("sold_before") - F.col("bought_before") + F.col("short"))
    carried = days.select(
        *key, "day", "bought_before", "sold_before",
        F.greatest(none, F.max("short").over(before)).alias("short_before"),
        (F.col("sold_total") - F.greatest(none, F.max("short").over(whole))).alias("matched_total"),
    )

    rows = lots.join(carried, [*key, "day"])
    # The most that sales exceeded purchases by, up to this time and up to the time before it.
    short = F.greatest("short_before", F.col("sold_before") - F.col("bought_before") + F.col("short_upto"))
    rows = rows.withColumn("short", short)
    missing = F.col("short") - F.coalesce(F.lag("short").over(today), F.col("short_before"))
    rows = rows.withColumn("missing", F.least("sold", missing))
    held_before = F.col("bought_before") + F.col("bought_upto") - F.col("bought")
    used = F.least("bought", F.greatest(none, F.col("matched_total") - held_before))
    part = lambda amount, of, usd: F.when(F.col(of) > 0, amount / F.col(of) * F.col(usd)).otherwise(none)
    sums = rows.groupBy(*key).agg(
        F.sum("missing").alias("unmatched_amount"),
        F.sum(part(used, "bought", "paid")).alias("cost_usd"),
        F.sum(part(F.col("sold") - F.col("missing"), "sold", "earned")).alias("proceeds_usd"),
        F.sum(F.col("bought") - used).alias("open_amount"),
        F.sum(part(F.col("bought") - used, "bought", "paid")).alias("open_cost_usd"),
    )
    return sums.select(*key, "unmatched_amount", "cost_usd", "proceeds_usd", (F.col("proceeds_usd") - F.col("cost_usd")).alias("gain_usd"), "open_amount", "open_cost_usd")


def token_holder_distribution(ft_transfers: DataFrame, excluded: Sequence[str] = ("system", K.ZERO_ACCOUNT), top: int = 10, steps: int = 20) -> DataFrame:
    """Holders of every token on every day, what they hold, the share of the ``top`` largest, and how few hold half.

    A balance is all an account received less all it sent up to the day's end; rows with a negative amount are left
    out. Days run from a token's first transfer to the latest day of the table. Half is met to within a billionth.

    Balances aren't repeated for every day. Each lasts from one change to the next, and balances are counted by size
    class, ``steps`` for each factor of e. Running totals over the classes show in which one the ``top``-th holder and
    the half lie, and only the balances of those classes are put in order. So a token that most accounts hold is
    spread over its days and size classes.
    """
    day = utc_day("block_timestamp")
    last = ft_transfers.agg(F.max(day)).first()[0]
    moved = ft_transfers.where(F.col("amount") >= 0).select(day.alias("day"), "contract_address", "from_address", "to_address", "amount")
    end = F.date_add(F.lit(last).cast("date"), 1)
    legs = F.array(F.struct(F.col("to_address").alias("account"), F.col("amount").alias("change")), F.struct(F.col("from_address").alias("account"), (-F.col("amount")).alias("change")))
    changes = (
        moved.where("from_address <> to_address")
        .select("day", "contract_address", F.explode(legs).alias("leg"))
        .select("day", "contract_address", "leg.*")
        .where(~F.col("account").isin(list(excluded)))
        .groupBy("contract_address", "account", "day")
        .agg(F.sum("change").alias("change"))
    )
    own = Window.partitionBy("contract_address", "account").orderBy("day")
    spans = changes.select("contract_address", "day", F.coalesce(F.lead("day").over(own), end).alias("until"), F.sum("change").over(own).alias("balance"))
    spans = spans.where(F.col("balance") > DUST).withColumn("size", F.floor(F.log("balance") * steps))
    # Equal balances over the same days, such as those of an airdrop, are one row from here on.
    spans = materialize(spans.groupBy("contract_address", "size", "balance", "day", "until").agg(F.count(F.lit(1)).alias("n")))

    held = F.col("n") * F.col("balance")
    ends = F.array(F.struct("day", "n", held.alias("held")), F.struct(F.col("until").alias("day"), (-F.col("n")).alias("n"), (-held).alias("held")))
    turns = spans.select("contract_address", "size", F.explode(ends).alias("e")).groupBy("contract_address", "size", F.col("e.day").alias("from"))
    by_class = Window.partitionBy("contract_address", "size").orderBy("from")
    classes = (
        turns.agg(F.sum("e.n").alias("n"), F.sum("e.held").alias("held"))
        .select("contract_address", "size", "from", F.lead("from").over(by_class).alias("until"), F.sum("n").over(by_class).alias("n"), F.sum("held").over(by_class).alias("held"))
        .where("n > 0")
        .withColumn("day", F.explode(F.sequence("from", F.date_sub("until", 1))))
    )
    a_day = Window.partitionBy("contract_address", "day")
    down = a_day.orderBy(F.desc("size"))
    ranked = classes.select(
        "contract_address", "day", "size", "n", "held",
        (F.sum("n").over(down) - F.col("n")).alias("n_above"),
        F.coalesce(F.sum("held").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("held_above"),
        F.sum("n").over(a_day).alias("n_holders"),
        F.sum("held").over(a_day).alias("total"),
    ).withColumn("half", F.col("total") * (0.5 - 5e-10))
    has_top = (F.col("n_above") < top) & (F.col("n_above") + F.col("n") > top)
    has_half = (F.col("held_above") < F.col("half")) & (F.col("held_above") + F.col("held") >= F.col("half"))
    ranked = materialize(ranked.withColumns({"has_top": has_top, "has_half": has_half}))

    # As many days as the calendar has, at most, for a size class.
    asked = ranked.where("has_top or has_half").groupBy("contract_address", "size").agg(
        F.collect_list(F.struct(F.col("day").alias("on"), (top - F.col("n_above")).alias("places"), (F.col("half") - F.col("held_above")).alias("lacking"))).alias("asked")
    )
    on_day = F.filter("asked", lambda a: (a["on"] >= F.col("day")) & (a["on"] < F.col("until")))
    inside = (
        spans.join(bounded_broadcast(asked), ["contract_address", "size"])
        .select("contract_address", "size", "balance", "n", F.explode(on_day).alias("a"))
        .groupBy("contract_address", F.col("a.on").alias("day"), "size", "balance")
        .agg(F.sum("n").alias("n"), F.first("a.places").alias("places"), F.first("a.lacking").alias("lacking"))
    )
    larger = Window.partitionBy("contract_address", "day", "size").orderBy(F.desc("balance")).rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumns({"n_larger": F.coalesce(F.sum("n").over(larger), F.lit(0)), "held_larger": F.coalesce(F.sum(held).over(larger), F.lit(0.0))})
    taken = F.greatest(F.lit(0), F.least("n", F.col("places") - F.col("n_larger")))
    crossing = (F.col("held_larger") < F.col("lacking")) & (F.col("held_larger") + held >= F.col("lacking"))
    needed = F.col("n_larger") + F.ceil((F.col("lacking") - F.col("held_larger")) / F.col("balance"))
    inside = inside.groupBy("contract_address", "day", "size").agg(
        F.sum(taken * F.col("balance")).alias("top_held"), F.coalesce(F.min(F.when(crossing, needed)), F.sum("n")).alias("half_holders")
    )

    top_held = F.when(F.col("n_above") + F.col("n") <= top, F.col("held")).when(F.col("has_top"), F.col("top_held"))
    figures = ranked.join(inside, ["contract_address", "day", "size"], "left").groupBy("contract_address", "day").agg(
        F.first("n_holders").alias("n_holders"),
        F.first("total").alias("held"),
        (F.sum(top_held) / F.first("total")).alias("top10_share"),
        F.max(F.when(F.col("has_half"), F.col("n_above") + F.col("half_holders"))).alias("half_holders"),
    )
    first = moved.groupBy("contract_address").agg(F.min("day").alias("first"))
    days = first.select(F.explode(F.sequence("first", F.date_sub(end, 1))).alias("day"), "contract_address")
    return days.join(figures, ["contract_address", "day"], "left").select(
        "day",
        "contract_address",
        F.coalesce("n_holders", F.lit(0)).alias("n_holders"),
        F.coalesce("held", F.lit(0.0)).alias("held"),
        "top10_share",
        F.coalesce("half_holders", F.lit(0)).alias("half_holders"),
    )

"""Column helpers on edge cases: period buckets, raw amounts, ids, arrays and names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions import scalar as X


def test_period_buckets(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 2, 23, 59, 59),), (dt.datetime(2024, 6, 3, 0, 0),)], "t timestamp_ntz")
    rows = df.select(
        X.utc_day("t").alias("d"), X.week_start("t").alias("w"), X.month_start("t").alias("m"), X.hour_start("t").alias("h")
    ).collect()
    # 2024-06-02 is a Sunday: its week starts Monday 2024-05-27; the next day starts a new week.
    assert [(r.d, r.w, r.m) for r in rows] == [
        (dt.date(2024, 6, 2), dt.date(2024, 5, 27), dt.date(2024, 6, 1)),
        (dt.date(2024, 6, 3), dt.date(2024, 6, 3), dt.date(2024, 6, 1)),
    ]
    assert rows[0].h == dt.datetime(2024, 6, 2, 23, 0)


def test_coins_of_large_raw_sums(spark):
    # 1e24 raw units do not fit a long; summed as decimals they stay exact until the one division.
    df = spark.createDataFrame([(Decimal(10**24 + 1),), (Decimal(3 * 10**24),)], "fee decimal(38,0)")
    total = df.agg(X.coins(F.sum("fee"), 1e24).alias("c")).first().c
    assert abs(total - 4.0) < 1e-12


def test_div0_sum_if_and_ids(spark):
    df = spark.createDataFrame([(1.0, 0.0, "ABCDefgh1234WXYZ"), (3.0, 2.0, "short")], "a double, b double, p string")
    r = df.select(
        X.div0(F.col("a"), F.col("b")).alias("q"),
        X.short_id("p").alias("s"),
    ).collect()
    assert [x.q for x in r] == [0.0, 1.5]
    assert [x.s for x in r] == ["ABCD...WXYZ", "shor...hort"]
    assert df.agg(X.sum_if(F.col("a") > 5, F.col("a")).alias("z")).first().z == 0


def test_first_element_of_empty_and_null_arrays(spark):
    df = spark.createDataFrame([(["x", "y"],), ([],), (None,)], "a array<string>")
    assert [r.f for r in df.select(X.first_element("a").alias("f")).collect()] == ["x", None, None]


def test_dotted_platform_and_lookups(spark):
    df = spark.createDataFrame([("spin.arcade.near",), ("pup.memecook.near",), ("zoo",), (None,)], "c string")
    got = [r.p for r in df.select(X.dotted_platform("c").alias("p")).collect()]
    assert got == ["arcade", "memecook", "independent developer", None]
    names = [r.n for r in df.select(X.literal_lookup(F.col("c"), {"zoo": "Zoo"}).alias("n")).collect()]
    assert names == [None, None, "Zoo", None]
    ends = [r.e for r in df.select(X.ends_with_any(F.col("c"), [".near", ".tg"]).alias("e")).collect()]
    assert ends == [True, True, False, None]

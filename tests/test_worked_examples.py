"""Small worked examples of the documented rules, one per pipeline.

Accounts, amounts and times below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from builders import frame, raw, ts
from ledgerlens.plans import activity, flows, nft, scores


def test_daily_median_fee_interpolates(spark):
    rows = [dict(tx_id=f"t{i}", block_id=i, block_timestamp=ts(1, i), inserted_at=ts(1, i), signers=["a"], succeeded=i != 2,
                 fee=raw(f * 1e9), units_consumed=10, units_limit=None if i == 0 else 20, log_messages=[], instructions=[])
            for i, f in enumerate((1, 2, 3, 10))]
    r = activity.daily_tx_stats(frame(spark, "svm_txs", rows)).collect()[0]
    assert (r.n_tx, r.n_succeeded, r.n_blocks) == (4, 3, 4)
    assert r.total_fees == pytest.approx(16.0)
    assert r.median_fee == pytest.approx(2.5)
    assert (r.total_compute_units, r.total_compute_limit) == (40, 60)


def test_exchange_flows_example(spark):
    labels = [dict(address="cex1.near", blockchain="near", address_name="deposit", project_name=None, label_type="cex"),
              dict(address="cex2.near", blockchain="near", address_name="hot", project_name="Bex", label_type="cex")]

    def t(src, dst, usd):
        return dict(tx_hash=f"{src}{dst}", block_timestamp=ts(1, 1), from_address=src, to_address=dst, contract_address="near",
                    symbol="NEAR", transfer_type="native", amount=1.0, amount_usd=usd)
    rows = [t("user.near", "cex1.near", 10.0), t("cex1.near", "user.near", 4.0), t("cex1.near", "cex2.near", 99.0),
            t("system", "cex1.near", 1000.0)]
    got = {r.exchange_name: tuple(r)[2:] for r in flows.exchange_flows(frame(spark, "ft_transfers", rows), frame(spark, "addr_labels", labels)).collect()}
    assert got == {"Unknown": (10.0, 4.0, 6.0, 14.0)}


def test_royalty_example(spark):
    rows = [dict(tx_hash="h", receipt_id="r1", block_timestamp=ts(1), platform_name="Mintlane", nft_address="nft.zoo.near",
                 token_id="1", price=100.0, affiliate_amount=None, platform_fee=5.0,
                 royalties={"seller": str(90 * 10**24), "artist": str(7 * 10**24), "dao": str(3 * 10**24)}),
            dict(tx_hash="h2", receipt_id="r2", block_timestamp=ts(1), platform_name="Shardmart", nft_address="zoo",
                 token_id="2", price=0.0, affiliate_amount=1.0, platform_fee=0.5, royalties={"a": "5", "b": "5"}),
            dict(tx_hash="h3", receipt_id="r3", block_timestamp=ts(1), platform_name="Kiosk", nft_address="x",
                 token_id="3", price=1.0, affiliate_amount=0.0, platform_fee=0.0, royalties=None)]
    got = {r.receipt_id: r for r in nft.sales_with_royalty(frame(spark, "nft_trades", rows)).collect()}
    assert set(got) == {"r1", "r2"}
    a = got["r1"]
    assert (a.royalty_amount, a.royalty_percent, a.n_royalties, a.platform_fee, a.total_fees_amount) == pytest.approx((10, 0.1, 2, 1.5, 11.5))
    b = got["r2"]
    assert (b.royalty_amount, b.royalty_percent, b.n_royalties) == pytest.approx((5e-24, 0.0, 1))
    names = {r.nft_address: r.collection_name for r in nft.collection_daily(nft.sales_with_royalty(frame(spark, "nft_trades", rows))).collect()}
    assert names == {"nft.zoo.near": "zoo", "zoo": "zoo"}


def test_score_spread_example(spark):
    hist = spark.createDataFrame(
        [("near", dt.date(2024, 5, 6), s, c) for s, c in ((0, 50), (1, 40), (5, 9), (15, 1))],
        "chain string, score_date date, score int, count_with_score bigint",
    )
    r = scores.score_spread(hist).collect()[0]
    assert (r.avg_score, r.median_score, r.percentile90_score, r.percentile99_score) == (pytest.approx(1.0), 0, 1, 5)


def test_calendar_fill_example_and_seed(spark):
    from ledgerlens.plans import supply

    series = spark.createDataFrame(
        [(dt.date(2023, 12, 31), 3.0), (dt.date(2024, 1, 2), 5.0), (dt.date(2024, 1, 4), 7.0)], "day date, circulating double"
    )
    start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 4)
    plain = [r.value for r in supply.fill_calendar(series, "circulating", start, end).orderBy("day").collect()]
    seeded = [r.value for r in supply.fill_calendar(series, "circulating", start, end, seed=True).orderBy("day").collect()]
    assert plain == [None, 5.0, 5.0, 7.0]
    assert seeded == [3.0, 5.0, 5.0, 7.0]


def test_program_name_overrides_labels(spark):
    def row(tx, prog, day=1):
        return dict(tx_id=tx, block_timestamp=ts(day), index=0, inner_index=None, program_id=prog, signer="s", succeeded=True, data="x")
    instrs = frame(spark, "svm_instrs", [row("a", "ProgAAAA0000ZZZZ"), row("b", "ProgAAAA0000ZZZZ"), row("c", "ProgBBBB1111YYYY")])
    labels = frame(spark, "addr_labels", [dict(address="progaaaa0000zzzz", blockchain="eclipse", address_name="Alpha", label_type="dex")])
    plain = {r.program_id: (r.program_name, r.n_tx) for r in activity.program_daily_tx(instrs, labels).collect()}
    assert plain == {"ProgAAAA0000ZZZZ": ("Alpha", 2), "ProgBBBB1111YYYY": ("Prog...YYYY", 1)}
    named = {r.program_id: r.program_name for r in activity.program_daily_tx(instrs, labels, overrides={"ProgAAAA0000ZZZZ": "Main"}).collect()}
    assert named == {"ProgAAAA0000ZZZZ": "Main", "ProgBBBB1111YYYY": "Prog...YYYY"}


def test_fee_attribution_shares_and_renames(spark):
    from ledgerlens import constants as K
    from ledgerlens.plans import fees

    def tx(tx_id, fee, units, programs):
        return dict(tx_id=tx_id, block_id=1, block_timestamp=ts(1, 5, month=7), inserted_at=ts(1, 6, month=7), signers=["p"],
                    succeeded=True, fee=raw(fee), units_consumed=units, log_messages=[],
                    instructions=[{"program_id": p, "data": "x"} for p in programs])
    txs = frame(spark, "svm_txs", [
        tx("t1", 4_000_000_000, 400, [K.BUDGET_PROGRAM, "AppOne", "AppTwo", "AppOne"]),  # 1 coin and 100 units per instruction
        tx("t2", 2_000_000_000, 10, ["AppTwo", "Caller"]),
    ])
    instrs = frame(spark, "svm_instrs", [
        # t1 sets a priority fee once (budget payload '4' decodes to byte 03)
        dict(tx_id="t1", block_timestamp=ts(1, 5, month=7), index=0, inner_index=None, program_id=K.BUDGET_PROGRAM, signer="p", succeeded=True, data="4"),
        dict(tx_id="t2", block_timestamp=ts(1, 5, month=7), index=1, inner_index=0, program_id=K.BRIDGE_PROGRAM,
             outer_program_id="Caller", signer="p", succeeded=True, data="x"),
    ])
    got = {r.program: tuple(r)[1:] for r in fees.program_fee_attribution(txs, instrs, dt.datetime(2024, 6, 28), renames={"AppTwo": "Two"}).collect()}
    assert got == {
        "AppOne": (0.0, 2.0, 200, 1, 0, 1),
        "Two": (1.0, 1.0, 105, 2, 1, 1),
        "bridge-callers": (1.0, 0.0, 5, 1, 1, 0),
    }


def test_onboarding_fees_match_on_the_transaction(spark):
    from ledgerlens.plans import cohorts

    txs = spark.createDataFrame(
        [("h1", ts(1, 5), raw(2 * 10**24)), ("h2", ts(2, 5), raw(10**24)), ("h3", ts(2, 6), raw(5 * 10**24))],
        "tx_hash string, block_timestamp timestamp_ntz, fee decimal(38,0)",
    )
    # h1 brings two members and is repeated; ann's later transfer and the outsider's first one don't count.
    moves = [("h1", "ann", ts(1, 7)), ("h1", "ann", ts(1, 7)), ("h1", "bob", ts(1, 7)), ("h2", "ann", ts(2, 7)), ("h3", "eve", ts(2, 8))]
    transfers = spark.createDataFrame(moves, "tx_hash string, to_address string, block_timestamp timestamp_ntz")
    touch = spark.createDataFrame(
        [("ann", ts(1, 7), ts(1, 7), 1), ("bob", ts(1, 7), ts(1, 7), 1), ("eve", ts(2, 8), ts(2, 9), 0)],
        "receiver string, first_receive_ts timestamp_ntz, first_welcome_ts timestamp_ntz, qualified int",
    )
    assert [(str(r.day)[-2:], r.total_tx_fee) for r in cohorts.onboarding_fees(txs, transfers, touch).collect()] == [("01", 2.0)]

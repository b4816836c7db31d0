"""Cohort ledgers and balances against a row-by-row Python replay of their rules.

All accounts, amounts and times below are made up for the test.
"""

from __future__ import annotations

from collections import defaultdict

import pytest

from builders import frame, raw, ts
from ledgerlens import constants as K
from ledgerlens.plans import cohorts

TOKEN = "tok.example.near"
MEMBERS = {"alice.near", "bob.near"}


def _inputs(spark):
    transfers = [
        # member receives the token, twice as an exact repeat (repeats count as rows)
        dict(tx_hash="t1", block_timestamp=ts(1, 1), from_address="carol.near", to_address="alice.near",
             contract_address=TOKEN, symbol="TOK", transfer_type="nep141", amount=10.0),
        dict(tx_hash="t1", block_timestamp=ts(1, 1), from_address="carol.near", to_address="alice.near",
             contract_address=TOKEN, symbol="TOK", transfer_type="nep141", amount=10.0),
        # member to member: a debit for alice and a credit for bob
        dict(tx_hash="t2", block_timestamp=ts(1, 5), from_address="alice.near", to_address="bob.near",
             contract_address=TOKEN, symbol="TOK", transfer_type="nep141", amount=4.0),
        # native coin from 'system': inbound dropped in every variant
        dict(tx_hash="t3", block_timestamp=ts(2, 0), from_address="system", to_address="bob.near",
             contract_address="near", symbol="NEAR", transfer_type="native", amount=1.5),
        # negative amount: dropped
        dict(tx_hash="t4", block_timestamp=ts(2, 1), from_address="bob.near", to_address="carol.near",
             contract_address=TOKEN, symbol="TOK", transfer_type="nep141", amount=-3.0),
        # NULL symbol keeps its own ledger row
        dict(tx_hash="t5", block_timestamp=ts(2, 2), from_address="bob.near", to_address="dave.near",
             contract_address=TOKEN, symbol=None, transfer_type="nep141", amount=2.0),
        # another token and a non-member pair: ignored
        dict(tx_hash="t6", block_timestamp=ts(2, 3), from_address="alice.near", to_address="bob.near",
             contract_address="other.near", symbol="OTH", transfer_type="nep141", amount=9.0),
        dict(tx_hash="t7", block_timestamp=ts(3, 3), from_address="carol.near", to_address="dave.near",
             contract_address=TOKEN, symbol="TOK", transfer_type="nep141", amount=9.0),
        # native sent by a member
        dict(tx_hash="t8", block_timestamp=ts(3, 4), from_address="alice.near", to_address="carol.near",
             contract_address="near", symbol="NEAR", transfer_type="native", amount=0.25),
    ]
    txs = [
        dict(tx_hash="x1", block_timestamp=ts(1, 2), signer_id="alice.near", receiver_id=TOKEN, fee=raw(2e21)),
        dict(tx_hash="x2", block_timestamp=ts(1, 3), signer_id="alice.near", receiver_id=TOKEN, fee=raw(3e21)),
        dict(tx_hash="x3", block_timestamp=ts(2, 3), signer_id="carol.near", receiver_id=TOKEN, fee=raw(5e21)),
        # relayed to a member: charged to bob only when the relay is given
        dict(tx_hash="x4", block_timestamp=ts(3, 1), signer_id=K.STRIDE_RELAY, receiver_id="bob.near", fee=raw(7e21)),
    ]
    trades = [
        # sale by a member on a day without a transfer of his
        dict(tx_hash="d1", block_timestamp=ts(4, 1), trader="bob.near", token_in_contract=TOKEN,
             token_out_contract="near", symbol_in="TOK", symbol_out="NEAR", amount_in=1.0, amount_out=0.1),
        dict(tx_hash="d2", block_timestamp=ts(1, 6), trader="alice.near", token_in_contract=TOKEN,
             token_out_contract="near", symbol_in="TOK", symbol_out="NEAR", amount_in=2.0, amount_out=0.2),
        dict(tx_hash="d3", block_timestamp=ts(1, 6), trader="carol.near", token_in_contract=TOKEN,
             token_out_contract="near", symbol_in="TOK", symbol_out="NEAR", amount_in=8.0, amount_out=0.8),
        # a sale whose transaction lists the token leaving the member: no second deduction
        dict(tx_hash="t5", block_timestamp=ts(2, 2), trader="bob.near", token_in_contract=TOKEN,
             token_out_contract="near", symbol_in="TOK", symbol_out="NEAR", amount_in=2.0, amount_out=0.2),
    ]
    return transfers, txs, trades


def _replay(transfers, txs, trades, drop_system, relay, net_sales):
    book = defaultdict(lambda: [0.0, 0.0, 0.0, 0.0])
    for t in transfers:
        if t["contract_address"] not in (TOKEN, "near") or t["amount"] < 0:
            continue
        if drop_system == "both" and t["from_address"] == "system":
            continue
        key = (t["block_timestamp"].date(), t["contract_address"], t["symbol"], t["transfer_type"])
        if t["from_address"] in MEMBERS:
            book[(key[0], t["from_address"], *key[1:])][1] += t["amount"]
        if t["to_address"] in MEMBERS and t["from_address"] != "system":
            book[(key[0], t["to_address"], *key[1:])][0] += t["amount"]
    for x in txs:
        payer = x["signer_id"]
        if relay is not None and payer == relay:
            payer = x["receiver_id"]
        if payer in MEMBERS:
            book[(x["block_timestamp"].date(), payer, "near", "NEAR", "native")][2] += float(x["fee"]) / 1e24
    for d in trades:
        if d["token_in_contract"] == TOKEN and d["trader"] in MEMBERS:
            row = book[(d["block_timestamp"].date(), d["trader"], TOKEN, "TOK", "nep141")]
            row[3] += d["amount_in"]
            sent = any((t["tx_hash"], t["from_address"], t["contract_address"]) == (d["tx_hash"], d["trader"], TOKEN) and t["amount"] >= 0 for t in transfers)
            row[0] += d["amount_in"] if sent and net_sales else 0.0
    out = {}
    for k, (i, o, f, s) in book.items():
        out[k] = (i - s if net_sales else i, o, f, s)
    return out


@pytest.mark.parametrize(
    "drop_system,relay,net_sales",
    [("inbound", K.STRIDE_RELAY, True), ("inbound", None, False), ("both", None, True)],
)
def test_ledger_matches_replay(spark, drop_system, relay, net_sales):
    transfers, txs, trades = _inputs(spark)
    cohort = spark.createDataFrame([(u,) for u in sorted(MEMBERS)], "user string")
    got = cohorts.cohort_ledger(
        frame(spark, "ft_transfers", transfers), frame(spark, "near_txs", txs), frame(spark, "dex_trades", trades),
        cohort, TOKEN, "TOK", drop_system=drop_system, relay=relay, net_sales=net_sales,
    )
    rows = {(r.day, r.user, r.contract_address, r.symbol, r.transfer_type): (r.transfer_in, r.transfer_out, r.fees, r.sold)
            for r in got.collect()}
    want = _replay(transfers, txs, trades, drop_system, relay, net_sales)
    assert rows.keys() == want.keys()
    for k in want:
        assert rows[k] == pytest.approx(want[k]), k


def test_balances_sum_ledger_terms(spark):
    transfers, txs, trades = _inputs(spark)
    cohort = spark.createDataFrame([(u,) for u in sorted(MEMBERS)], "user string")
    ledger = cohorts.cohort_ledger(
        frame(spark, "ft_transfers", transfers), frame(spark, "near_txs", txs), frame(spark, "dex_trades", trades),
        cohort, TOKEN, "TOK", relay=K.STRIDE_RELAY,
    )
    want = defaultdict(float)
    for k, (i, o, f, _) in _replay(transfers, txs, trades, "inbound", K.STRIDE_RELAY, True).items():
        want[(k[2], k[4], k[1])] += i - o - f
    got = {(r.contract_address, r.transfer_type, r.user): r.estimated_balance for r in cohorts.estimated_balances(ledger).collect()}
    assert got == pytest.approx(dict(want))
    negative = {(r.contract_address, r.transfer_type, r.user) for r in cohorts.estimated_balances(ledger, negative_only=True).collect()}
    assert negative == {k for k, v in want.items() if v < 0}


def test_balances_of_chosen_users(spark):
    transfers, txs, trades = _inputs(spark)
    cohort = spark.createDataFrame([(u,) for u in sorted(MEMBERS)], "user string")
    ledger = cohorts.cohort_ledger(
        frame(spark, "ft_transfers", transfers), frame(spark, "near_txs", txs), frame(spark, "dex_trades", trades), cohort, TOKEN, "TOK",
    )
    users = {r.user for r in cohorts.estimated_balances(ledger, users=["bob.near"]).collect()}
    assert users == {"bob.near"}

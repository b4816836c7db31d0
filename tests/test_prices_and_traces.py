"""Last known prices, money traces, retention and wallet rankings on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from builders import frame, raw, ts
from ledgerlens import constants as K
from ledgerlens.plans import cohorts, prices, scores, traces

FUNDER = K.FUNDING_ACCOUNTS[0]


def test_transfers_take_the_last_known_price(spark):
    transfer = lambda n, at, contract="aa.near", amount=2.0, usd=None: {
        "tx_hash": n, "block_timestamp": at, "from_address": "x", "to_address": "y", "contract_address": contract, "amount": amount, "amount_usd": usd
    }
    moved = frame(spark, "ft_transfers", [
        transfer("reported", ts(5, 10), usd=7.0),
        transfer("same hour", ts(5, 9, 59)),
        transfer("on the hour", ts(5, 9)),
        transfer("gap of an hour", ts(5, 10, 30)),
        transfer("gap of weeks", ts(28, 3)),
        transfer("no earlier price", ts(5, 7, 59)),
        transfer("native", ts(5, 12), contract=K.NATIVE_CONTRACT, amount=-3.0),
        transfer("unknown token", ts(5, 12), contract="zz.near"),
        transfer("native", ts(5, 12), contract=K.NATIVE_CONTRACT, amount=-3.0),
    ])
    price = lambda at, value, token="aa.near", chain="near": {"hour": at, "blockchain": chain, "token_address": token, "price": value, "is_native": False, "symbol": "s"}
    hourly = frame(spark, "hourly_prices", [
        price(ts(5, 8), 1.0), price(ts(5, 9), 5.0), price(ts(5, 9), 4.0), price(ts(5, 11), 100.0), price(ts(6, 1), 6.0),
        price(ts(5, 9), 50.0, chain="other"), price(ts(1, 0), 9.0, token=K.WNEAR),
    ])
    out = prices.transfer_usd_fill(moved, hourly)
    found = sorted((r["tx_hash"], r["amount_usd"], r["usd_source"]) for r in out.collect())
    assert found == sorted([
        ("reported", 7.0, "reported"), ("same hour", 8.0, "price"), ("on the hour", 8.0, "price"), ("gap of an hour", 8.0, "price"),
        ("gap of weeks", 12.0, "price"), ("no earlier price", None, "none"), ("native", -27.0, "price"), ("native", -27.0, "price"), ("unknown token", None, "none"),
    ])
    plan = spark._jvm.PythonSQLUtils.explainString(out._jdf.queryExecution(), "formatted")
    assert not re.search("CartesianProduct|NestedLoop", plan)


def reached(edges: list[tuple]) -> dict:
    """Earliest arrival and fewest transfers, by following every chain of transfers."""
    out: dict = {}
    todo = {(b, t, 1) for a, b, t in edges if a == FUNDER}
    seen = set()
    while todo:
        account, at, hops = todo.pop()
        seen.add((account, at, hops))
        known = out.get(account, (at, hops))
        out[account] = min(known[0], at), min(known[1], hops)
        todo |= {(b, t, hops + 1) for a, b, t in edges if a == account and t > at} - seen
    out.pop(FUNDER, None)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_money_is_traced_as_by_following_every_chain(spark, seed):
    draw = random.Random(seed)
    names = [FUNDER, *"abcdefghij"]
    # Few distinct times, so that cycles and equal times occur.
    edges = [(draw.choice(names), draw.choice(names), ts(draw.randint(1, 9))) for _ in range(22)] + [(FUNDER, "a", ts(2))] * 2
    rows = [{"from_address": a, "to_address": b, "block_timestamp": t, "transfer_type": "native", "amount": 1.0} for a, b, t in edges]
    ignored = {"from_address": FUNDER, "to_address": "k", "block_timestamp": ts(1)}
    rows += [ignored | {"transfer_type": "nep141", "amount": 1.0}, ignored | {"transfer_type": "native", "amount": 0.0}]
    found = {r["account"]: (r["reached_at"], r["hops"]) for r in traces.welcome_money_trace(frame(spark, "ft_transfers", rows)).collect()}
    assert found == reached(edges)


def test_earliest_arrival_and_fewest_hops_can_differ(spark):
    edges = [(FUNDER, "a", ts(1)), ("a", "b", ts(2)), (FUNDER, "b", ts(9)), ("b", "c", ts(3))]
    rows = [{"from_address": a, "to_address": b, "block_timestamp": t, "transfer_type": "native", "amount": 1.0} for a, b, t in edges]
    found = {r["account"]: (r["reached_at"], r["hops"]) for r in traces.welcome_money_trace(frame(spark, "ft_transfers", rows)).collect()}
    assert found == {"a": (ts(1), 1), "b": (ts(2), 1), "c": (ts(3), 3)}
    assert traces.welcome_money_trace(frame(spark, "ft_transfers", [])).collect() == []


def test_retention_counts_members_that_pause_and_weeks_without_activity(spark):
    touch = spark.createDataFrame(
        [("pauses", ts(8), ts(8), 1), ("early", ts(9), ts(9), 1), ("late", ts(20), ts(20), 1), ("not qualified", ts(8), ts(8), 0), ("after all", ts(30, month=6), ts(30, month=6), 1)],
        "receiver string, first_receive_ts timestamp_ntz, first_welcome_ts timestamp_ntz, qualified int",
    )
    tx = lambda signer, at, receiver="r": {"signer_id": signer, "receiver_id": receiver, "block_timestamp": at, "fee": raw(0)}
    txs = frame(spark, "near_txs", [
        tx("pauses", ts(12, 23)), tx("pauses", ts(12, 23)), tx(K.STRIDE_RELAY, ts(29), "pauses"),  # weeks 0 and 3
        tx("early", ts(1)), tx("early", ts(6)),                                                   # a week before, then before the receipt
        tx("not qualified", ts(13)), tx("other", ts(27), "late"), tx("other", ts(31)),
    ])
    found = {(r["cohort_week"].day, r["week_offset"]): (r["n_members"], r["n_active"], r["retention"]) for r in cohorts.onboarding_retention(txs, touch).collect()}
    assert found == {(6, 0): (2, 2, 1.0), (6, 1): (2, 0, 0.0), (6, 2): (2, 0, 0.0), (6, 3): (2, 1, 0.5), (20, 0): (1, 0, 0.0), (20, 1): (1, 0, 0.0)}


def test_best_wallets_of_all_chains_in_one_pass(spark):
    day = dt.date(2024, 6, 24)
    draw = random.Random(4)
    rows = [(chain, f"w{draw.randint(0, 300)}", day, draw.randint(0, 5)) for chain in ("near", "base", "sol") for _ in range(400)]
    rows += [("near", "w999", dt.date(2024, 6, 17), 15)]
    best: dict = {}
    for chain, wallet, on, score in rows:
        if on == day:
            best[chain, wallet] = max(score, best.get((chain, wallet), 0))
    expected = {(c, w, s) for chain in ("near", "base", "sol") for s, w, c in sorted(((s, w, c) for (c, w), s in best.items() if c == chain), reverse=True)[:25]}
    found = scores.best_wallets(frame(spark, "wallet_scores", [dict(zip(("blockchain", "user_address", "score_date", "total_score"), r, strict=True)) for r in rows]), day, 25)
    assert {tuple(r) for r in found.select("blockchain", "address", "total_score").collect()} == expected

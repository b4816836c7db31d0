"""Realized gains, holders, candles, wallet clusters and the daily report on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict, deque

import pytest

from builders import frame, raw, ts
from ledgerlens import constants as K
from ledgerlens.operators.graph import components
from ledgerlens.plans import holdings, prices, report, traces


def swap(trader: str, at: dt.datetime, sold: str, amount_in: float, bought: str, amount_out: float, usd: float | None, n: int = 0) -> dict:
    return {
        "tx_hash": f"t{n}", "trader": trader, "block_timestamp": at, "swap_index": n, "token_in_contract": sold, "amount_in": float(amount_in),
        "token_out_contract": bought, "amount_out": float(amount_out), "amount_out_usd": usd,
    }


def gains(rows: list[dict]) -> dict:
    """The same figures by keeping a queue of purchases."""
    moments: dict = defaultdict(lambda: [0.0, 0.0, 0.0, 0.0])
    for r in rows:
        if r["amount_in"] > 0 and r["amount_out"] > 0 and r["amount_out_usd"] is not None:
            bought, sold = moments[r["trader"], r["token_out_contract"], r["block_timestamp"]], moments[r["trader"], r["token_in_contract"], r["block_timestamp"]]
            bought[0] += r["amount_out"]
            bought[1] += r["amount_out_usd"]
            sold[2] += r["amount_in"]
            sold[3] += r["amount_out_usd"]
    out: dict = defaultdict(lambda: [0.0] * 4)
    queues: dict = defaultdict(deque)
    for (trader, token, _), (bought, paid, sold, earned) in sorted(moments.items(), key=lambda m: m[0][2]):
        sums, queue = out[trader, token], queues[trader, token]
        if bought:
            queue.append((bought, paid))
        left = sold
        while left > 1e-12 and queue:
            amount, cost = queue.popleft()
            used = min(left, amount)
            sums[1] += cost * used / amount
            left -= used
            if amount > used:
                queue.appendleft((amount - used, cost * (amount - used) / amount))
        sums[0] += left
        if sold:
            sums[2] += earned * (sold - left) / sold
    return {k: (v[0], v[1], v[2], v[2] - v[1], sum(a for a, _ in queues[k]), sum(c for _, c in queues[k])) for k, v in out.items()}


def test_earliest_purchases_are_sold_first(spark):
    rows = [swap("a", ts(1), "usd", 10, "x", 10, 10.0), swap("a", ts(2), "usd", 20, "x", 10, 20.0), swap("a", ts(3), "x", 15, "usd", 45, 45.0)]
    out = {(r["trader"], r["token"]): tuple(r)[2:] for r in holdings.trader_realized_gains(frame(spark, "dex_trades", rows + rows[:1])).collect()}
    assert out["a", "x"] == pytest.approx((0, 20, 45, 25, 5, 10))
    assert out["a", "usd"] == pytest.approx((30, 0, 0, 0, 45, 45))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_gains_equal_those_of_a_queue_of_purchases(spark, seed):
    draw = random.Random(seed)
    rows = []
    for n in range(150):
        sold, bought = draw.choice("xyz"), draw.choice("xyz")  # a token may be swapped for itself
        at = ts(draw.randint(1, 9), draw.choice([0, 12]))
        rows.append(swap(draw.choice("ab"), at, sold, draw.choice([0, 1, 2, 5, 9]), bought, draw.choice([1, 2, 5, 9]), draw.choice([None, 1.0, 3.0, 8.0]), n))
    found = {(r["trader"], r["token"]): tuple(r)[2:] for r in holdings.trader_realized_gains(frame(spark, "dex_trades", rows)).collect()}
    expected = gains(rows)
    assert found.keys() == expected.keys()
    for k, v in expected.items():
        assert found[k] == pytest.approx(v, abs=1e-9), k


def moved(day: int, source: str, target: str, amount: float, token: str = "x", kind: str = "nep141") -> dict:
    return {"block_timestamp": ts(day), "from_address": source, "to_address": target, "contract_address": token, "amount": amount, "transfer_type": kind}


def test_holders_of_a_worked_example(spark):
    rows = [
        *[moved(1, "system", a, n) for a, n in (("a", 6.0), ("b", 2.0), ("c", 1.0), ("d", 1.0))],
        moved(1, "e", K.ZERO_ACCOUNT, 3.0), moved(1, "a", "a", 50.0), moved(1, "a", "b", -5.0),
        moved(3, "a", "e", 6.0), moved(4, "x", "y", -1.0, token="only negative"), moved(4, "a", "a", 1.0, token="only to oneself"),
    ]
    out = {(r["contract_address"], r["day"].day): tuple(r)[2:] for r in holdings.token_holder_distribution(frame(spark, "ft_transfers", rows)).collect()}
    assert out == {
        ("x", 1): (4, 10.0, 1.0, 1), ("x", 2): (4, 10.0, 1.0, 1), ("x", 3): (4, 7.0, 1.0, 2), ("x", 4): (4, 7.0, 1.0, 2), ("only to oneself", 4): (0, 0.0, None, 0)
    }
    assert holdings.token_holder_distribution(frame(spark, "ft_transfers", [])).collect() == []


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_holders_equal_those_of_daily_balances(spark, seed):
    draw = random.Random(seed)
    # Few sizes, so that many balances are equal, and some that share a size class without being equal.
    rows = [moved(draw.randint(1, 9), draw.choice(["system", *"abcdef"]), f"w{draw.randint(0, 40)}", draw.choice([1.0, 1.01, 1.02, 3.0, 100.0])) for _ in range(200)]
    found = {r["day"].day: tuple(r)[2:] for r in holdings.token_holder_distribution(frame(spark, "ft_transfers", rows)).collect()}
    for day in range(min(r["block_timestamp"].day for r in rows), max(r["block_timestamp"].day for r in rows) + 1):
        balance: Counter = Counter()
        for r in rows:
            if r["block_timestamp"].day <= day:
                balance[r["to_address"]] += r["amount"]
                balance[r["from_address"]] -= r["amount"]
        held = sorted((b for a, b in balance.items() if b > 1e-6 and a != "system"), reverse=True)
        half = next(n for n in range(1, len(held) + 1) if sum(held[:n]) >= sum(held) / 2 - 1e-9)
        assert found[day] == pytest.approx((len(held), sum(held), sum(held[:10]) / sum(held), half)), day


def test_candles_repeat_the_close_and_never_look_ahead(spark):
    rows = [
        swap("a", ts(1, 1, 5), "x", 2, "y", 4, 8.0), swap("b", ts(1, 1, 5), "x", 1, "y", 1, 4.0, 1), swap("a", ts(1, 1, 50), "x", 0, "y", 2, 2.0, 2),
        swap("a", ts(1, 3), "z", 1, "y", 1, 9.0, 3), swap("a", ts(1, 5), "z", 1, "y", 1, None, 4),
    ]
    out = {(r["token_address"], r["hour"].hour): tuple(r)[2:] for r in prices.token_price_candles(frame(spark, "dex_trades", rows + rows[:1])).collect()}
    assert out == {
        ("x", 1): (4.0, 4.0, 4.0, 4.0, 12.0, 2), ("x", 2): (4.0,) * 4 + (0.0, 0), ("x", 3): (4.0,) * 4 + (0.0, 0),
        ("y", 1): (3.0, 4.0, 1.0, 1.0, 14.0, 3), ("y", 2): (1.0,) * 4 + (0.0, 0), ("y", 3): (9.0,) * 4 + (9.0, 1), ("z", 3): (9.0,) * 4 + (9.0, 1),
    }
    assert prices.token_price_candles(frame(spark, "dex_trades", [])).collect() == []


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_those_of_a_search(spark, seed):
    draw = random.Random(seed)
    links = [(f"n{draw.randint(0, 60):02}", f"n{draw.randint(0, 60):02}") for _ in range(45)] + [("same", "same"), (None, "n01")]
    chain = [f"c{n:02}" for n in draw.sample(range(40), 40)]
    links += list(zip(chain, chain[1:])) + [("hub", f"h{n}") for n in range(20)]
    near = defaultdict(set)
    for a, b in links:
        if a and b and a != b:
            near[a].add(b)
            near[b].add(a)
    expected = {}
    for node in sorted(near):
        todo = [] if node in expected else [node]
        while todo:
            n = todo.pop()
            if n not in expected:
                expected[n] = node
                todo += near[n]
    found = components(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(found) == len(expected) and {r["node"]: r["component"] for r in found} == expected


def test_wallets_that_pass_coins_among_themselves_are_one_cluster(spark):
    fund = lambda to, amount=1.0: moved(1, K.FUNDING_ACCOUNTS[0], to, amount, kind="native")
    rows = [
        fund("b"), fund("a"), fund("a", 2.0), fund("c"), fund("alone"), fund("exchange"), fund("other"),
        moved(1, "a", "b", 1.0, kind="native"), moved(9, "c", "b", 1.0, kind="native"), moved(9, "c", "b", 1.0, kind="native"),
        moved(2, "alone", "exchange", 1.0, kind="native"), moved(2, "other", "exchange", 1.0, kind="native"),  # an exchange ties nobody together
        moved(2, "alone", "nobody", 1.0, kind="native"), moved(2, "nobody", "a", 1.0, kind="native"), moved(2, "alone", "a", 1.0), moved(2, "alone", "a", 0.0, kind="native"),
    ]
    labels = frame(spark, "addr_labels", [{"address": "exchange", "label_type": "cex"}, {"address": "a", "label_type": "dapp"}, {"label_type": "cex"}])
    out = {r["receiver"]: tuple(r)[1:] for r in traces.welcome_wallet_clusters(frame(spark, "ft_transfers", rows), labels).collect()}
    assert out == {"a": ("a", 3, 5.0), "b": ("a", 3, 5.0), "c": ("a", 3, 5.0), "alone": ("alone", 1, 1.0), "other": ("other", 1, 1.0)}


def test_signers_of_the_last_week_count_once(spark):
    txs = [{"signer_id": s, "block_timestamp": ts(d), "fee": raw(0)} for s, d in [("a", 1), ("a", 1), ("a", 3), ("b", 3), ("a", 12), (None, 12)]]
    empty = lambda columns: spark.createDataFrame([], f"day date, {columns} double")
    supply = spark.createDataFrame([(dt.date(2024, 4, 1), 5.0), (dt.date(2024, 5, 4), 7.0), (dt.date(2024, 6, 1), 9.0)], "day date, circulating double")
    run = lambda rows: report.network_daily_report(
        frame(spark, "near_txs", rows), frame(spark, "dex_trades", [swap("a", ts(2), "x", 1, "y", 1, 3.0)]), empty("total"), empty("net_usd"), empty("net_usd"), empty("total_price"), supply
    ).collect()
    out = {r["day"].day: r for r in run(txs)}
    assert sorted(out) == list(range(1, 13))
    assert [out[d]["active_signers_7d"] for d in range(1, 13)] == [1, 1, 2, 2, 2, 2, 2, 2, 2, 0, 0, 1]
    assert [(d, r["n_tx"], r["active_signers"], r["new_signers"]) for d, r in out.items() if r["n_tx"]] == [(1, 2, 1, 1), (3, 2, 2, 1), (12, 2, 1, 0)]
    assert [out[d]["swap_usd"] for d in (1, 2)] == [0.0, 3.0] and [out[d]["usdq_supply"] for d in (1, 4, 12)] == [5.0, 7.0, 7.0]
    assert run([]) == []

"""Swap reconstruction and DEX totals against a brute-force Python rebuild.

Program ids, mints, accounts and prices below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from builders import frame, raw, ts
from compare import diff
from ledgerlens import constants as K
from ledgerlens.plans import swaps

DEX_A, DEX_B, OTHER = "DexProgAAAA1111", "DexProgBBBB2222", "OtherProg3333"
MINT_A, MINT_B, MINT_C = "MintAAAA", "MintBBBB", "MintCCCC"
SWAP = K.SWAP_LOG_PREFIX + "Swap"


def _txs():
    def tx(tx_id, day, logs, programs, ok=True, payer="payer1"):
        return dict(tx_id=tx_id, block_id=1, block_timestamp=ts(day, 10, 30), inserted_at=ts(day, 11), signers=[payer, "x"],
                    succeeded=ok, fee=raw(5000), units_consumed=1, log_messages=logs,
                    instructions=[{"program_id": p, "data": "4"} for p in programs])
    return [
        tx("s1", 1, ["Program log: hello", SWAP], [K.BUDGET_PROGRAM, DEX_A, OTHER]),
        tx("s2", 1, [K.SWAP_LOG_PREFIX + "SwapV2"], [DEX_A, DEX_B], payer="payer2"),
        tx("s3", 2, [SWAP], [OTHER]),                                   # no DEX call
        tx("s4", 2, [K.SWAP_LOG_PREFIX + "Transfer"], [DEX_A]),        # no swap log
        tx("s5", 3, [K.SWAP_LOG_PREFIX + "TwoHopSwap"], [DEX_B], ok=False),  # failed
        tx("s6", 3, [K.SWAP_LOG_PREFIX + "TwoHopSwapV2"], [DEX_B], payer="payer3"),
    ]


def _transfers():
    def tr(tx_id, day, index, inner, mint, amount, decimal, src="a", dst="b"):
        return dict(tx_id=tx_id, block_timestamp=ts(day, 10, 30), index=index, inner_index=inner, mint=mint,
                    amount=raw(amount), decimal=decimal, tx_from=src, tx_to=dst)
    return [
        tr("s1", 1, 1, 0, MINT_A, 2_000_000, 6),
        tr("s1", 1, 1, 1, MINT_C, 7, 0),
        tr("s1", 1, 1, 2, MINT_B, 3_000_000_000, 9),
        tr("s1", 1, 1, 2, MINT_B, 3_000_000_000, 9),    # exact repeat
        tr("s1", 1, 2, None, MINT_A, 500_000, 6),       # lone transfer: both legs
        tr("s2", 1, 0, 0, MINT_B, 1_000_000_000, None),  # unknown decimals
        tr("s2", 1, 0, 1, MINT_A, 4_000_000, 6, src="c"),
        tr("s2", 1, 0, 1, MINT_A, 4_000_000, 6, src="d"),  # tie on position, differs in sender
        tr("s3", 2, 1, 0, MINT_A, 1, 6),
        tr("s5", 3, 0, 0, MINT_A, 1_000_000, 6),
        tr("s5", 3, 0, 1, MINT_B, 1_000_000_000, 9),
        tr("s6", 3, 0, 0, MINT_C, 10, 0),
        tr("s6", 3, 0, 1, MINT_B, 2_000_000_000, 9),
    ]


LABELS = [
    dict(address=DEX_A, blockchain="eclipse", address_name="Orbit", label_type="dex"),
    dict(address=DEX_B.lower(), blockchain="eclipse", address_name="Alpha", label_type="dex"),
    dict(address=OTHER, blockchain="eclipse", address_name="Other", label_type="defi"),
]


def _prices():
    rows = []
    for day in (1, 2, 3):
        hour = dt.datetime(2024, 5, day, 10)
        rows.append(dict(hour=hour, blockchain="eclipse", token_address=MINT_A, symbol="AAA", is_native=False, price=2.0))
        rows.append(dict(hour=hour, blockchain="eclipse", token_address=MINT_B, symbol="BBB", is_native=True, price=10.0))
        rows.append(dict(hour=hour, blockchain="eclipse", token_address=MINT_B, symbol="BBB", is_native=True, price=10.5))
        rows.append(dict(hour=hour, blockchain="ethereum", token_address=MINT_C, symbol="CCC", is_native=False, price=99.0))
    return rows


def _expected(succeeded_only=False, default_decimals=None):
    names = {DEX_A.lower(): "Orbit", DEX_B.lower(): "Alpha"}
    marks = {K.SWAP_LOG_PREFIX + n for n in K.SWAP_INSTRUCTIONS}
    swap_tx = {}
    for t in _txs():
        if succeeded_only and not t["succeeded"]:
            continue
        called = sorted({names[i["program_id"].lower()] for i in t["instructions"] if i["program_id"].lower() in names})
        if called and marks & set(t["log_messages"]):
            swap_tx[t["tx_id"]] = (t["block_timestamp"], t["signers"][0], called[0])
    groups = defaultdict(set)
    for r in _transfers():
        if r["tx_id"] in swap_tx:
            groups[(r["tx_id"], r["index"])].add(tuple(r[c] for c in ("inner_index", "mint", "amount", "decimal", "tx_from", "tx_to")))

    def order(row):
        return tuple((0, 0) if v is None else (1, v) for v in row)

    legs = defaultdict(list)
    for (tx_id, _), rows in groups.items():
        for row in rows:
            if row[0] == 0:
                legs[tx_id].append(("out", row))
        legs[tx_id].append(("in", max(rows, key=order)))
    prices, symbols = {}, {}
    for p in _prices():
        if p["blockchain"] == "eclipse":
            key = (p["hour"], p["token_address"])
            prices[key] = min(prices.get(key, p["price"]), p["price"])
            symbols[p["token_address"]] = min(symbols.get(p["token_address"], p["symbol"]), p["symbol"])
    out = {}
    for tx_id, items in legs.items():
        when, swapper, platform = swap_tx[tx_id]
        side = {"out": defaultdict(list), "in": defaultdict(list)}
        for leg, (_, mint, amount, decimal, _, _) in items:
            dec = decimal if decimal is not None else default_decimals
            amt = None if dec is None else float(amount) / 10 ** dec
            price = prices.get((when.replace(minute=0), mint))
            s = side[leg]
            s["mint"].append(mint)
            s["symbol"].append(symbols.get(mint))
            s["amount"].append(amt)
            s["usd"].append(None if amt is None or price is None else amt * price)

        def mn(v):
            v = [x for x in v if x is not None]
            return min(v) if v else None

        def sm(v):
            v = [x for x in v if x is not None]
            return sum(v) if v else None

        o, i = side["out"], side["in"]
        out[tx_id] = (when, swapper, platform, mn(o["mint"]), mn(o["symbol"]), sm(o["amount"]), sm(o["usd"]),
                      mn(i["mint"]), mn(i["symbol"]), sm(i["amount"]), sm(i["usd"]))
    return out


def _inputs(spark):
    return (frame(spark, "svm_txs", _txs()), frame(spark, "svm_transfers", _transfers()),
            frame(spark, "addr_labels", LABELS), frame(spark, "hourly_prices", _prices()))


def test_reconstruct_swaps_matches_rebuild(spark):
    got = [tuple(r) for r in swaps.reconstruct_swaps(*_inputs(spark)).collect()]
    want = _expected()
    assert set(want) == {"s1", "s2", "s5", "s6"}
    assert diff(got, [(k, *v) for k, v in want.items()]) == []


def test_dex_stats_matches_rebuild(spark):
    got = [tuple(r) for r in swaps.dex_stats(*_inputs(spark), as_of=dt.date(2024, 6, 1), days=1000).collect()]
    per = defaultdict(lambda: [set(), set(), []])
    for tx_id, row in _expected(succeeded_only=True, default_decimals=9).items():
        p = per[row[2]]
        p[0].add(row[1])
        p[1].add(tx_id)
        p[2].append(row[6] if row[6] is not None else row[10])
    want = {k: (len(a), len(b), sum(x for x in c if x is not None) if any(x is not None for x in c) else None)
            for k, (a, b, c) in per.items()}
    assert diff(got, [(k, *v) for k, v in want.items()]) == []

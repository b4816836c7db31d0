"""Capital in action and volume in numeraire against plain Python sums.

Accounts, contracts, amounts and prices below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from builders import frame, raw, ts
from compare import diff
from ledgerlens import constants as K
from ledgerlens.plans import cohorts

MEMBERS = ("alice.near", "bob.near")


def _trades():
    def tr(day, trader, tin, tout, ain, aout, uin=None, uout=None, sym_out="X"):
        return dict(tx_hash=f"d{day}{trader}{tin}{tout}", block_timestamp=ts(day, 3), swap_index=0, platform="v2.refraction.near",
                    trader=trader, token_in_contract=tin, token_out_contract=tout, symbol_in="X", symbol_out=sym_out,
                    amount_in=ain, amount_out=aout, amount_in_usd=uin, amount_out_usd=uout)
    return [
        tr(1, "alice.near", "near", K.WNEAR, 5.0, 5.0),                   # bought
        tr(1, K.STRIDE_RELAY, "near", K.WNEAR, 1.0, 1.0),                 # the relay counts as an actor
        tr(1, "carol.near", "near", K.WNEAR, 50.0, 50.0),                 # not in the cohort
        tr(2, "bob.near", K.WNEAR, "meta-stake.near", 3.0, 2.5),          # swapped into a staked token
        tr(2, "bob.near", K.WNEAR, "other.near", 4.0, 1.0),               # not a staked token
        tr(3, "alice.near", K.USDQ, "near", 10.0, 0.0, uin=10.0, uout=None, sym_out="NEAR"),
        tr(3, "dave.near", K.STRIDE_TOKEN, K.USDQ, 20.0, 8.0, uin=None, uout=8.0, sym_out="USDq"),
        tr(3, "erin.near", K.STRIDE_TOKEN, K.USDQ, 20.0, 12.0, uin=None, uout=None, sym_out="USDq"),
    ]


def _actions():
    def call(day, signer, receiver, method, args, ok=True, name="FunctionCall"):
        return dict(action_id=f"a{day}{signer}{method}{ok}", tx_hash="h", receipt_id="r", block_id=1, block_timestamp=ts(day, 4),
                    inserted_at=ts(day, 5), action_name=name, signer_id=signer, predecessor_id=signer, receiver_id=receiver,
                    method_name=method, args=args, deposit=raw(0), succeeded=ok)
    lend = json.dumps({"receiver_id": K.LENDING_CONTRACT, "amount": str(2 * 10**24)})
    return [
        call(2, "alice.near", K.WNEAR, "ft_transfer_call", lend),
        call(2, "alice.near", K.WNEAR, "ft_transfer_call", lend, ok=False),       # failed
        call(2, "carol.near", K.WNEAR, "ft_transfer_call", lend),                 # not in the cohort
        call(4, "bob.near", K.WNEAR, "ft_transfer_call", json.dumps({"receiver_id": "farm.near", "amount": "7"})),
        call(4, "bob.near", K.WNEAR, "ft_transfer_call", "not json"),
    ]


def test_capital_in_action(spark):
    cohort = spark.createDataFrame([(u,) for u in MEMBERS], "user string")
    got = cohorts.capital_in_action(frame(spark, "dex_trades", _trades()), frame(spark, "near_actions", _actions()), cohort)
    want = {
        dt.date(2024, 5, 1): (6.0, 0.0, 0.0),
        dt.date(2024, 5, 2): (0.0, 2.0, 3.0),
    }
    expected = [(d, b, dep, st, b + dep + st) for d, (b, dep, st) in want.items()]
    assert diff([tuple(r) for r in got.collect()], expected) == []


def test_volume_in_numeraire(spark):
    senders = spark.createDataFrame([(u,) for u in MEMBERS], "receiver string")
    transfers = [
        dict(tx_hash="t1", block_timestamp=ts(1, 1), from_address="alice.near", to_address="x", contract_address="near",
             symbol="NEAR", transfer_type="native", amount=2.0, amount_usd=10.0),
        dict(tx_hash="t2", block_timestamp=ts(1, 2), from_address="alice.near", to_address="x", contract_address="near",
             symbol="NEAR", transfer_type="native", amount=1.0, amount_usd=None),
        dict(tx_hash="t3", block_timestamp=ts(3, 2), from_address="bob.near", to_address="x", contract_address=K.USDQ,
             symbol="USDq", transfer_type="nep141", amount=4.0, amount_usd=None),     # valued by swap prices
        dict(tx_hash="t4", block_timestamp=ts(3, 2), from_address="bob.near", to_address="x", contract_address="junk.near",
             symbol="J", transfer_type="nep141", amount=4.0, amount_usd=4.0),         # not a followed token
        dict(tx_hash="t5", block_timestamp=ts(3, 2), from_address="zed.near", to_address="x", contract_address="near",
             symbol="NEAR", transfer_type="native", amount=4.0, amount_usd=4.0),      # not a sender
        dict(tx_hash="t6", block_timestamp=ts(2, 2, month=6), from_address="bob.near", to_address="x", contract_address="near",
             symbol="NEAR", transfer_type="native", amount=3.0, amount_usd=15.0),     # a day without a native price
    ]
    prices = [dict(hour=dt.datetime(2024, 5, d, h), blockchain="near", token_address="wrap.near", symbol="NEAR", is_native=True,
                   price=p) for d, h, p in ((1, 0, 4.0), (1, 1, 6.0), (3, 0, 2.0))]
    prices.append(dict(hour=dt.datetime(2024, 5, 1, 0), blockchain="near", token_address=K.USDQ, symbol="USDq", is_native=False, price=1.0))
    got = cohorts.volume_in_numeraire(
        frame(spark, "ft_transfers", transfers), frame(spark, "dex_trades", _trades()), frame(spark, "hourly_prices", prices), senders,
    )
    # USDq on May 3: swap-implied prices 8/8 = 1 and none (a trade without USD has no price
    # and stays out of the mean), so 4 * 1 = 4 USD, over a native price of 2.
    # NEAR on May 1: 10 USD, the unpriced row adds nothing since the day has USD; native price mean 5.
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    expected = [
        (may, "near", "NEAR", 3.0, 10.0, 10.0 / 5.0),
        (may, K.USDQ, "USDq", 4.0, 4.0, 4.0 / 2.0),
        (june, "near", "NEAR", 3.0, 15.0, None),
    ]
    assert diff([tuple(r) for r in got.collect()], expected) == []

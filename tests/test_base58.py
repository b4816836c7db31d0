"""Base58 decoding of compute budget payloads, checked against a plain Python decoder."""

from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from ledgerlens.functions.base58 import ALPHABET, data_hex, opcode

_DIGIT = {ch: i for i, ch in enumerate(ALPHABET)}


def base58_to_hex(text: str | None) -> str | None:
    """Brute-force reference decoder: big-integer arithmetic in Python."""
    if text is None:
        return None
    value = 0
    for ch in text:
        d = _DIGIT.get(ch)
        if d is None:
            return None
        value = value * 58 + d
    zeros = len(text) - len(text.lstrip("1"))
    body = value.to_bytes((value.bit_length() + 7) // 8, "big") if value else b""
    return "0x" + (b"\x00" * zeros + body).hex()


def _encode(raw: bytes) -> str:
    """Plain base58 encoder, used only to check decoding round trips."""
    n = int.from_bytes(raw, "big")
    out = ""
    while n:
        n, r = divmod(n, 58)
        out = ALPHABET[r] + out
    return "1" * (len(raw) - len(raw.lstrip(b"\x00"))) + out


def test_known_payloads():
    assert base58_to_hex("4") == "0x03"
    assert base58_to_hex("3") == "0x02"
    assert base58_to_hex("14") == "0x0003"
    assert base58_to_hex("1") == "0x00"
    assert base58_to_hex("") == "0x"


def test_undecodable_is_null():
    for bad in ("0", "O", "I", "l", "abc!", "4 "):
        assert base58_to_hex(bad) is None
    assert base58_to_hex(None) is None


@given(st.binary(max_size=40))
def test_round_trip(raw: bytes):
    assert base58_to_hex(_encode(raw)) == "0x" + raw.hex()


def test_spark_decoder_and_opcode(spark):
    rng = random.Random(7)
    payloads = ["4", "3", "14", "1", "11", "1112", None, "0OIl", "", "4 ", "z" * 30]
    payloads += [_encode(rng.randbytes(rng.randint(1, 40))) for _ in range(200)]
    payloads += [_encode(b"\x00" * rng.randint(1, 3) + rng.randbytes(rng.randint(0, 12))) for _ in range(50)]
    df = spark.createDataFrame([(p,) for p in payloads], "data string")
    rows = df.select("data", data_hex("data").alias("hex")).select("data", "hex", opcode("hex").alias("op")).collect()
    for r in rows:
        want = base58_to_hex(r.data)
        assert r.hex == want
        assert r.op == (want[2:4] if want is not None and len(want) >= 4 else None)

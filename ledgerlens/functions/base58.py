"""Base58 payload decoding with built-in Spark expressions.

Spark has no base58 codec (``conv`` stops at base 36), so decoding is written
with higher-order array functions. Five characters at a time form one number,
and a fold over these numbers keeps the decoded value as 32-bit parts, least
first, multiplying them by 58 to the fifth and carrying over: both fit into
one long. No row crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Bitcoin base58 alphabet, in digit order 0..57.
ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


_STEP = 5
_PART = 32


def _times_plus(parts: Column, number: Column) -> Column:
    """The value held in 32-bit ``parts`` times 58 to the fifth, plus ``number``."""

    def step(state: Column, part: Column) -> Column:
        v = part * 58**_STEP + state["carry"]
        return F.struct(F.shiftright(v, _PART).alias("carry"), F.concat(state["out"], F.array(v.bitwiseAND((1 << _PART) - 1))).alias("out"))

    start = F.struct(number.alias("carry"), F.array().cast("array<bigint>").alias("out"))
    return F.aggregate(parts, start, step, lambda s: F.when(s["carry"] > 0, F.concat(s["out"], F.array(s["carry"]))).otherwise(s["out"]))


def data_hex(data: str | Column) -> Column:
    """'0x' plus lower-case hex of the bytes a base58 payload decodes to.

    Each leading '1' is one zero byte, as in the Bitcoin encoding. NULL when
    the payload is NULL or holds a character outside the alphabet.
    """
    text = F.col(data) if isinstance(data, str) else data
    # Leading '1's are zero digits, so they fill the first step without changing the value.
    filled = F.concat(F.repeat(F.lit("1"), F.pmod(-F.length(text), F.lit(_STEP))), text)
    digit = lambda i, j: (F.instr(F.lit(ALPHABET), F.substring(filled, i * _STEP + F.lit(j + 1), F.lit(1))) - 1).cast("bigint") * 58 ** (_STEP - 1 - j)
    steps = F.slice(F.sequence(F.lit(0), F.length(filled)), F.lit(1), (F.length(filled) / _STEP).cast("int"))
    numbers = F.transform(steps, lambda i: sum((digit(i, j) for j in range(1, _STEP)), digit(i, 0)))
    parts = F.aggregate(numbers, F.array().cast("array<bigint>"), _times_plus)
    body = F.array_join(F.transform(F.reverse(parts), lambda v: F.lpad(F.lower(F.hex(v)), _PART // 4, "0")), "")
    zeros = F.length(F.regexp_extract(text, r"^(1*)", 1))
    return F.when(text.rlike(f"^[{ALPHABET}]*\\z"), F.concat(F.lit("0x"), F.repeat(F.lit("00"), zeros), F.regexp_replace(body, "^(00)+", "")))


def opcode(hex_col: Column) -> Column:
    """First decoded byte as two hex digits; NULL when there is no byte."""
    return F.when(F.length(hex_col) >= 4, F.substring(hex_col, 3, 2))

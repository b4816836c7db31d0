"""Repair of damaged conversations at the least cost.

A good conversation has an optional system turn and then turns of user and assistant in pairs. Every row is kept,
given another role or deleted, and empty turns may be put between rows. Which edits are cheapest is decided by one
integer per state: its high digits hold the cost, and each of its low digits one letter of the edits that follow,
from the highest digit on and with zeros after the last. The least integer is so the cheapest repair and, among
equally cheap ones, that whose letters come first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import WORD

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: Letters as digits, in alphabetical order; 0 follows the last letter.
_LETTERS = "\0DIKR"
_DIGIT = {x: i for i, x in enumerate(_LETTERS)}
_BITS = 3
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What an undeleted row whose text breaks off costs on top.
CUT_OFF_COST = 3
#: States: nothing yet, after system, after user, after assistant. Which state a role leads to from each.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ENDS = (0, 3)
#: Roles that a row can be given and that can be put in.
_GIVEN = {"u": "user", "a": "assistant"}
_ROWS_AT_ONCE = 5_000


def cheapest_edits(rows: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation.

    A row is one byte: 4 if it must go, else 0 for system, 1 for user, 2 for assistant or 3 for another role, and
    8 more if its text breaks off. States are worked out from the last row back, so that a letter goes before all
    that follow it by moving those one digit down.
    """
    width = _BITS * (3 * len(rows) + 4)
    top, low = width - _BITS, (1 << width) - 1

    def then(letter: str, cost: int, rest: int) -> int:
        return ((rest >> width) + cost << width) | (_DIGIT[letter] << top) | ((rest & low) >> _BITS)

    never = 10 * (len(rows) + 10) << width

    def with_inserts(states: list[int]) -> list[int]:
        for _ in _GIVEN:  # two turns put in behind each other are as many as can ever help
            states = [min(now, *(then(INSERT, COSTS[INSERT], states[_NEXT[i][r]]) for r in _GIVEN if r in _NEXT[i])) for i, now in enumerate(states)]
        return states

    states = with_inserts([0 if i in _ENDS else never for i in range(len(_NEXT))])
    for row in reversed(rows):
        more = CUT_OFF_COST if row & 8 else 0
        here = [then(DELETE, COSTS[DELETE], rest) for rest in states]
        if not row & 4:
            own = "sua?"[row & 3]
            for i, leads in enumerate(_NEXT):
                ways = [then(REROLE, COSTS[REROLE] + more, states[leads[r]]) for r in _GIVEN if r in leads]
                if own in leads:
                    ways.append(then(KEEP, COSTS[KEEP] + more, states[leads[own]]))
                here[i] = min(here[i], *ways)
        states = with_inserts(here)
    best = states[0]
    letters, at = [], top
    while at >= 0 and (digit := (best >> at) & (1 << _BITS) - 1):
        letters.append(_LETTERS[digit])
        at -= _BITS
    return best >> width, "".join(letters)


class Conversation:
    """One conversation while its rows pass by twice in order: first their marks, then their texts."""

    def __init__(self, name: object) -> None:
        self.name, self.rows, self.audit, self.cost = name, bytearray(), None, 0
        self.faults, self.illegal, self.turns, self.first, self.last = [0, 0, 0], 0, 0, None, None
        self._before, self._at, self._role, self._hash, self._some = None, 0, "", hashlib.sha256(), False

    def mark(self, turn: int | None, role: str, fault: int) -> None:
        """Note a row: ``fault`` is 1 for blank, 2 for repeated, 3 for broken off and 0 for none."""
        if fault:
            self.faults[fault - 1] += 1
        if self._before is not None and self._before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self._before = role[:1]
        if turn is not None and turn != self.last:
            self.turns, self.last = self.turns + 1, turn
            self.first = turn if self.first is None else self.first
        kind = "sua".find(role[:1]) if role else -1
        self.rows.append((kind if kind >= 0 else 3) | (4 if fault in (1, 2) else 0) | (8 if fault == 3 else 0))

    def _write(self, role: str, text: str) -> None:
        self._hash.update(f"{chr(10) * self._some}{role}:{text}".encode())
        self._role, self._some = role[:1], True

    def _inserts(self) -> None:
        while self._at < len(self.audit) and self.audit[self._at] == INSERT:
            self._write(_GIVEN["a" if self._role == "u" else "u"], "")
            self._at += 1

    def settle(self) -> None:
        """All rows are marked: decide on the edits."""
        if self.audit is None:
            self.cost, self.audit = cheapest_edits(bytes(self.rows))

    def text(self, role: str, text: str) -> None:
        """Take the next row's text through its edit."""
        self.settle()
        self._inserts()
        edit = self.audit[self._at]
        self._at += 1
        if edit != DELETE:
            self._write(role if edit == KEEP else _GIVEN["a" if self._role == "u" else "u"], text)

    def result(self) -> tuple:
        self.settle()
        self._inserts()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.name, gaps, *self.faults, self.illegal, self.cost, self.audit, self._hash.hexdigest())


MEASURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def as_batch(results: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, *[pa.int64()] * len(MEASURES), pa.string(), pa.string()]
    names = ["conv_id", *MEASURES, "audit", "repaired_sha256"]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*results, strict=True), types, strict=True)], names)


def repair(rows: DataFrame) -> DataFrame:
    """Find the faults of every conversation in ``rows`` (conv_id, turn, role, text) and its cheapest repair.

    Rows are taken by turn, NULL first, and rows of one turn by role and then by a digest of the text. A row is blank, or
    repeats role and text of an earlier one, or breaks off before a full stop, question or exclamation mark; the
    first that holds counts. Blank and repeated rows are deleted.

    Returns conv_id; ``gaps``, the turns missing between the first and the last; blank, duplicate, truncated;
    ``illegal``, the neighbours whose roles don't follow each other; cost; ``audit``, the letters of the edits; and
    repaired_sha256, the digest of the repaired ``role:text`` lines. NULL roles and texts are read as one space. A
    NULL conv_id is a conversation of its own. No rows, no result. Other columns are ignored. Texts are passed on
    one by one, so a conversation takes a byte per row in memory, however long its texts are; the time for the
    edits grows with the square of its length (one second for 10,000 rows).
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    own = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))
    earlier = F.expr("row_number() over (partition by conv_id, role, digest order by turn nulls first) > 1")
    fault = (
        F.when(~F.col("text").rlike(WORD), 1)
        .when(F.col("again"), 2)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3)
        .otherwise(0)
    )
    marked = own.repartition("conv_id").withColumn("again", earlier).withColumn("fault", fault)
    # Every row comes twice: all marks of a conversation lie before its texts.
    twice = F.explode(F.array(F.lit(None).cast("string"), F.col("text"))).alias("said")
    passed = marked.select("conv_id", "turn", "role", "digest", "fault", twice)
    order = [F.asc("conv_id"), F.isnotnull("said"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("digest")]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done, kind = None, [], None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for name, turn, said_by, found, said in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if now is None or name != now.name:
                    done += [] if now is None else [now.result()]
                    now = Conversation(name)
                if said is None:
                    now.mark(turn, said_by, found)
                else:
                    now.text(said_by, said)
            if len(done) >= _ROWS_AT_ONCE:
                yield as_batch(done, kind)
                done = []
        if now is not None:
            yield as_batch([*done, now.result()], kind)

    schema = f"conv_id {dict(rows.dtypes)['conv_id']}, {', '.join(f'{x} long' for x in MEASURES)}, audit string, repaired_sha256 string"
    return passed.sortWithinPartitions(*order).drop("digest").mapInArrow(repaired, schema)

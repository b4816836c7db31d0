"""Conversation repair against trying all edits, on short made-up chats."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from ledgerlens.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, audit string, copy int"


def tried(rows: list[tuple[str, str]]) -> tuple:
    """Faults, cost, edits and repaired lines of a conversation, by trying every edit and up to two inserts a gap."""
    faults, marks = [0, 0, 0], []
    for i, (role, text) in enumerate(rows):
        said = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = 0 if not said else 1 if (role, text) in rows[:i] else 2 if said[-1] not in ".!?" else None
        if fault is not None:
            faults[fault] += 1
        marks.append(fault)
    best = None
    gaps = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    edits = [("D", None), ("K", None), ("R", "user"), ("R", "assistant")]
    for chosen in product(edits, repeat=len(rows)):
        if any(m in (0, 1) and e != "D" for m, (e, _) in zip(marks, chosen, strict=True)):
            continue
        for added in product(gaps, repeat=len(rows) + 1):
            cost, audit, lines = 0, "", []
            for i in range(len(rows) + 1):
                for role in added[i]:
                    cost, audit, lines = cost + 3, audit + "I", [*lines, (role, "")]
                if i < len(rows):
                    edit, role = chosen[i]
                    audit += edit
                    cost += {"K": 0, "R": 3, "D": 4}[edit] + 3 * (edit != "D" and marks[i] == 2)
                    if edit != "D":
                        lines.append((role or rows[i][0], rows[i][1]))
            if best is not None and (cost, audit) >= best[:2]:
                continue
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in lines)):
                best = cost, audit, "\n".join(f"{a}:{b}" for a, b in lines)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (*faults, illegal, *best[:2], hashlib.sha256(best[2].encode()).hexdigest())


def test_repairs_equal_trying_all_edits(spark):
    draw = random.Random(3)
    chats = {
        i: [(draw.choice(["user", "assistant", "user", "assistant", "system", "tool", " "]), draw.choice(["", " \n", "Yes.", "No!\n", "and then", "Why?"])) for _ in range(i % 4)]
        for i in range(60)
    }
    rows = [(i, 2 * t, role, text, "x", 1) for i, chat in chats.items() for t, (role, text) in enumerate(chat)]
    draw.shuffle(rows)
    found = {r["conv_id"]: r for r in cr.repair(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {i for i, chat in chats.items() if chat}
    for i, r in found.items():
        assert tuple(r)[2:] == tried(chats[i]), chats[i]
        assert r["gaps"] == max(len(chats[i]) - 1, 0)


def test_odd_rows_of_conversations(spark):
    rows = [
        (None, None, None, None, "x", 1), (None, 5, "user", "Hm.", "x", 1),
        (1, 3, "user", "Same.", "x", 1), (1, 3, "user", "Same.", "x", 1), (1, None, "system", "Rule.", "x", 1), (1, 4, "assistant", "Long. " * 200_000, "x", 1),
    ]
    found = {r["conv_id"]: r for r in cr.repair(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[None]["blank"], found[None]["audit"], found[None]["cost"], found[None]["gaps"]) == (1, "DKI", 7, 0)
    assert (found[1]["duplicate"], found[1]["illegal"], found[1]["audit"], found[1]["gaps"]) == (1, 1, "KKDK", 0)
    assert cr.repair(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("length", [399, 3_000])
def test_long_conversations(length):
    users = bytes([1]) * length
    cost, audit = cr.cheapest_edits(users)
    # Between two user turns an assistant's is put in, or every second one becomes the assistant's.
    assert cost == 3 * (length // 2) + 3 * (length % 2) and len(audit) >= length
    assert cr.cheapest_edits(bytes([1, 2]) * length) == (0, "KK" * length)

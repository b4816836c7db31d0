"""Importance resampling against a plain version."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from math import floor, log

import pytest

from ledgerlens.llm import target_resampling as tr

SCHEMA = "doc_id long, text string, n_words long, weight string, runs string"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def runs(text: str | None, longest: int) -> list[str]:
    words = re.findall(_WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(docs: list[tuple], target: list[tuple], longest: int, count: int) -> list[tuple]:
    buckets = {i: [zlib.crc32(x.encode()) % count for x in runs(r[1], longest)] for i, r in enumerate(docs)}
    s = Counter(b for found in buckets.values() for b in found)
    t = Counter(zlib.crc32(x.encode()) % count for r in target for x in runs(r[1], longest))
    gain = [floor(1000 * log((t[b] + 1) * (s.total() + count) / ((s[b] + 1) * (t.total() + count)))) for b in range(count)]
    out = []
    for i, r in enumerate(docs):
        h = int(hashlib.sha256(f"2024:{'' if r[0] is None else r[0]}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets[i])
        out.append([r[0], len(buckets[i]), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None])
    able = [i for i, r in enumerate(docs) if len(runs(r[1], 1)) >= 20]
    able.sort(key=lambda i: (-out[i][3], docs[i][0] is not None, docs[i][0] or 0))
    for place, i in enumerate(able[: len(able) * 30 // 100]):
        out[i][4] = place + 1
    return sorted(map(tuple, out), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_the_plain_version(spark, monkeypatch, longest):
    draw = random.Random(1)
    words = ["Alpha", "beta", "ÉTÉ", "été", "x1", "don't", "naïve🙂", "ß", "GAMMA_delta", "7"]
    docs = [(i, draw.choice([" ", "  ", "\n-- "]).join(draw.choice(words) for _ in range(draw.randint(0, 60)))) for i in range(80)]
    docs += [(200, None), (201, ""), (202, "?! ..."), (203, "one " * 5_000), (204, "y" * 9_000), (None, "beta " * 25), docs[3], docs[3]]
    target = [(i, "beta naïve🙂 beta x1 " * i) for i in range(4)] + [(9, None)]
    monkeypatch.setattr(tr, "_PART", 50)
    made = [spark.createDataFrame([(*r, 1, "w", "r") for r in rows], SCHEMA) for rows in (docs, target)]
    found = tr.resample(*made, percent=30, count=50, longest=longest)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, target, longest, 50)
    empty = made[0].where("false")
    assert tr.resample(empty, made[1]).collect() == []
    assert tr.resample(made[0], empty).count() == len(docs)

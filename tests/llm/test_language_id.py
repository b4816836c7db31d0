"""Language identification against a plain partial-matching coder, and on held-out texts."""

from __future__ import annotations

import random
from collections import Counter
from math import log2

import numpy as np
import pytest

from ledgerlens.llm import language_id as li

SCHEMA = "doc_id long, text string, lang string, lang_pred string, score int"
#: Made-up languages.
SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["tre", "sué", "on"], "cc": ["жи", "ва", "но"]}


def speech(lang: str, seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(1, 4))) for _ in range(n))


def plain_bits(seen: list[bytes], text: bytes) -> float:
    """Code length of ``text`` by contexts of three bytes and fewer, with escapes and exclusions."""
    counts: dict[bytes, Counter] = {}
    for t in seen:
        t = b"\0" * 3 + t
        for i in range(3, len(t)):
            for order in range(4):
                counts.setdefault(t[i - order : i], Counter())[t[i]] += 1
    text, bits = b"\0" * 3 + text, 0.0
    for i in range(3, len(text)):
        left_out: set[int] = set()
        for order in range(3, -1, -1):
            fresh = {b: n for b, n in counts.get(text[i - order : i], {}).items() if b not in left_out}
            room = sum(fresh.values()) + len(fresh)
            if text[i] in fresh:
                bits += log2(room / fresh[text[i]])
                break
            if fresh:
                bits += log2(room / len(fresh))
                left_out |= set(fresh)
        else:
            bits += log2(256 - len(left_out))
    return bits


def test_code_lengths_are_those_of_partial_matching(spark):
    texts = {lang: [speech(lang, i, 30) for i in range(3)] + ["", "a"] for lang in SYLLABLES}
    rows = [(i, t, lang, "x", 1) for lang in texts for i, t in enumerate(texts[lang])]
    model = li.train(spark.createDataFrame(rows, SCHEMA))
    assert model.languages == sorted(SYLLABLES)
    asked = [b"", b"k", b"kalo \xff\x00 mi", speech("bb", 9, 12).encode(), "жива new".encode()]
    data = np.frombuffer(b"".join(asked), np.uint8)
    found = model.bits(data, np.cumsum([0, *map(len, asked)])) / 65536 - log2(3)
    for i, text in enumerate(asked):
        for k, lang in enumerate(model.languages):
            assert found[i, k] == pytest.approx(plain_bits([t.encode() for t in texts[lang]], text), abs=0.01)


def test_long_texts_are_read_in_blocks(spark, monkeypatch):
    rows = [(i, speech(lang, i, 50), lang, "x", 1) for lang in SYLLABLES for i in range(5)]
    model = li.train(spark.createDataFrame(rows, SCHEMA))
    texts = [speech("aa", 50, 400).encode(), b"", b"ab", speech("cc", 51, 300).encode()]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    whole = model.bits(data, offsets)
    monkeypatch.setattr(li, "_BLOCK", 7)
    assert (model.bits(data, offsets) == whole).all()


def test_languages_of_new_texts_and_odd_rows(spark):
    rows = [(i, speech(lang, i, 40), lang, "x", 1) for k, lang in enumerate(SYLLABLES) for i in range(100 * k, 100 * k + 20)]
    docs = spark.createDataFrame([*rows, (None, "ka lo", None, "x", 1), (7, None, "aa", "x", 1)], SCHEMA)
    model = li.train(docs, most_rows=10)
    asked = [(i, speech(lang, 1_000 + i, 6), lang, "x", 1) for i, lang in enumerate(list(SYLLABLES) * 10)]
    asked += [(100, None, None, "x", 1), (101, "", None, "x", 1), (102, "12 + 3 = ?", None, "x", 1), (None, speech("cc", 5, 300_000), None, "x", 1)]
    found = {r["doc_id"]: r for r in li.identify(spark.createDataFrame([*asked, asked[0]], SCHEMA), model).collect()}
    assert all(found[i]["lang_pred"] == lang and 0.5 < found[i]["score"] <= 1 for i, _, lang, _, _ in asked[:30])
    assert all((found[i]["lang_pred"], found[i]["score"]) == (li.UNKNOWN, 0) for i in (100, 101, 102))
    assert found[None]["lang_pred"] == "cc"
    empty = docs.where("false")
    assert li.train(empty) is None and li.train(docs.where("lang is null")) is None
    assert li.identify(empty, model).collect() == [] and {r["lang_pred"] for r in li.identify(docs, None).collect()} == {li.UNKNOWN}


def test_documents_held_out_are_told_apart(spark, data_root):
    found = li.document_languages(spark, str(data_root / "sf0.01"))
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "lang")
    held = found.where("held_out").join(docs, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.98 * len(held) > 0

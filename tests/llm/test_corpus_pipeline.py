"""A small made-up corpus through all stages of the corpus pipeline."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from ledgerlens.llm import tokens, word_bpe
from ledgerlens.llm.corpus import read_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "tre", "su"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


def test_every_stage_takes_effect(spark, tmp_path):
    good = {i: prose(i, 120) for i in range(60)}
    junk = {100 + i: f"$$ {i} ## !! " * 60 for i in range(40)}
    copies = {200: good[3], 201: good[3] + " "}
    near = {300: good[5].replace(good[5].split(" ")[60], "changed", 1)}
    texts = good | junk | copies | near | {400: None, 401: ""}
    rows = [(i, t, "en", "one" if i % 3 else "two", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[7]], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    marks = [(i, int(i < 100 or 200 <= i < 400), 0) for i in texts]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, seen = read_documents(spark, str(tmp_path)), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append([r["doc_id"] for r in docs.collect()])
    classified, exact, distinct, mixed = seen
    assert not set(classified) & {*junk, 401} and {*good, *copies, *near} <= set(classified)
    assert sorted(exact) == sorted({*good, *near, 201} - {3})  # the longest of equal texts stays
    assert sorted(distinct) == sorted({*good, 201} - {3})
    assert set(mixed) <= set(distinct) and len(set(mixed)) > 20

    made = tokens.tokenizer(tokens.read_model(None, word_bpe.MODEL))
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in encoded) == sorted(mixed)
    for r in encoded:
        assert np.frombuffer(r["ids"], "<u4").tolist() == made.encode(texts[r["doc_id"]], add_special_tokens=False).ids

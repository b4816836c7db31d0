"""Language identification by prediction by partial matching.

A language's model is a tree of byte contexts: how often each byte followed the three bytes before it, the two
before it, and so on. A byte that never followed the longest known context is coded by an escape and then by the
next shorter one, where bytes that the longer context knows are left out. The statistics are frozen after training,
so a byte's exact code length depends on itself and three bytes before it alone, and a text's is their sum. The
language that takes the fewest bits is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import read_documents, text_slices
from ledgerlens.llm.quality_model import held_out

ORDER = 3
#: Code lengths are whole numbers of this part of a bit, so that sums don't depend on their order.
_UNIT = 1 << 16
_BLOCK = 1 << 20
UNKNOWN = "und"


def grams(data: np.ndarray, offsets: np.ndarray, a: int, b: int) -> np.ndarray:
    """Bytes ``a`` to ``b`` of a slice of texts, each with the three before it; zeros stand before a text's start."""
    out = data[a:b].astype(np.uint32)
    starts = offsets[:-1]
    for back in range(1, ORDER + 1):
        before = np.zeros(b - a, np.uint32)
        skip = max(back - a, 0)
        before[skip:] = data[a + skip - back : b - back]
        for i in range(back):
            first = starts[starts + i < offsets[1:]] + i - a
            before[first[(first >= 0) & (first < b - a)]] = 0
        out |= before << np.uint32(8 * back)
    return out


class Level(NamedTuple):
    """Contexts of one length: the counts of each context and byte, and of each context.

    ``shared`` is how often the bytes that a context knows follow the next shorter context.
    """

    gram: np.ndarray
    count: np.ndarray
    context: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    shared: np.ndarray


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key lies in sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def context_tree(gram: np.ndarray, count: np.ndarray) -> list[Level]:
    """Contexts of zero to three bytes from the counts of distinct runs of four bytes."""
    levels: list[Level] = []
    for order in range(ORDER + 1):
        own, at = np.unique(gram & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
        n = np.bincount(at, weights=count).astype(np.int64)
        context, first = np.unique(own >> np.uint32(8), return_index=True)
        shared = np.zeros(len(context), np.int64)
        if order:
            shorter = levels[-1]
            known = find(shorter.gram, own & np.uint32((1 << 8 * order) - 1))[0]
            shared = np.add.reduceat(shorter.count[known], first)
        levels.append(Level(own, n, context, np.add.reduceat(n, first), np.diff(np.append(first, len(own))), shared))
    return levels


def code_lengths(levels: list[Level], gram: np.ndarray) -> np.ndarray:
    """Bits that each last byte takes after the three before it."""
    bits, open_ = np.zeros(len(gram)), np.ones(len(gram), bool)
    left_out, known = np.zeros(len(gram), np.int64), np.zeros(len(gram), np.int64)
    for order in range(ORDER, -1, -1):
        level = levels[order]
        own = gram & np.uint32((1 << 8 * (order + 1)) - 1)
        at, met = find(level.context, own >> np.uint32(8))
        place, seen = find(level.gram, own)
        fresh = np.where(met, level.distinct[at] - known, 0)
        room = np.where(met, level.total[at] - left_out, 0) + fresh
        hit, escape = open_ & seen, open_ & ~seen & (fresh > 0)
        bits[hit] += np.log2(room[hit] / level.count[place[hit]])
        bits[escape] += np.log2(room[escape] / fresh[escape])
        open_ &= ~seen
        known, left_out = np.where(met, level.distinct[at], 0), np.where(met, level.shared[at], 0)
    bits[open_] += np.log2(np.maximum(256 - levels[0].distinct[0], 1))
    return bits


class LanguageModel:
    """Context trees of all languages, in the languages' order, and the bits that naming each one takes.

    Code lengths are kept for the runs of bytes met so far, up to ``most`` of them.
    """

    def __init__(self, languages: list[str], trees: list[list[Level]], share: np.ndarray, most: int = 1 << 20) -> None:
        self.languages, self._trees, self._most = languages, trees, most
        self._name = np.round(-np.log2(share) * _UNIT).astype(np.int64)
        self._clear()

    def _clear(self) -> None:
        self._gram, self._bits = np.zeros(0, np.uint32), np.zeros((0, len(self.languages)), np.int64)

    def _lengths(self, gram: np.ndarray) -> np.ndarray:
        """Code length of distinct, ascending runs of bytes in every language."""
        new = ~find(self._gram, gram)[1] if len(self._gram) else np.ones(len(gram), bool)
        if len(self._gram) + new.sum() > self._most:
            self._clear()
            new[:] = True
        if new.any():
            bits = np.stack([np.round(code_lengths(t, gram[new]) * _UNIT).astype(np.int64) for t in self._trees], axis=1)
            every = np.concatenate((self._gram, gram[new]))
            order = np.argsort(every, kind="stable")
            self._gram, self._bits = every[order], np.concatenate((self._bits, bits))[order]
        return self._bits[find(self._gram, gram)[0]]

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of each text of a slice in every language, in parts of a bit."""
        out = np.tile(self._name, (len(offsets) - 1, 1))
        for a in range(0, len(data), _BLOCK):
            b = min(a + _BLOCK, len(data))
            gram, at = np.unique(grams(data, offsets, a, b), return_inverse=True)
            lengths, edges = self._lengths(gram), np.clip(offsets, a, b) - a
            for i in range(len(self.languages)):
                done = np.concatenate(([0], np.cumsum(lengths[at, i])))
                out[:, i] += done[edges[1:]] - done[edges[:-1]]
        return out

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_gram": self._gram[:0], "_bits": self._bits[:0]}


def train(docs: DataFrame, most_rows: int = 2_000) -> LanguageModel | None:
    """Learn every ``lang`` value from about ``most_rows`` of its texts, chosen by a hash of the id.

    A language with fewer texts is learned from all of them. NULL languages are left out; None if there is none.
    """
    sizes = docs.where("lang is not null").groupBy("lang").agg(F.count("*").alias("n")).orderBy("lang").collect()
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], most_rows / r["n"])])[F.col("lang")]
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_003)) / 1_000_003

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column("text"), _BLOCK):
                language, of = np.unique(batch.column("lang")[rows].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                for a in range(0, len(data), _BLOCK):
                    b = min(a + _BLOCK, len(data))
                    doc = np.searchsorted(offsets, np.arange(a, b), side="right") - 1
                    own, n = np.unique(grams(data, offsets, a, b) | (of[doc].astype(np.uint64) << np.uint64(32)), return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"lang": pa.array(language[(own >> np.uint64(32)).astype(int)], pa.string()), "gram": pa.array((own & np.uint64(0xFFFFFFFF)).view(np.int64)), "n": pa.array(n)}
                    )

    chosen = docs.where(F.col("lang").isNotNull() & (draw < share)).select("lang", "text")
    counts = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    own = {lang: rows for lang, rows in counts.groupby("lang")}
    known = [r for r in sizes if r["lang"] in own]
    if not known:
        return None
    trees = [context_tree(own[r["lang"]]["gram"].to_numpy().astype(np.uint32), own[r["lang"]]["n"].to_numpy()) for r in known]
    total = np.array([r["n"] for r in known], float)
    return LanguageModel([r["lang"] for r in known], trees, total / total.sum())


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score of every row.

    ``score`` is the probability of the predicted language, given that the text is in one of those learned. Texts
    without a letter, empty and NULL ones too, are ``und`` with a score of 0, and so is every text without a model.
    Of languages with equal code lengths the first by name is taken. Repeated rows are judged row by row; very long texts are read in blocks.
    """
    kind = dict(docs.dtypes)["doc_id"]
    spoken = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    if model is None:
        return spoken.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, object)
        for batch in batches:
            known = batch.column("text").is_valid().to_numpy(zero_copy_only=False)
            for rows, data, offsets in text_slices(batch.column("text"), _BLOCK):
                bits = model.bits(data, offsets)
                best = bits.argmin(axis=1)
                more = (bits - bits.min(axis=1)[:, None]) / _UNIT
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id")[rows],
                        "lang_pred": pa.array(np.where(known[rows], names[best], UNKNOWN), pa.string()),
                        "score": pa.array(np.where(known[rows], 1 / np.exp2(-np.minimum(more, 1_000)).sum(axis=1), 0.0)),
                    }
                )

    return spoken.mapInArrow(judged, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every row of ``documents``, learned from the rows that are not held out."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score")

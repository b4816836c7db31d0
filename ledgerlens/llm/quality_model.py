"""A text quality classifier: support vectors on n-gram indicators scaled by naive Bayes log-count ratios.

Features are the distinct three-byte sequences of a text (hashed) and whether words follow their own copies.
Each indicator counts as much as its log-count ratio between good and bad labelled texts; a linear model with
hinge loss is then fitted by dual coordinate descent, and its margins are turned into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import words as w
from ledgerlens.llm.corpus import read_documents, text_slices

_BUCKETS = 1 << 16
#: After the hashed sequences: a word follows itself once, and three times in a row.
_ECHOES = (2, 4)
SIZE = _BUCKETS + len(_ECHOES)


class Model(NamedTuple):
    """Log-count ratio and weight of each feature, and the line from margin to log odds."""

    ratio: np.ndarray
    weight: np.ndarray
    slope: float
    intercept: float


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The indices of each document's features, ascending."""
    words = w.runs(data, offsets)
    echo = np.zeros((len(offsets) - 1, len(_ECHOES)), bool)
    for i, n in enumerate(_ECHOES):
        if len(words.doc) >= n:
            same = words.doc[: 1 - n] == words.doc[n - 1 :]
            for k in range(1, n):
                same &= words.hash[: 1 - n] == words.hash[k : len(words.hash) - n + 1 + k]
            echo[words.doc[: 1 - n][same], i] = True
    for d, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        seen = np.zeros(SIZE, bool)
        for at in range(a, b - 2, 1 << 20):
            part = data[at : min(b, at + (1 << 20) + 2)].astype(np.uint32)
            sequences = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
            seen[(sequences * np.uint32(2654435761)) >> np.uint32(16)] = True
        seen[_BUCKETS:] = echo[d]
        yield np.flatnonzero(seen)


def labelled_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled ids, half of each class where there are enough, chosen by hash."""
    halves = [
        labels.where(F.col("label") == k).orderBy(F.xxhash64(F.lit("fit"), "doc_id"), "doc_id").limit(max_rows // 2)
        for k in (0, 1)
    ]
    return halves[0].unionByName(halves[1])


def descend(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, size: int, cost: float = 1.0, rounds: int = 20) -> np.ndarray:
    """Weights of a linear hinge-loss model by dual coordinate descent; the rows have unit length."""
    weight, dual = np.zeros(size), np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weight[rows[i]] @ values[i]) - 1.0
            new = min(max(dual[i] - slope, 0.0), cost)
            if new != dual[i]:
                moved = max(moved, abs(new - dual[i]))
                weight[rows[i]] += (new - dual[i]) * signs[i] * values[i]
                dual[i] = new
        if moved < 1e-3:
            break
    return weight


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the log odds of being good, by Newton steps on slightly smoothed labels."""
    n1, n0 = good.sum(), (~good).sum()
    goal = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (goal - p) - 1e-3 * line)
        line = line + step
        if np.abs(step).max() < 1e-6:
            break
    return float(line[0]), float(line[1])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000) -> Model:
    """Fit the model on ``labels`` (doc_id, label 0 or 1) of ``docs``.

    At most ``max_rows`` labelled texts are used: their ids are broadcast to the scan of ``docs``, and their
    features come to the driver, where a fifth of them only serves to turn margins into probabilities. Without
    labels of both classes every text scores one half.
    """
    chosen = labelled_sample(labels, max_rows).withColumnRenamed("doc_id", "_id")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column("text")):
                found = pa.array([x.astype("<i4").tobytes() for x in features(data, offsets)], pa.binary())
                yield pa.RecordBatch.from_pydict({c: batch.column(c)[rows] for c in ("doc_id", "label")} | {"found": found})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "label", "text")
    kind = dict(docs.dtypes)["doc_id"]
    got = sample.mapInArrow(index, f"doc_id {kind}, label int, found binary").toPandas().sort_values(["doc_id", "label"])
    rows = [np.frombuffer(x, "<i4") for x in got["found"]]
    good = got["label"].to_numpy() == 1
    if not good.any() or good.all():
        return Model(np.zeros(SIZE), np.zeros(SIZE), 0.0, 0.0)

    fit = np.arange(len(rows)) % 5 > 0 if len(rows) >= 50 else np.ones(len(rows), bool)
    counts = [1.0 + np.bincount(np.concatenate([r for r, g, f in zip(rows, good, fit, strict=True) if f and g == k] or [rows[0][:0]]), minlength=SIZE) for k in (False, True)]
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[r] / max(np.linalg.norm(ratio[r]), 1e-9) for r in rows]
    use = np.flatnonzero(fit)
    weight = descend([rows[i] for i in use], [values[i] for i in use], np.where(good[use], 1.0, -1.0), SIZE)
    margins = np.array([weight[r] @ v for r, v in zip(rows, values, strict=True)])
    check = ~fit if (~fit).any() and good[~fit].any() and not good[~fit].all() else fit
    return Model(ratio, weight, *calibrate(margins[check], good[check]))


def score(text: Column, model: Model) -> Column:
    """The probability that ``text`` is of good quality; NULL counts as an empty text."""

    @F.arrow_udf("double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scaled = model.ratio * model.weight
        squares = model.ratio**2
        for batch in texts:
            out = []
            for _, data, offsets in text_slices(batch):
                for found in features(data, offsets):
                    margin = scaled[found].sum() / max(np.sqrt(squares[found].sum()), 1e-9)
                    out.append(1 / (1 + np.exp(-np.clip(model.slope * margin + model.intercept, -30, 30))))
            yield pa.array(out, pa.float64())

    return scored(text)


def held_out(doc_id: Column) -> Column:
    """Rows that never serve to fit a model: a quarter, by the checksum of the id's digits."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train_on_folder(docs: DataFrame, folder: str) -> Model:
    """The model for ``labels.quality``, learned from the rows that are not held out."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet")
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").cast("int").alias("label"))
    return train(docs, known)


def quality_model(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every row of ``documents``; from 0.7 on a text is taken for good."""
    docs = read_documents(spark, folder)
    scored = docs.select("doc_id", "text").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score(F.col("text"), train_on_folder(docs, folder)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))

"""Importance resampling: draw the documents that look most like a target collection.

Texts are cut into words by an untrained splitter of the ``tokenizers`` library. Runs of words are hashed into a
fixed number of buckets, and a bucket's gain says how much more common it is in the target than in the corpus. A
document weighs the sum of its gains; noise fixed by its id turns taking the highest scores into drawing without
replacement in proportion to the weights.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from ledgerlens.llm.corpus import read_documents, stored

#: Words are runs of digits, small letters and everything beyond ASCII; capital letters are made small before.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_SPLIT = pre_tokenizers.Split(Regex(_BETWEEN.replace("[", "[^") + "+"), "removed", invert=True)
_GAP = re.compile(f"{_BETWEEN}+")
#: Longer texts are split in parts of about so many characters, so that few words are held at once.
_PART = 1 << 17


class Buckets(dict):
    """The bucket of each run of words met so far, by the checksum of its bytes; forgets all when it has grown large."""

    def __init__(self, count: int, most: int = 1 << 19) -> None:
        super().__init__()
        self._count, self._most = count, most

    def __missing__(self, run: str) -> int:
        if len(self) >= self._most:
            self.clear()
        self[run] = found = zlib.crc32(run.encode()) % self._count
        return found


def parts(text: str) -> Iterator[tuple[int, int]]:
    """Where to cut a text so that no word is cut."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, min(start + _PART, len(text)))
        end = gap.end() if gap else len(text)
        yield start, end
        start = end


def text_buckets(text: str, buckets: Buckets, longest: int) -> tuple[int, list[int]]:
    """Number of words of a text, and the bucket of every run of one to ``longest`` of them, joined by one space."""
    text = text.encode().lower().decode()  # on bytes this changes A to Z alone
    n_words, found, before = 0, [], []
    for start, end in parts(text):
        pieces = _SPLIT.pre_tokenize_str(text[start:end])
        n_words += len(pieces)
        found += [buckets[word] for word, _ in pieces]
        if longest > 1:
            places = before + [(start + a, start + b) for _, (a, b) in pieces]
            for size in range(2, longest + 1):
                first = max(len(before) - size + 1, 0)
                found += [buckets[_GAP.sub(" ", text[a:b])] for (a, _), (_, b) in zip(places[first:], places[first + size - 1 :], strict=False)]
            before = places[-(longest - 1) :]
    return n_words, found


def bucketed_runs(texts: DataFrame, id_column: str = "doc_id", count: int = 10_000, longest: int = 1) -> DataFrame:
    """doc_id, n_words and ``runs``, the buckets of a text's runs of words as 32-bit integers. No text, no runs."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets(count)
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                own = batch.slice(at, 1_000)
                found = [text_buckets(x.as_py() or "", buckets, longest) for x in own.column("text")]
                runs = pa.array([np.array(x, "<u4").tobytes() for _, x in found], pa.binary())
                yield pa.RecordBatch.from_pydict({"doc_id": own.column("doc_id"), "n_words": pa.array([n for n, _ in found], pa.int64()), "runs": runs})

    named = texts.select(texts[id_column].alias("doc_id"), "text")
    return named.mapInArrow(hashed, f"doc_id {dict(named.dtypes)['doc_id']}, n_words long, runs binary")


def histogram(runs: DataFrame, count: int) -> np.ndarray:
    """How often each of the ``count`` buckets occurs; every task sends one number per bucket at most."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(count, np.int64)
        for batch in batches:
            for value in batch.column("runs"):
                total += np.bincount(np.frombuffer(value.as_buffer(), "<u4"), minlength=count)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(some, pa.int32()), "n": pa.array(total[some], pa.int64())})

    found = runs.select("runs").mapInArrow(summed, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(count, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = [(t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def weigh(runs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and the sum of the gains of every document."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x.as_buffer(), "<u4") for x in batch.column("runs")]
            yield pa.RecordBatch.from_pydict(
                {c: batch.column(c) for c in ("doc_id", "n_words")}
                | {"n_features": pa.array([len(x) for x in found], pa.int64()), "weight": pa.array([int(gains[x].sum()) for x in found], pa.int64())}
            )

    return runs.mapInArrow(weighed, f"doc_id {dict(runs.dtypes)['doc_id']}, n_words long, n_features long, weight long")


def ranked(rows: DataFrame, *order: F.Column) -> DataFrame:
    """``rows`` with ``place``, their number 1, 2, 3 ... in the given order over all of them.

    Rows are dealt to tasks by ranges of the order, sorted there and stored, so that their parts stay as they are;
    a part's rows then follow on those of the parts before it. Only one count per part meets in one place.
    """
    here = F.monotonically_increasing_id()
    parted = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    parted = stored(parted.select("*", F.shiftright(here, 33).alias("_part"), here.bitwiseAND((1 << 33) - 1).alias("_row")), "ranked-parts")
    before = F.expr("coalesce(sum(n) over (order by _part rows between unbounded preceding and 1 preceding), 0)")
    parts_before = parted.groupBy("_part").agg(F.count("*").alias("n")).select("_part", before.alias("_before"))
    return parted.join(F.broadcast(parts_before), "_part").withColumn("place", F.col("_before") + F.col("_row") + 1).drop("_part", "_row", "_before")


def resample(
    docs: DataFrame, target: DataFrame, target_id: str = "doc_id", percent: int = 10, least_words: int = 20, seed: int = 2024, count: int = 10_000, longest: int = 1
) -> DataFrame:
    """Score every document by its likeness to ``target`` and rank those drawn.

    Returns doc_id, n_features (runs of one to ``longest`` words), weight, score and rank. Of the documents with at
    least ``least_words`` words, ``percent`` in a hundred are drawn, rounded down: those with the highest scores,
    then the smallest doc_id. ``rank`` is NULL for the others. NULL and empty texts have no runs and weigh 0. Rows
    that repeat a doc_id are drawn each for itself; a NULL doc_id draws the noise of an empty id and comes first among ties. Very long texts are
    read in parts. An empty corpus gives no rows, and an empty target gives each bucket the gain of an even spread.
    """
    runs = stored(bucketed_runs(docs, count=count, longest=longest), "word-runs")
    gains = bucket_gains(histogram(runs, count), histogram(bucketed_runs(target, target_id, count, longest), count))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = weigh(runs, gains).withColumns({"score": F.col("weight") + noise, "drawable": F.col("n_words") >= least_words})
    scored = stored(scored, "document-scores")
    most = scored.where("drawable").count() * percent // 100
    placed = ranked(scored, F.desc("drawable"), F.desc("score"), F.asc("doc_id"))
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= most, F.col("place")).alias("rank"))


def benchmark_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of ``documents`` that resemble the texts of ``benchmark``."""
    return resample(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), "item_id")

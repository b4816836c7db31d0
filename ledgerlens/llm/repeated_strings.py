"""Removal of long byte strings that occur more than once in the corpus.

A position is covered when a string of 400 bytes around it also starts anywhere else. Ranking every position,
as a suffix array does, would sort each byte of the corpus many times. Here only sampled positions are ranked:

1. Every 400-byte window has an anchor, its 64-byte string with the smallest hash. Equal windows have equal
   anchors, and neighbouring windows mostly share one. An anchor that occurs once rules its windows out.
2. Runs of windows with one anchor are compared as wholes. Equal runs are repeated throughout.
3. Where runs with equal anchors differ, their windows are taken in blocks of 16. All windows of a block share a
   core of 385 bytes. Blocks whose core is unique are out, equal blocks are repeated, and only for the rest,
   at the ends of repeated passages, is each window compared by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import words as w
from ledgerlens.llm.corpus import bucketed, read_documents, stored, text_slices

LENGTH, ANCHOR, BLOCK = 400, 64, 16
_CORE = LENGTH - BLOCK + 1
_PART = 1 << 20
_BACK = np.uint64(pow(int(w.powers(2)[1]), -1, 1 << 64))


class Hashes:
    """Hashes of any strings within some bytes, from running sums."""

    inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(Hashes.inverse) <= len(data):
            steps = np.full(len(data) + 1, _BACK, np.uint64)
            steps[0] = 1
            Hashes.inverse = np.multiply.accumulate(steps)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(w.CODES[data] * w.powers(len(data) + 1)[: len(data)])))

    def of(self, start: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return w.mix((self.sums[start + size] - self.sums[start]) * Hashes.inverse[start] + np.asarray(size).astype(np.uint64))


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of successive windows with one anchor: document, first window, windows, anchor's place, two hashes."""
    hashes = Hashes(data)
    strings = hashes.of(np.arange(len(data) - ANCHOR + 1), ANCHOR)
    # The hash's upper half, then the position: the leftmost of equal strings counts.
    least = (strings & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(strings), dtype=np.uint64)
    width, n = LENGTH - ANCHOR + 1, len(data) - LENGTH + 1
    reach = 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    anchor = (np.minimum(least[:n], least[width - reach : width - reach + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.searchsorted(offsets, np.arange(n), side="right") - 1
    whole = np.arange(n) + LENGTH <= offsets[doc + 1]
    change = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | (whole[1:] != whole[:-1])))
    first = np.flatnonzero(change)
    size = np.diff(np.append(first, n))
    first, size = first[whole[first]], size[whole[first]]
    at, own = anchor[first], doc[first]
    content = hashes.of(first, size + LENGTH - 1) + (at - first).astype(np.uint64)
    return {
        "doc": own, "first": first - offsets[own], "n": size, "anchor": at - offsets[own],
        "string": strings[at].view(np.int64), "content": w.mix(content).view(np.int64),
    }


def find_runs(texts: DataFrame) -> DataFrame:
    """The anchored runs of all texts (key, text)."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column("text"), _PART):
                keys = batch.column("key")[rows]
                for at in range(0, max(len(data) - LENGTH + 1, 0), _PART):  # a long text alone has several parts
                    part = data[at : at + _PART + LENGTH - 1]
                    runs = anchored_runs(part, np.clip(offsets - at, 0, len(part)))
                    own = runs.pop("doc")
                    shift = {"first": at, "anchor": at} if at else {}
                    columns = {k: pa.array(v + shift.get(k, 0), pa.int64()) for k, v in runs.items()}
                    yield pa.RecordBatch.from_pydict({"key": keys.take(pa.array(own))} | columns)

    return texts.select("key", "text").mapInArrow(found, "key binary, first long, n long, anchor long, string long, content long")


def find_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of windows of the given ``runs`` of each text: hash of the core and the bytes beside it."""
    names = ("first", "n", "anchor", "single")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, runs in zip(batch.column("key"), batch.column("text"), batch.column("runs"), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                raw = text.as_py().encode()
                first, n, anchor, single = (runs.values.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in names)
                low, high = (anchor - first - n + 1) // BLOCK, (anchor - first) // BLOCK
                count = high - low + 1
                step = np.repeat(high + 1 - np.cumsum(count), count) + np.arange(count.sum()) if len(count) else count
                core = np.repeat(anchor, count) - step * BLOCK
                alone = np.repeat(single, count)
                inside = (core >= 0) & (core + _CORE <= len(data))
                core, alone, step = core[inside], alone[inside], step[inside]
                # Two runs cut apart at the end of a part both have the block there, which is still one place.
                order = np.argsort(-alone, kind="stable")
                order = order[np.unique((core * LENGTH + step)[order], return_index=True)[1]]
                core, alone, step = core[order], alone[order], step[order]
                # With its distance from the anchor, or one place would count twice where two anchors see it.
                strings = w.mix(Hashes(data).of(core, _CORE) + step.astype(np.uint64))
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": pa.array([key.as_py()] * len(core), pa.binary()),
                        "core_at": pa.array(core, pa.int64()),
                        "core": pa.array(strings.view(np.int64), pa.int64()),
                        "left": pa.array([raw[max(0, c - BLOCK + 1) : c] for c in core], pa.binary()),
                        "right": pa.array([raw[c + _CORE : c + LENGTH] for c in core], pa.binary()),
                        "single": pa.array(alone == 1, pa.bool_()),
                    }
                )

    schema = "key binary, core_at long, core long, left binary, right binary, single boolean"
    return texts.select("key", "text", "runs").mapInArrow(found, schema)


def cut(texts: DataFrame) -> DataFrame:
    """Take the windows in ``ranges`` (first, n) out of each text; a text with copies goes whole."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges, copies in zip(batch.column("text"), batch.column("ranges"), batch.column("copies"), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                if copies.as_py() > 1 and len(data) >= LENGTH:
                    change[0], change[-1] = 1, -1
                elif ranges.is_valid:
                    first, n = (ranges.values.field(k).to_numpy(zero_copy_only=False) for k in ("first", "n"))
                    np.add.at(change, first, 1)
                    np.add.at(change, first + n + LENGTH - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            sizes = {k: pa.array([x[i] for x in out], pa.int64()) for i, k in enumerate(("n_bytes", "n_removed", "n_spans"))}
            yield pa.RecordBatch.from_pydict({"key": batch.column("key")} | sizes | {"kept": pa.array([x[3] for x in out], pa.binary())})

    schema = "key binary, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.select("key", "text", "ranges", "copies").mapInArrow(kept, schema)


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Runs of windows that occur elsewhere in ``texts``: key, first, n."""
    runs = stored(find_runs(texts), "window-runs")
    again = runs.groupBy("string").count().where("count > 1").select("string")
    runs = stored(runs.join(again, "string", "left_semi"), "repeated-runs")
    at = F.struct("key", "first", "n", "anchor")
    contents = stored(runs.groupBy("string", "content").agg(F.count("*").alias("times"), F.min(at).alias("at")), "run-contents")
    whole = runs.join(contents.where("times > 1").select("string", "content"), ["string", "content"], "left_semi")

    # Strings whose runs differ while some run is the only one of its kind.
    open_strings = contents.groupBy("string").agg(F.count("*").alias("kinds"), F.min("times").alias("fewest")).where("kinds > 1 and fewest = 1")
    unclear = contents.join(open_strings.select("string"), "string", "left_semi")
    run = F.struct("at.first", "at.n", "at.anchor", (F.col("times") == 1).cast("long").alias("single"))
    by_text = unclear.groupBy(F.col("at.key").alias("key")).agg(F.collect_list(run).alias("runs"))
    blocks = stored(find_blocks(texts.join(by_text, "key")), "window-blocks")

    kinds = stored(blocks.groupBy("core", "left", "right").agg(F.count("*").alias("times")), "block-kinds")
    cores = kinds.groupBy("core").agg(F.sum("times").alias("times"), F.count("*").alias("kinds")).where("times > 1")
    blocks = blocks.join(kinds.withColumnRenamed("times", "equal"), ["core", "left", "right"]).join(cores, "core")
    blocks = stored(blocks.where("single or kinds > 1"), "shared-blocks")
    offset = F.explode(F.sequence(F.lit(0), F.lit(BLOCK - 1)))
    fits = f"length(left) >= back and length(right) >= {BLOCK - 1} - back"
    window = F.expr(f"xxhash64(core, back, substring(left, length(left) - back + 1, back), substring(right, 1, {BLOCK - 1} - back))")
    # Blocks with equals are repeated as they are; of each kind one more serves to compare the others with.
    models = blocks.where("kinds > 1").groupBy("core", "left", "right").agg(
        F.min("equal").alias("equal"), F.min(F.struct("key", "core_at")).alias("at"), F.max("single").alias("single")
    )
    tried = models.select("*", offset.alias("back")).where(fits).select("at.key", (F.col("at.core_at") - F.col("back")).alias("first"), "equal", window.alias("window"))
    tried = stored(tried, "tried-windows")
    seen = tried.groupBy("window").count().where("count > 1").select("window")
    single = tried.where("equal = 1").join(seen, "window", "left_semi").select("key", "first", F.lit(1).cast("long").alias("n"))
    equal = blocks.where("equal > 1").select(
        "key",
        (F.col("core_at") - F.least(F.length("left"), F.lit(BLOCK - 1))).alias("first"),
        (F.length("left") + F.length("right") - BLOCK + 2).cast("long").alias("n"),
    )
    return whole.select("key", "first", "n").unionByName(equal.where("n > 0")).unionByName(single)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take every repeated 400-byte string out of the texts: doc_id, n_bytes, n_removed, n_spans, kept (bytes).

    Strings are judged on the texts as given, so all their places go. They never cross documents. Equal texts
    are worked on once. NULL counts as empty; shorter texts stay as they are.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("key"), text.alias("text"))
    distinct = keyed.groupBy("key").agg(F.any_value("text").alias("text"), F.count("*").alias("copies"))
    texts = bucketed(distinct, "distinct-texts", "key")
    ranges = repeated_windows(texts).groupBy("key").agg(F.collect_list(F.struct("first", "n")).alias("ranges"))
    results = cut(texts.join(ranges, "key", "left"))
    return keyed.select("doc_id", "key").join(results, "key").drop("key")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every row of ``documents`` without its repeated strings."""
    left = remove_repeats(read_documents(spark, folder))
    # A cut inside a character leaves bytes that are no text; the digest stands for the exact bytes.
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("kept_text"))

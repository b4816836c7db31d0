"""Near-duplicate texts by weighted MinHash signatures made of darts (DartMinHash).

Every element of a text, a run of five words, owns a region as wide as its weight. Darts are thrown into the
regions at places fixed by hashes alone, so two texts see the same darts wherever their regions overlap. Each
dart has a coordinate and a time; the earliest dart per coordinate forms the signature. The share of equal
coordinates estimates the weighted Jaccard similarity, and a text needs only about ``k log k`` darts, however
long it is. Texts that agree in a band of the signature are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import words as w
from ledgerlens.llm.corpus import bucketed, read_documents, stored, text_slices, unused_name
from ledgerlens.llm.graph import components
from ledgerlens.operators.joins import bounded_broadcast

SHINGLE = 5
#: 25 bands of 5: of pairs with a similarity of 0.8, one in 20,000 shares none.
BANDS, ROWS = 25, 5
K = BANDS * ROWS
#: Upper bounds of the hash for 0, 1, 2 ... darts in a cell of area one (Poisson distribution).
_DARTS = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1.0, n + 1)) for n in range(14)])
_ONE = np.uint64(1)
#: Texts are signed in slices of so many bytes, and darts thrown into so many cells at once, to bound memory.
_SLICE, _CELLS = 1 << 20, 1 << 18
#: Counters that tell rare elements from common ones.
_COUNTERS = 1 << 18
_NOTHING = np.zeros(0, "<u4")


def signatures(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, count: int) -> np.ndarray:
    """Signatures of ``count`` weighted sets, one row of ``K`` values each.

    The elements of a set lie together; a repeated element changes nothing. Cells of area one cover each
    element's region: weight by time. Only cells up to the time by which every coordinate is expected to be
    hit are looked at; a set with an empty coordinate is done again with twice the time. A set without
    elements has zeros.
    """
    best = np.full(count * K, np.iinfo(np.uint64).max, np.uint64)
    total = np.bincount(doc, weights=weight, minlength=count)
    time = np.zeros(count)
    some = total > 0
    time[some] = K * (np.log(K) + 4) / total[some]
    todo = some.copy()
    while todo.any():
        own = np.flatnonzero(todo[doc])
        for part in np.array_split(own, max(1, int(np.ceil(time[doc[own]] + 1).sum() * weight[own].mean()) // _CELLS)):
            _throw(doc[part], element[part], weight[part], time, best)
        todo = some & (best.reshape(count, K) == np.iinfo(np.uint64).max).any(axis=1)
        time[todo] *= 2
    best[np.repeat(~some, K)] = 0
    return best.reshape(count, K)


def _throw(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, time: np.ndarray, best: np.ndarray) -> None:
    """Throw the darts of the given elements and keep the earliest per coordinate in ``best``."""
    across, along = np.ceil(weight).astype(np.int64), np.ceil(time[doc]).astype(np.int64)
    cells = across * along
    owner = np.repeat(np.arange(len(doc)), cells)
    cell = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
    column, row = cell // along[owner], cell % along[owner]
    key = w.mix(element[owner] + (column.astype(np.uint64) << np.uint64(32)) + row.astype(np.uint64) + _ONE)
    darts = np.searchsorted(_DARTS, (key >> np.uint64(11)) * 2.0**-53)
    at = np.repeat(np.arange(len(key)), darts)
    which = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
    dart = w.mix(key[at] + (which + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    when = (row[at].astype(np.uint64) << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF))
    soon = np.flatnonzero(when * 2.0**-32 < time[doc[owner[at]]])
    at, dart, when = at[soon], dart[soon], when[soon]
    own, more = owner[at], w.mix(dart)
    hit = column[at] + (more >> np.uint64(11)) * 2.0**-53 < weight[own]
    coordinate = (((dart >> np.uint64(32)) * np.uint64(K)) >> np.uint64(32)).astype(np.int64)
    # Time first, then bits that tell darts of one moment apart.
    value = (when << np.uint64(18)) | (more & np.uint64((1 << 18) - 1))
    np.minimum.at(best, (doc[own] * K + coordinate)[hit], value[hit])


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Document and hash of every run of five words, and a digest of each document's words.

    A text of one to four words has them as its only element.
    """
    words = w.runs(data, offsets)
    runs, at = w.windows(words, SHINGLE)
    ends = np.searchsorted(words.doc, np.arange(len(offsets)))
    digests = [hashlib.blake2b(words.hash[a:b].tobytes(), digest_size=16).digest() for a, b in zip(ends[:-1], ends[1:], strict=True)]
    size = np.diff(ends)
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    own = np.array([int.from_bytes(digests[i][:8], "little") for i in short], np.uint64)
    doc = np.concatenate([words.doc[at], short])
    order = np.argsort(doc, kind="stable")
    return doc[order], np.concatenate([runs, own])[order], digests


def sign(docs: DataFrame, weighted: bool = False) -> DataFrame:
    """doc_id, row, digest of the words, elements (sorted 32-bit hashes) and band keys of every document.

    With ``weighted`` an element weighs as much as it occurs, else one.
    """

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column("text"), _SLICE):
                n = len(offsets) - 1
                doc, element, digests = shingles(data, offsets)
                weight = np.ones(len(doc))
                if weighted and len(doc):
                    order = np.lexsort((element, doc))
                    doc, element = doc[order], element[order]
                    first = np.flatnonzero(np.concatenate(([True], (np.diff(doc) != 0) | (element[1:] != element[:-1]))))
                    weight = np.diff(np.append(first, len(doc))).astype(float)
                    doc, element = doc[first], element[first]
                values = signatures(doc, element, weight, n).reshape(n, BANDS, ROWS)
                bands = w.mix((values * w.powers(ROWS + 1)[1:]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                ends = np.searchsorted(doc, np.arange(n + 1))
                small = (element >> np.uint64(32)).astype("<u4")
                sets = [np.unique(small[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                keys = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel()))
                yield pa.RecordBatch.from_pydict(
                    {c: batch.column(c)[rows] for c in ("doc_id", "row")}
                    | {"digest": pa.array(digests, pa.binary()), "elements": pa.array(sets, pa.binary()), "bands": keys}
                )

    kind = dict(docs.dtypes)["doc_id"]
    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    return numbered.mapInArrow(signed, f"doc_id {kind}, row long, digest binary, elements binary, bands array<long>")


def similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose element sets have a Jaccard similarity of at least ``least``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), "<u4") for v in (x, y))
                both = np.concatenate((x, y))
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(shared >= least * (len(both) - shared) and shared > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = sets.select(F.col("row").alias("a"), F.col("elements").alias("x")), sets.select(F.col("row").alias("b"), F.col("elements").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def linked(rows: DataFrame, classes: DataFrame | None) -> DataFrame:
    """``rows`` with the class of each one's text. ``classes`` has those of linked texts; any other is its own class."""
    if classes is None:
        return rows.withColumn("class", F.col("row"))
    return rows.join(classes, "row", "left").withColumn("class", F.coalesce("class", "row"))


def untried(pairs: DataFrame, tried: DataFrame | None) -> DataFrame:
    """The ``pairs`` (a, b) that are not among those already compared."""
    return pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti")


def rare_elements(sets: DataFrame, least: float) -> DataFrame:
    """For every set (row, class, elements) those elements of which any similar set shares one.

    Returns row, class, size, element and ``rest``, the number of elements from this one on.

    Two sets with a similarity of ``least`` share that part of each of them. So, with elements in any fixed
    order, they share one of the first few. Rare elements come first, as counted in a table of fixed size; what
    many texts quote comes last and brings no texts together.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            elements = np.frombuffer(b"".join(batch.column("elements").to_pylist()), "<u4")
            total += np.bincount(elements % _COUNTERS, minlength=_COUNTERS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"counter": pa.array(some, pa.int32()), "n": pa.array(total[some], pa.int64())})

    counts = sets.select("elements").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(_COUNTERS, np.int64)
    common[counts["counter"].to_numpy()] = counts["n"].to_numpy()

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column("elements"):
                x = np.frombuffer(value.as_buffer(), "<u4")
                some = len(x) - int(np.ceil(least * len(x) - 1e-9)) + 1
                found.append(x[np.lexsort((x, common[x % _COUNTERS]))[:some]])
            sizes = pc.divide(pc.binary_length(batch.column("elements")), pa.scalar(4, pa.int32()))
            counts = np.array([len(x) for x in found], np.int64)
            own = pa.array(np.repeat(np.arange(len(found)), counts), pa.int64())
            place = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_pydict(
                {c: batch.column(c).take(own) for c in ("row", "class")}
                | {"size": sizes.take(own), "rest": pc.subtract(sizes.take(own), pa.array(place, pa.int32())), "element": pa.array(np.concatenate([_NOTHING, *found]).view("<i4"), pa.int32())}
            )

    return sets.select("row", "class", "elements").mapInArrow(first, "row long, class long, size int, rest int, element int")


def open_pairs(sets: DataFrame, least: float) -> DataFrame:
    """Every pair (a, b) of ``sets`` (row, class, elements) in different classes that may be similar.

    Where texts share a rare element, those outside its largest class meet the others; a class of very many
    texts is never paired with itself.
    """
    rare = stored(rare_elements(sets, least), "rare-elements")
    largest = F.max(F.struct("n", "class")).getField("class").alias("largest")
    mixed = rare.groupBy("element", "class").agg(F.count("*").alias("n")).groupBy("element").agg(largest, F.count("*").alias("classes"))
    shared = stored(rare.join(mixed.where("classes > 1").drop("classes"), "element"), "shared-elements")
    outside = shared.where("class <> largest").select("element", *[F.col(c).alias(f"_{c}") for c in ("row", "class", "size", "rest")])
    # From the first shared element on there must be room for all that similar sets share.
    close = F.least("rest", "_rest") * (1 + least) >= least * (F.col("size") + F.col("_size")) - 1e-6
    met = shared.join(outside, "element").where((F.col("class") != F.col("_class")) & close)
    return met.select(F.least("row", "_row").alias("a"), F.greatest("row", "_row").alias("b")).distinct()


def shared_bands(buckets: DataFrame) -> DataFrame:
    """The rows of ``buckets`` (row, band) whose band occurs more than once, dealt out by band a single time."""
    counted = buckets.withColumn("n", F.count("*").over(Window.partitionBy("band")))
    return counted.where("n > 1").select("row", "band")


def near_classes(docs: DataFrame, least: float = 0.8, weighted: bool = False, rounds: int = 2) -> DataFrame:
    """The class of near-equal texts of every row: doc_id, class_id, class_size, n_texts, kept.

    Texts with the same words are one text. Different texts are linked when their five-word runs have a
    Jaccard similarity of at least ``least``; a class is all that links join, and ``class_id`` is its smallest
    doc_id, whose row is kept. In each group of texts with an equal band all are compared with one of them,
    never all with all, and with another one in each further round. Texts of groups that still hold several
    classes then meet through their rare elements, so that no link among them is missed. Texts without words, empty or NULL, form one class; repeated rows share theirs.
    """
    signed = stored(sign(docs, weighted), "signatures")
    texts = stored(signed.groupBy("digest").agg(F.min("row").alias("row")), "signed-texts")
    # Copies are mostly fewer than texts, so their row numbers are what meets the bands.
    copies = bounded_broadcast(stored(signed.select("row").join(texts.select("row"), "row", "left_anti"), "copied-rows"))
    banded = signed.where(F.length("elements") > 0).select("row", "bands").join(copies, "row", "left_anti")
    buckets = stored(shared_bands(banded.select("row", F.explode("bands").alias("band"))), "shared-bands")
    # Only texts that share a band are ever compared.
    compared = bounded_broadcast(stored(buckets.select("row").distinct(), "compared-rows"))
    sets = bucketed(signed.select("row", "elements").join(compared, "row", "left_semi"), "compared-sets", "row")
    classes = links = tried = None
    for turn in range(rounds):
        labelled = linked(buckets, classes)
        # First one head for all groups that share it, later another one in each group.
        draw = F.xxhash64("row", "band", F.lit(turn)) if turn else F.xxhash64("row")
        head = F.min(F.struct(draw.alias("order"), "row", "class")).alias("head")
        heads = labelled.groupBy("band").agg(head, F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"))
        # A group of two is done after one round. In a larger one a later head may be the first again.
        heads = stored(heads.where((F.col("low") < F.col("high")) & (F.col("n") > min(turn + 1, 2))).select("band", "head"), "band-heads")
        if heads.isEmpty():
            break
        members = labelled if turn == 0 else labelled.join(heads.select("band"), "band", "left_semi")
        pairs = (
            stored(members, "band-members")
            .join(heads, "band")
            .where(F.col("class") != F.col("head.class"))
            .select(F.least("row", "head.row").alias("a"), F.greatest("row", "head.row").alias("b"))
            .distinct()
        )
        # A pair is compared once: its sets are many times larger than the pair itself.
        pairs = stored(untried(pairs, tried), "band-pairs")
        tried = pairs if tried is None else tried.unionByName(pairs)
        found = stored(similar(pairs, sets, least), "near-links")
        if found.isEmpty():
            continue
        links = found if links is None else links.unionByName(found)
        classes = components(links)

    mixed = linked(buckets, classes).groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"))
    unsettled = buckets.join(mixed.where((F.col("low") < F.col("high")) & (F.col("n") > min(rounds + 1, 2))), "band", "left_semi").select("row").distinct()
    unsettled = bucketed(linked(sets.join(unsettled, "row", "left_semi"), classes), "unsettled-sets", "row")
    if not unsettled.isEmpty():
        pairs = stored(untried(open_pairs(unsettled, least), tried), "open-pairs")
        found = stored(similar(pairs, unsettled, least), "near-links")
        classes = components(found if links is None else links.unionByName(found))

    groups = stored(linked(texts, classes).select("digest", "class"), "text-classes")
    members = signed.select("doc_id", "row", "digest").join(groups, "digest")
    members = stored(members, "class-members")
    first = F.min(F.struct("doc_id", "row")).alias("first")
    summary = stored(members.groupBy("class").agg(first, F.count("*").alias("class_size")), "class-sizes")
    return members.join(summary, "class").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("first.row")).alias("kept")
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one text of each class; rows that share a doc_id stay or go together.

    Those that go are fewer than those that stay, so their ids are what meets the texts: by broadcast while they
    are a bounded number, and by a join on the id beyond that.
    """
    gone = unused_name(docs, "gone_id")
    dropped = near_classes(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("not kept").select(F.col("doc_id").alias(gone))
    return docs.join(bounded_broadcast(stored(dropped, "dropped-ids")), F.col(gone).eqNullSafe(docs["doc_id"]), "left_anti")


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every row of ``documents``."""
    return near_classes(read_documents(spark, folder))

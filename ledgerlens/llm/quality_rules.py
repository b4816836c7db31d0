"""Quality rules whose cutoffs follow the data of each language and source.

Every text is measured (symbols, capitals, punctuation, word length, repeated lines and phrases). The
measures of all documents are summed up in quantile sketches: counts of values in buckets that grow by a
fixed factor, so a quantile read from them is off by at most half that factor. Sketches merge by adding
counts: new data, or all sources of a language, need no second look at the texts. A document fails where a
measure lies far outside what is usual for its language and source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import words as w
from ledgerlens.llm.corpus import read_documents, stored, text_slices
from ledgerlens.operators.joins import bounded_broadcast

SYMBOLS = w.byte_table(b"#*$%&|<>")
CAPITALS = w.byte_table(bytes(range(65, 91)))
PUNCTUATION = w.byte_table(b"!?;:.,()[]{}\"'")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Measures with an upper cutoff, as expressions over the counts.
RATES = {
    "symbol_rate": "n_symbols / n_words",
    "capital_rate": "n_capitals / word_chars",
    "punctuation_rate": "n_punctuation / n_words",
    "word_length": "word_chars / n_words",
}
#: How far above what is usual a measure may always lie, so that one odd sign in a tidy source is no fault.
MARGIN = {"symbol_rate": 0.05, "capital_rate": 0.15, "punctuation_rate": 0.25, "word_length": 1.0}
#: Buckets grow by 2 %: quantiles are within 1 %.
GROWTH = 1.02
_GROUP = ("lang", "source")


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of each document in a slice of text bytes."""
    n = len(offsets) - 1
    words, lines = w.runs(data, offsets), w.runs(data, offsets, w.NEWLINE)
    spoken = np.concatenate(([0], np.cumsum(~w.SPACES[data], dtype=np.int64)))
    lines_with_words = spoken[lines.end] > spoken[lines.start]
    line_doc = lines.doc[lines_with_words]
    own = lines.hash[lines_with_words] ^ w.mix(line_doc.astype(np.uint64) + np.uint64(1))
    first_lines = np.unique(own, return_index=True)[1]
    n_lines = np.bincount(line_doc, minlength=n)

    triples, at = w.windows(words, 3)
    covered = np.zeros(len(words.doc), bool)
    if len(at):
        own = triples ^ w.mix(words.doc[at].astype(np.uint64) + np.uint64(1))
        _, group, size = np.unique(own, return_inverse=True, return_counts=True)
        again = at[size[group] > 1]
        for i in range(3):
            covered[again + i] = True
    return {
        "n_words": np.bincount(words.doc, minlength=n),
        "word_chars": w.per_document(~w.SPACES[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": w.per_document(SYMBOLS[data], offsets),
        "n_dup_lines": n_lines - np.bincount(line_doc[first_lines], minlength=n),
        "n_repeat_words": np.bincount(words.doc[covered], minlength=n),
        "n_capitals": w.per_document(CAPITALS[data], offsets),
        "n_punctuation": w.per_document(PUNCTUATION[data], offsets),
    }


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the text counts of every row; NULL text counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column("text")):
                counts = {k: pa.array(v, pa.int64()) for k, v in text_counts(data, offsets).items()}
                yield pa.RecordBatch.from_pydict({c: batch.column(c)[rows] for c in ("doc_id", *_GROUP)} | counts)

    names = (*COUNTS, "n_capitals", "n_punctuation")
    kept = docs.select("doc_id", "text", *_GROUP)
    types = dict(kept.dtypes)
    schema = ", ".join([f"{c} {types[c]}" for c in ("doc_id", *_GROUP)] + [f"{c} long" for c in names])
    return kept.mapInArrow(count, schema)


def sketch(measures: DataFrame) -> DataFrame:
    """Mergeable quantile sketch: rows per language, source, measure and value bucket."""
    rates = F.explode(F.create_map(*[x for k, e in RATES.items() for x in (F.lit(k), F.expr(f"double({e})"))]))
    bucket = F.when(F.col("value") > 0, F.ceil(F.log("value") / F.log(F.lit(GROWTH)))).otherwise(-(10**6))
    return (
        measures.where("n_words > 0 and not base_failed")
        .select(*_GROUP, rates.alias("measure", "value"))
        .groupBy(*_GROUP, "measure", bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(*sketches: DataFrame) -> DataFrame:
    """One sketch for the rows of all given ones."""
    out = sketches[0]
    for other in sketches[1:]:
        out = out.unionByName(other)
    return out.groupBy(*_GROUP, "measure", "bucket").agg(F.sum("n").alias("n"))


def cutoffs(sketches: DataFrame, spread: float = 6.0, borrowed_rows: int = 200) -> DataFrame:
    """An upper cutoff for each measure, language and source.

    The cutoff lies above the median by ``spread`` times the distance from median to upper quartile, plus
    the measure's margin: up to a quarter of the texts may be junk without moving it much. A source's cutoff is
    blended with that of its language, as if ``borrowed_rows`` texts of the language belonged to the source, and the
    language's likewise with that of all texts. So a cutoff moves little by little as texts are added.
    """
    by = {"own": (*_GROUP, "measure"), "lang": ("lang", "measure"), "all": ("measure",)}
    levels = {}
    for level, keys in by.items():
        merged = sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))
        ordered = F.expr(f"sum(n) over (partition by {', '.join(keys)} order by bucket)")
        total = F.expr(f"sum(n) over (partition by {', '.join(keys)})")
        value = F.when(F.col("bucket") > -(10**6), F.pow(F.lit(GROWTH), F.col("bucket") - 0.5)).otherwise(0.0)
        at = merged.select("*", ordered.alias("upto"), total.alias("total"), value.alias("value"))
        mid, high = (F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("value"))) for q in (0.5, 0.75))
        found = at.groupBy(*keys).agg(F.max("total").alias("rows"), mid.alias("mid"), high.alias("high"))
        margin = F.create_map(*[F.lit(x) for pair in MARGIN.items() for x in pair])[F.col("measure")]
        top = F.col("mid") + spread * (F.col("high") - F.col("mid")) + margin
        levels[level] = found.select(*keys, F.col("rows").alias(f"{level}_rows"), top.alias(f"{level}_cut"))
    own = levels["own"]
    wide = (
        own.join(levels["lang"].withColumnRenamed("lang", "_l").withColumnRenamed("measure", "_m"), F.expr("lang <=> _l and measure = _m"))
        .drop("_l", "_m")
        .join(levels["all"], "measure")
    )
    blend = lambda level, wider: (F.col(f"{level}_rows") * F.col(f"{level}_cut") + borrowed_rows * wider) / (F.col(f"{level}_rows") + borrowed_rows)
    return wide.select(*_GROUP, "measure", blend("own", blend("lang", F.col("all_cut"))).alias("cut"))


def judge(docs: DataFrame, known: DataFrame | None = None, spread: float = 6.0) -> DataFrame:
    """Measure every document and mark those to keep.

    ``known`` is a sketch of earlier data that joins in setting the cutoffs. Returns doc_id, the counts,
    ``base_failed`` (under 50 words, or over half of them in repeated three-word phrases), ``failed`` (the
    measures beyond their cutoffs) and ``kept``. A text without words, empty or NULL, has zero counts and
    fails. NULL languages and sources form groups of their own; repeated rows are judged row by row.
    """
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    measures = stored(measure(docs).withColumn("base_failed", failed), "text-measures")
    sketches = sketch(measures) if known is None else merge(known, sketch(measures))
    limits = cutoffs(sketches, spread).groupBy(*_GROUP).pivot("measure", list(RATES)).agg(F.first("cut"))
    limits = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[F.col(k).alias(f"_{k}") for k in RATES])
    over = F.array_compact(F.array(*[F.when(F.expr(f"n_words > 0 and {e} > _{k}"), F.lit(k)) for k, e in RATES.items()]))
    joined = measures.join(bounded_broadcast(limits, 100_000), F.expr("lang <=> _lang and source <=> _source"), "left")
    return joined.select("doc_id", *COUNTS, "base_failed", over.alias("failed")).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed") == 0)
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and verdict of every row of ``documents``."""
    return judge(read_documents(spark, folder))

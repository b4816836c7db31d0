"""The corpus pipeline: from raw documents to token ids, each stage working on what the one before kept.

``run`` writes every stage's result as Parquet to the shared folder in ``spark.checkpoint.dir`` and hands it to
the next stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import exact_dedup, near_dedup, quality_model, source_mix, word_bpe
from ledgerlens.llm.corpus import read_documents, stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return docs.where(quality_model.score(F.col("text"), quality_model.train_on_folder(docs, sf_dir)) >= 0.7)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of equal texts."""
    return exact_dedup.distinct_documents(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-equal texts."""
    return near_dedup.distinct_documents(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document taken several times has as many rows."""
    return source_mix.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id, token ids, and the text they decode to."""
    return word_bpe.encode_words(docs, decode=True)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("near-duplicates", distinct_content),
    ("source mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage-" + name.replace(" ", "-"))
    return docs

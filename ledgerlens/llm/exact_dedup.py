"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table with one row for each distinct text, bucketed and sorted by digest. New data is
reduced to its distinct digests, those already in the index are taken out by a sort-merge anti join that
reads the index without shuffling it, and the rest is appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import SPACE, new_folder, read_documents, stored, unused_name


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space; NULL counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE}+", ""), 256))


def open_index(spark: SparkSession, path: str, buckets: int, id_type: str = "bigint") -> str:
    """Name of the index table stored at ``path``; an empty index is set up where there is none."""
    name = "text_digests_" + hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:24]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def deduplicate(docs: DataFrame, index: str, buckets: int) -> DataFrame:
    """Decide for every row of ``docs`` whether its text is new, and add new texts to the index.

    Of equal texts in ``docs`` the one with the most characters, then the smallest doc_id, is new; a text that
    the index knows from earlier data is never new. Returns doc_id, keep_id (the row that stays), group_size
    (equal rows in ``docs``), kept and text_sha256. Empty and NULL texts equal each other. Of rows repeated
    with their doc_id one is kept. Running the same rows again gives the same result.
    """
    spark = docs.sparkSession
    digests = stored(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
            text_digest(F.col("text")).alias("digest"),
        ),
        "digests",
    )
    best = F.min(F.struct((-F.col("chars")).alias("order"), "doc_id", "row"))
    groups = stored(digests.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size")), "digest-groups")
    new = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    new.select("digest", F.col("best.doc_id").alias("keep_id")).repartition(buckets, "digest").write.insertInto(index)

    spark.catalog.refreshTable(index)
    # Stored, so that both sides of the next join are shuffled for it and a text with very many copies is split.
    known = stored(groups.join(spark.table(index).hint("merge"), "digest"), "digest-keepers")
    return digests.join(known, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("keep_id").eqNullSafe(F.col("best.doc_id")) & (F.col("row") == F.col("best.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, judged against an index of their own.

    Texts are shuffled once, by one key for id and digest. Of rows that repeat both, the one with the longest text
    stays. Empty and NULL texts count as one text; other columns are handed through, whatever their names.
    """
    key, place = unused_name(docs, "text_key"), unused_name(docs, "text_place")
    named = lambda digest: F.sha2(F.concat_ws(":", digest, F.col("doc_id").cast("string")), 256)
    kept = exact_dedup_of(docs).where("kept").select(named(F.col("text_sha256")).alias(key))
    keyed = docs.withColumn(key, named(F.lower(F.hex(text_digest(F.col("text"))))))
    longest = Window.partitionBy(key).orderBy(F.length("text").desc_nulls_last(), "text")
    one = keyed.join(kept, key, "left_semi").withColumn(place, F.row_number().over(longest)).where(F.col(place) == 1)
    return one.select(*[F.col(f"`{c}`") for c in docs.columns])


def exact_dedup_of(docs: DataFrame) -> DataFrame:
    """Decisions on ``docs`` alone: a new index in the shared folder, with a bucket for each shuffle partition."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = open_index(spark, new_folder(spark, "digest-index"), buckets, dict(docs.dtypes)["doc_id"])
    return deduplicate(docs, index, buckets)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which rows of ``documents`` stay when equal texts are reduced to one."""
    return exact_dedup_of(read_documents(spark, folder))

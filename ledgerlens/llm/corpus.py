"""Shared steps of the text operators: reading the corpus, storing intermediate tables, slicing text."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.refresh import work_root

#: Words are runs of anything but these six white-space characters.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a data folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name for one run's files, below the shared folder in ``spark.checkpoint.dir``."""
    return f"{work_root(spark)}/corpus/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back.

    Used where several later steps read the same derived rows: the files outlive
    the executors that made them, and each reader takes only its own columns.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``stored``, but bucketed and sorted by ``key``, so that joins on it don't shuffle these rows."""
    path = new_folder(df.sparkSession, name)
    table = name.replace("-", "_") + "_" + path.rpartition("-")[2]
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = df.write.bucketBy(buckets, key).sortBy(key).option("path", path).option("compression", "zstd")
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def text_slices(text: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a column of texts into parts of at most ``limit`` bytes, or one longer text.

    Yields the rows of the part, their bytes, and each text's byte offsets in them. NULL counts as empty.
    """
    text = pc.fill_null(text, "").cast(pa.large_string())
    if not len(text):
        return
    _, places, values = text.buffers()
    ends = np.frombuffer(places, np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(text):
        to = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield slice(row, to), data[ends[row] : ends[to]], ends[row : to + 1] - ends[row]
        row = to

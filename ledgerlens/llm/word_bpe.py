"""BPE encoding through distinct words, and decoding through a table from ids to pieces.

For tokenizers that drop white space, a word's ids do not depend on its neighbours. Each Spark task splits its
texts into words, encodes every distinct one once and joins the ids back by position, so no word is shuffled
and no table of all words is needed anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import words as w
from ledgerlens.llm.corpus import read_documents, text_slices
from ledgerlens.llm.tokens import read_model, tokenizer, word_table

MODEL = "word_bpe_49k.json"
_SLICE = 1 << 20


@lru_cache(maxsize=1)
def piece_table(model: str) -> pa.Array:
    """The piece that each id stands for."""
    made = tokenizer(model)
    return pa.array([made.id_to_token(i) for i in range(made.get_vocab_size(with_added_tokens=True))], pa.string())


def joined_pieces(model: str, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts of ids that lie behind each other: their pieces, special ones too, with a space between them."""
    texts = []
    for at in range(0, len(ends) - 1, 100):
        own = ends[at : at + 101]
        pieces = piece_table(model).take(pa.array(ids[own[0] : own[-1]]))
        texts.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(own - own[0], pa.int32()), pieces), " "))
    return pa.concat_arrays(texts) if texts else pa.array([], pa.string())


def encode_words(docs: DataFrame, tokenizer_file: str | None = None, decode: bool = False) -> DataFrame:
    """doc_id and ``ids`` of every row: the token ids as little-endian 32-bit integers. No text, no ids.

    With ``decode`` there is also ``decoded``, the text that the ids stand for, made by the same worker.
    """
    model = read_model(tokenizer_file, MODEL)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column("text"), _SLICE):
                ids, ends = word_table(model).encode(data, w.runs(data, offsets), len(offsets) - 1)
                binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)])
                found = {"doc_id": batch.column("doc_id")[rows], "ids": binary.cast(pa.binary())}
                yield pa.RecordBatch.from_pydict(found | ({"decoded": joined_pieces(model, ids, ends)} if decode else {}))

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary" + ", decoded string" * decode
    return docs.select("doc_id", "text").mapInArrow(encoded, schema)


def decode_words(ids: Column, tokenizer_file: str | None = None) -> Column:
    """The text that a column of ``ids`` stands for."""
    model = read_model(tokenizer_file, MODEL)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [np.frombuffer(x.as_buffer(), "<u4") for x in batch]
            ends = np.concatenate(([0], np.cumsum([len(x) for x in parts], dtype=np.int64)))
            yield joined_pieces(model, np.concatenate([np.zeros(0, "<u4"), *parts]), ends)

    return decoded(ids)


def word_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every row of ``documents``."""
    encoded = encode_words(read_documents(spark, folder), decode=True)
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

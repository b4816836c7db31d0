"""Token ids in binary files with document boundaries in Elias-Fano form.

A file holds the ids of a run of documents behind each other, in two bytes each where the vocabulary allows it, then where each document ends and the documents'
ids as two Elias-Fano sequences, then a footer. A boundary takes about two bits more than the logarithm of the
mean document length, and any of them is found without reading the others.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import new_folder, read_documents, stored, text_slices
from ledgerlens.llm.tokens import encode_bytes, read_model, tokenizer

MODEL = "byte_bpe_50k.json"
_MAGIC = b"TOKIDS01"
#: Every so many values the place of its upper part is noted.
_STEP = 256


class EliasFano(NamedTuple):
    """A non-decreasing sequence of integers: the lower bits of each, and the upper parts in unary."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        at = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(at[-1]) + 1 if n else 0, bool)
        high[at] = True
        return cls(n, bits, np.packbits(low.astype(bool).ravel(), bitorder="little"), np.packbits(high, bitorder="little"), at[::_STEP].astype("<u4"))

    def select(self, i: int) -> int:
        """Value number ``i``, found from the nearest mark."""
        mark = int(self.marks[i // _STEP])
        left, byte = i % _STEP, mark // 8
        skip = mark % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 64], bitorder="little")[skip:])
            if left < len(ones):
                upper = byte * 8 + skip + int(ones[left]) - i
                break
            left, byte, skip = left - len(ones), byte + 64, 0
        a, b = i * self.low_bits, (i + 1) * self.low_bits
        lower = np.unpackbits(self.low[a // 8 : (b + 7) // 8], bitorder="little")[a % 8 : a % 8 + self.low_bits]
        return (upper << self.low_bits) | sum(int(x) << k for k, x in enumerate(lower))

    def values(self) -> np.ndarray:
        """All values."""
        upper = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count] - np.arange(self.count)
        bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little").reshape(self.count, self.low_bits)
        lower = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (upper.astype(np.uint64) << np.uint64(self.low_bits)) | lower

    def parts(self) -> list[bytes]:
        return [self.low.tobytes(), self.high.tobytes(), self.marks.tobytes()]

    @classmethod
    def read(cls, count: int, low_bits: int, parts: list[bytes]) -> EliasFano:
        low, high, marks = parts
        return cls(count, low_bits, np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8), np.frombuffer(marks, "<u4"))


class TokenFile:
    """Reads one file: the boundaries at once, ids only as asked for."""

    def __init__(self, uri: str) -> None:
        system, path = fs.FileSystem.from_uri(uri)
        self._file = system.open_input_file(path)
        size = self._file.size()
        length, magic = struct.unpack("<Q8s", self._file.read_at(16, size - 16))
        if magic != _MAGIC:
            raise ValueError(f"{uri} is no token file")
        about = json.loads(self._file.read_at(length, size - 16 - length))
        self._kind = np.dtype(about["ids"])
        at = about["n_tokens"] * self._kind.itemsize
        sequences = []
        for count, low_bits, sizes in about["sequences"]:
            parts = []
            for n in sizes:
                parts.append(self._file.read_at(n, at))
                at += n
            sequences.append(EliasFano.read(count, low_bits, parts))
        self.ends, self._ids = sequences
        self.n_documents, self.n_tokens = self.ends.count, about["n_tokens"]
        self._first_id, self._n_null = about["first_id"], about["n_null"]

    def doc_ids(self) -> list[int | None]:
        """The documents' ids in the file's order."""
        return [None] * self._n_null + [int(x) + self._first_id for x in self._ids.values()]

    def tokens(self, a: int, b: int) -> np.ndarray:
        """Ids number ``a`` to ``b``."""
        size = self._kind.itemsize
        return np.frombuffer(self._file.read_at((b - a) * size, a * size), self._kind).astype("<u4")

    def document(self, i: int) -> np.ndarray:
        """The ids of document number ``i``."""
        return self.tokens(self.ends.select(i - 1) if i else 0, self.ends.select(i))

    def close(self) -> None:
        self._file.close()


def write_token_files(docs: DataFrame, folder: str, end_id: int = 0, tokenizer_file: str | None = None, files: int | None = None) -> DataFrame:
    """Encode ``docs`` into files in ``folder``, in ascending order of their integer doc_id, NULL first.

    Every document's ids are followed by ``end_id``; NULL text has that alone. ``folder`` is on storage that
    all executors share (file, hdfs, s3 or gs addresses). Returns the list of files: file, part (their order),
    n_documents, n_tokens. A task that runs twice writes two files, and the list names that of the one that counted.
    """
    model = read_model(tokenizer_file, MODEL)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        kind = "<u2" if max(end_id, tokenizer(model).get_vocab_size(with_added_tokens=True) - 1) < 1 << 16 else "<u4"
        uri = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}.tokens"
        system, path = fs.FileSystem.from_uri(uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        ends, names, total, nulls = [], [], 0, 0
        with system.open_output_stream(path) as out:
            for batch in batches:
                for rows, data, offsets in text_slices(batch.column("text"), 8 << 20):
                    n = len(offsets) - 1
                    ids, at = encode_bytes(model, data, offsets)
                    out.write(np.insert(ids, at[1:], end_id).astype(kind).tobytes())
                    ends.append(total + at[1:] + np.arange(1, n + 1))
                    total = int(ends[-1][-1])
                    own = batch.column("doc_id")[rows]
                    nulls += own.null_count
                    names.append(own.drop_null().to_numpy(zero_copy_only=False).astype(np.int64))
            if not ends:
                return
            known = np.concatenate(names)
            first = int(known[0]) if len(known) else 0
            sequences = [EliasFano.of(np.concatenate(ends)), EliasFano.of(known.view(np.uint64) - np.uint64(first % (1 << 64)))]
            for sequence in sequences:
                for x in sequence.parts():
                    out.write(x)
            about = {"ids": kind, "n_tokens": total, "first_id": first, "n_null": nulls, "sequences": [[s.count, s.low_bits, [len(x) for x in s.parts()]] for s in sequences]}
            footer = json.dumps(about).encode()
            out.write(footer + struct.pack("<Q8s", len(footer), _MAGIC))
        yield pa.RecordBatch.from_pydict({"file": [uri], "part": [part], "n_documents": [len(known) + nulls], "n_tokens": [total]})

    ordered = docs.select("doc_id", "text")
    ordered = ordered.repartitionByRange(files, "doc_id") if files else ordered.repartitionByRange("doc_id")
    listed = ordered.sortWithinPartitions("doc_id").mapInArrow(written, "file string, part long, n_documents long, n_tokens long")
    return stored(listed, "token-file-list")


def read_token_files(listed: DataFrame) -> DataFrame:
    """One row per document of the listed files: doc_id, start (ids before it), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["file"])
                ends = np.concatenate(([0], file.ends.values().astype(np.int64)))
                names, sums = file.doc_ids(), []
                for at in range(0, file.n_documents, 1000):
                    own = ends[at : at + 1001]
                    ids = file.tokens(own[0], own[-1])
                    sums += [zlib.crc32(ids[a:b]) for a, b in zip(own[:-1] - own[0], own[1:] - own[0], strict=True)]
                file.close()
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(names, pa.int64()),
                        "start": pa.array(ends[:-1] + row["before"], pa.int64()),
                        "n_tokens": pa.array(np.diff(ends), pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    # One row per file; the running total over them is small.
    before = F.expr("coalesce(sum(n_tokens) over (order by part rows between unbounded preceding and 1 preceding), 0)")
    files = listed.select("file", "part", before.alias("before"))
    spread = files.repartition(int(listed.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``documents`` to token files and read every document's place and checksum back."""
    return read_token_files(write_token_files(read_documents(spark, folder), new_folder(spark, "token-files")))

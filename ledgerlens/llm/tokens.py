"""Encoding texts with the models in ``tokenizers`` files.

Models that drop white space work through a table of distinct words: every word is encoded once, and its ids are
joined back to all its places. Byte-level models encode whole texts.
"""

from __future__ import annotations

import json
import os
from contextlib import suppress
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from ledgerlens.llm import words as w

#: How byte-level models split text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: First UTF-8 byte of the characters from U+0240 on.
_LATIN_END = 0xC9


def read_model(file: str | None, name: str) -> str:
    """The text of a tokenizer file; without ``file`` that called ``name`` in the folder TOKENIZER_DIR names."""
    with open(file or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def tokenizer(model: str) -> Tokenizer:
    """The tokenizer of a file's text, without truncation and padding; read once in each process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    made = Tokenizer.from_str(model)
    made.no_truncation()
    made.no_padding()
    return made


@lru_cache(maxsize=2)
def byte_encoder(model: str) -> tiktoken.Encoding | None:
    """A faster encoder for a byte-level BPE file, or None where its ids do not follow its merges."""
    about = json.loads(model)
    vocabulary, special = about["model"]["vocab"], {x["content"]: x["id"] for x in about["added_tokens"]}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in about["model"]["merges"]]
    if about["normalizer"] or about["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        return None
    # Printable bytes stand for themselves in the file, the others for characters from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(x): x for x in plain} | {chr(0x100 + i): x for i, x in enumerate(sorted(set(range(256)) - set(plain)))}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in vocabulary.items() if piece not in special}
    return tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode_bytes(model: str, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of whole texts behind each other, and where each text's ids begin and end, for byte-level models.

    Texts in Latin letters take the fast encoder. Others, where the libraries' character tables may be of
    different age, go through the tokenizer itself, and so do texts with more white space in a row than the fast
    encoder can take.
    """
    fast, found = byte_encoder(model), []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        text = data[a:b].tobytes().decode("utf-8", "replace")
        ids = None
        if fast and (a == b or data[a:b].max() < _LATIN_END):
            with suppress(ValueError):
                ids = fast.encode_to_numpy(text, allowed_special="all")
        found.append(np.array(tokenizer(model).encode(text, add_special_tokens=False).ids, "<u4") if ids is None else ids)
    return np.concatenate(found).astype("<u4"), np.concatenate(([0], np.cumsum([len(x) for x in found])))


def gathered(ids: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of ``ids``, given by begin and size, behind each other, and where each piece begins and ends there."""
    ends = np.concatenate(([0], np.cumsum(size)))
    return ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)], ends


class WordTable:
    """The ids of the distinct words met so far.

    A table that would outgrow ``most`` words keeps those that most slices of text had, half of it at most, so its
    memory is bounded and common words stay encoded once.
    """

    def __init__(self, model: str, most: int = 1 << 18) -> None:
        self._model, self._most = model, most
        self._hash, self._begin, self._size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._slices, self._ids = np.zeros(0, np.int32), np.zeros(0, "<u4")

    def _missing(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self._hash, hashes), max(len(self._hash) - 1, 0))
        return self._hash[at] != hashes if len(self._hash) else np.ones(len(hashes), bool)

    def _keep(self, count: int) -> None:
        """Forget all but the ``count`` words that most slices had."""
        common = np.sort(np.argsort(-self._slices, kind="stable")[:count])
        self._hash, self._size, self._slices = self._hash[common], self._size[common], self._slices[common]
        self._ids, ends = gathered(self._ids, self._begin[common], self._size)
        self._begin = ends[:-1]

    def _add(self, hashes: np.ndarray, texts: list[str]) -> None:
        made, found, sizes = tokenizer(self._model), [self._ids], []
        for at in range(0, len(texts), 4_000):
            ids = [x.ids for x in made.encode_batch_fast(texts[at : at + 4_000], add_special_tokens=False)]
            sizes += map(len, ids)
            found.append(np.fromiter(chain.from_iterable(ids), "<u4"))
        size = np.array(sizes, np.int64)
        every = np.concatenate((self._hash, hashes))
        order = np.argsort(every, kind="stable")
        self._hash = every[order]
        self._begin = np.concatenate((self._begin, len(self._ids) + np.cumsum(size) - size))[order]
        self._size = np.concatenate((self._size, size))[order]
        self._slices = np.concatenate((self._slices, np.zeros(len(size), np.int32)))[order]
        self._ids = np.concatenate(found)

    def encode(self, data: np.ndarray, words: w.Runs, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``count`` texts behind each other, and where each text's ids begin and end."""
        if not len(words.doc):
            return np.zeros(0, "<u4"), np.zeros(count + 1, np.int64)
        hashes, first, word = np.unique(words.hash, return_index=True, return_inverse=True)
        new = self._missing(hashes)
        if len(self._hash) + new.sum() > self._most:
            self._keep(min(self._most // 2, max(self._most - len(hashes), 0)))
            new = self._missing(hashes)
        if new.any():
            text, at = memoryview(data), first[new]
            spans = zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)
            self._add(hashes[new], [str(text[a:b], "utf-8", "replace") for a, b in spans])
        place = np.searchsorted(self._hash, hashes)
        self._slices[place] += 1
        at = place[word]
        ids, done = gathered(self._ids, self._begin[at], self._size[at])
        return ids, done[np.searchsorted(words.doc, np.arange(count + 1))]


@lru_cache(maxsize=1)
def word_table(model: str) -> WordTable:
    """The table of a file's text that successive tasks of one process share."""
    return WordTable(model)

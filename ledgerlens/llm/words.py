"""Words and lines of a slice of UTF-8 text as 64-bit hashes, found with array operations.

A hash stands for the exact bytes: a polynomial of the bytes' codes modulo 2**64, mixed. Two different
words meet with a chance of about 2**-64, so counts over hashes are counts over words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One code per byte value.
CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def byte_table(chars: bytes) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


SPACES = byte_table(b" \t\n\v\f\r")
NEWLINE = byte_table(b"\n")


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the polynomial's base."""
    out = np.full(max(n, 1), _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Runs(NamedTuple):
    """Runs of bytes between separators: document row, first byte, end byte and hash of each."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for the bytes of each span; spans lie in order and are not empty."""
    size = end - start
    hashes = np.empty(len(start), np.uint64)
    table = powers(int(size.max(initial=0)))
    done = np.cumsum(size)
    a = 0
    while a < len(start):  # blocks bound the memory for very long texts
        b = max(a + 1, int(np.searchsorted(done, (done[a - 1] if a else 0) + _BLOCK, side="right")))
        at = np.cumsum(size[a:b]) - size[a:b]
        place = np.arange(at[-1] + size[b - 1]) - np.repeat(at, size[a:b])
        chars = data[place + np.repeat(start[a:b], size[a:b])]
        hashes[a:b] = np.add.reduceat(CODES[chars] * table[place], at)
        a = b
    return mix(hashes + size.astype(np.uint64))


def runs(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> Runs:
    """The non-empty runs between ``separators`` in each document; no run crosses documents."""
    inside = ~separators[data]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    before = edges[edges > 0] - 1
    last[before] = inside[before]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Runs(doc, start, end, hash_spans(data, start, end))


def windows(words: Runs, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` successive words of a document, and the index of each one's first word."""
    if len(words.doc) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(words.doc) - n + 1
    total = np.zeros(count, np.uint64)
    for i, factor in enumerate(powers(n + 1)[1:]):
        total += words.hash[i : i + count] * factor
    first = np.flatnonzero(words.doc[:count] == words.doc[n - 1 :])
    return mix(total[first]), first


def per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the flagged bytes each document has."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]

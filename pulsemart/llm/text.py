"""Whole-batch tokenising of Arrow text columns with numpy.

Operators that read every word of a corpus work on the UTF-8 buffers of an
Arrow batch instead of on Python strings. A token is a run of bytes that are
not separators, and is known by a 64-bit hash of its bytes. Texts are handled in
blocks of a few megabytes, so memory doesn't grow with the batch; a text is
never cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that part words: space and the control characters tab to return.
WHITE_SPACE = bytes([32, *range(9, 14)])
#: Every ASCII character but letters; bytes above 127 belong to letters.
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())

#: An odd number, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15


class Tokens(NamedTuple):
    """Tokens of a block, in text order: their text's index, byte range and hash, and
    the hash of their first bytes for each length asked for (0 if the token is no longer)."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    prefix: tuple[np.ndarray, ...] = ()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and the offset of each text; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def blocks(column: pa.Array, size: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, bytes, offsets."""
    data, at = utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def row_slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of at most ``rows`` rows, to bound what is made at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``count`` powers of the hash's base and of its inverse, modulo 2**64."""
    return _powers(max(21, int(count).bit_length()))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = (np.full(1 << bits, x, np.uint64) for x in (_BASE, inverse))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def tokens(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE,
           lower: bool = False, prefixes: tuple[int, ...] = ()) -> Tokens:
    """Tokens of a block of texts; ``lower`` folds A-Z first."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Tokens(none, none, none, none.astype(np.uint64), tuple(none.astype(np.uint64) for _ in prefixes))
    gap = np.zeros(256, bool)
    gap[list(separators)] = True
    inside = np.concatenate([[False], ~gap[data], [False]])
    edge = np.zeros(len(data) + 1, bool)  # a text's first byte begins a token even after another text's last
    edge[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    up, down = powers(len(data))
    fold = np.arange(1, 257, dtype=np.uint64)
    if lower:
        fold[65:91] += np.uint64(32)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(fold[data] * up[: len(data)], out=total[1:])
    text = np.searchsorted(offsets, start, "right") - 1
    scale, begun = down[start], total[start]
    first = tuple(np.where(end - start > n, mix((total[np.minimum(start + n, end)] - begun) * scale + np.uint64(n)), 0)
                  for n in prefixes)
    return Tokens(text, start, end, mix((total[end] - begun) * scale), first)


def per_text(at: np.ndarray, texts: int) -> np.ndarray:
    """Offsets of each text's items, given the text index of every item in order."""
    return np.searchsorted(at, np.arange(texts + 1))

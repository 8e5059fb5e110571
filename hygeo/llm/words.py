"""Words of whole texts as arrays of 64-bit hashes, many texts at a time.

A word is a run of characters other than the space and U+0009 to U+000D. Texts are handled in
blocks of about a million bytes (a longer text is a block of its own), so memory follows the block
and not the number of rows. Hashes are polynomial sums over random byte codes, mixed at the end:
two different words share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
#: Bytes hashed at a time.
PIECE_BYTES = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256).astype(np.uint64)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]


@dataclass
class Texts:
    """A block of consecutive texts: rows first..first+len(starts), and their bytes back to back."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


@dataclass
class Words:
    """The words of a block in order: row within the block, byte range and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def _offsets(column: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Split a column of texts into blocks; null counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    offsets = _offsets(column)
    if column.null_count and np.diff(offsets)[np.asarray(column.is_null())].any():
        column = pc.fill_null(column, "")
        offsets = _offsets(column)
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        last = min(last, len(column))
        base = offsets[first]
        yield Texts(first, data[base : offsets[last]], offsets[first:last] - base, offsets[first + 1 : last + 1] - base)
        first = last


@lru_cache(maxsize=None)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for the places of one piece."""
    up, down = np.full(PIECE_BYTES, _BASE), np.full(PIECE_BYTES, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Hash of each byte range [start, end) of data.

    Sums are taken piece by piece, so only they are as long as the data.
    """
    up, down = _powers()
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    undo = []
    for first in range(0, len(data) + 1, PIECE_BYTES):
        last = min(first + PIECE_BYTES, len(data))
        part = codes[data[first:last]]
        part *= up[: last - first]
        part *= np.uint64(pow(int(_BASE), first, 1 << 64))
        np.cumsum(part, out=sums[first + 1 : last + 1])
        sums[first + 1 : last + 1] += sums[first]
        undo.append(pow(int(_BASE_INVERSE), first, 1 << 64))
    back = down[start % PIECE_BYTES] * np.array(undo, dtype=np.uint64)[start // PIECE_BYTES]
    return mix((sums[end] - sums[start]) * back + (end - start).astype(np.uint64))


def words_of(texts: Texts, lower: bool = False, gap: np.ndarray = IS_SPACE) -> Words:
    """All words of a block; lower reads A-Z as a-z. ``gap`` tells for each byte whether it stands between words."""
    n = len(texts.data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~gap[texts.data]
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = texts.starts[(texts.starts > 0) & (texts.starts < n)]
    edges = edges[inside[edges + 1] & inside[edges]]  # a word that ends where the next text begins with one
    begins[edges] = stops[edges] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(stops)
    row = np.searchsorted(texts.ends, start, side="right")
    return Words(row, start, end, range_hashes(texts.data, start, end, LOWER_CODES if lower else BYTE_CODES))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of size words within one text, and the index of its first word."""
    count = len(words.hash) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    h = words.hash[:count].copy()
    for k in range(1, size):
        h = h * _BASE + words.hash[k : k + count]
    first = np.flatnonzero(words.row[:count] == words.row[size - 1 :])
    return mix(h[first]), first

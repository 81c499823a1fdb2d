"""Texts as NumPy arrays: bytes, words and word shingles of an Arrow column."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a single longer text is a piece of its own.
PIECE_BYTES = 1_000_000

SPACE = np.zeros(256, bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(5).integers(1, 2**64, 256, np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = np.array([0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                    0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)
_powers: dict[int, np.ndarray] = {}
# Only the GNU C library keeps freed memory until it is asked to trim.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array, and where each row begins (null: empty)."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``size`` bytes of text each, so memory stays bounded."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    slots = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(slots)) + 1), len(slots)]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Give back to the system what Arrow and NumPy have freed, as Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _places(base: int, size: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; those for a usual piece of text are kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, PIECE_BYTES), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if size <= PIECE_BYTES:
            _powers[base] = known
    return known[:size]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last byte of every run of non-space bytes; none crosses a row's end."""
    inside = ~SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][full], offsets[1:][full] - 1
    begins[first], ends[last] = inside[first], inside[last]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z in lower case; equal words have equal hashes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _places(_BASE, len(data)), out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * _places(_BASE_INVERSE, len(data))[starts])


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 5-word shingle hashes of every row, end to end, and where each row begins.

    A row with one to four words has one shingle, its whole word sequence;
    a row without words has none.
    """
    data, offsets = utf8(column)
    starts, stops = word_spans(data, offsets)
    words = word_hashes(data, starts, stops)
    bounds = np.searchsorted(starts, offsets)
    width = len(_PLACES)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    codes = sum(padded[i:i + len(words)] * _PLACES[i] for i in range(width)) if len(words) else words
    counts = np.diff(bounds)
    keep = np.ones(len(words), bool)
    for i in range(1, width):
        keep[bounds[1:][counts >= width] - i] = False
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        first, last = bounds[row], bounds[row + 1]
        keep[first:last] = False
        keep[first] = True
        codes[first] = (words[first:last] * _PLACES[:last - first]).sum(dtype=np.uint64) + np.uint64(last - first)
    codes, begins = mixed(codes[keep]), np.concatenate([[0], np.cumsum(keep)])[bounds]
    for first, last in zip(begins[:-1], begins[1:]):
        codes[first:last].sort()
    fresh = np.ones(len(codes), bool)
    fresh[1:] = codes[1:] != codes[:-1]
    fresh[begins[:-1][begins[:-1] < begins[1:]]] = True
    return codes[fresh], np.concatenate([[0], np.cumsum(fresh)])[begins]

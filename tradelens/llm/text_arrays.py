"""Words and their hashes as flat numpy arrays, straight from the UTF-8 bytes of an Arrow column.

No Python object is made per word or per text, so whole texts of any length pass at the
speed of a few array passes. Work goes in slices of whole texts with a bounded number of
bytes (one text at least), which bounds the memory of a task.

Words are runs of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19  # a task's arrays take over a hundred times as much memory
WIDE_SLICE_BYTES = 2 << 20  # where distinct words are worked on once per slice, a larger one saves work

_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES_FOLDED = _BYTE_CODES.copy()
_BYTE_CODES_FOLDED[65:91] = _BYTE_CODES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for later slices of the same width."""
    known = _powers.get(kind)
    if known is None or len(known) < n:
        size = max(n, (SLICE_BYTES if n <= SLICE_BYTES + 1 else WIDE_SLICE_BYTES) + 1)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size <= 2 * WIDE_SLICE_BYTES:
            _powers[kind] = known
    return known[:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of codes[start:end] for each span, wherever the span lies."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power("base", _BASE, len(codes)), out=total[1:])
    shifted = (total[ends] - total[starts]) * _power("inverse", _BASE_INVERSE, len(codes) + 1)[starts]
    return mix(shifted + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """A slice of texts: their bytes, where each text starts, and the words found."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        return span_hashes((_BYTE_CODES_FOLDED if fold_case else _BYTE_CODES)[self.data], self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of True that don't cross the start of a text."""
    starts, ends = inside.copy(), inside.copy()
    if len(inside):
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(inside))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in slices; a null is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, where, values = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
        own = offsets[at:to + 1] - offsets[at]
        chunk = data[offsets[at]:offsets[to]]
        starts, ends = spans(~_GAP[chunk], own)
        yield Texts(slice(at, to), chunk, own, starts, ends, np.searchsorted(starts, own))
        at = to


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of a text, with the word each starts at.

    A text with fewer words gives one window of all of them; one without words gives none.
    Returns (hashes, index of the first word, first window of each text).
    """
    words = np.diff(first)
    count = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    begin = np.concatenate(([0], np.cumsum(count)))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], count)
    left = np.repeat(words, count)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    for k in range(size):
        taken = padded[at + k] if k == 0 else np.where(left > k, padded[at + k], np.uint64(0))
        out = mix(out * np.uint64(0x2545F4914F6CDD1D) + taken)
    return out, at, begin

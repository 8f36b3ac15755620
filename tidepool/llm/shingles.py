"""Hashed word shingles of whole texts, computed for a batch of documents at a time.

Words are runs of characters other than space and the ASCII control characters tab to carriage
return; ``A``-``Z`` count as ``a``-``z``. Each word gets a 64-bit hash, and a shingle the hash of its
words in order, so sets of shingles are arrays of 64-bit numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def _byte_values() -> np.ndarray:
    """A fixed random 64-bit number per byte; upper-case letters share that of their lower case."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()
_IN_WORD = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over the whole 64-bit result."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data``, and the number of words in each document.

    ``bounds`` holds where each document begins in ``data``, and the end of the last one.
    """
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[firsts] = inside[firsts]
    ends[firsts[1:] - 1] = inside[firsts[1:] - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[end + 1] - sums[begin]) * _powers(_BASE_INVERSE, len(data))[begin]
    return mix(hashes), np.diff(np.searchsorted(begin, bounds))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; without words, none.
    """
    texts = texts.cast(pa.large_string())
    starts = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BYTES_AT_ONCE, side="right")) - 1)
        bounds = starts[first:last + 1]
        words, counts = word_hashes(data[bounds[0]:bounds[-1]], bounds - bounds[0])
        joined = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
        for k in range(width):
            joined = joined * _BASE + words[k:k + len(joined)]
        joined = mix(joined)
        at = 0
        for count in counts.tolist():
            if count >= width:
                hashes = np.sort(joined[at:at + count - width + 1])
                yield hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]
            elif count:
                whole = np.array([count], dtype=np.uint64)
                for k in range(at, at + count):
                    whole = whole * _BASE + words[k:k + 1]
                yield mix(whole)
            else:
                yield np.zeros(0, dtype=np.uint64)
            at += count
        first = last

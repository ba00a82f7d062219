"""Word hashes of whole Arrow batches, computed with numpy on the UTF-8 bytes.

A word is a maximal run of bytes other than space and U+0009..U+000D.  Its
hash is a polynomial over the bytes modulo 2**64, read off one running sum,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BITS = 18  # 2**18 bytes or values are hashed at once; bounds the working arrays
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(bits: int, base: int) -> np.ndarray:
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the byte offset of each text; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def word_bounds(raw: np.ndarray, at: np.ndarray, is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end byte of every word, and the index of each text's first word."""
    inside = is_word[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = at[:-1][np.diff(at) > 0]
    first[cuts] = inside[cuts]
    last[cuts[1:] - 1] = inside[cuts[1:] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at)


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes or of 64-bit values; spans are in order of their starts and ends."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + (1 << _BITS), "right")))
        part = raw[starts[i] : ends[j - 1]]
        bits = max(_BITS + 1, int(len(part)).bit_length())
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((_BYTE_VALUE[part] if raw.dtype == np.uint8 else part) * _powers(bits, _BASE)[: len(part)], out=total[1:])
        s, e = starts[i:j] - starts[i], ends[i:j] - starts[i]
        out[i:j] = (total[e] - total[s]) * _powers(bits, _BASE_INVERSE)[s]
        i = j
    return mix(out)


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts, and the index of each text's first word.

    ``lower`` folds the letters A-Z first.
    """
    raw, at = text_bytes(texts)
    starts, ends, first = word_bounds(raw, at)
    return hash_spans(LOWER[raw] if lower else raw, starts, ends), first


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, in order of their first word."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k : k + n]
    return mix(out)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or one row.

    The working arrays of a slice take many times its bytes, and a Python worker
    keeps the most it ever took.
    """
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def gram_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each byte on; those that reach past the end are 0."""
    out = np.zeros(len(raw), np.uint64)
    n = max(0, len(raw) - size + 1)
    for k in range(size):
        out[:n] = out[:n] * np.uint64(_BASE) + _BYTE_VALUE[raw[k : k + n]]
    out[:n] = mix(out[:n])
    return out

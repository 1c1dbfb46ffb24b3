"""Word shingles of whole texts, hashed in vectorised runs over Arrow batches.

Words are runs of bytes other than space and the ASCII controls 9 to 13, with
A-Z lower-cased. A text's set holds the 64-bit hashes of its distinct windows of
``width`` words; a shorter text has one shingle, its whole word sequence, and a
text without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a longer text is hashed alone.
_RUN_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over the whole range (a one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = _powers(_BASE, _RUN_BYTES)
    down = _powers(_INVERSE, _RUN_BYTES)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n < len(cls.up):
            return cls.up, cls.down
        return _powers(_BASE, n), _powers(_INVERSE, n)


def _hash_run(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text ``data[starts[i]:ends[i]]``; the texts adjoin."""
    if not len(data):
        return [np.empty(0, np.uint64)] * len(starts)
    data = _LOWER[data]
    inside = ~_SEPARATOR[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = starts[(starts > 0) & (starts < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _Powers.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    words = mix((sums[end] - sums[begin]) * down[begin])
    weight = _powers(_INVERSE ^ 0x5DEECE66D0, width)
    windows = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width if len(windows) else 0):
        windows += words[k : k + len(windows)] * weight[k]
    windows = mix(windows)
    low, high = np.searchsorted(begin, starts), np.searchsorted(begin, ends)
    out = []
    for a, b in zip(low.tolist(), high.tolist()):
        if b - a >= width:
            out.append(np.unique(windows[a : b - width + 1]))
        elif b > a:
            short = (words[a:b] * weight[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([short], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _RUN_BYTES, "right")) - 1)
        bounds = offsets[i : j + 1] - offsets[i]
        yield from _hash_run(data[offsets[i] : offsets[j]], bounds[:-1], bounds[1:], width)
        i = j

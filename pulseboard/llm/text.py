"""Vectorised word splitting and hashing over Arrow text columns.

Words are maximal runs of UTF-8 bytes of one class. Both classes used here keep
every non-ASCII character whole, so working on bytes equals working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; bounds the memory of a task beside its longest document.
SLICE_BYTES = 1 << 20


def _class(excluded: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for first, last in excluded:
        table[first:last + 1] = False
    return table


#: Everything but ASCII blanks.
SPACED = _class([(0x20, 0x20), (0x09, 0x0D)])
#: Digits, letters and every non-ASCII character.
ALPHANUMERIC = _class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser (SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base & (2 ** 64 - 1), dtype=np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


class Slice:
    """Some documents of a batch: their rows, joined bytes, and byte offsets."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets

    @property
    def n(self) -> int:
        return len(self.offsets) - 1


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of whole documents of about ``limit`` bytes; null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Slice(first, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


class Words:
    """Words of a slice: byte spans, 64-bit hashes (A-Z folded), and each document's first word."""

    def __init__(self, part: Slice, kind: np.ndarray):
        inside = kind[part.data]
        n = len(inside)
        edge = np.empty(n, dtype=bool)
        if n:
            edge[0] = True
            np.logical_not(inside[:-1], out=edge[1:])
            edge[part.offsets[:-1][part.offsets[:-1] < n]] = True
        self.starts = np.flatnonzero(inside & edge)
        stop = np.ones(n, dtype=bool)
        stop[:-1] = edge[1:] & inside[1:] | ~inside[1:]
        self.ends = np.flatnonzero(inside & stop) + 1
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_CODES[part.data] * powers(_BASE, n), out=total[1:])
        self._total, self._scale = total, powers(_INVERSE, n + 1)[self.starts]
        self.hashes = self._spans(self.ends)
        self.bounds = np.searchsorted(self.starts, part.offsets)

    def _spans(self, ends: np.ndarray) -> np.ndarray:
        return mix((self._total[ends] - self._total[self.starts]) * self._scale)

    def beginnings(self, n: int) -> np.ndarray:
        """Hashes of each word's first ``n`` bytes, or of the whole word where it is shorter."""
        return self._spans(np.minimum(self.starts + n, self.ends))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``width`` consecutive words and each document's bounds among them.

        A document with fewer words, but not none, has its whole sequence as one.
        """
        h, bounds = self.hashes, self.bounds
        counts = np.diff(bounds)
        full = np.zeros(max(len(h) - width + 1, 0), dtype=np.uint64)
        for k in range(width):
            full += h[k:k + len(full)] * np.uint64(pow(_BASE, k + 1, 1 << 64))
        n_out = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        out_bounds = np.concatenate([[0], np.cumsum(n_out)])
        owner = np.repeat(np.arange(len(counts)), n_out)
        at = np.arange(out_bounds[-1]) - out_bounds[owner] + bounds[owner]
        long = counts[owner] >= width
        out = np.empty(len(at), dtype=np.uint64)
        out[long] = full[at[long]]
        for i in np.flatnonzero((counts > 0) & (counts < width)):
            words = h[bounds[i]:bounds[i + 1]]
            out[out_bounds[i]] = np.sum(words * powers(_BASE, len(words) + 1)[1:]) + np.uint64(len(words))
        return mix(out), out_bounds

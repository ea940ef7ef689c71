"""Vectorized words of Arrow text columns: where they are and a 64-bit hash of each.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D).
All functions work on a whole batch of texts at once with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
SECTION_BYTES = 1 << 20
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(n + 1, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class RangeHash:
    """Hashes of any ranges of a sequence of 64-bit codes, each in constant time.

    Equal ranges have equal hashes wherever they stand.
    """

    def __init__(self, codes: np.ndarray, base: int = BASE):
        self._inverse = powers(pow(base, -1, 2**64), len(codes))
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * powers(base, len(codes))[:-1], dtype=np.uint64, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


@dataclass
class Words:
    """Words of a batch of texts; those of text i are offsets[i] up to offsets[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, worked out section by section to bound memory."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        first = 0
        while first < len(out):
            last = max(first + 1, int(np.searchsorted(self.ends, self.starts[first] + SECTION_BYTES, "right")))
            origin = self.starts[first]
            section = RangeHash(_BYTE_CODES[self.data[origin:self.ends[last - 1]]])
            out[first:last] = section(self.starts[first:last] - origin, self.ends[first:last] - origin)
            first = last
        return out


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Locate the words of each text (null: none); ``lower`` turns A-Z into a-z first."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[bounds[0]:bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1] if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:] if len(data) else inside
    starts = np.flatnonzero(inside & ~before)
    return Words(data, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, bounds))


def portions(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of about ``max_bytes``, each at least one row."""
    if not len(texts):
        return
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + max_bytes, "right")))
        yield first, texts.slice(first, last - first)
        first = last

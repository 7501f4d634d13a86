"""Vectorised word hashing over Arrow text columns.

A word is a maximal run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``).  All texts of a slice are hashed at once on their
UTF-8 bytes: prefix sums of a polynomial give any word's or window's hash by
one subtraction, so no Python object is made per word.  Hashes are the same
on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 2000

_random = np.random.Generator(np.random.PCG64(20240501))
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up, self.down = (self._table(b, size) for b in (_BASE, pow(_BASE, -1, 2**64)))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _table(base: int, size: int) -> np.ndarray:
        out = np.full(size, np.uint64(base))
        out[0] = 1
        return np.multiply.accumulate(out)


_powers = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal contents give equal hashes anywhere."""
    up, down = _powers.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive texts: ``first[i]:first[i + 1]`` are those of row ``rows[i]``."""

    rows: np.ndarray  # index of each text in its batch
    first: np.ndarray  # index of each text's first word, one more entry than texts
    hashes: np.ndarray  # 64-bit hash per word
    starts: np.ndarray  # byte range of each word in data
    ends: np.ndarray
    data: np.ndarray  # UTF-8 bytes of all texts
    bounds: np.ndarray  # byte range of each text in data

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows)), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's bounds; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole, bounds


def word_slices(texts: pa.Array, lower: bool = False, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Words of every text, whole texts at a time, about ``slice_bytes`` bytes and at
    most ``SLICE_TEXTS`` texts per step.

    ``lower`` folds A-Z to a-z before hashing; other characters stay.
    """
    whole, bounds = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + slice_bytes, "right")) - 1)
        to = min(to, at + SLICE_TEXTS, len(texts))
        yield _words(whole[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], np.arange(at, to), lower)
        at = to


def _words(data: np.ndarray, bounds: np.ndarray, rows: np.ndarray, lower: bool) -> Words:
    solid = np.zeros(len(data) + 2, dtype=bool)  # padded with a space on both sides
    solid[1:-1] = ~_IS_SPACE[data]
    begins, stops = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    edges = bounds[1:-1]  # a word never runs on into the next text
    inner = edges[(edges > 0) & (edges < len(data))]
    begins[inner] = solid[inner + 1]
    stops[inner - 1] = solid[inner]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = range_hashes(_BYTE_VALUE[_LOWER[data] if lower else data], starts, ends)
    return Words(rows, np.searchsorted(starts, bounds), hashes, starts, ends, data, bounds)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out

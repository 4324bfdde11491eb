"""64-bit hashes of the words of many texts at once, with numpy over Arrow's own buffers.

Words are runs of bytes other than ASCII white space; A-Z count as a-z. A word's hash is a polynomial in random byte
values modulo 2**64, read off a running sum, so that the cost is a few array operations a byte and none a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in runs of about this many bytes; temporary arrays are some forty times as large.
BLOCK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15

_space = np.zeros(256, dtype=bool)
_space[[9, 10, 11, 12, 13, 32]] = True
_values = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_values[65:91] = _values[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return run(BASE), run(pow(BASE, -1, 2**64))


def running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sums, inverse): bytes a to b have the hash ``(sums[b] - sums[a]) * inverse[a]`` wherever they stand, before mixing."""
    size = len(data)
    powers, inverse = _powers(BLOCK_BYTES if size < BLOCK_BYTES else 1 << max(21, size.bit_length()))
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_values[data] * powers[:size], out=sums[1:])
    return sums, inverse


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds of each text in them) for runs of texts of about ``size`` bytes; a null counts as an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text index, hash, start, end) of every word of a block of texts, in order."""
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none, none
    space = _space[data]
    edge = np.zeros(size + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate(([True], space[:-1]))
    after = np.concatenate((space[1:], [True]))
    start = np.flatnonzero(~space & (before | edge[:-1]))
    end = np.flatnonzero(~space & (after | edge[1:])) + 1
    sums, inverse = running_sums(data)
    hashes = mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    return np.searchsorted(bounds, start, "right") - 1, hashes, start, end


def chain(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive values."""
    out = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
    for i in range(width):
        out = mix(out * np.uint64(BASE) + hashes[i : len(hashes) - width + 1 + i])
    return out


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct runs of ``width`` words as sorted hashes; a shorter text has its whole sequence as one."""
    for _, data, bounds in text_blocks(texts):
        text, hashes, _, _ = word_hashes(data, bounds)
        runs = chain(hashes, width)
        borders = np.searchsorted(text, np.arange(len(bounds)))
        for a, b in zip(borders[:-1], borders[1:]):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            else:
                yield chain(hashes[a:b], b - a) if b > a else hashes[:0]

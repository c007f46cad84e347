"""Vectorised work on the UTF-8 bytes of a column of texts.

A batch of texts is one byte array plus the offsets of its texts.  Words,
their hashes and their counts then come from a few numpy passes, without a
Python loop over characters.  Everything works on blocks of a few megabytes,
so memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mask_of(codes: bytes) -> np.ndarray:
    """A lookup table over byte values, true at the given ones."""
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


SPACE = mask_of(b" \t\n\x0b\x0c\r")


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the offsets at which they start and end; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if ends else np.zeros(len(column) + 1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``limit`` bytes together, one text at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, n)
        first = last


def words_of(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that ``inside`` marks, and each text's range of runs."""
    lo, hi = offsets[0], offsets[-1]
    mask = inside[data[lo:hi]]
    cuts = (offsets[1:-1] - lo)[offsets[1:-1] < hi]
    before = np.concatenate(([False], mask[:-1])) if len(mask) else mask.copy()
    before[cuts] = False
    starts = np.flatnonzero(mask & ~before)
    after = np.concatenate((mask[1:], [False])) if len(mask) else mask.copy()
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(mask & ~after) + 1
    return starts + lo, ends + lo, np.searchsorted(starts + lo, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's multiplier and of its inverse."""
    size = max(BLOCK_BYTES, 1 << int(n).bit_length())
    if size not in _powers:
        _powers.clear()
        _powers[size] = tuple(np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(size - 1, m)))) for m in (MULTIPLIER, INVERSE))
    return _powers[size]


def prefix_sums(part: np.ndarray) -> np.ndarray:
    """Running polynomial sums over bytes, from which :func:`span_values` reads the hash of any span."""
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[part] * powers(len(part) + 1)[0][: len(part)], out=sums[1:])
    return sums


def span_values(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal bytes give equal hashes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """:func:`span_values` for spans in ascending order, by blocks that cut between spans."""
    out, i = np.zeros(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK_BYTES - 1, "right")))
        lo = starts[i]
        out[i:j] = span_values(prefix_sums(data[lo : ends[j - 1]]), starts[i:j] - lo, ends[i:j] - lo)
        i = j
    return out


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` neighbouring word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * MULTIPLIER + words[k : k + n]
    return mixed(out)

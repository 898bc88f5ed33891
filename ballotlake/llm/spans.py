"""Vectorised hashing of words, shingles and lines inside Arrow batches.

Spark hands a task its texts as Arrow columns; these helpers hash every word of
a whole batch with a few numpy passes instead of one Python call per word.
Hashes are 64-bit polynomials over mixed byte values, so they agree between
executors and reruns.  Peak memory is about 50 bytes per byte of text, so
batches are cut into blocks of ``BLOCK_BYTES``.  A longer text is a block of its
own, and its words are hashed piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


MIX = scramble(np.arange(1, 257, dtype=np.uint64))
KEPT_POWERS = 1 << 16
_powers: dict[int, np.ndarray] = {}


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64; only short tables are kept."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, KEPT_POWERS), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        _powers[int(base)] = known[:KEPT_POWERS].copy()
    return known[:n]


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, bytes, row offsets); nulls are empty."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(filled):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        cut = offsets[row:end + 1]
        yield row, data[cut[0]:cut[-1]], cut - cut[0]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every white-space separated word, and the byte at which it starts."""
    if len(data) > 2 * BLOCK_BYTES:
        return _long_text_hashes(data, offsets, lower)
    return _hash_piece(data, offsets, lower)


def _hash_piece(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    if lower:
        data = LOWER[data]
    solid = ~IS_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = solid[rows]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    place = np.arange(len(data))
    place[starts[0]:] -= np.repeat(starts, np.diff(starts, append=len(data)))
    values = MIX[data] * powers(int(place.max()) + 1)[place]
    values[~solid] = 0
    return scramble(np.add.reduceat(values, starts)), starts


def _long_text_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of one long text, cut at white space so that only a piece is expanded at a time."""
    found, low = [], 0
    while low < len(data):
        high = low + BLOCK_BYTES
        while high < len(data):
            spaces = np.flatnonzero(IS_SPACE[data[high:high + 4096]])
            if len(spaces):
                high += int(spaces[0])
                break
            high += 4096
        piece = data[low:high]
        inside = offsets[(offsets > low) & (offsets < high)] - low
        hashes, starts = _hash_piece(piece, np.array([0, *inside, len(piece)]), lower)
        found.append((hashes, starts + low))
        low = high
    return tuple(np.concatenate(part) for part in zip(*found))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size``-word runs; a shorter text is one run."""
    if not len(words):
        return words
    if len(words) < size:
        size = len(words)
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * BASE + words[i:len(words) - size + 1 + i]
    return np.unique(scramble(total))


class RunHashes:
    """Hashes of arbitrary runs of words, each in constant time."""

    def __init__(self, words: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(len(words)), dtype=np.uint64)])
        self.back = powers(len(words) + 1, INVERSE)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Unscrambled polynomial of the words from ``start`` up to ``end``."""
        return (self.sums[end] - self.sums[start]) * self.back[start]

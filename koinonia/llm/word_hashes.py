"""Hashes of words and word sequences, computed for whole Arrow columns at once.

A word's hash is a polynomial in its bytes, so one running sum over a block of
text gives the hashes of all its words. Memory follows the longest text, not
the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time, which keeps the running sums in the processor's cache.
BLOCK = 1 << 18
# Bytes of text whose words are handed on together.
TOGETHER = 1 << 22

_BASE = 0x9E3779B97F4A7C15
# Bytes between words: white space, or also every other ASCII character but letters and digits.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_LETTERS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters(fold: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold:
        values[65:91] = values[97:123]
    return values


_LETTERS = {fold: _letters(fold) for fold in (False, True)}
_POWERS: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 to the 64."""
    if not _POWERS or len(_POWERS[0]) < size:
        tables = [np.full(max(size, 2 * BLOCK), base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
        for table in tables:
            table[0] = 1
        _POWERS[:] = [np.cumprod(table) for table in tables]
    return _POWERS[0], _POWERS[1]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    """The hash of every span of bytes; with ``fold``, A to Z count as a to z."""
    out, letters, i = np.empty(len(starts), np.uint64), _LETTERS[fold], 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, "right")))
        first, size = starts[i], int(ends[j - 1] - starts[i])
        powers, inverse = _powers(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(letters[data[first : first + size]] * powers[:size], out=sums[1:])
        a, z = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mixed((sums[z] - sums[a]) * inverse[a] + (z - a).astype(np.uint64))
        i = j
    return out


def words(texts: pa.Array, fold: bool = False, breaks: np.ndarray = SPACE, together: int = TOGETHER) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of every text, for some texts at a time.

    Gives the position of the first text, the words' hashes, their first and
    last byte within their text (end exclusive), and the edges of each text's
    words. Null texts have no words.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + together, "right")) - 1)
        edges = offsets[row : stop + 1] - offsets[row]
        data = whole[offsets[row] : offsets[stop]]
        inside = ~breaks[data]
        # Whether the byte before, or from, each place belongs to a word of the same text.
        before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
        before[1:], after[:-1] = inside, inside
        before[edges] = after[edges] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        bounds = np.searchsorted(starts, edges)
        shift = np.repeat(edges[:-1], np.diff(bounds))
        yield row, hash_spans(data, starts, ends, fold), starts - shift, ends - shift, bounds
        row = stop


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on; fewer words than that give none."""
    if len(hashes) < length:
        return hashes[:0]
    total = np.zeros(len(hashes) - length + 1, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + hashes[i : i + len(total)]
    return mixed(total)

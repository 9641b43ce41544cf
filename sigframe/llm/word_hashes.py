"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than the space and the five control characters
``\\t \\n \\v \\f \\r``. Texts are taken straight from Arrow's string buffers,
so no Python object is made per word. Equal words have equal hashes;
different words share one with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of consecutive rows: row ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes, never inside a row.

    Yields the first row, the bytes and the rows' offsets in them. A null is an
    empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), n)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2 ... modulo 2**64, doubled up to ``n`` values."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, 1 << 64))
        more = min(done, n - done)
        out[done : done + more] = out[:more] * step
        done += more
    return out


_CACHE: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    if base not in _CACHE or len(_CACHE[base]) < n:
        table = _powers(base, max(n, SLICE_BYTES + 1))
        if n > 4 * SLICE_BYTES:
            return table
        _CACHE[base] = table
    return _CACHE[base][:n]


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Hash every word of the rows that ``offsets`` cut out of ``data``.

    ``lower`` takes A-Z as a-z first.
    """
    if lower:
        data = _LOWER[data]
    n = len(data)
    letter = ~_SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    start_mask = letter.copy()
    start_mask[1:] &= ~letter[:-1] | cut[1:n]
    end_mask = letter.copy()
    end_mask[:-1] &= ~letter[1:] | cut[1:n]
    start = np.flatnonzero(start_mask)
    end = np.flatnonzero(end_mask) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * powers(_BASE_INVERSE, n + 1)[start])
    return Words(hashes, np.searchsorted(start, offsets), start, end)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive values; the result is ``length - 1`` shorter."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mix(out)

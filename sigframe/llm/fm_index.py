"""A compressed full-text index over word numbers: Burrows-Wheeler transform in a wavelet matrix."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; every 0 in the text ends a comparison and sorts by position."""
    n = len(text)
    stop = text == 0
    rank = text.astype(np.int64) + int(stop.sum())
    rank[stop] = np.arange(stop.sum())
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank * (int(after.max()) + 1) + after
        order = np.argsort(key)
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Backward search over a text of word numbers from 1 up, with 0 between its documents."""

    def __init__(self, text: np.ndarray):
        self.order = suffix_order(text)
        top = int(text.max())
        self.bits = max(top.bit_length(), 1)
        self.begin = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        column = text[self.order - 1]
        self.levels = []
        for level in range(self.bits - 1, -1, -1):
            bit = (column >> level & 1).astype(np.uint8)
            words = np.zeros(len(bit) // 64 + 1, np.uint64)
            packed = np.packbits(bit, bitorder="little")
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            zeros = len(bit) - int(before[-1])
            self.levels.append((level, words, before, zeros))
            column = np.concatenate([column[bit == 0], column[bit == 1]])
        self.base = self._trace(np.arange(top + 1), np.zeros(top + 1, np.int64))

    def _trace(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow positions down the wavelet levels, each along the bits of its symbol."""
        for level, words, before, zeros in self.levels:
            word = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & mask)
            at = np.where(symbol >> level & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each interval of suffixes to those of them with ``symbol`` before."""
        shift = self.begin[symbol] - self.base[symbol]
        return self._trace(symbol, low) + shift, self._trace(symbol, high) + shift

    def find_windows(self, text: np.ndarray, starts: np.ndarray, length: int, least: int = 1):
        """Which windows of ``text`` occur at least ``least`` times, and their intervals of suffixes.

        Returns places in ``starts`` and the bounds. A window is dropped as
        soon as an end part of it is too rare.
        """
        live = np.arange(len(starts))
        symbol = text[starts + length - 1]
        low, high = self.begin[symbol], self.begin[symbol + 1]
        for k in range(length - 2, -2, -1):
            keep = (high - low >= least) & (symbol > 0)
            live, low, high = live[keep], low[keep], high[keep]
            if k < 0 or not len(live):
                return live, low, high
            symbol = text[starts[live] + k]
            low, high = self.extend(symbol, low, high)
        return live, low, high


def smallest_in(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Minimum of ``values[low:high]`` for intervals that are equal or apart."""
    if not len(low):
        return values[:0]
    starts, place = np.unique(low, return_inverse=True)
    ends = np.zeros(len(starts), np.int64)
    ends[place] = high
    bounds = np.stack([starts, ends], 1).ravel()
    return np.minimum.reduceat(np.append(values, values[-1]), bounds)[::2][place]

"""A compressed full-text index over word sequences: wavelet matrix, rank queries and backward search."""

from __future__ import annotations

import numpy as np

from churnwise.llm.suffixes import suffix_array


class BitRanks:
    """Packed bits that tell how many ones stand before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words), np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def ones(self, i: np.ndarray) -> np.ndarray:
        word = i >> 6
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Counts occurrences of a pattern in a text of integers from 1 by reading the pattern backwards."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)  # the end sorts before everything
        last = text[suffix_array(text + 1) - 1]
        self.symbols = int(text.max()) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.symbols))])
        self.levels: list[tuple[int, int, BitRanks]] = []
        for shift in reversed(range(max(1, (self.symbols - 1).bit_length()))):
            bits = (last >> shift & 1).astype(bool)
            self.levels.append((shift, int(len(bits) - bits.sum()), BitRanks(bits)))
            last = np.concatenate([last[~bits], last[bits]])
        symbols = np.arange(self.symbols)
        self.origin = self._descend(symbols, np.zeros(self.symbols, np.int64))

    def _descend(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        for shift, zeros, ranks in self.levels:
            ones = ranks.ones(i)
            i = np.where(symbol >> shift & 1, zeros + ones, i - ones)
        return i

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From the suffixes that start with patterns to those that start with ``symbol`` and the pattern."""
        shift = self.first[symbol] - self.origin[symbol]
        return shift + self._descend(symbol, low), shift + self._descend(symbol, high)

    def matching_statistics(self, text: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
        """For each end, the units before it (up to ``most``) that occur twice or more in the index as one run."""
        length = np.zeros(len(ends), np.int64)
        live = np.arange(len(ends))
        symbol = text[ends - 1]
        low, high = self.first[symbol], self.first[symbol + 1]
        for step in range(1, most + 1):
            kept = high - low > 1
            live, low, high = live[kept], low[kept], high[kept]
            length[live] = step
            if step == most or not len(live):
                break
            low, high = self.extend(text[ends[live] - 1 - step], low, high)
        return length


def repeated_windows(texts: list[np.ndarray], asked: np.ndarray, length: int) -> list[np.ndarray | None]:
    """For each asked text, which of its windows occur twice or more in all the texts."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)  # a separator stands after each text
    starts = ends - sizes - 1
    joined = np.ones(int(ends[-1]), np.int64)
    inside = np.ones(len(joined), bool)
    inside[ends - 1] = False
    joined[inside] = np.unique(np.concatenate(texts), return_inverse=True)[1] + 2
    index = FMIndex(joined)
    windows = sizes - length + 1
    chosen = np.flatnonzero(asked)
    stops = [starts[i] + length + np.arange(windows[i]) for i in chosen]
    if not stops:
        return [None] * len(texts)
    hit = index.matching_statistics(joined, np.concatenate(stops), length) >= length
    parts = np.split(hit, np.cumsum(windows[chosen])[:-1])
    out: list[np.ndarray | None] = [None] * len(texts)
    for i, part in zip(chosen, parts):
        out[i] = part
    return out

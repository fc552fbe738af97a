"""A compressed full-text index over integer sequences, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class RankedBits:
    """A bit array that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        words = np.zeros(len(bits) // 64 + 1, np.uint64)
        words.view(np.uint8)[: len(packed)] = packed
        self.words = words
        self.before = np.zeros(len(words), np.int32)
        np.cumsum(np.bitwise_count(words[:-1]), out=self.before[1:])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        part = self.words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(part)


class WaveletTree:
    """Counts of any symbol before any position of a sequence, one bit array for each bit of
    the symbols (the levels of the tree, each stored in one piece)."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (symbols >> bit) & 1 > 0
            self.levels.append((bit, RankedBits(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.start = self._descend(np.arange(size), np.zeros(size, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((symbol >> bit) & 1 > 0, zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._descend(symbol, at) - self.start[symbol]


class FMIndex:
    """Index of ``text``, whose value 0 separates sequences, for patterns of up to ``depth`` symbols.

    Suffixes are put in order by their first ``depth`` symbols, which is all that such patterns
    need.  ``suffixes`` lists them in that order."""

    def __init__(self, text: np.ndarray, size: int, depth: int):
        rank, length = text.astype(np.int64), 1
        while length < depth:
            following = np.zeros_like(rank)
            following[:-length] = rank[length:]
            rank = np.unique(rank * (int(following.max(initial=0)) + 1) + following, return_inverse=True)[1]
            length *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.tree = WaveletTree(text[self.suffixes - 1], size)
        self.smaller = np.r_[0, np.cumsum(np.bincount(text, minlength=size))]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend each pattern (a row) backwards from its last symbol for as long as it occurs.

        Returns how many symbols match and the range of suffixes that begin with them."""
        n = len(patterns)
        low, high = np.zeros(n, np.int64), np.full(n, len(self.suffixes), np.int64)
        matched, going = np.zeros(n, np.int64), np.arange(n)
        for symbol in patterns.T[::-1]:
            symbol = symbol[going]
            first = self.smaller[symbol] + self.tree.count(symbol, low[going])
            last = self.smaller[symbol] + self.tree.count(symbol, high[going])
            found = (first < last) & (symbol > 0)
            going = going[found]
            low[going], high[going] = first[found], last[found]
            matched[going] += 1
        return matched, low, high

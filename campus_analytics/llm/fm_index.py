"""Search for many phrases at once in a sequence of numbered words."""

from __future__ import annotations

import numpy as np

SAMPLING = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start of each suffix in sorted order. Every 0 is a break of its own, smaller than any word."""
    n = len(symbols)
    breaks = symbols == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, symbols + breaks.sum()).astype(np.int64)
    step = 1
    while True:
        # Sort by the first 2 * step words, known from the ranks by the first step words.
        behind = np.zeros(n, np.int64)
        behind[:n - step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + behind
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.insert(key[order][1:] != key[order][:-1], 0, False))
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class WaveletTree:
    """Counts a symbol before a position in as many steps as symbols have bits."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max()).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = symbols >> level & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(int(len(bit) - bit.sum()))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each position."""
        low = np.zeros_like(before)
        for k, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            is_one = (symbol >> (self.bits - 1 - k) & 1).astype(bool)
            before = np.where(is_one, zeros + ones[before], before - ones[before])
            low = np.where(is_one, zeros + ones[low], low - ones[low])
        return before - low


class FMIndex:
    """Full-text index of a sequence of positive word numbers in which 0 marks a break; it ends with a 0."""

    def __init__(self, symbols: np.ndarray):
        suffixes = suffix_array(symbols)
        self.last = symbols[suffixes - 1]  # the word before each suffix
        self.tree = WaveletTree(self.last)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        # Positions are kept for every 16th word and for the first word after a break.
        self.sampled = (suffixes % SAMPLING == 0) | (self.last == 0)
        self.positions = suffixes[self.sampled]
        self.sample_of = np.cumsum(self.sampled) - 1

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.tree.rank(symbol, row)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of ``phrases`` (one phrase per row, equal lengths) and position of every occurrence."""
        which = np.flatnonzero(phrases.max(axis=1, initial=0) < len(self.smaller) - 1)
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.last))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[which, column]
            low, high = self._step(symbol, low), self._step(symbol, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        return np.repeat(which, high - low), self._locate(_rows(low, high))

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Positions of suffixes, by stepping back in the text to the nearest kept position."""
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        while len(open_ := np.flatnonzero(~self.sampled[row])):
            row[open_] = self._step(self.last[row[open_]], row[open_])
            steps[open_] += 1
        return self.positions[self.sample_of[row]] + steps


def _rows(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    size = high - low
    end = np.cumsum(size)
    return np.repeat(low - (end - size), size) + np.arange(end[-1] if len(end) else 0)

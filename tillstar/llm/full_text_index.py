"""A compressed full-text index over a sequence of words, on numpy arrays.

The index keeps no text: it holds the word before each suffix, in the order of
the sorted suffixes, as a wavelet matrix, and every few words the position of a
suffix. Many phrases are searched at once, word by word from the last one.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def sort_suffixes(symbols: np.ndarray, n_symbols: int) -> np.ndarray:
    """Start positions of all suffixes in their order; doubles the sorted length until no two are equal."""
    n = len(symbols)
    bits = max(1, int(n_symbols - 1).bit_length())
    width = max(1, 62 // bits)
    key = np.zeros(n, np.int64)
    for k in range(width):
        key <<= bits
        key[:max(0, n - k)] |= symbols[k:]
    order = np.argsort(key, kind="stable")
    rank, open_rows = _ranks(key[order], order)
    while len(open_rows):
        # Only suffixes that still equal a neighbour are compared, by the rank of what follows.
        places = order[open_rows]
        then = places + width
        second = np.where(then < n, rank[np.minimum(then, n - 1)] + 1, 0)
        first = rank[places]
        within = np.lexsort((second, first))
        order[open_rows] = places[within]
        first, second = first[within], second[within]
        new = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        heads = np.flatnonzero(new)
        rank[order[open_rows]] = open_rows[heads[np.cumsum(new) - 1]]
        sizes = np.diff(np.append(heads, len(new)))
        open_rows = open_rows[np.repeat(sizes > 1, sizes)]
        width *= 2
    return order


def _ranks(keys: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each suffix's first row among equal ones, and the rows that equal another."""
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    heads = np.flatnonzero(new)
    rank = np.empty(len(order), np.int64)
    rank[order] = heads[np.cumsum(new) - 1]
    sizes = np.diff(np.append(heads, len(order)))
    return rank, np.flatnonzero(np.repeat(sizes > 1, sizes))


class _Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        words = np.zeros(len(bits) // 64 + 1, np.uint64)
        words.view(np.uint8)[:len(packed)] = packed
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class WaveletMatrix:
    """Counts a symbol before any position, in as many steps as symbols have bits."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for bit in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = symbols >> bit & 1 == 1
            self.levels.append((bit, _Bits(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit & 1).astype(bool)
            a, b = ones.ones(start), ones.ones(at)
            start, at = np.where(up, zeros + a, start - a), np.where(up, zeros + b, at - b)
        return at - start

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        found = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            up = ones.get(at)
            found |= up.astype(np.int64) << bit
            before = ones.ones(at)
            at = np.where(up, zeros + before, at - before)
        return found


class FullTextIndex:
    """Finds where phrases occur in a sequence of symbols from 1 to ``n_symbols - 1``."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        text = np.append(symbols.astype(np.int64), 0)  # the end sorts before all else
        order = sort_suffixes(text, n_symbols)
        self.size = len(text)
        self.before = WaveletMatrix(text[order - 1], n_symbols)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        sampled = (order % SAMPLE_EVERY == 0) | (order == len(text) - 1)
        self.sampled, self.positions = _Bits(sampled), order[sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``phrases`` (all of one length) and the position of each of their occurrences."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        rows = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            symbol = symbol[rows].astype(np.int64)
            low, high = self.first[symbol] + self.before.rank(symbol, low), self.first[symbol] + self.before.rank(symbol, high)
            found = low < high
            low, high, rows = low[found], high[found], rows[found]
        counts = high - low
        at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(rows, counts), self._locate(at)

    def _locate(self, at: np.ndarray) -> np.ndarray:
        """Walk back through the text from each suffix to one whose position is kept."""
        found, steps, open_rows = np.empty(len(at), np.int64), 0, np.arange(len(at))
        while len(open_rows):
            known = self.sampled.get(at)
            found[open_rows[known]] = self.positions[self.sampled.ones(at[known])] + steps
            at, open_rows = at[~known], open_rows[~known]
            symbol = self.before.symbol(at)
            at, steps = self.first[symbol] + self.before.rank(symbol, at), steps + 1
        return found

"""A compressed full-text index over word codes, searched backward for many patterns at once."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bitmap with fast counts of the ones before a position."""

    def __init__(self, flags: np.ndarray):
        padded = np.zeros(len(flags) // 64 * 64 + 64, np.uint8)
        padded[: len(flags)] = flags
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)]).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """A sequence of codes as one bitmap per bit; each level holds the codes stably split by the bits above."""

    def __init__(self, codes: np.ndarray):
        self.levels: list[tuple[int, Bits, int]] = []
        self.first = np.zeros(int(codes.max(initial=0)) + 1, np.int64)
        every = np.arange(len(self.first))
        for bit in range(len(self.first).bit_length() - 1, -1, -1):
            flags = (codes >> bit & 1).astype(bool)
            self.levels.append((bit, bits := Bits(flags), zeros := len(codes) - int(flags.sum())))
            ones = bits.ones(self.first)
            self.first = np.where(every >> bit & 1, zeros + ones, self.first - ones)
            codes = np.concatenate([codes[~flags], codes[flags]])

    def count(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each code occurs before its position."""
        place = at
        for bit, bits, zeros in self.levels:
            ones = bits.ones(place)
            place = np.where(code >> bit & 1, zeros + ones, place - ones)
        return place - self.first[code]


class FMIndex:
    """Finds every occurrence of a pattern of up to ``depth`` codes in ``text``.

    ``text`` holds codes from 1 upward, with 0 between passages and at the end.
    """

    def __init__(self, text: np.ndarray, depth: int):
        rank, reach = text.astype(np.int64), 1
        while reach < depth:  # order of all suffixes by their first 1, 2, 4, ... codes
            later = np.concatenate([rank[reach:], np.zeros(min(reach, len(rank)), np.int64)])[: len(rank)]
            rank = np.unique(rank * (int(rank.max()) + 1) + later, return_inverse=True)[1]
            reach *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.tree = WaveletTree(text[self.suffixes - 1])

    def repeated(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which rows of ``patterns`` occur more than once, and the range of suffixes that begin with each of these.

        Patterns are matched from their last code backward; one that is down to a single occurrence is left.
        """
        row = np.arange(len(patterns))
        code = patterns[:, -1]
        low, high = self.starts[code], self.starts[code + 1]
        for column in range(patterns.shape[1] - 2, -1, -1):
            more = high - low > 1
            row, low, high = row[more], low[more], high[more]
            code = patterns[row, column]
            low, high = (self.starts[code] + self.tree.count(code, at) for at in (low, high))
        more = high - low > 1
        return row[more], low[more], high[more]

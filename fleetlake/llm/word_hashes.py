"""64-bit hashes of all words of many texts at once, in numpy.

Words are runs of bytes other than space and the controls 0x09 to 0x0D. A
word's hash is the sum of random numbers, one for each place and byte, taken
from running sums over the whole buffer, so no word is ever cut out as a string.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

#: Texts are gathered up to so many bytes; longer ones are cut between words.
BLOCK = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")
FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_draw = np.random.default_rng(97)
#: A random number for each byte at each of the first places of a word.
_PLACES = 64
_CODES = _draw.integers(1, 2**64, _PLACES * 256, np.uint64)
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_MULTIPLIERS = _draw.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _hash_block(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data`` and where they start."""
    codes = np.frombuffer(b" " + data + b" ", np.uint8)
    space = _IS_SPACE[codes]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    place = np.ones(len(codes), np.int64)  # within the word; falls back to 0 where one starts
    place[0] = 0
    place[starts] = 1 - np.diff(starts, prepend=0)
    place = np.cumsum(place)
    values = _CODES[(place % _PLACES) * 256 + codes]
    far = np.flatnonzero((place >= _PLACES) & ~space)
    values[far] = mix(values[far] + (place[far] // _PLACES).astype(np.uint64))
    sums = np.cumsum(values, dtype=np.uint64)
    return mix(sums[stops - 1] - sums[starts - 1]), starts - 1


def word_ends(text: bytes) -> np.ndarray:
    """Where each word of ``text`` ends."""
    space = _IS_SPACE[np.frombuffer(text + b" ", np.uint8)]
    return np.flatnonzero(space[1:] & ~space[:-1]) + 1


def _cut(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of about a block, cut between words."""
    at = 0
    while len(text) - at > BLOCK:
        gap = SPACE.search(text, at + BLOCK)
        stop = gap.start() if gap else len(text)
        yield text[at:stop]
        at = stop
    yield text[at:]


def word_hashes(texts: Iterable[str | None], fold_case: bool = False) -> Iterator[np.ndarray]:
    """For every text the hashes of its words in order; none for null. ``fold_case`` lower-cases A-Z first."""
    waiting: list[bytes] = []
    held = 0

    def together() -> Iterator[np.ndarray]:
        if waiting:
            hashes, starts = _hash_block(b" ".join(waiting))
            ends = np.cumsum([len(t) + 1 for t in waiting])
            yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))

    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if fold_case:
            data = data.translate(FOLD)
        if held + len(data) > BLOCK:
            yield from together()
            waiting, held = [], 0
        if len(data) > BLOCK:
            yield np.concatenate([_hash_block(part)[0] for part in _cut(data)])
        else:
            waiting.append(data)
            held += len(data) + 1
    yield from together()


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive words."""
    count = len(words) - width + 1
    total = np.zeros(max(count, 0), np.uint64)
    for i in range(width if count > 0 else 0):
        total += words[i : i + count] * _MULTIPLIERS[i]
    return mix(total)

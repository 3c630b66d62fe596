"""Sets of word n-grams (shingles) as 64-bit codes, computed for whole batches of texts."""

from __future__ import annotations

import numpy as np

from quarry.llm.arrays import ranges

_RANDOM = np.random.default_rng(20_240_101)
#: A code per byte, none for white space, and a factor per place in a word.
_BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[[9, 10, 11, 12, 13, 32]] = 0
_PLACES = _RANDOM.integers(1, 1 << 63, 1 << 16, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread each code over all 64 bits."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def word_codes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for every word of the texts in ``data``, A-Z lower-cased, and where each text's words end."""
    values = _BYTES[_LOWER[data]]
    inside = values != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < ends[1:]]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    lengths = np.diff(np.append(at, len(data)))
    place = np.arange(int(lengths.sum())) - np.repeat(at - at[0], lengths)
    codes = np.add.reduceat(values[at[0] :] * _PLACES[place & 0xFFFF], at - at[0])
    return mix(codes), np.searchsorted(at, ends)


def shingle_codes(words: np.ndarray, ends: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """A code for every ``k`` words in a row, repeats included, and where each text's end.

    A text with fewer words has one shingle, all of them; a text without words has none.
    """
    counts = np.diff(ends)
    each = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    at, last = ranges(ends[:-1], each), np.repeat(ends[1:], each)
    padded = np.concatenate([words, np.zeros(k, np.uint64)])
    codes = np.zeros(len(at), np.uint64)
    for j in range(k):
        codes += np.where(at + j < last, padded[at + j], np.uint64(0)) * _FACTORS[j]
    return mix(codes), np.concatenate([[0], np.cumsum(each)])

"""Word shingles of whole texts as 64-bit hashes, computed with numpy.

A word is a run of bytes other than the space and the ASCII controls
0x09-0x0D; the letters A-Z count as a-z.  Every other character of a word
counts as it is, so working on UTF-8 bytes gives the same words as working on
characters.  A text's shingles are its distinct runs of `width` words.  A text
with fewer words has its whole word sequence as its only shingle, and a text
without words has none.
"""

from __future__ import annotations

import numpy as np

_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Odd multipliers: powers of an odd number are invertible modulo 2^64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)

# One random 64-bit value for each byte, and the same with A-Z as a-z.
_BYTE_VALUE = np.random.default_rng(20240611).integers(1, 1 << 63, size=256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]

# Long texts are hashed in pieces of about this size, which end between words.
_PIECE = 1 << 18


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all output bits depend on all input bits."""
    x = values.copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, _PIECE), _powers(_BASE_INVERSE, _PIECE)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end, as byte positions."""
    edges = np.flatnonzero(np.diff(_WORD_BYTE[data], prepend=False, append=False))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash for each word of the text, in order."""
    values = _FOLDED_VALUE if fold_case else _BYTE_VALUE
    out = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        first = starts[done]
        stop = max(int(np.searchsorted(ends, first + _PIECE, side="right")), done + 1)
        last = ends[stop - 1]
        size = last - first
        up, down = (_UP, _DOWN) if size <= _PIECE else (_powers(_BASE, size), _powers(_BASE_INVERSE, size))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(values[data[first:last]] * up[:size], out=sums[1:])
        begin = starts[done:stop] - first
        out[done:stop] = (sums[ends[done:stop] - first] - sums[begin]) * down[begin]
        done = stop
    return mix(out)


def runs_of_words(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of `width` words, in order."""
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        runs = runs * _WORD_STEP + words[k : len(words) - width + 1 + k]
    return mix(runs)


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def text_shingles(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; a null or empty text has none."""
    data = text_bytes(text)
    words = word_hashes(data, *word_bounds(data))
    return np.unique(runs_of_words(words, min(width, len(words)))) if len(words) else words

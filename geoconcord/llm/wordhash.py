"""64-bit hashes of the words and word shingles of a text, vectorized over its bytes.

A word is a run of bytes outside space, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z. Each byte stands for a fixed 64-bit
number, a word's hash is a polynomial in these numbers taken from running sums,
so no word is ever cut out as a string.
"""

from __future__ import annotations

import numpy as np

SEPARATORS = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers in which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(separators: bytes) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


_SPACED = _byte_codes(SEPARATORS)
_PUNCTUATED = _byte_codes(SEPARATORS + bytes(b for b in range(128) if not chr(b).isalnum()))
_STEPS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, extended when a longer text arrives."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(1 << 16, 2 * n)
            series = [np.full(size, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
            for s in series:
                s[0] = 1
            self.up, self.down = (np.multiply.accumulate(s) for s in series)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def word_hashes(text: bytes, punctuation: bool = True) -> np.ndarray:
    """The hash of each word of ``text`` in order; ASCII punctuation separates words if it doesn't count."""
    codes = np.zeros(len(text) + 2, np.uint64)
    codes[1:-1] = (_SPACED if punctuation else _PUNCTUATED)[np.frombuffer(text, np.uint8)]
    inside = codes != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    up, down = _POWERS.upto(len(text) + 1)
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(codes[1:-1] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words in order; of fewer words, that of the whole sequence."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total += words[i:i + n] * _STEPS[i]
    return mix(total)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """The distinct shingle hashes of ``text``, sorted."""
    return np.unique(shingle_hashes(word_hashes(text), width))

"""Stable 64-bit hashing of words and word runs, vectorized over one text at a time."""

from __future__ import annotations

import numpy as np
import xxhash

U64 = np.uint64
_FINAL = U64(0xD6E8FEB86659FD93)
_STEP = U64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> U64(32))) * _FINAL
    x = (x ^ (x >> U64(29))) * _FINAL
    return x ^ (x >> U64(32))


class WordHashes(dict):
    """Word bytes -> 64-bit hash, remembered for up to ``limit`` words."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word)
        self[word] = value
        return value


_words = WordHashes()


def text_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: A-Z lower-cased, split at the six ASCII white-space characters."""
    return text.lower().split() if text else []


def shingle_set(text: bytes | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words is one shingle, the whole word sequence; a text
    without words has none.
    """
    words = text_words(text)
    n = len(words)
    if not n:
        return np.empty(0, U64)
    hashes = np.fromiter(map(_words.__getitem__, words), U64, n)
    width = min(n, size)
    runs = n - width + 1
    out = np.full(runs, U64(width))
    for j in range(width):
        out *= _STEP
        out += hashes[j : j + runs]
        out ^= out >> U64(31)
    out = mix(out)
    out.sort()
    return out[np.concatenate(([True], out[1:] != out[:-1]))]

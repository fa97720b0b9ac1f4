"""Numpy fingerprints of word sequences, for many texts at once."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def _salt(number: int) -> np.uint64:
    return np.uint64(number * int(_ODD) % 2**64)


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves about half of the output's."""
    values = (values ^ (values >> _HALF)) * _ODD
    return (values ^ (values >> _HALF)) * np.uint64(0xD6E8FEB86659FD93)


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of each run of ``length`` hashes, built from runs of doubling lengths.

    A run's first part is mixed before its last is added, with a constant of its own
    for every join, so that the order of the words matters.
    """
    count = len(hashes) - length + 1
    if count < 1:
        return hashes[:0]
    total, covered, part, size = None, 0, hashes, 1
    while covered < length:
        if length & size:
            last = part[covered: covered + count]
            total = last if total is None else mix(total + _salt(2 * size + 1)) + last
            covered += size
        if covered < length:
            part = mix(part[:-size] + _salt(2 * size)) + part[size:]
            size *= 2
    return total


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    size, part = 1, values
    while size * 2 <= width:
        part = np.minimum(part[:-size], part[size:])
        size *= 2
    rest = width - size
    return np.minimum(part[: len(part) - rest], part[rest:]) if rest else part

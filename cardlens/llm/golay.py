"""Fuzzy hash keys of 64-bit fingerprints from the perfect binary Golay code.

Every 23-bit word lies within three bits of exactly one of the code's 4096 codewords, so decoding maps a word to a
12-bit codeword index that survives small errors. Two words that differ in at most two bits have a word between them
that each reaches by one flip; if every word is keyed by the indices of all words within one flip, the two share a key.

A fingerprint is cut into three segments of 21, 21 and 22 bits. If two fingerprints differ in at most four bits, the
two segments with the fewest errors have at most two errors together: otherwise the worse of them has two or more, the
third segment at least as many, and the total is over four. So keys over every pair of segments, decoded within one
flip of the pair, join all fingerprints within four bits. That takes about 29 keys of 24 bits for each fingerprint.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # lowest bit and width
MAX_DISTANCE = 4


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


_HIGH_REMAINDER = np.array([_remainder(high << 11) for high in range(1 << 12)])
_CORRECTION = np.zeros(1 << 11, np.int64)
for _errors in range(4):
    for _bits in combinations(range(23), _errors):
        _pattern = sum(1 << bit for bit in _bits)
        _CORRECTION[_remainder(_pattern)] = _pattern


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the codeword nearest to each 23-bit word."""
    syndrome = (words & 0x7FF) ^ _HIGH_REMAINDER[words >> 11]
    return (words ^ _CORRECTION[syndrome]) >> 11


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of each fingerprint, as (position in the input, key)."""
    exact, flipped = [], []
    for low, width in SEGMENTS:
        segment = (fingerprints >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1)
        exact.append(codeword_index(segment)[:, None])
        flipped.append(codeword_index(segment[:, None] ^ (1 << np.arange(width))))
    keys = []
    for pair, (a, b) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        for left, right in ((exact[a], exact[b]), (flipped[a], exact[b]), (exact[a], flipped[b])):
            keys.append(pair << 24 | left << 12 | right)
    keys = np.sort(np.concatenate(keys, axis=1), axis=1)
    first = np.ones(keys.shape, bool)
    first[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(first)[0], keys[first]

"""Words and shingles of raw text, as bytes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return. Only A-Z
are lower-cased. Both rules are those of Python's ``bytes``, so whole Arrow batches are cut without decoding.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from xxhash import xxh64_digest

HASH_SEED = 42
_BLOCK = 1 << 16


def raw_texts(column: pa.Array) -> list[bytes | None]:
    """The column's values as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def folded_words(text: bytes | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased; a null text has none."""
    return text.lower().split() if text else []


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words joined by single spaces, repeats included, in text order.

    Fewer words than ``size`` make one shingle of them all; no words make none.
    """
    joined = b" ".join(words)
    if len(words) <= size:
        digests = xxh64_digest(joined, HASH_SEED) if words else b""
    else:
        starts = list(accumulate((len(word) + 1 for word in words), initial=0))
        digests = b"".join([
            xxh64_digest(joined[start : end - 1], HASH_SEED) for start, end in zip(starts, starts[size:])
        ])
    return np.frombuffer(digests, ">u8").astype(np.uint64)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, highest bit first. Works in blocks, so long texts need little memory."""
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        block = hashes[start : start + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return ones


def simhash(hashes: np.ndarray) -> int:
    """64-bit fingerprint whose bits are those set in over half of the hashes; zero without hashes."""
    majority = np.packbits(2 * bit_counts(hashes) > len(hashes))
    return int.from_bytes(majority.tobytes(), "big")

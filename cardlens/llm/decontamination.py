"""Finding benchmark passages in documents by SimHash windows and exact shingle similarity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.words import folded_words, raw_texts, shingle_hashes

SHINGLE_WORDS = 5
MAX_DISTANCE = 20
ITEMS_AT_ONCE = 10_000
_WINDOWS_AT_ONCE = 1 << 10
_BYTE_DISTANCE = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)).astype(np.uint8)


class BenchmarkIndex:
    """Fingerprints and shingles of benchmark items, searched by windows of the items' own sizes.

    Fingerprints are cut into eight blocks of eight bits. If two differ in at most ``max_distance`` bits, some block
    differs in at most an eighth of that, so a table of the items near each value of each block finds every item within
    the distance. Two texts of similarity 0.8 differ in about 10 bits, and in over 20 less than once in a thousand.
    """

    def __init__(self, items: list[tuple[int, bytes | None]], min_similarity: float = 0.8, max_distance: int = MAX_DISTANCE):
        self.min_similarity, self.max_distance = min_similarity, max_distance
        hashed = [(item, hashes) for item, text in items if len(hashes := _shingles(text))]
        self.ids = [item for item, _ in hashed]
        self.sizes = np.array([len(hashes) for _, hashes in hashed], np.int64)
        self.counts = [Counter(hashes.tolist()) for _, hashes in hashed]
        self.known, self.owner = (np.concatenate([np.empty(0, kind), *parts]) for kind, parts in (
            (np.uint64, [hashes for _, hashes in hashed]),
            (np.int64, [np.full(size, item) for item, size in enumerate(self.sizes)]),
        ))
        order = np.argsort(self.known, kind="stable")
        self.known, self.owner = self.known[order], self.owner[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known & np.uint64(len(self.maybe) - 1)] = True
        self.prints = np.concatenate([np.empty((0, 8), np.uint8), *(_fingerprints(hashes, len(hashes)) for _, hashes in hashed)])
        self.near = [_BYTE_DISTANCE[:, self.prints[:, block]] <= max_distance // 8 for block in range(8)]

    def matches(self, hashes: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """(item, similarity, first shingle, shingles) of the best window for every item that the text holds.

        Windows are fingerprinted in short stretches, and meet only items of their size that share a shingle with the
        stretch; any other has similarity zero. So neither time nor memory grows with all windows times all items.
        A text shorter than an item is one window, unless their sizes alone keep them from being similar enough.
        """
        places = np.flatnonzero(self.maybe[hashes & np.uint64(len(self.maybe) - 1)])
        low, high = (np.searchsorted(self.known, hashes[places], side) for side in ("left", "right"))
        places, low, high = places[high > low], low[high > low], high[high > low]
        if not len(places):
            return
        best: dict[int, tuple[float, int]] = {}
        for size in np.unique(self.sizes[self._owners(low, high)]):
            if len(hashes) / size < self.min_similarity:
                break
            width = min(size, len(hashes))
            for first, end in _stretches(places, width, len(hashes)):
                inside = slice(*np.searchsorted(places, (first, end)))
                items = self._owners(low[inside], high[inside])
                items = items[self.sizes[items] == size]
                if not len(items):
                    continue
                prints = _fingerprints(hashes[first:end], width)
                close = np.zeros((len(prints), len(items)), bool)
                for block, near in enumerate(self.near):
                    close |= near[prints[:, block, None], items]
                start, column = np.nonzero(close)
                distance = np.bitwise_count(prints[start] ^ self.prints[items[column]]).sum(axis=1)
                within = distance <= self.max_distance
                for place, item in zip((first + start[within]).tolist(), items[column[within]].tolist()):
                    similarity = _similarity(Counter(hashes[place : place + width].tolist()), self.counts[item])
                    if similarity >= self.min_similarity:
                        best[item] = max(best.get(item, (0.0, 0)), (similarity, -place))
        for item, (similarity, place) in sorted(best.items()):
            yield self.ids[item], similarity, -place, min(int(self.sizes[item]), len(hashes))

    def _owners(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The different items that have a shingle in one of the ranges of ``known``."""
        return np.unique(np.concatenate([self.owner[a:b] for a, b in set(zip(low.tolist(), high.tolist()))]))


def _shingles(text: bytes | None) -> np.ndarray:
    words = folded_words(text)
    return shingle_hashes(words, SHINGLE_WORDS) if len(words) >= SHINGLE_WORDS else np.empty(0, np.uint64)


def _fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash, as eight bytes, of every run of ``size`` hashes."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.zeros((len(hashes) + 1, 64), np.int64)
    np.cumsum(bits, axis=0, out=ones[1:])
    return np.packbits(2 * (ones[size:] - ones[:-size]) > size, axis=1)


def _stretches(places: np.ndarray, size: int, end: int) -> Iterator[tuple[int, int]]:
    """Ranges of shingles that together hold every window of ``size`` with one of ``places``, each once."""
    for run in np.split(places, np.flatnonzero(np.diff(places) >= 2 * size) + 1):
        last = min(end - size, run[-1])
        step = max(_WINDOWS_AT_ONCE, size)
        for first in range(max(0, run[0] - size + 1), last + 1, step):
            yield first, min(last + 1, first + step) + size - 1


def _similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared shingles over all, each as often as it occurs."""
    return (a & b).total() / (a | b).total()


def contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id", text_col: str = "text", items_at_once: int = ITEMS_AT_ONCE,
) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words): each benchmark item that a document holds, at its best window.

    A window holds as many words as the item, or the whole text if that is shorter. It counts if the weighted similarity
    of their five-word shingles is at least ``min_similarity``; of equally similar windows the first counts.
    ``benchmark`` has ``item_id`` and ``text``. It is sent to the executors in parts of ``items_at_once`` items, each
    compared with all documents.

    Null texts, and texts and items of under five words, match nothing. Rows that repeat an id each give their own
    matches. An empty table gives an empty one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary"))
    parts = max(1, -(-items.count() // items_at_once))
    found = None
    for part in range(parts):
        chosen = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part
        index = BenchmarkIndex([tuple(row) for row in items.toDF("item_id", "text").where(chosen).collect()], min_similarity, max_distance)
        matches = rows.mapInArrow(_search(index), "doc_id long, item_id long, similarity double, first_word long, n_words long")
        found = matches if found is None else found.union(matches)
    return found


def _search(index: BenchmarkIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (doc, item, similarity, start, size + SHINGLE_WORDS - 1)
                for doc, text in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1)))
                for item, similarity, start, size in index.matches(_shingles(text))
            ]
            columns = list(zip(*found)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            names = ["doc_id", "item_id", "similarity", "first_word", "n_words"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return search


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns. Rows without an id stay."""
    found = contaminated_passages(docs, benchmark, min_similarity).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"] == found["_found"], "left_anti")

"""Groups of documents whose sets of word shingles overlap, without losing a pair.

A document is a row of a sparse matrix with a column for each shingle; the product of the matrix with itself counts
what two documents share. Only blocks of rows that can hold a pair are multiplied:

1. Two similar sets of known sizes differ in a bounded number of shingles. Shingles are dealt into more parts than that
   by their hash, so some part with shingles in it is equal in both. Equal parts are found by one shuffle of their keys.
2. Documents that meet there are compared by 256 parity bits, which never overstate how much two sets differ.
3. What remains falls into small components. Their rows are multiplied exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.components import connected_components
from cardlens.llm.tables import written
from cardlens.llm.words import folded_words, raw_texts, shingle_hashes

MIN_PERCENT = 85
SLICE_SHINGLES = 1 << 19
BUCKET_ROWS = 1 << 15
BLOCK_SHINGLES = 1 << 21
ID_SLOTS = 1 << 21
_PIVOTS = 16
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@dataclass(frozen=True)
class SizeLevels:
    """Ranges of set sizes: two sets with a Jaccard similarity of ``percent`` or more lie in one range or in neighbours.

    Each set is looked up at its own range and at the next, so that both kinds of pairs meet at the upper range.
    """

    percent: int

    @cached_property
    def last_sizes(self) -> np.ndarray:
        sizes = [0]
        while sizes[-1] < 1 << 40:
            sizes.append((sizes[-1] + 1) * 100 // self.percent)
        return np.array(sizes)

    def most_apart(self, sizes: np.ndarray) -> np.ndarray:
        """In how many members two similar sets can differ whose sizes sum to ``sizes``."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    @cached_property
    def spare(self) -> np.ndarray:
        """Parts of each range beyond those that can differ: a set with fewer empty parts has a full one to be found by."""
        return 2 + self.most_apart(2 * self.last_sizes) // 16

    @cached_property
    def parts(self) -> np.ndarray:
        """Parts of each range; none where similar sets of its sizes are equal."""
        apart = self.most_apart(2 * self.last_sizes)
        return np.where(apart > 0, apart + self.spare, 0)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.last_sizes, sizes)


@lru_cache(maxsize=4)
def size_levels(percent: int) -> SizeLevels:
    return SizeLevels(percent)


@dataclass
class ShingleSets:
    """Sorted shingle hashes of several documents, end to end. No set is empty; ``rows`` tells which rows they are."""

    rows: np.ndarray
    sizes: np.ndarray
    values: np.ndarray

    @classmethod
    def slices(cls, texts: list[bytes | None], shingle_words: int) -> Iterator[ShingleSets]:
        """The texts' sets in slices of bounded size; a larger text stands alone."""
        rows, sets, total = [], [], 0
        for row, text in enumerate(texts):
            values = np.unique(shingle_hashes(folded_words(text), shingle_words))
            if len(values):
                rows.append(row)
                sets.append(values)
                total += len(values)
            if total >= SLICE_SHINGLES or (sets and row == len(texts) - 1):
                yield cls(np.array(rows), np.array(list(map(len, sets))), np.concatenate(sets))
                rows, sets, total = [], [], 0
        if sets:
            yield cls(np.array(rows), np.array(list(map(len, sets))), np.concatenate(sets))

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @cached_property
    def nodes(self) -> np.ndarray:
        """One 64-bit name for each distinct set."""
        return ((np.add.reduceat(self.values, self.starts) ^ self.sizes.astype(np.uint64)) * _ODD[0]).view(np.int64)

    def parities(self) -> np.ndarray:
        """256 bits of each set, each the parity of how many members fall on it, as four integers a set."""
        bit, word = np.uint64(1) << (self.values & np.uint64(63)), self.values >> np.uint64(6) & np.uint64(3)
        return np.stack([np.bitwise_xor.reduceat(np.where(word == w, bit, 0), self.starts) for w in range(4)], axis=1)

    def part_keys(self, levels: SizeLevels) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(set, key) for every part that has members, at both size ranges of the set. Equal parts have equal keys.

        A set with more empty parts than a range has to spare gives keys for its empty parts too, so that two such sets
        still meet.
        """
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        for level in (levels.of(self.sizes), levels.of(self.sizes) + 1):
            parts = levels.parts[level].astype(np.uint64)
            part = (self.values >> np.uint64(32)) * parts[owner] >> np.uint64(32)
            first = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])])
            sums, of, part = np.add.reduceat(self.values, first), owner[first], part[first]
            short = (parts - np.bincount(of, minlength=len(parts)).astype(np.uint64)).astype(np.int64) >= levels.spare[level]
            for poor in np.flatnonzero(short & (parts > 0)):
                empty = np.setdiff1d(np.arange(parts[poor], dtype=np.uint64), part[of == poor])
                sums, of, part = np.r_[sums, np.zeros_like(empty)], np.r_[of, np.full(len(empty), poor)], np.r_[part, empty]
            keys = ((sums ^ part * _ODD[1]) * _ODD[0] ^ level[of].astype(np.uint64)) * _ODD[2]
            used = parts[of] > 0
            yield of[used], keys[used].view(np.int64)


def shingle_sets(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, node, parities) of every document; documents with equal sets share a ``node``, and those
    without words have none."""
    kinds = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("parities", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, node, bits = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), np.zeros((len(batch), 4), np.uint64)
            for sets in ShingleSets.slices(raw_texts(batch.column(1)), shingle_words):
                size[sets.rows], node[sets.rows], bits[sets.rows] = sets.sizes, sets.nodes, sets.parities()
            bits = pa.array([row.tobytes() for row in bits], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), pa.array(node, mask=size == 0), bits], schema=kinds)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, node long, parities binary")


def _keyed(docs: DataFrame, shingle_words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """(key, node) of every part of every set; a task gives those of equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, seen = size_levels(percent), np.empty(0, np.int64)
        for batch in batches:
            for sets in ShingleSets.slices(raw_texts(batch.column(0)), shingle_words):
                new = np.zeros(len(sets.nodes), bool)
                new[np.unique(sets.nodes, return_index=True)[1]] = True
                new &= ~np.isin(sets.nodes, seen)
                seen = np.union1d(seen, sets.nodes[new])
                for of, keys in sets.part_keys(levels):
                    rows = new[of]
                    yield pa.RecordBatch.from_arrays([pa.array(keys[rows]), pa.array(sets.nodes[of[rows]])], ["key", "node"])

    return docs.where(F.col(id_col).isNotNull()).select(F.col(text_col).cast("string")).mapInArrow(run, "key long, node long")


def _shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, node) of the keys that several nodes have, from rows sorted by (key, node).

    Keys with the same nodes become one bucket, named after them. A key with very many nodes is passed on as it comes.
    """
    held, passing = np.empty((0, 2), np.int64), None

    def buckets(rows: np.ndarray, passing: int | None) -> pa.RecordBatch:
        rows = rows[np.r_[True, (rows[1:] != rows[:-1]).any(axis=1)][: len(rows)]]
        starts = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]][: len(rows)])
        sizes = np.diff(np.r_[starts, len(rows)])
        if len(rows):
            node = rows[:, 1].view(np.uint64)
            names = np.add.reduceat((node ^ node >> np.uint64(29)) * _ODD[1], starts) * _ODD[2]
            names = np.where(rows[starts, 0] == passing, rows[starts, 0], names.view(np.int64)) if passing is not None else names.view(np.int64)
            wanted = np.repeat((sizes > 1) | (rows[starts, 0] == passing if passing is not None else False), sizes)
            rows = np.stack([np.repeat(names, sizes), rows[:, 1]], axis=1)[wanted]
        return pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])], ["bucket", "node"])

    for batch in batches:
        if not len(batch):
            continue
        rows = np.concatenate([held, np.stack([np.asarray(column) for column in batch.columns], axis=1)])
        cut = np.searchsorted(rows[:, 0], rows[-1, 0])
        yield buckets(rows[:cut], passing)
        held = rows[cut:]
        if len(held) > BUCKET_ROWS:
            passing = held[0, 0]
            yield buckets(held, passing)
            held = held[-1:]
    yield buckets(held, passing)


def _large_groups(rows: DataFrame, group: str, weight: Column, limit: int) -> DataFrame:
    """(group, blocks) of the groups whose weights add up to over ``limit``."""
    return written(rows.groupBy(group).agg(F.ceil(F.sum(weight) / limit).alias("blocks")).where("blocks > 1"), "large-groups")


def _in_block_pairs(rows: DataFrame, group: str, large: DataFrame) -> DataFrame:
    """``rows`` with columns ``low`` and ``high``: ``large`` groups are cut into blocks by node, and every two blocks of a
    group meet under one (low, high)."""
    rows = rows.join(large, group, "left").fillna(1, ["blocks"])
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))


def with_likely_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is in ``ids``, and a few others whose id has an equal short hash.

    At most ``ID_SLOTS`` hashes are broadcast, however many ids there are, so long rows can be left out before a shuffle.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_SLOTS))
    return rows.withColumn("slot", slot).join(F.broadcast(ids.select(slot.alias("slot")).distinct()), "slot", "left_semi").drop("slot")


def pieces(count: int, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` rows, one row of the piece that links connect it to, the same for the whole piece.

    ``near(rows, pivots)`` tells which are linked. A row leaves as soon as it is reached and only looks for those that
    are left, so a dense group costs few comparisons.
    """
    piece, rest, waiting = np.arange(count), np.arange(count), np.arange(0)
    while len(rest):
        if not len(waiting):
            seed, waiting, rest = rest[0], rest[:1], rest[1:]
        pivots, waiting = waiting[:_PIVOTS], waiting[_PIVOTS:]
        reached = near(rest, pivots).any(axis=1)
        piece[rest[reached]] = seed
        waiting, rest = np.r_[waiting, rest[reached]], rest[~reached]
    return piece


def _links_within(compare: Callable[[list], Callable[[np.ndarray, np.ndarray], np.ndarray]]):
    """Turns rows sorted by (group, low, high), then node and further columns, into one link (u, v) for each node that
    others of its group are linked with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []

        def links() -> pa.RecordBatch:
            node, *columns = zip(*held)
            node = np.array(node)
            piece = node[pieces(len(node), compare(columns))]
            linked = piece != node
            return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(piece[linked])], ["u", "v"])

        for batch in batches:
            done = []
            for a, b, c, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if (a, b, c) != group:
                    if len(held) > 1:
                        done.append(links())
                    group, held = (a, b, c), []
                held.append(row)
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if held:
            yield links()

    return run


def _parities_allow(percent: int):
    """Pairs of (size, parity bits) that may be similar: sets differ in at least as many members as parities."""

    def compare(columns: list) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        size, bits = np.array(columns[0]), np.frombuffer(b"".join(columns[1]), np.uint64).reshape(-1, 4)

        def near(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
            apart = np.bitwise_count(bits[rows, None] ^ bits[None, pivots]).sum(axis=2, dtype=np.int64)
            apart = np.maximum(apart, np.abs(size[rows, None] - size[None, pivots]))
            return apart <= size_levels(percent).most_apart(size[rows, None] + size[None, pivots])

        return near

    return compare


def _overlaps_suffice(percent: int):
    """Pairs of sets whose Jaccard similarity is at least ``percent``, from the product of their rows of the matrix."""

    def compare(columns: list) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        sets = [np.frombuffer(values, np.uint64) for values in columns[0]]
        size = np.array(list(map(len, sets)))
        names, column = np.unique(np.concatenate(sets), return_inverse=True)
        column = np.split(column, np.cumsum(size)[:-1])

        def near(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
            apart = size_levels(percent).most_apart(size[rows, None] + size[None, pivots])
            fits = np.abs(size[rows, None] - size[None, pivots]) <= apart
            overlap, open_rows = np.zeros(fits.shape, np.int64), np.flatnonzero(fits.any(axis=1))
            block = np.zeros((len(names), len(pivots)), np.int8)
            for place, pivot in enumerate(pivots):
                block[column[pivot], place] = 1
            for at in np.array_split(open_rows, 1 + size[rows[open_rows]].sum() // SLICE_SHINGLES):
                if len(at):
                    chosen = rows[at]
                    product = block[np.concatenate([column[row] for row in chosen])]
                    overlap[at] = np.add.reduceat(product, np.cumsum(size[chosen]) - size[chosen], axis=0, dtype=np.int64)
            both = size[rows, None] + size[None, pivots] - overlap
            return fits & (100 * overlap >= percent * both)

        return near

    return compare


def _hashes(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(component, node, hashes) of documents given as (component, node, text); other texts of a repeated id go."""
    kinds = pa.schema([("component", pa.int64()), ("node", pa.int64()), ("hashes", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            component, node = (np.asarray(column) for column in batch.columns[:2])
            for sets in ShingleSets.slices(raw_texts(batch.column(2)), shingle_words):
                parts = [part.tobytes() for part in np.split(sets.values, sets.starts[1:])]
                right = sets.nodes == node[sets.rows]
                columns = [component[sets.rows], node[sets.rows]]
                rows = pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(parts, pa.binary())], schema=kinds)
                yield rows.filter(pa.array(right))

    return docs.select("component", "node", "text").mapInArrow(run, "component long, node long, hashes binary")


def similar_documents(
    docs: DataFrame, min_percent: int = MIN_PERCENT, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents are linked if their sets of word shingles have a Jaccard similarity of at least ``min_percent``;
    ``component_id`` is the smallest id that links reach, the document's own included. A text with fewer words than a
    shingle is one shingle; null texts and those without words have none and are linked with nothing. Documents with
    equal sets are compared once. Rows without an id are linked with nothing and have no component. Repeated rows stay;
    an empty table gives an empty one.
    """
    sets = written(shingle_sets(docs, shingle_words, id_col, text_col), "shingle-sets")
    nodes = sets.where("doc_id is not null and node is not null").groupBy("node").agg(
        F.min("doc_id").alias("low"), F.first("n_shingles").alias("size"), F.first("parities").alias("parities")
    )
    nodes = written(nodes, "set-nodes")

    keys = _keyed(docs, shingle_words, min_percent, id_col, text_col).repartition("key").sortWithinPartitions("key", "node")
    shared = written(keys.mapInArrow(_shared_parts, "bucket long, node long").distinct(), "shared-parts")
    order = ["bucket", "low", "high"]
    met = _in_block_pairs(shared, "bucket", _large_groups(shared, "bucket", F.lit(1), BUCKET_ROWS))
    met = met.join(nodes.select("node", "size", "parities"), "node").select(*order, "node", "size", "parities")
    maybe = met.repartition(*order).sortWithinPartitions(*order).mapInArrow(_links_within(_parities_allow(min_percent)), "u long, v long")

    order = ["component", "low", "high"]
    groups = written(connected_components(maybe).join(nodes.select("node", F.col("low").alias("id"), "size"), "node"), "groups")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = with_likely_ids(texts, groups).join(groups, "id")
    large = _large_groups(groups, "component", F.col("size"), BLOCK_SHINGLES)
    rows = _in_block_pairs(_hashes(texts, shingle_words), "component", large).select(*order, "node", "hashes")
    links = rows.repartition(*order).sortWithinPartitions(*order).mapInArrow(_links_within(_overlaps_suffice(min_percent)), "u long, v long")

    nodes = nodes.join(connected_components(links), "node", "left").select("node", "low", F.coalesce("component", "node").alias("component"))
    smallest = nodes.groupBy("component").agg(F.min("low").alias("component_id"))
    found = sets.join(nodes.join(smallest, "component").select("node", "component_id"), "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    return found.select("doc_id", "n_shingles", component)

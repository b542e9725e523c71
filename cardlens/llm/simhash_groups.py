"""Near-duplicate groups of documents by SimHash fingerprints and Golay-code fuzzy keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.components import connected_components
from cardlens.llm.golay import MAX_DISTANCE, fuzzy_keys
from cardlens.llm.tables import written
from cardlens.llm.words import folded_words, raw_texts, shingle_hashes, simhash

BLOCK_ROWS = 1 << 16
_SLICE = 16
_PAIRWISE = 8
# Rows without an id get one from here on, by their text.
_UNNAMED = 1 << 62


def with_fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every document: the majority bits of its word shingles' 64-bit hashes, as a signed bigint.

    A null text, or one without words, has fingerprint zero.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(shingle_hashes(folded_words(t), shingle_words)) for t in raw_texts(batch.column(1))]
            prints = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
    return rows.mapInArrow(fingerprint, "doc_id long, fingerprint long")


def _keyed(nodes: DataFrame) -> DataFrame:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.asarray(batch.column(0))
            row, key = fuzzy_keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[row])], ["key", "print"])

    return nodes.select("fingerprint").mapInArrow(keys, "key long, print long")


def _reached(prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links from each member of one bucket to the first member of its connected piece.

    A member leaves the bucket as soon as it is reached, so a dense group costs few comparisons and one link a member.
    """
    while len(prints) > 1:
        first, prints = prints[0], prints[1:]
        waiting = [first]
        while waiting and len(prints):
            near = np.bitwise_count(prints ^ waiting.pop()) <= max_distance
            if near.any():
                yield prints[near], np.full(near.sum(), first)
                waiting.extend(prints[near])
                prints = prints[~near]


def _bucket_links(max_distance: int):
    """Links between fingerprints within runs of equal (key, low, high), over batches sorted by them; a run may span batches."""

    def links(bucket: np.ndarray, prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(prints)])
        found = []
        for size in range(2, _PAIRWISE + 1):
            rows = starts[sizes == size]
            for a in range(size):
                for b in range(a + 1, size):
                    near = rows[np.bitwise_count(prints[rows + a] ^ prints[rows + b]) <= max_distance]
                    found.append((prints[near + a], prints[near + b]))
        for start, size in zip(starts[sizes > _PAIRWISE], sizes[sizes > _PAIRWISE]):
            found.extend(_reached(prints[start : start + size], max_distance))
        return found

    def table(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        sides = (np.concatenate([np.empty(0, np.uint64), *side]) for side in (zip(*found) if found else ((), ())))
        return pa.RecordBatch.from_arrays([pa.array(side.view(np.int64)) for side in sides], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([np.asarray(column) for column in batch.columns], axis=1)
            if not len(rows):
                continue
            if held and (held[0][0, :3] == rows[-1, :3]).all():
                held.append(rows)
                continue
            rows = np.concatenate([*held, rows])
            last = np.flatnonzero((rows[:, :3] != rows[-1, :3]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            held = [rows[cut:]]
            yield table(links(rows[:cut, :3], rows[:cut, 3].view(np.uint64)) if cut else [])
        if held:
            rows = np.concatenate(held)
            yield table(links(rows[:, :3], rows[:, 3].copy().view(np.uint64)))

    return run


def fingerprint_links(nodes: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (u, v) that connect all nodes whose fingerprints differ in at most ``max_distance`` bits.

    ``nodes`` has bigint columns ``node`` and ``fingerprint``, each fingerprint once. Nodes meet in buckets of equal
    fuzzy keys and are compared exactly there. A bucket yields one link for each member it connects, not all its pairs.
    Buckets expected to hold over ``block_rows`` nodes, judged by a sixteenth of the fingerprints, are cut into blocks
    and every two blocks meet in a task of their own, so no task holds more than about two blocks of a bucket.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"fuzzy keys find distances from 0 to {MAX_DISTANCE}, not {max_distance}")
    part = F.pmod(F.xxhash64("fingerprint"), F.lit(_SLICE)) == 0
    large = _keyed(nodes.where(part)).groupBy("key").agg(F.ceil(F.count("*") * _SLICE / block_rows).alias("blocks"))
    large = written(large.where("blocks > 1"), "large-buckets")
    block = F.pmod(F.xxhash64("print", F.lit(1)), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    keyed = _keyed(nodes).join(large, "key", "left").fillna(1, ["blocks"])
    keyed = keyed.withColumn("block", block).withColumn("other", other)
    keyed = keyed.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "print")
    # a fingerprint is shuffled once for each of its keys, so it goes without its node, which only the few links need
    keyed = keyed.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    links = keyed.mapInArrow(_bucket_links(max_distance), "a long, b long").distinct()
    u, v = (nodes.select(F.col("fingerprint").alias(side), F.col("node").alias(end)) for side, end in (("a", "u"), ("b", "v")))
    return links.join(u, "a").join(v, "b").select("u", "v")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE, id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits; ``component_id`` is the
    smallest id that links reach, the document's own included. Copies collapse to one fingerprint before any search.
    Empty and null texts share fingerprint zero and are linked like others. A row with a null id gets the component of
    its fingerprint, or null if no row with an id has one near. Repeated rows stay; an empty table gives an empty one.
    """
    prints = written(with_fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes = written(nodes, "nodes")
    groups = connected_components(fingerprint_links(nodes, max_distance))
    component = F.coalesce("component", "node").alias("component_id")
    nodes = nodes.join(groups, "node", "left").select("fingerprint", component)
    return prints.join(nodes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents whose id is the smallest of their near-duplicate group, with all their columns.

    Rows that share an id are one document and stay or go together. Rows without an id come after all others: one of
    them stays where no row with an id is near, and equal texts without ids count once.
    """
    unnamed = F.xxhash64("text").bitwiseAND(F.lit(_UNNAMED - 1)) + F.lit(_UNNAMED)
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), unnamed))
    groups = near_duplicate_groups(keyed, shingle_words, max_distance, id_col="_key")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    rows = keyed.where("doc_id is not null").unionByName(keyed.where("doc_id is null").dropDuplicates(["_key"]))
    return rows.join(kept, "_key", "left_semi").drop("_key")

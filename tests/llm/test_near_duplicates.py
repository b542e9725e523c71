"""Fingerprints, fuzzy keys, links and groups against brute force."""

import numpy as np
import pytest
import xxhash

from cardlens.llm.components import connected_components
from cardlens.llm.golay import codeword_index, fuzzy_keys
from cardlens.llm.simhash_groups import first_of_each_group, fingerprint_links, near_duplicate_groups


def groups_of(links, nodes):
    """Smallest reachable node of each node."""
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_decoding_corrects_up_to_three_errors():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 23, 2000)
    index = codeword_index(words)
    assert set(codeword_index(np.arange(1 << 12) << 11).tolist()) <= set(range(4096))
    # two words with one codeword differ in at most six bits
    order = np.argsort(index, kind="stable")
    same = np.flatnonzero(np.diff(index[order]) == 0)
    assert len(same) and (np.bitwise_count(words[order][same] ^ words[order][same + 1]) <= 6).all()


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    b = a.copy()
    for bit in rng.integers(0, 64, (4, len(a)), dtype=np.uint64):
        b ^= np.uint64(1) << bit
    keys_a, keys_b = (set(zip(*(x.tolist() for x in fuzzy_keys(prints)))) for prints in (a, b))
    assert {row for row, _ in keys_a & keys_b} == set(range(len(a)))


@pytest.mark.parametrize("block_rows", [1 << 16, 16])
def test_links_connect_what_brute_force_connects(spark, block_rows):
    rng = np.random.default_rng(2)
    centre = rng.integers(0, 1 << 62, 12, dtype=np.uint64)
    prints = {int(c) for c in centre}
    for _ in range(600):  # dense groups, and chains that leave them
        c = int(rng.choice(list(prints))) if rng.random() < 0.3 else int(rng.choice(centre))
        prints.add(c ^ 1 << int(rng.integers(0, 62)) ^ 1 << int(rng.integers(0, 62)))
    prints = sorted(prints)
    near = [(i, j) for i, a in enumerate(prints) for j in range(i) if (a ^ prints[j]).bit_count() <= 4]
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    links = [tuple(row) for row in fingerprint_links(nodes, 4, block_rows).distinct().collect()]
    assert len(links) < len(near)
    assert groups_of(links, range(len(prints))) == groups_of(near, range(len(prints)))


def test_links_name_nodes_whose_ids_are_not_shuffled_with_every_key(spark):
    nodes = spark.createDataFrame([(70, -1), (5, -2), (6, 0), (9, 1 << 62), (8, 0x5555 << 20)], "node long, fingerprint long")
    links = fingerprint_links(nodes, 4)
    assert {frozenset(row) for row in links.collect()} == {frozenset((70, 5)), frozenset((6, 9))}
    plan = links._jdf.queryExecution().optimizedPlan().toString().splitlines()
    shuffled = next(i for i, line in enumerate(plan) if "RepartitionByExpression [key" in line) + 1
    assert "print#" in plan[shuffled] and "node#" not in plan[shuffled]


def test_components_of_chains_stars_and_noise(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (50, 3), (50, 3), (None, 4)]
    found = connected_components(spark.createDataFrame(links, "u long, v long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys([*range(21), 50], 0), **dict.fromkeys(range(100, 140), 100)}
    assert len(found) == len({r["node"] for r in found})
    assert connected_components(spark.createDataFrame([], "u long, v long")).isEmpty()


def test_groups_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text.upper().replace(" ", " \n")), (9, text + " end"), (4, None), (2, " \t"), (8, "other words"), (None, text), (8, "other words")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    got = near_duplicate_groups(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got) == [(0, 3), (2, 2), (3, 3), (4, 2), (5, 3), (8, 8), (8, 8), (9, 3)]
    assert {r["fingerprint"] for r in got if r["doc_id"] in (2, 4)} == {0}
    shingle = next(r["fingerprint"] for r in got if r["doc_id"] == 8)
    assert shingle % (1 << 64) == xxhash.xxh64_intdigest(b"other words", 42)
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 8, 8]
    assert near_duplicate_groups(docs.limit(0)).isEmpty()

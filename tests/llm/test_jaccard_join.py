"""Groups of similar shingle sets against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from cardlens.llm import jaccard_join
from cardlens.llm.jaccard_join import ShingleSets, similar_documents, size_levels


def shingles(text, size=4):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def grouped(rows, percent=85):
    """component of each id by comparing all pairs."""
    sets, group = {i: shingles(text) for i, text in rows}, {i: i for i, _ in rows}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(rng, words, changes):
    words = list(words)
    for place in rng.integers(0, len(words), changes):
        words[place] = f"new{rng.integers(10**6)}"
    return words


def corpus(rng):
    """Made-up texts: copies with more and more changes, a passage that many texts share, short and odd ones."""
    passage, texts = [f"p{i}" for i in range(40)], []
    for length in (6, 9, 14, 30, 90, 400):
        base = [f"w{rng.integers(10**6)}" for _ in range(length)]
        texts += [" ".join(edited(rng, base, changes)) for changes in (0, 0, 1, 1, 1, 2, 3, 4, 6, 9)]
        texts += [" ".join(base[: length - cut]) for cut in (1, 2, 4)]
        texts += [" ".join([*(f"u{rng.integers(10**6)}" for _ in range(length // 4)), *passage]) for _ in range(8)]
    texts += [None, "", " \n", "One", "one", "two words", "TWO  words", "É é", "a b c d", "a b c d e", "long " * 30_000 + "end", "long " * 30_000]
    return list(zip(map(int, rng.permutation(5000)), texts))


@pytest.mark.parametrize("small_blocks", [False, True])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", 3)
        monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 300)
    rows = corpus(np.random.default_rng(5))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' node", "1 component", "2 id").repartition(3)
    got = similar_documents(docs).collect()
    assert {row[0]: (row[1], row[2]) for row in got} == grouped(rows) and len(got) == len(rows)


def test_similar_sets_always_share_a_part():
    rng, levels = np.random.default_rng(8), size_levels(85)
    for size in [*range(7, 60), 200, 3000]:
        base = rng.integers(0, 2**63, size).astype(np.uint64)
        for _ in range(20):
            cut = int(rng.integers(0, levels.most_apart(np.array(2 * size)) + 1))
            other = np.r_[base[cut // 2 :], rng.integers(0, 2**63, cut - cut // 2).astype(np.uint64)]
            if 100 * (size - cut // 2) < 85 * (len(other) + cut // 2) or len(other) == 0:
                continue
            sets = ShingleSets(np.arange(2), np.array([size, len(other)]), np.r_[np.sort(base), np.sort(other)])
            owner, key = map(np.concatenate, zip(*sets.part_keys(levels)))
            assert set(key[owner == 0]) & set(key[owner == 1]) or set(base) == set(other)


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "same words here and now"), (4, "same words here and now"), (4, "same words here and now")], "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(docs).collect()), key=str) == [(4, 2, 4), (4, 2, 4), (None, 2, None)]
    assert similar_documents(docs.limit(0)).isEmpty()


def test_texts_that_meet_no_other_stay_out_of_the_last_shuffle(spark):
    texts = spark.range(0, 20_000, 1, 3).selectExpr("id", "repeat('made-up text ', 3) text")
    wanted = spark.range(0, 20_000, 100)
    kept = {row["id"] for row in jaccard_join.with_likely_ids(texts, wanted).collect()}
    assert set(range(0, 20_000, 100)) <= kept and len(kept) < 300

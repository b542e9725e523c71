"""The trie of conversation openings against one built with dictionaries."""

from __future__ import annotations

import hashlib

import numpy as np

from cardlens.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, position int, role string, text string, node string, below long"


def rows_of(conversations):
    """Input rows of conversations given as {id: [(role, text), ...]}; two further columns clash with names used inside."""
    return [
        (conv, place, role, text, "old", 5)
        for conv, turns in conversations.items()
        for place, (role, text) in (enumerate(turns, 1) if turns else [(None, (None, None))])
    ]


def counted(conversations):
    members, nodes = {}, {}
    for conv, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv, len(turns) == depth))
    below = {opening: [0, 0, 0] for opening in members}
    for opening in sorted(members, key=len, reverse=True):
        children, leaves, saved = below[opening]
        saved += (len(members[opening]) - 1) * len(opening[-1][1].encode()) if opening else 0
        leaves = leaves or 1
        if opening:
            above = below[opening[:-1]]
            above[0], above[1], above[2] = above[0] + 1, above[1] + leaves, above[2] + saved
        parent = min(members[opening[:-1]])[0] if opening else None
        ends = ",".join(str(conv) for conv, ends in sorted(members[opening]) if ends)
        key = min(members[opening])[0], len(opening)
        nodes[key] = (parent, len(members[opening]), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return nodes


def check(spark, conversations):
    got = prefix_trie(spark.createDataFrame(rows_of(conversations), TURNS)).collect()
    assert {(row[0], row[1]): tuple(row[2:]) for row in got} == counted(conversations) and len(got) == len(counted(conversations))


def test_random_conversations_with_shared_openings(spark):
    rng = np.random.default_rng(7)
    conversations = {
        int(conv): [(["user", "assistant"][i % 2], f"say é{word}") for i, word in enumerate(rng.integers(0, 2, rng.integers(0, 7)))]
        for conv in rng.permutation(9000)[:120]
    }
    check(spark, conversations)


def test_deep_odd_and_repeated_conversations(spark):
    deep = [("user", f"turn {i}") for i in range(150)]
    conversations = {3: deep, 1: deep[:90] + [("user", "leaves here")], 2: deep, 9: [], 10: [], 7: [(None, None), ("user", "")], 8: [("", ""), (None, "x" * 50_000)]}
    check(spark, conversations)


def test_an_empty_table_has_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).isEmpty()

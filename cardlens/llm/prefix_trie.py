"""The trie of conversation openings, with totals of everything below each node.

A node stands for a sequence of first turns that at least one conversation begins with. It is named by the smallest
such conversation and its depth, so the nodes on a conversation's way down are found by that conversation and a depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.tables import written

ID_RANGE = 4096


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, tokens) for every depth of every conversation, from 0: a 128-bit fingerprint of its first
    turns up to there, and the UTF-8 bytes of the last of them.

    ``turns`` has conv_id, position (from 1, each once), role and text; a position of null marks a conversation without
    turns. A null role or text counts as empty, and rows without a conv_id are left out. Each turn is hashed with its
    position and the hashes are xor-ed along the conversation, so only two numbers travel.
    """
    turns = turns.where("conv_id is not null").fillna("", ["role", "text"])
    seen = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    turn = [F.xxhash64(F.lit(seed), "position", "role", F.lit(seed), "text") for seed in (1, 2)]
    deeper = turns.where("position is not null").select(
        "conv_id", "position", turn[0].alias("a"), turn[1].alias("b"), F.octet_length("text").cast("long").alias("tokens")
    )
    deeper = deeper.select(
        "conv_id", F.col("position").cast("long").alias("depth"), *[F.bit_xor(x).over(seen).alias(x) for x in ("a", "b")], "tokens"
    )
    zero = F.lit(0).cast("long")
    top = turns.select("conv_id").distinct().select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("tokens"))
    return top.union(deeper)


def trie_nodes(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (conv_id, depth, parent, a, b, n_convs, tokens, below) and ways (conv_id, depth, node, next) of the trie.

    ``parent`` is the conv_id of the node one turn up, ``below`` the number of nodes under and including this one. The
    ways tell, for each conversation that names a node, the node at each depth and the one after it.
    """
    named = paths.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("tokens").alias("tokens"))
    named = written(named, "trie-names")
    owners = named.groupBy(F.col("node").alias("conv_id")).agg(F.min("depth").alias("first"), F.max("depth").alias("last"))
    own = paths.join(owners, "conv_id").where("depth <= last").select("conv_id", "depth", "a", "b", "first", "last")
    ways = own.join(named.select("depth", "a", "b", "node"), ["depth", "a", "b"])
    step = Window.partitionBy("conv_id").orderBy("depth")
    ways = ways.select(
        "conv_id", "depth", "node", F.lead("node").over(step).alias("next"), F.lag("node").over(step).alias("parent"), "first", "last"
    )
    ways = written(ways, "trie-ways")
    below = ways.groupBy(F.col("node").alias("conv_id"), "depth").agg(
        F.sum(F.col("last") - F.greatest("depth", "first") + 1).alias("below")
    )
    nodes = named.select(F.col("node").alias("conv_id"), "depth", "a", "b", "n_convs", "tokens").join(below, ["conv_id", "depth"])
    parents = ways.where("conv_id = node").select("conv_id", "depth", "parent")
    return nodes.join(parents, ["conv_id", "depth"]), ways.select("conv_id", "depth", "node", "next")


def totals_below(nodes: DataFrame, ways: DataFrame, values: list[str]) -> DataFrame:
    """(conv_id, depth) of every node with the sum of each of ``values`` over all nodes under and including it.

    The forest of parent links is taken apart at centroids: in each component, the deepest node that still has half of
    the component under it. What lies under the centroid is summed up once and added to the nodes on the way from there
    to the component's top; then the centroid goes, and each of its subtrees and the rest become components. A node and
    one above it are parted exactly once, so every sum is complete. Components halve, so the rounds grow with the
    logarithm of the nodes however deep the conversations are. ``nodes`` has ``below``, as ``trie_nodes`` gives it.
    """
    key, top = ["conv_id", "depth"], ["top_conv", "top_depth"]
    roots = ways.where("depth = 0").select("conv_id", F.col("node").alias("top_conv"), F.col("depth").alias("top_depth"))
    live, added = written(nodes.select(*key, "below", *values).join(roots, "conv_id"), "trie-live"), []
    while not live.isEmpty():
        size = live.where("conv_id = top_conv and depth = top_depth").select(*top, F.col("below").alias("size"))
        centroid = F.max_by(F.struct("conv_id", "depth", "below"), "depth").alias("centroid")
        centroids = live.join(size, top).where("2 * below >= size").groupBy(*top).agg(centroid).select(
            *top, F.col("centroid.conv_id").alias("at_conv"), F.col("centroid.depth").alias("at_depth"), F.col("centroid.below").alias("cut")
        )
        centroids = written(centroids, "trie-centroids")
        crossing = ways.select("conv_id", F.col("depth").alias("at_depth"), F.col("node").alias("at_node"), "next")
        placed = live.join(centroids, top).join(crossing, ["conv_id", "at_depth"], "left")
        placed = placed.withColumn("under", F.expr("depth >= at_depth and at_node <=> at_conv"))
        totals = placed.where("under").groupBy(*top).agg(*[F.sum(name).alias(name) for name in values])
        up = centroids.join(totals, top).join(ways.select(F.col("conv_id").alias("at_conv"), "depth", "node"), "at_conv")
        up = up.where("depth between top_depth and at_depth").select(F.col("node").alias("conv_id"), "depth", "cut", *values)
        added.append(written(up, "trie-additions"))
        rest = placed.where("not (conv_id = at_conv and depth = at_depth)").join(added[-1].select(*key, F.col("cut").alias("lost")), key, "left")
        live = written(rest.select(
            *key, F.when(F.col("under"), F.col("below")).otherwise(F.col("below") - F.coalesce("lost", F.lit(0))).alias("below"), *values,
            F.expr("if(under, next, top_conv)").alias("top_conv"), F.expr("if(under, at_depth + 1, top_depth)").alias("top_depth"),
        ), "trie-live")
    if not added:
        return live.select(*key, *values)
    return reduce(DataFrame.union, added).groupBy(*key).agg(*[F.sum(name).alias(name) for name in values])


def ending_digests(paths: DataFrame) -> DataFrame:
    """(depth, a, b, ends_sha256) of each node where conversations end: the SHA-256 of their ids in order, joined by
    commas.

    Ids are packed by ranges before they move, and the digest of a node then takes them in as a stream, so a node where
    a large part of all conversations end needs neither many rows nor memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def closed() -> pa.RecordBatch:
            row = {} if node is None else dict(zip(("depth", "a", "b", "ends_sha256"), (*node, digest.hexdigest())))
            return pa.RecordBatch.from_pylist([row] if row else [], kinds)

        kinds = pa.schema([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
        for batch in batches:
            done = []
            for *here, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if here != node:
                    done.append(closed())
                    node, digest = here, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield from pa.Table.from_batches(done, kinds).combine_chunks().to_batches()
        yield closed()

    ends = paths.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.max_by(F.struct("a", "b"), "depth").alias("node"))
    part = F.floor(F.col("conv_id") / ID_RANGE).alias("part")
    ends = ends.groupBy("depth", "node.a", "node.b", part).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    ends = ends.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "part")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return ends.select("depth", "a", "b", ids).mapInArrow(run, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Every opening that conversations share, with what it leads to.

    ``turns`` is described at ``conversation_paths``. Columns: conv_id and depth name the node; parent_conv_id is null
    at the root; n_convs conversations begin with it; n_children, n_leaves and saved_tokens (bytes not encoded again if
    each node is encoded once) count below it; ends_sha256 is the digest of the conversations that end there, that of
    an empty text if none do. Equal conversations share all their nodes. An empty table has no nodes.
    """
    paths = written(conversation_paths(turns), "trie-paths")
    nodes, ways = trie_nodes(paths)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), ["conv_id", "depth"], "left").fillna(0, ["n_children"])
    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("tokens")
    nodes = written(nodes.withColumn("n_leaves", leaf).withColumn("saved_tokens", saved), "trie-nodes")
    totals = totals_below(nodes, ways, ["n_leaves", "saved_tokens"])
    found = nodes.drop("n_leaves", "saved_tokens", "below", "tokens").join(totals, ["conv_id", "depth"])
    found = found.join(ending_digests(paths), ["depth", "a", "b"], "left").fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
    return found.select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )

"""Conversations from reply trees: root-to-leaf paths, ranked by score and formatted with a loss mask.

A formatted conversation holds ``<|start|>role<|message|>text<|end|>`` for each message. Inside roles and texts a
backslash is put between ``<`` and ``|``, after any backslashes already there, so no text can pass for a mark and
taking one backslash out again gives the text back.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.tables import written

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"


def escaped(text: Column) -> Column:
    """``text`` without anything that reads as a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def replies_in_turn(turns: DataFrame, tree_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Messages of plain conversations as reply trees without branches: each row answers the one before it.

    Rows of one turn follow each other by role and text. Null roles and texts become empty.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(F.col(tree_col).alias("tree_id"), F.col(turn_col).alias("_turn"), role, text)
    number = F.row_number().over(Window.partitionBy("tree_id").orderBy("_turn", "role", "text")).cast("long")
    rows = rows.withColumn("message_id", number).drop("_turn")
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return rows.withColumn("parent_id", parent).withColumn("score", F.lit(0.0))


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf_id, message_id, height) of every message on the path from each leaf to its root.

    Each self-join doubles the length of the paths and the reach of the parent links, so a path of a thousand messages
    takes ten. A parent that doesn't exist makes a root; messages that reply to each other in a circle have none and
    are left out. ``messages`` must hold each (tree_id, message_id) once.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id")
    ids = nodes.select(F.col("tree_id").alias("_tree"), F.col("message_id").alias("_id"))
    has_parent = nodes["tree_id"].eqNullSafe(ids["_tree"]) & (nodes["parent_id"] == ids["_id"])
    links = nodes.join(ids, has_parent, "left").select("tree_id", "message_id", F.col("_id").alias("up"))
    links = written(links, "reply-links")
    parents = links.where("up is not null").select(F.col("tree_id").alias("_tree"), F.col("up").alias("_id")).distinct()
    is_parent = links["tree_id"].eqNullSafe(parents["_tree"]) & (links["message_id"] == parents["_id"])
    paths = links.join(parents, is_parent, "left_anti")
    paths = paths.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("height"))
    largest = links.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 1
    jumps = links.where("up is not null").select(F.col("tree_id").alias("_tree"), F.col("message_id").alias("_id"), "up")
    for power in range(math.ceil(math.log2(largest))):
        if jumps.isEmpty():
            break
        onward = paths.join(jumps, paths["tree_id"].eqNullSafe(jumps["_tree"]) & (paths["message_id"] == jumps["_id"]))
        onward = onward.select("tree_id", "leaf_id", F.col("up").alias("message_id"), F.col("height") + 2**power)
        paths = written(paths.union(onward), "reply-paths")
        next_jumps = jumps.select(F.col("_tree").alias("_next_tree"), F.col("_id").alias("_next"), F.col("up").alias("_further"))
        goes_on = jumps["_tree"].eqNullSafe(next_jumps["_next_tree"]) & (jumps["up"] == next_jumps["_next"])
        jumps = written(jumps.join(next_jumps, goes_on).select("_tree", "_id", F.col("_further").alias("up")), "reply-jumps")
    return paths


def formatted_branches(messages: DataFrame, branches: int | None = 1, trained_role: str = "assistant") -> DataFrame:
    """The best ``branches`` paths of every reply tree, each as one conversation; all of them if that is None.

    ``messages`` has tree_id, message_id, parent_id, role, text and score. A branch ranks by the mean score of its
    messages, null counting as zero, then by its leaf's id. Returns tree_id, leaf_id, ``rank`` from 1, ``branch_score``,
    ``formatted``, and ``loss_spans``: start and length, in code points of ``formatted``, of each text by
    ``trained_role``. Null roles and texts are empty. An empty table gives an empty one.
    """
    parts = messages.select(
        F.col("tree_id").alias("_tree"), F.col("message_id").alias("_id"), F.coalesce("score", F.lit(0.0)).alias("score"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")), F.col("parent_id").alias("_parent"),
    )
    paths = root_to_leaf_paths(messages)
    scored = paths.join(parts.select("_tree", "_id", "score"), paths["tree_id"].eqNullSafe(F.col("_tree")) & (paths["message_id"] == F.col("_id")))
    ranked = scored.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("branch_score"))
    best = Window.partitionBy("tree_id").orderBy(F.desc("branch_score"), "leaf_id")
    ranked = ranked.withColumn("rank", F.row_number().over(best))
    if branches is not None:
        ranked = ranked.where(F.col("rank") <= branches)
    ranked = ranked.select(F.col("tree_id").alias("_ranked_tree"), F.col("leaf_id").alias("_leaf"), "branch_score", "rank")
    chosen = paths.join(ranked, paths["tree_id"].eqNullSafe(ranked["_ranked_tree"]) & (paths["leaf_id"] == ranked["_leaf"]))
    chosen = chosen.join(parts.drop("score"), chosen["tree_id"].eqNullSafe(F.col("_tree")) & (chosen["message_id"] == F.col("_id")))

    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit(MESSAGE))
    chosen = chosen.withColumns({"_head": head, "_text": escaped(F.col("text"))})
    piece = F.concat("_head", "_text", F.lit(END))
    from_root = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("height"))
    end = F.sum(F.length(piece)).over(from_root)
    span = F.struct((end - len(END) - F.length("_text")).alias("start"), F.length("_text").cast("long").alias("length"))
    chosen = chosen.select(
        "tree_id", "leaf_id", "rank", "branch_score", (-F.col("height")).alias("_place"), piece.alias("_piece"),
        F.when(F.col("role") == trained_role, span).alias("_span"),
    )
    pieces = F.sort_array(F.collect_list(F.struct("_place", "_piece")))
    return chosen.groupBy("tree_id", "leaf_id", "rank", "branch_score").agg(
        F.array_join(F.transform(pieces, lambda part: part["_piece"]), "").alias("formatted"),
        F.sort_array(F.collect_list("_span")).alias("loss_spans"),
    )


def parsed_turns(formatted: Column) -> Column:
    """The messages of a formatted conversation as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda piece: piece != "")
    role = lambda piece: F.substring_index(F.substring(piece, len(START) + 1, 2**31 - 1), MESSAGE, 1)
    text = lambda piece: F.regexp_extract(piece, r"(?s)<\|message\|>(.*)$", 1)
    return F.transform(pieces, lambda piece: F.struct(unescaped(role(piece)).alias("role"), unescaped(text(piece)).alias("text")))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order, as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda span: unescaped(F.substr(formatted, span["start"] + 1, span["length"]))), "")

"""The exact gradient of the training loss over a whole table, checked against finite differences."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions import sigmoid, softplus
from cardlens.operators import evaluation as ev
from cardlens.operators.training import PARAMS, head_gradients, hidden_units, softplus_and_slope, whole_piece_batches
from cardlens.plans.vectors import chosen_heads
from cardlens.session import cut_lineage, one_blas_thread_per_task, work_partitions
from cardlens.sources import vectors as vec
from cardlens.sources.heads import Head
from cardlens.sources.tables import read_table

PAIR_LAMBDA = 0.01
STEP = 1e-7
# Items of a card up to which its pairs are formed one by one. Larger cards are summed up by ranges of logits.
CARD_ITEMS = 1000
# Items that are scored together, so that their hidden units fit a core's cache, and items of one task.
BATCH_ITEMS = 512
ITEMS_PER_TASK = 20_000


def direction(shape: tuple[int, ...]) -> np.ndarray:
    """A unit vector whose elements alternate in sign, in the shape of a parameter."""
    size = math.prod(shape)
    return (np.where(np.arange(size) % 2, -1.0, 1.0) / np.sqrt(size)).reshape(shape)


def moved_logits(head: dict[str, np.ndarray], v: np.ndarray, t: np.ndarray, step: float = STEP) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """The logits with each parameter moved by ``step`` along its direction, and against it. The first triple has an
    empty name and the logits of the head as it is, twice. Layers before the parameter are worked out once."""
    def read_out(p: dict, h: np.ndarray) -> np.ndarray:
        return h @ p["head.3.weight"][0] + p["head.3.bias"][0]

    _, x, h = hidden_units(head, v, t)
    z = read_out(head, h)
    yield "", z, z
    for param in PARAMS:
        both = []
        for side in (step, -step):
            p = head | {param: head[param] + side * direction(head[param].shape)}
            kept = h if param.startswith("head.3") else hidden_units(p, v, t, None if param.startswith("gate") else x)[2]
            both.append(read_out(p, kept))
        yield param, *both


def _vectors(rows: pd.DataFrame) -> Iterator[np.ndarray]:
    return (np.stack(rows[c].to_numpy()).astype(np.float64) for c in ("img_emb", "txt_emb"))


def item_logits(items: DataFrame, heads: Sequence[Head], step: float = STEP) -> DataFrame:
    """Per item, fold and parameter: the logit with that parameter moved by ``step`` along its direction (``up``) and
    against it (``down``). An empty ``param`` has the logit of the head as it is in both."""
    bc = items.sparkSession.sparkContext.broadcast([(head.fold, head.as_dict()) for head in heads])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), BATCH_ITEMS):
                rows = frame.iloc[start:start + BATCH_ITEMS]
                v, t = _vectors(rows)
                found = [(fold, *moved) for fold, head in bc.value for moved in moved_logits(head, v, t, step)]
                folds, params, up, down = zip(*found)
                repeated = rows[["id", ev.CARD, "label"]].iloc[np.tile(np.arange(len(rows)), len(found))]
                yield repeated.assign(
                    fold=np.repeat(folds, len(rows)), param=np.repeat(np.array(params, object), len(rows)),
                    up=np.concatenate(up), down=np.concatenate(down),
                )

    kinds = f"id long, {ev.CARD} long, label double, fold int, param string, up double, down double"
    return items.select("id", ev.CARD, "label", "img_emb", "txt_emb").mapInPandas(run, kinds)


def pairs_within_cards(label: np.ndarray, card: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows of each pair's positive and negative, and its weight: the pairs of a card share a total of one."""
    pos, neg = np.flatnonzero(label > 0.5), np.flatnonzero(label <= 0.5)
    i, j = np.nonzero(card[pos][:, None] == card[neg])
    _, own, n_pairs = np.unique(card[pos[i]], return_inverse=True, return_counts=True)
    return pos[i], neg[j], 1.0 / n_pairs[own]


SUMS = "fold int, param string, gradient array<double>, difference double"


def whole_card_sums(items: DataFrame, heads: Sequence[Head], bce_weight: float, pair_weight: float) -> DataFrame:
    """(fold, param, gradient, difference) of the loss, summed over the items of each task: its gradient, and how much
    more it is with the parameter moved along its direction than against it.

    The loss weighs each item's BCE and each card's mean pair loss as given. All items of a card must be in one
    partition, next to each other.
    """
    bc = items.sparkSession.sparkContext.broadcast([(head.fold, head.as_dict()) for head in heads])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for rows in whole_piece_batches(frames, BATCH_ITEMS):
            v, t = _vectors(rows)
            y = rows["label"].to_numpy()
            pos, neg, weight = pairs_within_cards(y, rows["piece"].to_numpy())
            weight *= pair_weight

            def loss_and_slopes(z: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
                return *softplus_and_slope(z), *softplus_and_slope(z[neg] - z[pos])

            for fold, head in bc.value:
                for param, up, down in moved_logits(head, v, t):
                    own, slope, pair, pair_slope = loss_and_slopes(up)
                    if not param:
                        pull = weight * pair_slope
                        dz = (slope - y) * bce_weight + np.bincount(neg, pull, len(y)) - np.bincount(pos, pull, len(y))
                        grads = head_gradients(head, v, t, dz)
                        continue
                    own_down, _, pair_down, _ = loss_and_slopes(down)
                    more = bce_weight * np.sum(own - own_down - (up - down) * y) + np.sum(weight * (pair - pair_down))
                    gradient, difference = sums.get((fold, param), (0.0, 0.0))
                    sums[fold, param] = gradient + grads[param].ravel(), difference + more
        yield pd.DataFrame([(*key, *found) for key, found in sums.items()], columns=["fold", "param", "gradient", "difference"])

    return items.select(F.col(ev.CARD).alias("piece"), "label", "img_emb", "txt_emb").mapInPandas(run, SUMS)


def large_card_sums(items: DataFrame, heads: Sequence[Head], bce_weight: float, pair_weight: float) -> DataFrame:
    """The same sums for cards of any size, whose items may be anywhere. Pairs are summed up by ranges of logits."""
    moved = cut_lineage(item_logits(items, heads))
    by = ["fold", "param"]
    steps = moved.where("param != ''")
    loss = softplus("up") - softplus("down") - (F.col("up") - F.col("down")) * F.col("label")
    found = steps.groupBy(*by).agg((bce_weight * F.sum(loss)).alias("bce"))
    for side in ("up", "down"):
        cards = ev.card_pair_losses(steps, by, z=side).groupBy(*by).agg((pair_weight * F.sum("card_bpr")).alias(f"pairs_{side}"))
        found = found.join(cards, by, "left")
    more = F.col("bce") + F.coalesce(F.col("pairs_up") - F.col("pairs_down"), F.lit(0.0))
    scored = moved.where("param = ''").select("id", ev.CARD, "label", "fold", F.col("up").alias("logit"))
    gradients = parameter_gradients(items, logit_gradients(scored, bce_weight, pair_weight), heads)
    return gradients.join(found.select(*by, more.alias("difference")), by).select(*by, "gradient", "difference")


def logit_gradients(scored: DataFrame, bce_weight: float, pair_weight: float) -> DataFrame:
    """(fold, id, dz): the gradient of the loss at each item's ``logit``, pairs within its card included.

    The loss weighs each item's BCE and the mean pair loss of each card with both classes as given.
    An item meets the other class of its card by ranges of logits, not item by item, as in the loss itself.
    """
    keys = ["fold", ev.CARD]
    classes = scored.groupBy(*keys).agg(F.count_if(F.col("label") > 0.5).alias("n_pos"), F.count_if(F.col("label") <= 0.5).alias("n_neg"))
    paired = cut_lineage(classes.where("n_pos > 0 and n_neg > 0"))

    met = []
    for own, side in ((1.0, -1), (0.0, 1)):
        others = ev.logit_moments(scored.where(F.col("label") != own), keys, "logit", "o")
        apart = side * (F.col("logit") - (F.col("o") + 0.5) * ev.RANGE_WIDTH)
        slopes = ev.softplus_derivatives(apart, ev.ORDERS + 1)[1:]
        pulled = sum((slope * ((-side) ** k / math.factorial(k)) * F.col(f"o_{k}") for k, slope in enumerate(slopes)), F.lit(0.0))
        items = scored.where(F.col("label") == own).select(*keys, "id", "logit")
        met.append(ev.class_pairs(items, others, keys).groupBy(*keys, "id").agg((side * F.sum(pulled)).alias("pull")))
    pull = met[0].union(met[1]).join(paired, keys).select("fold", "id", (F.col("pull") / (F.col("n_pos") * F.col("n_neg"))).alias("pull"))
    dz = (sigmoid("logit") - F.col("label")) * bce_weight + pair_weight * F.coalesce("pull", F.lit(0.0))
    return scored.join(pull, ["fold", "id"], "left").select("fold", "id", dz.alias("dz"))


def parameter_gradients(items: DataFrame, gradients: DataFrame, heads: Sequence[Head]) -> DataFrame:
    """(fold, param, gradient) summed over all items, whose ``gradients`` at the logits are given. Each task adds up its
    own rows, so only sums of a parameter's size travel."""
    bc = items.sparkSession.sparkContext.broadcast({head.fold: head.as_dict() for head in heads})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for frame in frames:
            for fold, rows in frame.groupby("fold"):
                v, t = (np.stack(rows[c].to_numpy()).astype(np.float64) for c in ("img_emb", "txt_emb"))
                for param, grad in head_gradients(bc.value[fold], v, t, rows["dz"].to_numpy()).items():
                    sums[fold, param] = sums.get((fold, param), 0.0) + grad.ravel()
        yield pd.DataFrame([(*key, grad) for key, grad in sums.items()], columns=["fold", "param", "gradient"])

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        return parts.head(1).assign(gradient=[np.sum(np.stack(parts["gradient"].to_numpy()), axis=0)])

    kinds = "fold int, param string, gradient array<double>"
    rows = items.select("id", "img_emb", "txt_emb").join(gradients, "id").select("fold", "dz", "img_emb", "txt_emb")
    return rows.mapInPandas(run, kinds).groupBy("fold", "param").applyInPandas(added, kinds)


def gradient_check(spark: SparkSession, tables_dir: str, pair_lambda: float = PAIR_LAMBDA) -> DataFrame:
    """Per parameter of each fold's stored head: the loss's slope along a fixed direction, from its gradient and from
    central differences, over all labelled training items that have both vectors.

    Items are dealt by card, so that each task has all pairs of its cards. Only cards of over ``CARD_ITEMS`` items are
    spread over tasks. ``slope`` and ``numeric_slope`` agree within 1e-7 if the gradients that training uses are right.
    """
    one_blas_thread_per_task(spark)
    items = ev.evaluation_items(read_table(spark, tables_dir, "listings"))
    items = items.join(vec.image_vectors(read_table(spark, tables_dir, "image_vectors")), "id")
    items = cut_lineage(items.join(vec.text_vectors(read_table(spark, tables_dir, "text_vectors")), ev.CARD))
    heads = chosen_heads(spark, tables_dir)

    cards = items.groupBy(ev.CARD).agg(F.count("*").alias("n"), (F.min("label") < F.max("label")).alias("paired"))
    n_items, n_cards, largest = cards.agg(F.sum("n"), F.count_if("paired"), F.max("n")).first()
    weights = 1 / max(n_items or 0, 1), pair_lambda / max(n_cards, 1)
    # at most one card in CARD_ITEMS items is large
    large = F.broadcast(cards.where(F.col("n") > CARD_ITEMS).select(ev.CARD))
    partitions = max(work_partitions(spark), -(-(n_items or 0) // ITEMS_PER_TASK))
    dealt = items.join(large, ev.CARD, "left_anti").repartition(partitions, ev.CARD).sortWithinPartitions(ev.CARD, "id")
    parts = whole_card_sums(dealt, heads, *weights)
    if (largest or 0) > CARD_ITEMS:
        parts = parts.union(large_card_sums(items.join(large, ev.CARD, "left_semi"), heads, *weights))

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.head(1).assign(gradient=[np.sum(np.stack(rows["gradient"].to_numpy()), axis=0)], difference=rows["difference"].sum())

    found = parts.groupBy("fold", "param").applyInPandas(added, SUMS)
    size = F.sqrt(F.size("gradient").cast("double"))
    total = F.aggregate(F.transform("gradient", lambda g, i: F.when(i % 2 == 0, g).otherwise(-g)), F.lit(0.0), lambda a, g: a + g)
    norm = F.sqrt(F.aggregate("gradient", F.lit(0.0), lambda a, g: a + g * g))
    return found.select(
        "fold", "param", F.lit(n_items).cast("long").alias("n_items"), norm.alias("grad_norm"), (total / size).alias("slope"),
        (F.col("difference") / (2 * STEP)).alias("numeric_slope"),
    )

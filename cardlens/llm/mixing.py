"""Mixing sources to target weights under a limit on repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.tables import written

_DIGIT_BITS = 8
_DRAW_BITS = 32


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: the share of ``budget`` each source gives.

    Shares follow the weights, but none exceeds ``max_epochs`` times the source's size. What a full source can't take
    goes to the others by weight, again and again until every share fits. If even all sources at their limit fall short
    of the budget, they all stay at their limit. Null and non-positive weights get nothing.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    level = 0.0
    while True:
        full = weight * level >= limit
        held, open_weight = sources.agg(
            F.sum(F.when(full & (weight > 0), limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(weight))
        ).first()
        raised = (budget - held) / open_weight if open_weight else level
        if raised <= level:
            return sources.withColumn("target", F.least(weight * level, limit))
        level = raised


def _draw(seed: int, id_col: str) -> Column:
    """A document's place in the seeded random order, from 0 to 2^32 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 64 - _DRAW_BITS)


def _cuts(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(source, upto): documents of the source drawn below ``upto`` come nearest to its ``rest``.

    Finds the cut eight bits of the draw at a time, from at most 256 sums for each source and step, so no source's
    documents are ever sorted or gathered.
    """
    cuts = wanted.where("rest > 0").select("source", "rest", F.lit(0).cast("long").alias("cut"), F.lit(0).cast("long").alias("before"))
    below = Window.partitionBy("source").orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    for low in range(_DRAW_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        cuts = cuts.withColumnRenamed("source", "_source")
        here = rows["source"].eqNullSafe(cuts["_source"]) & (F.shiftright("draw", low + _DIGIT_BITS) == cuts["cut"])
        digit = F.shiftright("draw", low).bitwiseAND(2**_DIGIT_BITS - 1).alias("digit")
        sums = rows.join(cuts, here).groupBy("source", "rest", "cut", "before", digit).agg(F.sum("size").alias("words"))
        sums = sums.withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(below), F.lit(0)))
        sums = sums.where("before < rest and rest <= before + words")
        cut = F.shiftleft("cut", _DIGIT_BITS) + F.col("digit")
        cuts = written(sums.select("source", "rest", cut.alias("cut"), "before", "words"), "source-cuts")
    nearer_with = F.col("before") + F.col("words") / 2 <= F.col("rest")
    return cuts.select("source", (F.col("cut") + nearer_with.cast("long")).alias("upto"))


def mixture(
    docs: DataFrame, weights: DataFrame, size: Column, budget_share: float = 1.5, max_epochs: float = 2.0, seed: int = 0,
    id_col: str = "doc_id", source_col: str = "source",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` (both of the source) and ``repeats``: how often the mix takes it.

    ``weights`` has one row for each source: ``source`` and ``weight``. The mix takes ``budget_share`` of all sizes.
    A source repeats all its documents as often as its target holds its whole size. For the rest of the target it takes
    documents in a seeded random order, as many as come nearest. So a source misses its target by half a document, or
    by half of those few that share one 32-bit draw, and the same rows and seed give the same mix.

    A null source is a source. Documents of size zero follow the random order like others. Rows that repeat an id are
    taken or left together. A source without a weight, and one without any size, gives nothing. Columns that have the
    new names are replaced. An empty table gives an empty one.
    """
    docs = docs.drop("source_size", "target", "repeats").withColumn("size", size.cast("long"))
    rows = docs.select(F.col(source_col).alias("source"), "size", _draw(seed, id_col).alias("draw"))
    rows = written(rows, "sizes")
    weights = weights.select(F.col("source").alias("_source"), "weight")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights, sources["source"].eqNullSafe(weights["_source"]), "left").drop("_source")
    sources = written(sources, "source-sizes")
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = water_fill(sources, budget, max_epochs).drop("weight").withColumn("whole", whole.cast("int"))
    targets = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    cuts = _cuts(rows, targets).withColumnRenamed("source", "_cut_source")
    targets = targets.join(cuts, targets["source"].eqNullSafe(cuts["_cut_source"]), "left")
    targets = written(targets.select(F.col("source").alias("_source"), "source_size", "target", F.col("whole").alias("_whole"), F.col("upto").alias("_upto")), "source-targets")
    mixed = docs.join(targets, docs[source_col].eqNullSafe(targets["_source"]))
    taken_again = F.coalesce(_draw(seed, id_col) < F.col("_upto"), F.lit(False)).cast("int")
    return mixed.withColumn("repeats", F.col("_whole") + taken_again).drop("_source", "_whole", "_upto")


def repeated(mixed: DataFrame) -> DataFrame:
    """The documents of a mixture, each as often as the mix takes it, without the columns that the mixture added."""
    copies = mixed.where("repeats > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
    return copies.drop("_copy", "size", "source_size", "target", "repeats")

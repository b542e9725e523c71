"""Repeatable orders of the training rows: a shuffled position and per-epoch batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators import ordering
from cardlens.sources.tables import read_table

SEED = 42
BATCH_SIZE = 32
EPOCHS = (0, 1)


def _train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings").where(F.col("split") == "train")


def shuffle_rows(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Training rows (repeats kept) with ``row_pos``: a dense, repeatable random position 0..n-1."""
    return ordering.shuffle_rows(_train_rows(spark, tables_dir), seed=seed, keep=["id", "card_identifier_id"])


def assign_batches(spark: SparkSession, tables_dir: str, batch_size: int = BATCH_SIZE, epochs=EPOCHS,
                   seed: int = SEED) -> DataFrame:
    """Per epoch, the training rows cut into batches of ``batch_size`` in a fresh repeatable order."""
    batched = ordering.assign_batches(_train_rows(spark, tables_dir), batch_size, epochs, seed, keep=["id"])
    return batched.select("id", F.col("epoch").cast("int").alias("epoch"), "batch_id")

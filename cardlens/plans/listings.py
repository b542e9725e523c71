"""Jobs over the listing table: loading with quarantine, model text, labels, card texts and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions import auc_class, compose_text as compose, is_positive, is_valid_label
from cardlens.functions.text import is_missing_text
from cardlens.operators import evaluation as ev
from cardlens.session import cut_lineage, scratch_path
from cardlens.sources.delivered import delivered_records
from cardlens.sources.listings import (
    LISTING_COLUMNS, check_listings, read_listings_csv, training_rows, write_checked_listings,
)
from cardlens.sources.tables import read_table, with_file_position

CARD = "card_identifier_id"


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def load_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  csv_path: str | None = None) -> DataFrame:
    """Every listing row with ``reason``: null when accepted, else null_id, null_card, bad_label or label_on_test.

    Fails when a required column is missing. Writes the accepted rows and the quarantined rows (with their
    reason) under ``out_dir`` (default: a fresh folder under the checkpoint folder) and returns both as written.
    ``csv_path`` names CSV files to load instead of the ``listings`` table.
    """
    rows = read_listings_csv(spark, csv_path) if csv_path else _listings(spark, tables_dir)
    out_dir = (out_dir or scratch_path(spark, "listings")).rstrip("/")
    checked = check_listings(rows).select(*LISTING_COLUMNS, "reason")
    accepted, quarantined = write_checked_listings(checked, out_dir)
    ok = spark.read.parquet(accepted).withColumn("reason", F.lit(None).cast("string"))
    bad = spark.read.parquet(quarantined)
    return ok.select(*LISTING_COLUMNS, "reason").unionByName(bad.select(*LISTING_COLUMNS, "reason"))


LOAD_LISTINGS_SQL = """
SELECT id,
       CASE WHEN title IN ('NA', 'null', '') THEN NULL ELSE title END AS title,
       CASE WHEN description IN ('NA', 'null', '') THEN NULL ELSE description END AS description,
       card_identifier_id, label, split,
       CASE WHEN id IS NULL THEN 'null_id'
            WHEN card_identifier_id IS NULL THEN 'null_card'
            WHEN split = 'train' AND (label IS NULL OR label NOT IN (0.0, 1.0)) THEN 'bad_label'
            WHEN split = 'test' AND label IS NOT NULL THEN 'label_on_test' END AS reason
FROM listings
"""


def import_listing_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed listing table from delivered comma-separated files, whatever their column order.

    Files are the rows of ``listing_files`` (path, bytes) and parsed in parallel. Writes ``listings.parquet``, which
    every other job can read, and ``left_out`` (records without a usable id or card, with file and reason) under
    ``out_dir`` (default: a fresh folder under the checkpoint folder). Fails when a file lacks a required column.
    """
    out_dir = (out_dir or scratch_path(spark, "delivered")).rstrip("/")
    records = cut_lineage(delivered_records(read_table(spark, tables_dir, "listing_files")))
    records.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out_dir}/left_out")
    listings = records.where(F.col("reason").isNull()).select(*LISTING_COLUMNS)
    listings.write.mode("errorifexists").parquet(f"{out_dir}/listings.parquet")
    return read_table(spark, out_dir, "listings")


def compose_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model text of every listing row: ``title [SEP] description``, missing parts written as ``nan``."""
    return _listings(spark, tables_dir).select("id", CARD, compose("title", "description").alias("text"))


COMPOSE_TEXT_SQL = """
SELECT id, card_identifier_id,
       CASE WHEN title IS NULL OR title IN ('NA', 'null') THEN 'nan' ELSE title END || ' [SEP] ' ||
       CASE WHEN description IS NULL OR description IN ('NA', 'null') THEN 'nan' ELSE description END AS text
FROM listings
"""


def prepare_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per train row: float target ``y``, pair class, AUC class and whether the label is a clean 0/1."""
    rows = _listings(spark, tables_dir).where(F.col("split") == "train")
    y = F.col("label").cast("double") if "label" in rows.columns else F.lit(0.0)
    return rows.select(
        "id",
        y.alias("y"),
        is_positive(y).alias("is_positive"),
        auc_class(y).alias("auc_class"),
        is_valid_label(y).alias("valid"),
    )


PREPARE_LABELS_SQL = """
SELECT id, label AS y, label > 0.5 AS is_positive, CAST(trunc(label) AS INTEGER) AS auc_class,
       COALESCE(label IN (0.0, 1.0), false) AS valid
FROM listings WHERE split = 'train'
"""


def card_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card: title and description of its first row in storage order, its row count and text variants.

    "First" is the lowest (file, row index) position, so the choice is the same however the scan is split.
    """
    rows = with_file_position(_listings(spark, tables_dir)).where(F.col(CARD).isNotNull())
    return rows.groupBy(CARD).agg(
        F.min_by(F.struct("title", "description"), "file_pos").alias("first"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.struct("title", "description")).alias("n_variants"),
    ).select(CARD, "first.title", "first.description", "n_rows", "n_variants")




def card_text_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards whose rows disagree on (title, description): version count and share of the commonest version."""
    versions = (
        _listings(spark, tables_dir)
        .where(F.col(CARD).isNotNull())
        .groupBy(CARD, "title", "description")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy(CARD)
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"), F.max("n").alias("top_rows"))
        .where(F.col("n_versions") >= 2)
        .select(CARD, "n_rows", "n_versions", "top_rows", (F.col("top_rows") / F.col("n_rows")).alias("top_share"))
    )


CARD_TEXT_CONFLICTS_SQL = """
WITH v AS (SELECT card_identifier_id, title, description, COUNT(*) AS n FROM listings
           WHERE card_identifier_id IS NOT NULL GROUP BY ALL)
SELECT card_identifier_id, SUM(n)::BIGINT AS n_rows, COUNT(*) AS n_versions, MAX(n) AS top_rows,
       MAX(n) / SUM(n) AS top_share
FROM v GROUP BY card_identifier_id HAVING COUNT(*) >= 2
"""


def conflicting_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids carried by two or more distinct listing rows, with which parts of the content disagree."""
    distinct_rows = (
        _listings(spark, tables_dir)
        .where(F.col("id").isNotNull())
        .groupBy(*LISTING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        distinct_rows.groupBy("id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.countDistinct(CARD).alias("n_cards"),
            (F.countDistinct("label") >= 2).alias("label_conflict"),
            (F.countDistinct("split") >= 2).alias("split_conflict"),
        )
        .where(F.col("n_distinct") >= 2)
    )


CONFLICTING_IDS_SQL = """
WITH d AS (SELECT id, title, description, card_identifier_id, label, split, COUNT(*) AS n
           FROM listings WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, SUM(n)::BIGINT AS n_rows, COUNT(*) AS n_distinct, COUNT(DISTINCT card_identifier_id) AS n_cards,
       COUNT(DISTINCT label) >= 2 AS label_conflict, COUNT(DISTINCT split) >= 2 AS split_conflict
FROM d GROUP BY id HAVING COUNT(*) >= 2
"""


def listing_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: rows, distinct rows, distinct ids, null keys, missing text, bad labels and reused ids."""
    rows = _listings(spark, tables_dir)
    bad_label = F.when(F.col("split") == "train", ~is_valid_label("label")).otherwise(F.col("label").isNotNull())
    distinct_rows = rows.groupBy(*LISTING_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
    )
    per_row = distinct_rows.groupBy("split").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("n_null_id"),
        F.sum(F.when(F.col(CARD).isNull(), F.col("n")).otherwise(0)).alias("n_null_card"),
        F.sum(F.when(F.col("title").isNull(), F.col("n")).otherwise(0)).alias("n_null_title"),
        F.sum(
            F.when(is_missing_text("description") | (F.col("description") == ""), F.col("n")).otherwise(0)
        ).alias("n_missing_description"),
        F.sum(F.when(bad_label, F.col("n")).otherwise(0)).alias("n_bad_label"),
    )
    per_id = (
        distinct_rows.where(F.col("id").isNotNull())
        .groupBy("split", "id")
        .agg(F.count(F.lit(1)).alias("versions"))
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("n_distinct_ids"),
            F.sum(F.when(F.col("versions") >= 2, 1).otherwise(0)).cast("long").alias("n_reused_ids"),
        )
    )
    return per_row.join(per_id, "split", "left").select(
        "split", "n_rows", "n_distinct_rows",
        F.coalesce("n_distinct_ids", F.lit(0)).cast("long").alias("n_distinct_ids"),
        *[F.col(c).cast("long").alias(c) for c in
          ["n_null_id", "n_null_card", "n_null_title", "n_missing_description", "n_bad_label"]],
        F.coalesce("n_reused_ids", F.lit(0)).cast("long").alias("n_reused_ids"),
    )


LISTING_QUALITY_REPORT_SQL = """
WITH d AS (SELECT id, title, description, card_identifier_id, label, split, COUNT(*) AS n FROM listings GROUP BY ALL),
per_id AS (SELECT split, id, COUNT(*) AS versions FROM d WHERE id IS NOT NULL GROUP BY split, id)
SELECT l.split, COUNT(*) AS n_rows,
       (SELECT COUNT(*) FROM d WHERE d.split = l.split) AS n_distinct_rows,
       (SELECT COUNT(*) FROM per_id p WHERE p.split = l.split) AS n_distinct_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS n_null_id,
       COUNT(*) FILTER (WHERE card_identifier_id IS NULL) AS n_null_card,
       COUNT(*) FILTER (WHERE title IS NULL) AS n_null_title,
       COUNT(*) FILTER (WHERE description IS NULL OR description IN ('', 'NA', 'null')) AS n_missing_description,
       COUNT(*) FILTER (WHERE CASE WHEN split = 'train' THEN label IS NULL OR label NOT IN (0.0, 1.0)
                                   ELSE label IS NOT NULL END) AS n_bad_label,
       (SELECT COUNT(*) FROM per_id p WHERE p.split = l.split AND p.versions >= 2) AS n_reused_ids
FROM listings l GROUP BY l.split
"""


def split_overlap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many item ids and cards occur in both the train and the test split, and how many rows carry them."""
    rows = _listings(spark, tables_dir)

    def overlap(kind: str, key: str) -> DataFrame:
        per_key = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.when(F.col("split") == "train", 1).otherwise(0)).alias("tr"),
            F.max(F.when(F.col("split") == "test", 1).otherwise(0)).alias("te"),
        )
        both = per_key.where((F.col("tr") == 1) & (F.col("te") == 1))
        return both.agg(
            F.lit(kind).alias("kind"),
            F.count(F.lit(1)).alias("n_keys"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        )

    return overlap("id", "id").unionByName(overlap("card", CARD))


SPLIT_OVERLAP_CHECK_SQL = """
WITH k AS (
  SELECT 'id' AS kind, id AS key, COUNT(*) AS n, bool_or(split = 'train') AND bool_or(split = 'test') AS both_
  FROM listings WHERE id IS NOT NULL GROUP BY id
  UNION ALL
  SELECT 'card', card_identifier_id, COUNT(*), bool_or(split = 'train') AND bool_or(split = 'test')
  FROM listings WHERE card_identifier_id IS NOT NULL GROUP BY card_identifier_id)
SELECT kind, COUNT(*) FILTER (WHERE both_) AS n_keys, COALESCE(SUM(n) FILTER (WHERE both_), 0)::BIGINT AS n_rows
FROM (SELECT * FROM k UNION ALL SELECT 'id', NULL, 0, false UNION ALL SELECT 'card', NULL, 0, false) GROUP BY kind
"""


def approx_distinct_counts(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Per split: exact row count and HyperLogLog++ estimates of distinct ids and cards (one pass, no shuffle of keys)."""
    return _listings(spark, tables_dir).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("ids"),
        F.approx_count_distinct(CARD, rsd).cast("double").alias("cards"),
    )


def card_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of usable training card sizes: cards per size and the rows they hold."""
    sizes = training_rows(_listings(spark, tables_dir)).groupBy(CARD).agg(F.count(F.lit(1)).alias("card_size"))
    return sizes.groupBy("card_size").agg(
        F.count(F.lit(1)).alias("n_cards"),
        F.sum("card_size").alias("n_rows"),
    )


CARD_SIZE_HISTOGRAM_SQL = """
WITH s AS (SELECT card_identifier_id, COUNT(*) AS card_size FROM listings
           WHERE split = 'train' AND id IS NOT NULL AND card_identifier_id IS NOT NULL AND label IN (0.0, 1.0)
           GROUP BY card_identifier_id)
SELECT card_size, COUNT(*) AS n_cards, SUM(card_size)::BIGINT AS n_rows FROM s GROUP BY card_size
"""


def card_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training card: items, positives, negatives, ranking pairs and whether it has only one class."""
    items = ev.evaluation_items(_listings(spark, tables_dir).select("id", CARD, "label", "split"))
    per_card = items.groupBy(CARD).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).cast("long").alias("n_pos"),
        F.sum(F.when(F.col("label") == 0.0, 1).otherwise(0)).cast("long").alias("n_neg"),
    )
    return per_card.select(
        CARD, "n_items", "n_pos", "n_neg",
        (F.col("n_pos") * F.col("n_neg")).alias("n_pairs"),
        ((F.col("n_pos") == 0) | (F.col("n_neg") == 0)).alias("single_class"),
    )


EVALUATION_ITEMS_SQL = """
SELECT id, MIN(card_identifier_id) AS card_identifier_id, MIN(label) AS label
FROM (SELECT DISTINCT id, card_identifier_id, label FROM listings
      WHERE split = 'train' AND card_identifier_id IS NOT NULL AND label IN (0.0, 1.0))
GROUP BY id HAVING COUNT(*) = 1
"""

CARD_LABEL_BALANCE_SQL = f"""
WITH items AS ({EVALUATION_ITEMS_SQL})
SELECT card_identifier_id, COUNT(*) AS n_items,
       COUNT(*) FILTER (WHERE label = 1) AS n_pos, COUNT(*) FILTER (WHERE label = 0) AS n_neg,
       (COUNT(*) FILTER (WHERE label = 1)) * (COUNT(*) FILTER (WHERE label = 0)) AS n_pairs,
       COUNT(*) FILTER (WHERE label = 1) = 0 OR COUNT(*) FILTER (WHERE label = 0) = 0 AS single_class
FROM items GROUP BY card_identifier_id
"""

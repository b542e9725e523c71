"""Repairs of earlier runs: test logits that an interrupted run left out, labels that its predictions contradict, and
probabilities that are off."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions import is_finite, is_valid_label, sigmoid
from cardlens.operators.model import score_with_heads
from cardlens.plans.predictions import ensemble
from cardlens.plans.vectors import HEADS_SQL, chosen_heads
from cardlens.session import cut_lineage, scratch_path
from cardlens.sources import vectors as vec
from cardlens.sources.tables import read_table

CARD = "card_identifier_id"


def backfill_test_logits(
    spark: SparkSession, tables_dir: str, logits_path: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """A logit for every test item and fold: stored ones stay as they are, and only gaps are scored (``filled``).

    A stored logit is usable if the item has one distinct, finite one for the fold. An item listed under two cards is
    left out. A gap stays open, with a null logit, where the image or the card has no usable vector. Writes
    ``test_logits.parquet``, complete but for ``open_gaps``, under ``out_dir`` (default: a fresh folder under the
    checkpoint folder). A run on that table (``logits_path``) fills nothing and changes nothing.
    """
    listed = read_table(spark, tables_dir, "listings").where((F.col("split") == "test") & F.col(CARD).isNotNull())
    items = listed.groupBy("id").agg(F.min(CARD).alias(CARD), F.max(CARD).alias("_other")).where(F.col(CARD) == F.col("_other")).drop("_other")
    heads = chosen_heads(spark, tables_dir)
    stored = spark.read.parquet(logits_path) if logits_path else read_table(spark, tables_dir, "test_logits")
    stored = stored.groupBy("id", "fold").agg(F.min("logit").alias("stored"), F.max("logit").alias("_other"))
    stored = stored.where((F.col("stored") == F.col("_other")) & is_finite("stored")).drop("_other")
    folds = F.explode(F.array(*[F.lit(head.fold) for head in heads])).alias("fold")
    wanted = cut_lineage(items.select("id", CARD, folds).join(stored, ["id", "fold"], "left"))

    gaps = wanted.where("stored is null").select("id", CARD).distinct()
    for table, key, encoder, name in (
        ("image_vectors", "id", vec.CURRENT_IMAGE_ENCODER, "img_emb"), ("text_vectors", CARD, vec.CURRENT_TEXT_ENCODER, "txt_emb")
    ):
        gaps = gaps.join(vec.usable_vectors(read_table(spark, tables_dir, table), key, encoder, name, require_finite=True), key)
    scored = score_with_heads(gaps, heads).select("id", F.posexplode("z").alias("_place", "scored"))
    scored = scored.select("id", F.array(*[F.lit(head.fold) for head in heads])[F.col("_place")].alias("fold"), "scored")
    done = wanted.join(scored, ["id", "fold"], "left").select(
        "id", "fold", F.coalesce("stored", "scored").alias("logit"), F.expr("stored is null and scored is not null").alias("filled")
    )
    done, out_dir = cut_lineage(done), (out_dir or scratch_path(spark, "backfilled")).rstrip("/")
    done.where("logit is not null").select("id", "fold", "logit").write.mode("errorifexists").parquet(f"{out_dir}/test_logits.parquet")
    done.where("logit is null").select("id", "fold").write.mode("errorifexists").parquet(f"{out_dir}/open_gaps")
    return done


BACKFILL_TEST_LOGITS_SQL = """
WITH items AS (SELECT id, MIN(card_identifier_id) AS card_identifier_id FROM listings
               WHERE split = 'test' AND card_identifier_id IS NOT NULL GROUP BY id HAVING COUNT(DISTINCT card_identifier_id) = 1),
stored AS (SELECT id, fold, MIN(logit) AS logit FROM test_logits GROUP BY ALL HAVING COUNT(DISTINCT logit) = 1 AND isfinite(MIN(logit))),
iv AS (SELECT id, MIN(emb)::DOUBLE[] AS v FROM image_vectors WHERE encoder = 'img-vit16-384-v2' AND len(emb) = 24
       AND len(list_filter(emb, lambda e: NOT isfinite(e))) = 0 GROUP BY id),
tv AS (SELECT card_identifier_id, MIN(emb)::DOUBLE[] AS t FROM text_vectors WHERE encoder = 'txt-mini12-256-v2' AND len(emb) = 24
       AND len(list_filter(emb, lambda e: NOT isfinite(e))) = 0 GROUP BY card_identifier_id),
x AS (SELECT items.id, v, t FROM items JOIN iv USING (id) JOIN tv USING (card_identifier_id)
      WHERE items.id NOT IN (SELECT id FROM stored GROUP BY id HAVING COUNT(*) = 5)),
""" + HEADS_SQL + """
SELECT items.id, f.fold::INTEGER AS fold, COALESCE(stored.logit, zs.z) AS logit, stored.logit IS NULL AND zs.z IS NOT NULL AS filled
FROM items CROSS JOIN range(5) f(fold) LEFT JOIN stored ON stored.id = items.id AND stored.fold = f.fold
LEFT JOIN zs ON zs.id = items.id AND zs.fold = f.fold
"""


def singly_labelled(rows: DataFrame) -> DataFrame:
    """(id, label) of the items whose rows carry just one of the labels 0 and 1; other values are ignored."""
    items = rows.where(is_valid_label("label")).groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("_other"))
    return items.where("label = _other").drop("_other")


def find_label_errors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labels that a run's held-out predictions firmly contradict, one row per run and item: ``label`` and ``p``.

    A label is suspect if the other one is likelier, and at least as likely as it is on average among the items that
    carry it. Items with both labels, and those with several logits in a run, are not judged; a run with one label only
    has no suspects. Writes the training rows without items suspect in any run as ``listings.parquet`` under ``out_dir``
    (default: a fresh folder under the checkpoint folder), for the next training run.
    """
    rows = read_table(spark, tables_dir, "listings").where("split = 'train'")
    items = singly_labelled(rows)
    logits = read_table(spark, tables_dir, "oof_logits").where(is_finite("logit"))
    logits = logits.groupBy("run_id", "id").agg(F.min("logit").alias("logit"), F.max("logit").alias("_other")).where("logit = _other")
    judged = cut_lineage(items.join(logits, "id").select("run_id", "id", "label", sigmoid("logit").alias("p")))

    against = F.when(F.col("label") == 0, F.col("p")).otherwise(1 - F.col("p"))
    usual = judged.groupBy("run_id").agg(F.avg(F.when(F.col("label") == 1, F.col("p"))).alias("one"), F.avg(F.when(F.col("label") == 0, 1 - F.col("p"))).alias("zero"))
    bar = F.when(F.col("label") == 0, F.col("one")).otherwise(F.col("zero"))
    firmly = (F.round(against, 9) > 0.5) & (F.round(against, 9) >= F.round(bar, 9)) & F.col("one").isNotNull() & F.col("zero").isNotNull()
    suspects = cut_lineage(judged.join(usual, "run_id").where(firmly).select("run_id", "id", "label", "p"))
    out_dir = (out_dir or scratch_path(spark, "label-errors")).rstrip("/")
    rows.join(suspects.select("id").distinct(), "id", "left_anti").write.mode("errorifexists").parquet(f"{out_dir}/listings.parquet")
    return suspects


FIND_LABEL_ERRORS_SQL = """
WITH items AS (SELECT id, MIN(label) AS label FROM listings WHERE split = 'train' AND label IN (0.0, 1.0)
               GROUP BY id HAVING COUNT(DISTINCT label) = 1),
z AS (SELECT run_id, id, MIN(logit) AS z FROM oof_logits WHERE isfinite(logit) GROUP BY ALL HAVING COUNT(DISTINCT logit) = 1),
p AS (SELECT run_id, id, label, CASE WHEN z >= 0 THEN 1 / (1 + exp(-z)) ELSE exp(z) / (1 + exp(z)) END AS p FROM items JOIN z USING (id)),
t AS (SELECT run_id, AVG(p) FILTER (WHERE label = 1) AS t1, AVG(1 - p) FILTER (WHERE label = 0) AS t0 FROM p GROUP BY run_id)
SELECT run_id, id, label, p FROM p JOIN t USING (run_id) WHERE t1 IS NOT NULL AND t0 IS NOT NULL AND (
  label = 0 AND round(p, 9) > 0.5 AND round(p, 9) >= round(t1, 9) OR label = 1 AND round(p, 9) < 0.5 AND round(1 - p, 9) >= round(t0, 9))
"""


def calibrate_predictions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per test item: the fold ensemble's ``y_pred``, and ``calibrated``, the share of fitting images at such a score.

    The curve is the non-decreasing function of an item's mean held-out probability that is nearest to the labels,
    linear between the scores seen and constant beyond them. Items with both labels teach nothing; items without a
    usable fold have nulls. Saves the curve as ``curve``, an ``IsotonicRegressionModel``, under ``out_dir`` (default: a
    fresh folder under the checkpoint folder).
    """
    held_out = read_table(spark, tables_dir, "oof_logits").where(is_finite("logit")).distinct()
    scores = held_out.groupBy("id").agg(F.round(F.avg(sigmoid("logit")), 9).alias("y_pred"))
    items = singly_labelled(read_table(spark, tables_dir, "listings").where("split = 'train'")).join(scores, "id")
    seen = items.groupBy("y_pred").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("items"))
    curve = IsotonicRegression(featuresCol="y_pred", weightCol="items", predictionCol="calibrated").fit(seen)
    curve.save(f"{(out_dir or scratch_path(spark, 'calibration')).rstrip('/')}/curve")
    tested = cut_lineage(ensemble(read_table(spark, tables_dir, "test_logits")).select("id", "y_pred"))
    unscored = tested.where("y_pred is null").withColumn("calibrated", F.lit(None).cast("double"))
    return curve.transform(tested.where("y_pred is not null")).unionByName(unscored)

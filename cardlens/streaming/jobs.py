"""Streaming jobs. Each runs its stream over everything available now and returns the resulting current table.

Pass ``output_path`` and ``checkpoint_path`` to run the same job continuously or to resume it: progress and state
live in the checkpoint, results in the change log under the output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions import is_finite
from cardlens.operators.model import mean_probability, score_with_heads
from cardlens.plans.vectors import HEADS_SQL, chosen_heads
from cardlens.session import cut_lineage
from cardlens.sources import photos as ph
from cardlens.sources import vectors as vec
from cardlens.sources.side_features import FEATURES
from cardlens.sources.tables import read_table
from cardlens.streaming.io import current_rows, job_paths, run_to_completion, stream_table

CARD = "card_identifier_id"


# ---------------------------------------------------------------- side features: latest computation per id

def stream_side_features_upsert(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                                checkpoint_path: str | None = None) -> DataFrame:
    """Current side features per id from a stream of computations that may arrive weeks late: no row is dropped
    for lateness, an older computation never replaces a newer one, and a same-time conflict nulls the features.

    The state is a built-in streaming aggregation per id: the maximum of ``(time, fingerprint, values)`` and of
    ``(time, ~fingerprint)``. At the latest time they name the largest and the smallest row fingerprint, which
    differ exactly when two different rows share that time. Null and NaN keep distinct fingerprints.
    """
    out, ckpt = job_paths(spark, "stream_side_features_upsert", output_path, checkpoint_path)
    rows = stream_table(spark, tables_dir, "side_features")
    fp = F.xxhash64(*[F.col(c) for c in FEATURES], *[F.col(c).isNull() for c in FEATURES])
    current = rows.groupBy("id").agg(
        F.max(F.struct(F.col("computed_at").alias("t"), fp.alias("h"), *[F.col(c) for c in FEATURES])).alias("hi"),
        F.max(F.struct(F.col("computed_at").alias("t"), F.bitwise_not(fp).alias("nh"))).alias("lo"),
    )
    run_to_completion(current, out, ckpt)
    final = current_rows(spark, out, ["id"])
    conflict = F.col("hi.h") != F.bitwise_not(F.col("lo.nh"))
    return final.select(
        "id",
        *[F.when(conflict, F.lit(None).cast("float")).otherwise(F.col(f"hi.{c}")).alias(c) for c in FEATURES],
        F.col("hi.t").alias("computed_at"),
    )


# ---------------------------------------------------------------- training progress per run and fold

def stream_fit_progress(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                        checkpoint_path: str | None = None) -> DataFrame:
    """Live progress of training runs from the epoch log stream, per (run, fold): latest epoch, best usable AUC so
    far (earliest epoch on ties), epochs logged again after a restart, and the last log time.

    The state is a built-in streaming aggregation per (run, fold, epoch): its latest row, and the smallest and largest
    row fingerprint, which differ when an epoch was logged again.
    """
    out, ckpt = job_paths(spark, "stream_fit_progress", output_path, checkpoint_path)
    rows = stream_table(spark, tables_dir, "fit_epochs")
    row = F.xxhash64("logged_at", "train_loss", "val_auc")
    usable = F.when(is_finite("val_auc"), F.col("val_auc"))
    epochs = rows.groupBy("run_id", "fold", "epoch").agg(
        F.max(F.struct("logged_at", row.alias("row"), usable.alias("auc"))).alias("last"),
        F.min(row).alias("row_min"),
        F.max(row).alias("row_max"),
    )
    run_to_completion(epochs, out, ckpt)
    auc = F.col("last.auc")
    best = F.max(F.when(auc.isNotNull(), F.struct(auc.alias("auc"), (-F.col("epoch")).alias("earlier"))))
    return current_rows(spark, out, ["run_id", "fold", "epoch"]).groupBy("run_id", "fold").agg(
        F.max("epoch").alias("last_epoch"),
        (-best["earlier"]).alias("best_epoch"),
        best["auc"].alias("best_auc"),
        F.count_if(F.col("row_min") != F.col("row_max")).alias("n_relogged"),
        F.max("last.logged_at").alias("last_logged_at"),
    )


# ---------------------------------------------------------------- hourly throughput by event time

def stream_training_throughput(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                               checkpoint_path: str | None = None) -> DataFrame:
    """Hourly work done per run from the batch log stream, by event time: steps logged (re-runs included), rows,
    row-weighted mean of finite losses and folds active. No watermark, so a late row still lands in its hour."""
    out, ckpt = job_paths(spark, "stream_training_throughput", output_path, checkpoint_path)
    rows = stream_table(spark, tables_dir, "fit_steps")
    ok = is_finite("loss")
    hourly = rows.groupBy("run_id", F.window("logged_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum(F.when(ok, F.col("loss") * F.col("n_rows"))).alias("_num"),
        F.sum(F.when(ok, F.col("n_rows"))).alias("_den"),
        F.collect_set("fold").alias("_folds"),
    ).select(
        "run_id", F.col("w.start").alias("window_start"), "n_steps", "n_rows",
        (F.col("_num") / F.col("_den")).alias("mean_loss"), F.size("_folds").cast("long").alias("n_folds"),
    )
    run_to_completion(hourly, out, ckpt, output_mode="update")
    return current_rows(spark, out, ["run_id", "window_start"])


# ---------------------------------------------------------------- listings without images, as they arrive

def photo_status(photos: DataFrame) -> DataFrame:
    """Per id in the image folder: whether any of its files decodes."""
    return ph.primary_photos(photos).groupBy("id").agg(F.max(F.col("height") > 0).alias("decodable"))


def stream_missing_images(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                          checkpoint_path: str | None = None) -> DataFrame:
    """Listing ids flagged as they arrive when their image is missing or undecodable, with the rows seen so far.
    The image table is a fixed lookup, computed once when the stream starts."""
    out, ckpt = job_paths(spark, "stream_missing_images", output_path, checkpoint_path)
    status = cut_lineage(photo_status(read_table(spark, tables_dir, "photos")))
    rows = stream_table(spark, tables_dir, "listings").where(F.col("id").isNotNull()).select("id")
    flagged = rows.join(status, "id", "left").where(~F.coalesce("decodable", F.lit(False))).withColumn(
        "reason", F.when(F.col("decodable").isNull(), "missing").otherwise("undecodable")
    )
    counts = flagged.groupBy("id", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
    run_to_completion(counts, out, ckpt, output_mode="update")
    return current_rows(spark, out, ["id", "reason"])


# ---------------------------------------------------------------- scoring test listings as they arrive

def stream_score_listings(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                          checkpoint_path: str | None = None) -> DataFrame:
    """Test listing rows scored as they arrive with the five fold heads (vectors and heads are fixed lookups, computed once when the stream starts);
    the current prediction per id is that of its latest-arriving scorable row. Rows without vectors are kept in the
    log with a null prediction, for reporting, and left out of the current table."""
    out, ckpt = job_paths(spark, "stream_score_listings", output_path, checkpoint_path)
    heads = chosen_heads(spark, tables_dir)
    img = cut_lineage(vec.image_vectors(read_table(spark, tables_dir, "image_vectors")))
    txt = cut_lineage(vec.text_vectors(read_table(spark, tables_dir, "text_vectors")))
    rows = stream_table(spark, tables_dir, "listings").where(
        (F.col("split") == "test") & F.col("id").isNotNull()
    ).select("id", CARD, F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index").alias("_place"))
    scored = score_with_heads(rows.join(img, "id", "left").join(txt, CARD, "left"), heads)
    preds = scored.select("id", "_place", mean_probability("z").alias("y_pred"))
    run_to_completion(preds, out, ckpt, output_mode="append")
    log = spark.read.parquet(out).where(F.col("y_pred").isNotNull())
    last = F.max(F.struct("_batch", "_place", "y_pred")).alias("_l")
    return log.groupBy("id").agg(last).select("id", F.col("_l.y_pred").alias("y_pred"))


# ---------------------------------------------------------------- the streams' final results restated in plain SQL

STREAM_SIDE_FEATURES_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT id, computed_at, ocr_density, white_ratio, edge_density, aspect FROM side_features),
t AS (SELECT id, computed_at, COUNT(*) AS n, MIN(ocr_density) AS ocr_density, MIN(white_ratio) AS white_ratio,
             MIN(edge_density) AS edge_density, MIN(aspect) AS aspect FROM d GROUP BY id, computed_at),
l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY computed_at DESC) AS rn FROM t)
SELECT id, CASE WHEN n = 1 THEN ocr_density END AS ocr_density, CASE WHEN n = 1 THEN white_ratio END AS white_ratio,
       CASE WHEN n = 1 THEN edge_density END AS edge_density, CASE WHEN n = 1 THEN aspect END AS aspect, computed_at
FROM l WHERE rn = 1
"""

STREAM_FIT_PROGRESS_SQL = """
WITH d AS (SELECT DISTINCT run_id, fold, epoch, logged_at, train_loss, val_auc FROM fit_epochs),
e AS (SELECT run_id, fold, epoch, arg_max(val_auc, logged_at) AS a, COUNT(*) AS n, MAX(logged_at) AS t
      FROM d GROUP BY ALL),
u AS (SELECT *, CASE WHEN isfinite(a) THEN a END AS auc FROM e),
b AS (SELECT run_id, fold, epoch, auc, ROW_NUMBER() OVER (PARTITION BY run_id, fold ORDER BY auc DESC NULLS LAST, epoch) AS rn
      FROM u)
SELECT u.run_id, u.fold, MAX(u.epoch) AS last_epoch,
       MAX(CASE WHEN b.rn = 1 AND b.auc IS NOT NULL THEN b.epoch END) AS best_epoch,
       MAX(CASE WHEN b.rn = 1 THEN b.auc END) AS best_auc,
       COUNT(*) FILTER (WHERE u.n > 1) AS n_relogged, MAX(u.t) AS last_logged_at
FROM u JOIN b ON u.run_id = b.run_id AND u.fold = b.fold AND u.epoch = b.epoch
GROUP BY u.run_id, u.fold
"""

STREAM_TRAINING_THROUGHPUT_SQL = """
SELECT run_id, date_trunc('hour', logged_at) AS window_start, COUNT(*) AS n_steps, SUM(n_rows)::BIGINT AS n_rows,
       SUM(loss * n_rows) FILTER (WHERE isfinite(loss)) / SUM(n_rows) FILTER (WHERE isfinite(loss)) AS mean_loss,
       COUNT(DISTINCT fold) AS n_folds
FROM fit_steps GROUP BY ALL
"""

STREAM_MISSING_IMAGES_SQL = """
WITH p AS (SELECT id, bool_or(height > 0) AS ok FROM photos WHERE origin LIKE 'file:///data/images/%'
           AND position('/' IN substr(origin, length('file:///data/images/') + 1)) = 0 GROUP BY id)
SELECT l.id, CASE WHEN p.id IS NULL THEN 'missing' ELSE 'undecodable' END AS reason, COUNT(*) AS n_rows
FROM listings l LEFT JOIN p ON l.id = p.id
WHERE l.id IS NOT NULL AND NOT COALESCE(p.ok, false) GROUP BY ALL
"""

STREAM_SCORE_LISTINGS_SQL = """
WITH l AS (SELECT id, card_identifier_id, ROW_NUMBER() OVER () AS rid FROM listings
           WHERE split = 'test' AND id IS NOT NULL),
iv AS (SELECT id, MIN(emb)::DOUBLE[] AS v FROM image_vectors
       WHERE encoder = 'img-vit16-384-v2' AND emb IS NOT NULL AND len(emb) = 24 GROUP BY id),
tv AS (SELECT card_identifier_id, MIN(emb)::DOUBLE[] AS t FROM text_vectors
       WHERE encoder = 'txt-mini12-256-v2' AND emb IS NOT NULL AND len(emb) = 24 GROUP BY card_identifier_id),
x AS (SELECT l.rid, l.id, iv.v, tv.t FROM l JOIN iv ON l.id = iv.id JOIN tv ON l.card_identifier_id = tv.card_identifier_id),
""" + HEADS_SQL + """
, p AS (SELECT rid, id, AVG(CASE WHEN z >= 0 THEN 1.0 / (1.0 + exp(-z)) ELSE exp(z) / (1.0 + exp(z)) END) AS y_pred
        FROM zs GROUP BY rid, id)
SELECT id, arg_max(y_pred, rid) AS y_pred FROM p GROUP BY id
"""

"""Jobs over training logs and saved heads: restarts resolved, best epochs, run scores and checkpoint audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.sources import heads as hw
from cardlens.sources.logs import (
    EPOCH_KEY, best_by_auc, latest_attempt, resolved_epochs, resolved_steps, weighted_loss,
)
from cardlens.sources.tables import read_table

RUN_FOLD = ["run_id", "fold"]


def best_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run, fold): the epoch with the best validation AUC after restarts are resolved, earliest on ties."""
    epochs = resolved_epochs(read_table(spark, tables_dir, "fit_epochs"))
    return best_by_auc(epochs, RUN_FOLD)


LATEST_EPOCHS_SQL = """
WITH e AS (
  SELECT run_id, fold, epoch, arg_max(train_loss, logged_at) AS train_loss,
         CASE WHEN isfinite(arg_max(val_auc, logged_at)) THEN arg_max(val_auc, logged_at) END AS val_auc,
         COUNT(DISTINCT (logged_at, train_loss, val_auc)) AS n_versions
  FROM fit_epochs GROUP BY run_id, fold, epoch)
"""

BEST_EPOCHS_SQL = LATEST_EPOCHS_SQL + """
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, fold ORDER BY val_auc DESC NULLS LAST, epoch) AS rn FROM e)
SELECT run_id, fold, CASE WHEN val_auc IS NOT NULL THEN epoch END AS best_epoch, val_auc FROM r WHERE rn = 1
"""


def cv_score_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: folds present, folds with a usable AUC, mean/min/max of the per-fold best AUC, and epochs run."""
    epochs = resolved_epochs(read_table(spark, tables_dir, "fit_epochs"))
    best = best_by_auc(epochs, RUN_FOLD)
    span = epochs.groupBy("run_id").agg((F.max("epoch") + 1).cast("int").alias("n_epochs"))
    scores = best.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_folds"),
        F.count("val_auc").alias("n_scored"),
        F.avg("val_auc").alias("cv_auc"),
        F.min("val_auc").alias("min_auc"),
        F.max("val_auc").alias("max_auc"),
    )
    return scores.join(span, "run_id").select(
        "run_id", "n_folds", "n_scored", "cv_auc", "min_auc", "max_auc", "n_epochs"
    )


CV_SCORE_BY_RUN_SQL = LATEST_EPOCHS_SQL + """
, b AS (SELECT run_id, fold, MAX(val_auc) AS best FROM e GROUP BY run_id, fold)
SELECT b.run_id, COUNT(*) AS n_folds, COUNT(best) AS n_scored, AVG(best) AS cv_auc, MIN(best) AS min_auc,
       MAX(best) AS max_auc, (SELECT MAX(epoch) + 1 FROM e WHERE e.run_id = b.run_id)::INTEGER AS n_epochs
FROM b GROUP BY b.run_id
"""


def epoch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run, fold, epoch): logged train loss and AUC next to the epoch loss recomputed from batch losses."""
    epochs = resolved_epochs(read_table(spark, tables_dir, "fit_epochs"))
    steps = resolved_steps(read_table(spark, tables_dir, "fit_steps"))
    step_loss = steps.groupBy(*EPOCH_KEY).agg(weighted_loss().alias("step_loss"))
    joined = epochs.join(step_loss, EPOCH_KEY, "full_outer")
    return joined.select(
        *EPOCH_KEY, "train_loss", "val_auc", "step_loss",
        F.coalesce(F.col("n_versions") > 1, F.lit(False)).alias("relogged"),
    )


EPOCH_HISTORY_SQL = LATEST_EPOCHS_SQL + """
, s AS (SELECT run_id, fold, epoch, step, arg_max(loss, logged_at) AS loss, arg_max(n_rows, logged_at) AS n_rows
        FROM fit_steps GROUP BY ALL)
, sl AS (SELECT run_id, fold, epoch,
                SUM(loss * n_rows) FILTER (WHERE isfinite(loss)) / SUM(n_rows) FILTER (WHERE isfinite(loss)) AS step_loss
         FROM s GROUP BY ALL)
SELECT COALESCE(e.run_id, sl.run_id) AS run_id, COALESCE(e.fold, sl.fold) AS fold, COALESCE(e.epoch, sl.epoch) AS epoch,
       e.train_loss, e.val_auc, sl.step_loss, COALESCE(e.n_versions > 1, false) AS relogged
FROM e FULL OUTER JOIN sl ON e.run_id = sl.run_id AND e.fold = sl.fold AND e.epoch = sl.epoch
"""


def resume_training_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run, fold, epoch) of the batch log with restarts resolved: steps, rows, weighted loss, whether the epoch
    was restarted, and when it was last logged."""
    steps = latest_attempt(resolved_steps(read_table(spark, tables_dir, "fit_steps")))
    return steps.groupBy(*EPOCH_KEY).agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        weighted_loss().alias("loss"),
        F.max(F.col("n_versions") > 1).alias("restarted"),
        F.max("logged_at").alias("last_logged_at"),
    )


RESUME_TRAINING_LOG_SQL = """
WITH s AS (SELECT run_id, fold, epoch, step, arg_max(loss, logged_at) AS loss, arg_max(n_rows, logged_at) AS n_rows,
                  MAX(logged_at) AS logged_at, COUNT(DISTINCT (logged_at, n_rows, loss)) AS v
           FROM fit_steps GROUP BY ALL),
a AS (SELECT *, FIRST_VALUE(logged_at) OVER (PARTITION BY run_id, fold, epoch ORDER BY step) AS began FROM s)
SELECT run_id, fold, epoch, COUNT(*) AS n_steps, SUM(n_rows)::BIGINT AS n_rows,
       SUM(loss * n_rows) FILTER (WHERE isfinite(loss)) / SUM(n_rows) FILTER (WHERE isfinite(loss)) AS loss,
       bool_or(v > 1) AS restarted, MAX(logged_at) AS last_logged_at
FROM a WHERE logged_at >= began GROUP BY ALL
"""


def checkpoint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold of the saved heads: saves, the chosen save, whether AUC only rose, completeness and one config."""
    weights = read_table(spark, tables_dir, "head_weights")
    params = list(hw.head_shapes())
    known = F.col("param").isin(params)
    whole = F.coalesce(hw.weights_match_shape(), F.lit(False))
    per_save = weights.groupBy("fold", "epoch").agg(
        F.max("auc").alias("auc"),
        F.countDistinct(F.when(known & whole, F.col("param"))).alias("n_ok"),
        F.count_if(known & ~whole).alias("n_bad"),
    )
    w = Window.partitionBy("fold").orderBy("epoch")
    per_save = per_save.withColumn("_rose", F.coalesce(F.col("auc") > F.lag("auc").over(w), F.lit(True)))
    chosen = hw.chosen_saves(weights)
    configs = weights.groupBy("fold").agg(
        (F.countDistinct("img_encoder", "txt_encoder", "image_size", "max_len") == 1).alias("one_config")
    )
    audit = per_save.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_saves"),
        F.min("_rose").alias("rising"),
        F.min((F.col("n_ok") == len(params)) & (F.col("n_bad") == 0)).alias("complete"),
    )
    return audit.join(chosen, "fold").join(configs, "fold").select(
        "fold", "n_saves", F.col("epoch").alias("best_epoch"), F.col("auc").alias("best_auc"),
        "rising", "complete", "one_config",
    )


CHECKPOINT_AUDIT_SQL = """
WITH p AS (
  SELECT *, COALESCE(len(weights) = list_reduce(shape, lambda a, b: a * b), false) AS ok, param IN (
    'gate.weight', 'gate.bias', 'head.0.weight', 'head.0.bias', 'head.3.weight', 'head.3.bias') AS known
  FROM head_weights
), s AS (
  SELECT fold, epoch, MAX(auc) AS auc, COUNT(DISTINCT param) FILTER (WHERE known AND ok) = 6
         AND COUNT(*) FILTER (WHERE known AND NOT ok) = 0 AS complete
  FROM p GROUP BY fold, epoch
), r AS (
  SELECT *, COALESCE(auc > LAG(auc) OVER (PARTITION BY fold ORDER BY epoch), true) AS rose,
         ROW_NUMBER() OVER (PARTITION BY fold ORDER BY auc DESC, epoch) AS rn FROM s
)
SELECT fold, COUNT(*) AS n_saves, MAX(CASE WHEN rn = 1 THEN epoch END)::INTEGER AS best_epoch,
       MAX(CASE WHEN rn = 1 THEN auc END) AS best_auc, bool_and(rose) AS rising, bool_and(complete) AS complete,
       (SELECT COUNT(DISTINCT (img_encoder, txt_encoder, image_size, max_len)) = 1 FROM head_weights h
        WHERE h.fold = r.fold) AS one_config
FROM r GROUP BY fold
"""


def load_head_weights(spark: SparkSession, tables_dir: str, folds=(0, 1, 2, 3, 4)) -> DataFrame:
    """Each requested fold's best save, checked for the six parameters and their shapes; fails naming the fold."""
    heads = hw.best_heads(read_table(spark, tables_dir, "head_weights"))
    hw.validate_heads(hw.fetch_heads(heads), list(folds))
    return heads.select(
        "fold", "param", "epoch", "auc", "shape", "weights", "img_encoder", "txt_encoder", "image_size", "max_len"
    )


LOAD_HEAD_WEIGHTS_SQL = """
WITH s AS (SELECT fold, epoch, MAX(auc) AS auc FROM head_weights GROUP BY ALL),
c AS (SELECT fold, epoch FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY fold ORDER BY auc DESC, epoch) AS rn FROM s)
      WHERE rn = 1)
SELECT h.fold, h.param, h.epoch, h.auc, h.shape, h.weights, h.img_encoder, h.txt_encoder, h.image_size, h.max_len
FROM head_weights h JOIN c ON h.fold = c.fold AND h.epoch = c.epoch
"""

"""Training logs: resolving restarts in the per-batch and per-epoch logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions import is_finite

EPOCH_KEY = ["run_id", "fold", "epoch"]
STEP_KEY = ["run_id", "fold", "epoch", "step"]


def latest_rows(df: DataFrame, key: list[str], value_cols: list[str], time_col: str = "logged_at") -> DataFrame:
    """Per key, the row with the latest ``time_col`` (a restart's re-log supersedes the earlier attempt).

    Also returns ``n_versions``, the number of distinct rows logged for the key (exact repeats count once). Ties on
    the time are broken by the values themselves so the choice is deterministic.
    """
    distinct = df.select(*key, time_col, *value_cols).distinct()
    latest = F.max(F.struct(F.col(time_col).alias("t"), *[F.col(c) for c in value_cols])).alias("_last")
    return distinct.groupBy(*key).agg(latest, F.count(F.lit(1)).alias("n_versions")).select(
        *key,
        F.col("_last.t").alias(time_col),
        *[F.col(f"_last.{c}").alias(c) for c in value_cols],
        "n_versions",
    )


def resolved_epochs(fit_epochs: DataFrame) -> DataFrame:
    """One row per (run, fold, epoch) from the epoch log: the latest attempt's metrics; NaN AUC becomes null."""
    rows = latest_rows(fit_epochs, EPOCH_KEY, ["train_loss", "val_auc"])
    return rows.withColumn("val_auc", F.when(is_finite("val_auc"), F.col("val_auc")))


def resolved_steps(fit_steps: DataFrame) -> DataFrame:
    """One row per (run, fold, epoch, step) from the batch log: the latest attempt's row."""
    return latest_rows(fit_steps, STEP_KEY, ["n_rows", "loss"])


def latest_attempt(steps: DataFrame) -> DataFrame:
    """The resolved steps that each epoch's latest attempt logged.

    An attempt begins when it logs the epoch's first step. What an earlier one logged further on is superseded, also
    while the new attempt has not come that far yet.
    """
    began = steps.groupBy(*EPOCH_KEY).agg(F.min(F.struct("step", "logged_at"))["logged_at"].alias("_began"))
    return steps.join(began, EPOCH_KEY).where(F.col("logged_at") >= F.col("_began")).drop("_began")


def weighted_loss(loss: str = "loss", n: str = "n_rows") -> F.Column:
    """Row-weighted mean loss over finite losses: ``sum(loss * n) / sum(n)``; null when no loss is finite."""
    ok = is_finite(loss)
    return F.sum(F.when(ok, F.col(loss) * F.col(n))) / F.sum(F.when(ok, F.col(n)))


def best_by_auc(resolved: DataFrame, by: list[str], auc: str = "val_auc", epoch: str = "epoch") -> DataFrame:
    """Per group, the epoch with the highest usable AUC, the earliest on ties; both null when none is usable."""
    best = F.max(F.when(is_finite(auc), F.struct(F.col(auc).alias("a"), (-F.col(epoch)).alias("ne"))))
    return resolved.groupBy(*by).agg(best.alias("_b")).select(
        *by, (-F.col("_b.ne")).cast("int").alias("best_epoch"), F.col("_b.a").alias(auc)
    )

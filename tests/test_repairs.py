"""Backfilled logits and training rows without contradicted labels, as written."""

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegressionModel

from cardlens.plans import repairs


def nearest_rising(x, y):
    """The non-decreasing step values nearest to ``y``, by merging neighbours that fall."""
    blocks = []
    for score in np.unique(x):
        blocks.append([y[x == score].mean(), (x == score).sum(), 1])
        while len(blocks) > 1 and blocks[-2][0] > blocks[-1][0]:
            (a, n, i), (b, m, j) = blocks[-2:]
            blocks[-2:] = [[(a * n + b * m) / (n + m), n + m, i + j]]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_calibration_follows_the_nearest_rising_curve(spark, request, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    got = repairs.calibrate_predictions(spark, folder, str(tmp_path)).toPandas()
    listings = spark.read.parquet(f"{folder}/listings.parquet").where("split = 'train' and label in (0, 1)").select("id", "label").distinct().toPandas()
    listings = listings.groupby("id").filter(lambda rows: len(rows) == 1)
    logits = spark.read.parquet(f"{folder}/oof_logits.parquet").distinct().toPandas()
    logits = logits[np.isfinite(logits["logit"])]
    logits["p"] = np.exp(-np.logaddexp(0, -logits["logit"]))
    items = listings.merge(logits.groupby("id")["p"].mean().round(9).reset_index(), on="id")
    x, y = items["p"].to_numpy(), items["label"].to_numpy()
    curve, known = nearest_rising(x, y), got.dropna()
    assert np.allclose(known["calibrated"], np.interp(known["y_pred"], np.unique(x), curve), atol=1e-6)
    assert got["id"].is_unique and (got["y_pred"].isna() == got["calibrated"].isna()).all()
    assert abs(np.interp(x, np.unique(x), curve).mean() - y.mean()) < 1e-9
    assert IsotonicRegressionModel.load(str(tmp_path / "curve")).getPredictionCol() == "calibrated"


def test_a_second_backfill_changes_nothing(spark, odd_dir, tmp_path):
    first = {(r["id"], r["fold"]): r for r in repairs.backfill_test_logits(spark, odd_dir, out_dir=str(tmp_path)).collect()}
    again = repairs.backfill_test_logits(spark, odd_dir, logits_path=str(tmp_path / "test_logits.parquet")).collect()
    assert any(r["filled"] for r in first.values()) and not any(r["filled"] for r in again)
    assert {(r["id"], r["fold"]): r["logit"] for r in again} == {key: r["logit"] for key, r in first.items()}
    assert spark.read.parquet(str(tmp_path / "open_gaps")).count() == sum(r["logit"] is None for r in first.values())


def test_suspect_items_leave_the_training_rows(spark, mid_dir, tmp_path):
    suspects = {r["id"] for r in repairs.find_label_errors(spark, mid_dir, out_dir=str(tmp_path)).collect()}
    rows = spark.read.parquet(f"{mid_dir}/listings.parquet").where("split = 'train'")
    left = spark.read.parquet(str(tmp_path / "listings.parquet"))
    assert suspects and not suspects & {r["id"] for r in left.select("id").collect()}
    assert left.count() == sum(r["id"] not in suspects for r in rows.select("id").collect())

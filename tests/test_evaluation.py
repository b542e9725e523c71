"""Evaluation of stored logits: BCE, per-card pairwise loss and exact AUC, against SQL and small hand-made tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

GOLDEN = [
    (1, 10, 1.0, 2.0), (2, 10, 0.0, 0.0), (3, 10, 0.0, -1.0), (4, 20, 1.0, 0.0),
    (5, 20, 0.0, 1.0), (6, 30, 1.0, 1.0), (7, 30, 1.0, 3.0), (8, 40, 0.0, -2.0),
]


@pytest.fixture()
def golden(spark):
    df = spark.createDataFrame(GOLDEN, "id long, card_identifier_id long, label double, logit double")
    return df.withColumn("g", F.lit(0))


def test_gradients_agree_with_finite_differences(spark, odd_dir):
    from cardlens.plans.gradients import gradient_check

    rows = gradient_check(spark, odd_dir).collect()
    assert len(rows) == 30 and len({row["n_items"] for row in rows}) == 1
    for row in rows:
        assert abs(row["slope"] - row["numeric_slope"]) < 1e-8 and row["grad_norm"] >= abs(row["slope"])
    assert max(abs(row["slope"]) for row in rows) > 0.01

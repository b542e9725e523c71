"""Model text, tokens, pooling, image geometry, pixels and tensors against hand-checked values."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cardlens.functions.arrays import mean_pool
from cardlens.sources import photos as ph


def test_mean_pool_golden(spark):
    df = spark.createDataFrame(
        [([[1.0, 2.0], [3.0, 4.0], [9.0, 9.0]], [1, 1, 0]), ([[1.0, 2.0], [3.0, 4.0]], [0, 0])],
        "s array<array<float>>, m array<int>",
    )
    got = [list(r[0]) for r in df.select(mean_pool(F.col("s"), F.col("m"))).collect()]
    assert got[0] == pytest.approx([2.0, 3.0])
    assert got[1] == pytest.approx([0.0, 0.0])


def test_rgb_conversion_of_bgr_grey_and_bgra():
    bgr = bytes([1, 2, 3, 4, 5, 6])
    assert ph.to_rgb_array(bgr, 1, 2, 3).ravel().tolist() == [3, 2, 1, 6, 5, 4]
    grey = bytes([9, 8])
    assert ph.to_rgb_array(grey, 2, 1, 1).ravel().tolist() == [9, 9, 9, 8, 8, 8]
    bgra = bytes([1, 2, 3, 255])
    assert ph.to_rgb_array(bgra, 1, 1, 4).ravel().tolist() == [3, 2, 1]


def test_tasks_on_small_photos_are_bounded_by_rows(spark):
    from cardlens.session import spread_for_cpu

    rows = spark.range(0, 3000, 1, 6)
    sizes = spread_for_cpu(rows, 100).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) >= 30 and max(row["count"] for row in sizes) <= 120
    assert spread_for_cpu(rows, 10_000) is rows

"""The gated head: hand-checked fusion, scoring against NumPy, gradients against finite differences, the optimiser
step, and a distributed fit that learns a planted signal."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardlens.operators import model as om


def test_mean_probability_averages_probabilities(spark):
    df = spark.createDataFrame([([0.0, 2.0],)], "z array<double>")
    assert df.select(om.mean_probability("z")).first()[0] == pytest.approx(0.690399, abs=1e-6)

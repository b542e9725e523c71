"""Shared fixtures: one local Spark session and DuckDB views over the dataset folders named by TEST_DATA_DIR."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from cardlens.session import local_session

TABLES = [
    "listings", "photos", "image_vectors", "text_vectors", "side_features", "oof_logits", "test_logits",
    "fit_steps", "fit_epochs", "head_weights",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = local_session("cardlens-tests", cores="4", shuffle_partitions=4)
    yield s


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").value // 1000 if v.tzinfo else v.value // 1000
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, sql: str, tables_dir: str):
    """The Spark result and the SQL result hold the same multiset of rows (doubles to 6 places)."""
    got = spark_df.toPandas()
    want = duck(tables_dir).execute(sql).df()
    cols = list(spark_df.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    a, b = rows_of(got, cols), rows_of(want, cols)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")

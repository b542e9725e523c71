"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardlens.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return the table read back.

    Later steps start from the written files, so a lost executor never recomputes what lies before them. Spark also
    knows the size of a written table, and so broadcasts it in a join only below its own size limit.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

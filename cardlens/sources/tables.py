"""Reading the Parquet tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a dataset folder, read lazily so Catalyst can prune columns and push filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def with_file_position(df: DataFrame, name: str = "file_pos") -> DataFrame:
    """Add the position of each row in its source: file name first, then the row index within the file.

    The position is a struct that sorts in storage order, so "the first row" of a group is well defined and does not
    depend on how Spark splits or reorders the scan.
    """
    return df.withColumn(
        name,
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
    )

"""Listing files as they are delivered: one row per file with its path and bytes, each with its own column order."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUIRED = ["id", "title", "description", "card_identifier_id"]
FIELDS = [*REQUIRED, "label"]
# Texts that stand for a missing value.
MISSING = ["", "NA", "null"]


def file_records(path: str, content: bytes) -> list[dict]:
    """The records of one comma-separated UTF-8 file by column name; fails if a required column is missing."""
    csv.field_size_limit(max(len(content), 1))
    reader = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    header = next(reader, [])
    absent = [name for name in REQUIRED if name not in header]
    if absent:
        raise ValueError(f"{path} lacks the column(s) {', '.join(absent)}")
    return [{"path": path, **dict(zip(header, fields))} for fields in reader if fields]


def delivered_records(files: DataFrame) -> DataFrame:
    """Typed listing rows of all files (``path``, ``content``), with ``path`` and ``reason``.

    ``reason`` is null for a usable record, else ``bad_id`` or ``bad_card``: the id is missing or no integer. The split
    is the start of the file's name. Missing texts and a label that can't be read are null; other text stays as it is.
    """
    text_schema = pa.schema([(name, pa.string()) for name in ["path", *FIELDS]])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(column.to_pylist() for column in batch.columns)):
                yield pa.RecordBatch.from_pylist(file_records(path, content), text_schema)

    records = files.select("path", "content").mapInArrow(parse, ", ".join(f"{name} string" for name in text_schema.names))

    def value(name: str) -> F.Column:
        return F.when(~F.col(name).isin(MISSING), F.col(name))

    typed = records.select(
        value("id").try_cast("bigint").alias("id"),
        value("title").alias("title"),
        value("description").alias("description"),
        value("card_identifier_id").try_cast("bigint").alias("card_identifier_id"),
        value("label").try_cast("double").alias("label"),
        F.regexp_extract("path", r"(?:^|/)(train|test)[^/]*$", 1).alias("split"),
        "path",
    )
    reason = F.when(F.col("id").isNull(), "bad_id").when(F.col("card_identifier_id").isNull(), "bad_card")
    return typed.withColumn("reason", reason)

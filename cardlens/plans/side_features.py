"""Jobs over image side features: the packed model input and the current table of computations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.session import scratch_path
from cardlens.sources.side_features import FEATURES, empty_current, latest_features, upsert_current
from cardlens.sources.tables import read_table


def read_image_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id: the latest computation packed as ``float[4]`` in model order (null and NaN kept in place).

    An id whose latest time holds two different rows is ambiguous; it is left out and listed by
    ``ambiguous_feature_ids``.
    """
    latest = latest_features(read_table(spark, tables_dir, "side_features"))
    return latest.where(F.col("n_rows_at_time") == 1).select(
        "id", F.array(*[F.col(c) for c in FEATURES]).cast("array<float>").alias("features"), "computed_at"
    )


def ambiguous_feature_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose latest computation time carries two or more different feature rows, so no single current row
    exists; their current features are null until a newer computation arrives."""
    latest = latest_features(read_table(spark, tables_dir, "side_features"))
    return latest.where(F.col("n_rows_at_time") > 1).select("id", "computed_at", "n_rows_at_time")


LATEST_SIDE_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT id, computed_at, ocr_density, white_ratio, edge_density, aspect FROM side_features),
t AS (SELECT id, computed_at, COUNT(*) AS n, MIN(ocr_density) AS ocr_density, MIN(white_ratio) AS white_ratio,
             MIN(edge_density) AS edge_density, MIN(aspect) AS aspect
      FROM d GROUP BY id, computed_at),
l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY computed_at DESC) AS rn,
             COUNT(*) OVER (PARTITION BY id) AS n_versions FROM t)
"""

AMBIGUOUS_FEATURE_IDS_SQL = LATEST_SIDE_FEATURES_SQL + """
SELECT id, computed_at, n AS n_rows_at_time FROM l WHERE rn = 1 AND n > 1
"""

READ_IMAGE_FEATURES_SQL = LATEST_SIDE_FEATURES_SQL + """
SELECT id, [ocr_density, white_ratio, edge_density, aspect]::FLOAT[] AS features, computed_at
FROM l WHERE rn = 1 AND n = 1
"""


def side_features_current(spark: SparkSession, tables_dir: str, current_path: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """The current side-feature table after merging the computations in ``side_features``: latest computation per id,
    features null on a same-time conflict, and the number of distinct computation times.

    ``current_path`` is the ``current`` table that an earlier run wrote (default: start from nothing). The merged table
    is written as ``current`` under ``out_dir`` (default: a fresh folder under the checkpoint folder), so the next run
    reads new computations only. Late, repeated and reordered computations give the same table.
    """
    before = spark.read.parquet(current_path) if current_path else empty_current(spark)
    merged = upsert_current(before, read_table(spark, tables_dir, "side_features"))
    path = f"{(out_dir or scratch_path(spark, 'side-features')).rstrip('/')}/current"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(
        "id", *FEATURES, "computed_at", F.size("versions").cast("long").alias("n_versions")
    )


SIDE_FEATURES_CURRENT_SQL = LATEST_SIDE_FEATURES_SQL + """
SELECT id, CASE WHEN n = 1 THEN ocr_density END AS ocr_density, CASE WHEN n = 1 THEN white_ratio END AS white_ratio,
       CASE WHEN n = 1 THEN edge_density END AS edge_density, CASE WHEN n = 1 THEN aspect END AS aspect,
       computed_at, n_versions
FROM l WHERE rn = 1
"""

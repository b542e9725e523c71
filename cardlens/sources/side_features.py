"""Image side features (text density, white ratio, edge density, aspect), recomputed now and then; latest wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The four side features, in the order a model reads them.
FEATURES = ["ocr_density", "white_ratio", "edge_density", "aspect"]


def latest_features(side_features: DataFrame) -> DataFrame:
    """Per id: the latest computation's features and time, how many distinct rows share that time, and how many
    distinct computation times were seen. Exact repeats count once; NaN and null compare equal to themselves."""
    distinct = side_features.select("id", "computed_at", *FEATURES).distinct()
    per_time = distinct.groupBy("id", "computed_at").agg(
        F.count(F.lit(1)).alias("n_rows_at_time"),
        F.first(F.struct(*FEATURES)).alias("f"),
    )
    return per_time.groupBy("id").agg(
        F.max(F.struct("computed_at", "n_rows_at_time", "f")).alias("_last"),
        F.count(F.lit(1)).alias("n_versions"),
    ).select(
        "id",
        F.col("_last.computed_at").alias("computed_at"),
        F.col("_last.n_rows_at_time").alias("n_rows_at_time"),
        *[F.col(f"_last.f.{c}").alias(c) for c in FEATURES],
        "n_versions",
    )


def upsert_current(current: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge newly arrived computations into a current table (at first ``empty_current``).

    Kept per id: the newer computation; an older (late) arrival never replaces it; a different row at the same time
    nulls the features. Replaying rows already merged changes nothing, because the merge is a max over distinct
    rows. The current table must keep ``versions`` (the distinct times seen) for replays to leave counts alone.
    """
    def as_state(df: DataFrame, conflict) -> DataFrame:
        return df.select("id", "computed_at", *FEATURES, conflict.alias("conflict"), "versions")

    old = as_state(current, F.col("conflict"))
    new = arrivals.select("id", "computed_at", *FEATURES).distinct().withColumn(
        "versions", F.array(F.col("computed_at"))
    )
    new = as_state(new, F.lit(False))
    both = old.unionByName(new)
    per_time = both.groupBy("id", "computed_at").agg(
        F.countDistinct(F.struct(*FEATURES)).alias("_n"),
        F.max("conflict").alias("_c"),
        F.first(F.struct(*FEATURES)).alias("f"),
        F.array_distinct(F.flatten(F.collect_list("versions"))).alias("v"),
    )
    merged = per_time.groupBy("id").agg(
        F.max(F.struct("computed_at", "_n", "_c", "f")).alias("_last"),
        F.array_distinct(F.flatten(F.collect_list("v"))).alias("versions"),
    )
    conflict = (F.col("_last._n") > 1) | F.col("_last._c")
    return merged.select(
        "id",
        F.col("_last.computed_at").alias("computed_at"),
        *[F.when(conflict, F.lit(None).cast("float")).otherwise(F.col(f"_last.f.{c}")).alias(c) for c in FEATURES],
        conflict.alias("conflict"),
        "versions",
    )


def empty_current(spark) -> DataFrame:
    """An empty current table to start ``upsert_current`` from."""
    schema = "id bigint, computed_at timestamp, " + ", ".join(f"{c} float" for c in FEATURES) + \
        ", conflict boolean, versions array<timestamp>"
    return spark.createDataFrame([], schema)

"""Stream sources and idempotent sinks.

Sinks write each micro-batch under its own ``batch=<id>`` folder with overwrite semantics, so a batch replayed after
a failure replaces its earlier attempt instead of adding to it; together with the query's checkpoint this gives
exactly-once results. ``current_rows`` reads such a change log back as a current table: per key, the row of the
latest batch (and, within a batch, the latest arrival).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.session import scratch_path
from cardlens.sources.tables import table_path

BATCH_COL = "_batch"


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 100) -> DataFrame:
    """A table of a dataset folder as a stream of its files, oldest first, at most ``max_files_per_trigger`` a batch.

    File-stream sources watch a folder or a glob. The table's own path may be a single file, so it is watched through a
    glob that matches this path alone.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(f"{path[:-1]}[{path[-1]}]")
    )


def change_log_writer(path: str):
    """A ``foreachBatch`` function appending each micro-batch's rows, tagged with the batch id, idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{path}/{BATCH_COL}={batch_id}"
        )

    return write


def run_to_completion(stream: DataFrame, sink_path: str, checkpoint_path: str, output_mode: str = "update") -> None:
    """Process everything available now into the change log at ``sink_path``, keeping progress and state in
    ``checkpoint_path`` so a restart resumes without skipping or repeating input."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(change_log_writer(sink_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def current_rows(spark: SparkSession, sink_path: str, key: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Per key, the last written row: highest batch id, then highest ``order`` columns within the batch."""
    log = spark.read.parquet(sink_path)
    cols = [c for c in log.columns if c not in (*key, BATCH_COL)]
    last = F.max(F.struct(F.col(BATCH_COL), *[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in cols]))
    return log.groupBy(*key).agg(last.alias("_last")).select(
        *key, *[F.col(f"_last._v_{c}").alias(c) for c in cols if c not in order]
    )


def job_paths(spark: SparkSession, name: str, output_path: str | None, checkpoint_path: str | None) -> tuple[str, str]:
    """Output and checkpoint locations: as given, or fresh folders under the shared checkpoint root."""
    base = scratch_path(spark, name)
    return output_path or f"{base}/output", checkpoint_path or f"{base}/checkpoint"

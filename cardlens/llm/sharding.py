"""Shuffled training shards by a two-pass external shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.session import scratch_path

BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """Shard whose seeded hash with the key is highest.

    A further shard takes the keys for which its own hash is highest, and moves no other key.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(shard), key), F.lit(shard).alias("shard")) for shard in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def _shuffled(seed: int, order: list[str]):
    """Fisher-Yates shuffle of one bucket, from an order that doesn't depend on how its rows arrived."""

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        shard, bucket, start = (table.column(name)[0].as_py() for name in ("shard", "_bucket", "_start"))
        place = table.select(order).append_column("_row", pa.array(range(len(table)))).sort_by(
            [(name, "ascending") for name in order]
        )["_row"].to_numpy().copy()
        draw = np.random.default_rng([seed, shard, bucket])
        for last in range(len(place) - 1, 0, -1):
            other = draw.integers(0, last + 1)
            place[last], place[other] = place[other], place[last]
        slots = np.empty(len(place), np.int64)
        slots[place] = np.arange(start, start + len(place))
        yield from table.drop_columns(["_bucket", "_start"]).append_column("slot", pa.array(slots)).to_batches()

    return shuffle


def shuffled_shards(
    docs: DataFrame, shards: int = 8, seed: int = 0, bucket_bytes: int = BUCKET_BYTES, out_dir: str | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Write ``docs`` into shuffled shards and return them as read back, with ``shard`` and ``slot``.

    The first pass scatters rows by seeded hashes into shards, and within a shard into buckets that hold about
    ``bucket_bytes`` of text. The second shuffles each bucket in memory and writes the rows in order of ``slot``, their
    gapless position in the shard. The id and the number of shards decide the shard, so adding a shard moves rows only
    into it. A run with the same seed and rows gives the same shards and slots.

    Files go to ``out_dir``, one folder a shard, or to a new folder under the shared checkpoint folder. Columns named
    ``shard`` or ``slot`` are replaced. Null ids and texts are values like others. Rows that repeat an id share a
    shard and spread over its buckets by their text. An empty table gives an empty one.
    """
    docs = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), id_col, F.crc32(text_col)), F.lit(buckets)) if buckets > 1 else F.lit(0).cast("long")
    placed = docs.withColumn("shard", shard_of(F.col(id_col), shards, seed)).withColumn("_bucket", bucket)
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_bucket").agg(F.count("*").alias("_rows"))
    starts = starts.select("shard", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    placed = placed.join(starts, ["shard", "_bucket"])
    order = [id_col, "_crc"]
    placed = placed.withColumn("_crc", F.crc32(text_col))
    schema = placed.drop("_bucket", "_start").withColumn("slot", F.lit(0).cast("long")).schema
    mixed = placed.groupBy("shard", "_bucket").applyInArrow(_shuffled(seed, order), schema).drop("_crc")
    path = out_dir or scratch_path(docs.sparkSession, "shards")
    mixed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(mixed.schema).parquet(path)

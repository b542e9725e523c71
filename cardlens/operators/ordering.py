"""Ordered work without a single-task window: running totals, dense positions, shuffles and batches.

A window with no ``partitionBy`` (or one partitioned by a handful of folds) runs in one task. The helpers here split
each group into value ranges first:

1. approximate per-group quantiles of the order key give ``n_buckets - 1`` boundaries (one partial aggregation);
2. every row gets the number of boundaries below its key, a bucket that is monotone in the key, so equal keys always
   share a bucket and the result stays exact whatever the quantile error;
3. per-bucket totals are tiny (groups x buckets rows); a window over them gives each bucket's starting offset;
4. the offsets are joined back and a window partitioned by ``(group, bucket)`` finishes the job in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.session import cut_lineage

DEFAULT_BUCKETS = 64


def _bucketed(df: DataFrame, group_cols: Sequence[str], order_col: str, n_buckets: int) -> DataFrame:
    """Attach ``_bucket``, a range bucket of ``order_col`` within each group (monotone in the key)."""
    if n_buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    probs = F.array(*[F.lit(i / n_buckets) for i in range(1, n_buckets)])
    q = F.percentile_approx(order_col, probs, 10 * n_buckets).alias("_bounds")
    if group_cols:
        # approximate quantiles depend on the order rows arrive in, so all who read the buckets must share one result
        joined = df.join(cut_lineage(df.groupBy(*group_cols).agg(q)), list(group_cols), "inner")
    else:
        # one group: the n_buckets - 1 boundaries are a bounded literal, no join needed
        values = df.agg(q).first()[0] or []
        joined = df.withColumn("_bounds", F.array(*[F.lit(v) for v in values]) if values else F.array())
    bucket = F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(order_col)))
    return joined.withColumn("_bucket", bucket).drop("_bounds")


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    n_buckets: int = DEFAULT_BUCKETS,
    suffix: str = "_before",
) -> DataFrame:
    """For every row, the sum of each ``sum_cols`` over the rows of its group with a strictly smaller ``order_col``.

    Rows with equal keys get the same value (the frame ends before the first tie), which is what rank statistics
    such as AUC need. ``order_col`` must be non-null and sortable; the result is exact.
    """
    group_cols = list(group_cols)
    b = _bucketed(df, group_cols, order_col, n_buckets)
    totals = b.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(c) for c in sum_cols])
    w_bucket = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(c).over(w_bucket), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    within = b.join(offsets, [*group_cols, "_bucket"], "inner")
    w_in = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = within
    for c in sum_cols:
        # inclusive running sum minus the rows that tie with the current one gives "strictly before"
        tie = F.sum(c).over(Window.partitionBy(*group_cols, "_bucket", order_col))
        out = out.withColumn(f"{c}{suffix}", F.col(f"_off_{c}") + F.sum(c).over(w_in) - tie)
    return out.drop("_bucket", *[f"_off_{c}" for c in sum_cols])


def sums_before(df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str], suffix: str = "_before") -> DataFrame:
    """``running_sums`` for any number of groups of any size, whose ranges follow the data.

    ``df`` has each (group, ``order_col``) once. Spark samples split points for its range partitions, so a large group
    spreads over many of them and small ones share one. The ranges are kept in the checkpoint folder, since a second
    sampling could cut elsewhere; then each group's ranges get the sums of those before them.
    """
    group_cols = list(group_cols)
    ranged = cut_lineage(df.repartitionByRange(*group_cols, order_col).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*group_cols, "_range").agg(*[F.sum(c).alias(c) for c in sum_cols])
    starts = totals.select(*group_cols, "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_start_{c}") for c in sum_cols])
    lower = Window.partitionBy(*group_cols, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    before = [(F.col(f"_start_{c}") + F.coalesce(F.sum(c).over(lower), F.lit(0))).alias(f"{c}{suffix}") for c in sum_cols]
    return ranged.join(starts, [*group_cols, "_range"]).select(*df.columns, *before)


def dense_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    key: Column,
    tiebreak: Sequence[str] = (),
    n_buckets: int = DEFAULT_BUCKETS,
    name: str = "row_pos",
    bucket: Column | None = None,
) -> DataFrame:
    """Number the rows of each group ``0..n-1`` in ``(key, *tiebreak)`` order, in parallel.

    ``bucket``, an expression over ``_key`` (the key) that never falls as the key rises, replaces the quantile ranges
    where the spread of the keys is known.

    Rows that are identical in the key and every tie-break column are indistinguishable, so they are counted once,
    given a block of consecutive positions and expanded again; a group with one hot repeated row therefore never
    lands in a single window partition.
    """
    group_cols = list(group_cols)
    keyed = df.withColumn("_key", key)
    cols = [*group_cols, "_key", *tiebreak]
    rest = [c for c in df.columns if c not in cols]
    # identical rows (all columns equal) collapse to one row with a count
    counted = keyed.groupBy(*cols, *rest).agg(F.count(F.lit(1)).alias("_n"))
    if bucket is None:
        b = _bucketed(counted, group_cols, "_key", n_buckets)
    else:
        b = counted.withColumn("_bucket", bucket)
    totals = b.groupBy(*group_cols, "_bucket").agg(F.sum("_n").alias("_bn"))
    w_bucket = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_bucket", F.coalesce(F.sum("_bn").over(w_bucket), F.lit(0)).alias("_off"))
    within = b.join(offsets, [*group_cols, "_bucket"], "inner")
    order = ["_key", *tiebreak, *rest]
    w_in = Window.partitionBy(*group_cols, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_off") + F.coalesce(F.sum("_n").over(w_in), F.lit(0))
    placed = within.withColumn("_start", start)
    expanded = placed.withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)))
    return expanded.withColumn(name, F.col("_start") + F.col("_i")).drop(
        "_key", "_n", "_bucket", "_off", "_start", "_i"
    )


def shuffle_key(seed: int, cols: Sequence[str]) -> Column:
    """A repeatable pseudo-random 64-bit sort key from the seed and the row's content (independent of partitioning)."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def hash_range(spark: SparkSession) -> Column:
    """Range bucket of an evenly spread 64-bit ``_key``: its top bits, four to eight buckets a shuffle partition."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return F.shiftright("_key", 64 - (4 * partitions).bit_length())


def shuffle_rows(df: DataFrame, seed: int = 42, name: str = "row_pos", keep: Sequence[str] | None = None) -> DataFrame:
    """A repeatable permutation of all rows as a dense position ``0..n-1``.

    The order is a hash of the seed and each row's content, ties broken by the kept columns, so the same seed and
    rows give the same positions whatever the partitioning or file order, and another seed gives another order. Only
    the columns to ``keep`` (default: all) and the hash cross a shuffle.
    """
    keep = list(keep or df.columns)
    keyed = df.select(*keep, shuffle_key(seed, df.columns).alias("_key"))
    return dense_positions(keyed, [], F.col("_key"), tiebreak=keep, name=name, bucket=hash_range(df.sparkSession))


def assign_batches(
    df: DataFrame,
    batch_size: int,
    epochs: Sequence[int],
    seed: int = 42,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Cut the rows into fixed-size batches per epoch, reshuffled each epoch, keeping the short last batch.

    Returns the columns to ``keep`` (default: all) with ``epoch`` and ``batch_id``: per epoch the rows get a
    permutation that depends on the seed and the epoch, and ``batch_id = position div batch_size``. One output row per
    (input row, epoch).
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    keep = list(keep or df.columns)
    hashed = df.select(*keep, F.xxhash64(*df.columns).alias("_content"))
    per_epoch = hashed.withColumn("epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs])))
    keyed = per_epoch.withColumn("_key", shuffle_key(seed, ["epoch", "_content"])).drop("_content")
    placed = dense_positions(
        keyed, ["epoch"], F.col("_key"), tiebreak=keep, name="_pos", bucket=hash_range(df.sparkSession)
    )
    return placed.withColumn("batch_id", F.floor(F.col("_pos") / F.lit(batch_size)).cast("long")).drop("_pos")

"""Session helpers: where to cut lineage and how a local session for tests is built."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Rows whose pixels one task turns into model tensors: a minute's work or so at 384 pixels, however small the files are.
PIXEL_ROWS_PER_TASK = 10_000
# Rows after which a Parquet writer first compares a page with its size limit.
PAGE_CHECK_CONF = "parquet.page.size.row.check.min"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. Jobs that must survive executor loss write there, never to a
    machine-local temporary folder. A local-mode session without the setting gets a fresh folder on its machine;
    on a cluster a missing setting raises, because a machine-local fallback would not be reachable by executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # a local session runs on one machine, where a fresh local folder is reachable by every task
        import tempfile

        root = tempfile.mkdtemp(prefix="cardlens-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for one job's intermediate table."""
    return f"{checkpoint_root(spark)}/cardlens/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder, so a lost executor recomputes from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def local_session(app: str = "cardlens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with AQE on and the web UI off, for tests and single-machine runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not (spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()):
        import tempfile

        spark.conf.set(CHECKPOINT_CONF, tempfile.mkdtemp(prefix="cardlens-ckpt-"))
    return spark


def one_blas_thread_per_task(spark: SparkSession) -> None:
    """Make Python workers run NumPy's BLAS single-threaded.

    Each task already owns one core; a multithreaded BLAS inside every concurrent task oversubscribes the machine and
    makes the small matrix products of image and head code many times slower. The variables travel with every Python
    function Spark ships from now on.
    """
    env = spark.sparkContext.environment
    for var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        env.setdefault(var, "1")


def end_parquet_pages_on_time(spark: SparkSession) -> None:
    """Make Parquet writers of this session compare a page with its size limit from the first row on.

    By default they first do so after 100 rows. Of 384-pixel tensors that is a page of 177 MB instead of 1 MB, which each
    writing task holds several times. The setting changes no values, and one made by the caller stays.
    """
    if spark.conf.get(PAGE_CHECK_CONF, None) is None:
        spark.conf.set(PAGE_CHECK_CONF, "1")


def spread_for_cpu(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Give CPU-heavy work on each row (pixels, model heads) a partition per core at least.

    A table large enough to be read in as many splits stays as it is, so its bytes never cross the network; only a small
    one is dealt anew. Splits are cut by bytes, so a split of small rows may hold very many: with ``rows_per_task`` the
    rows are counted first, and dealt anew if there are more for each split. ``df`` should be a plain scan, as its splits
    are counted. Streams stay as they are.
    """
    if df.isStreaming:
        return df
    wanted = df.sparkSession.sparkContext.defaultParallelism
    if rows_per_task:
        wanted = max(wanted, -(-df.count() // rows_per_task))
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(max(wanted, work_partitions(df.sparkSession)))


def work_partitions(spark: SparkSession) -> int:
    """Partition count for CPU-heavy stages: at least one per core and never fewer than the shuffle setting.

    Used with an explicit ``repartition(n, key)``, which adaptive execution does not coalesce, so a stage whose input
    bytes are small but whose per-row work is large (pixels to tensors) still spreads over every core.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)

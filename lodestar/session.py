"""Session helpers: building a session, the shared work folder and lineage cuts.

Iterative jobs (PageRank, connected components, k-means, ALS) cut their plans
every round.  They do so with reliable checkpoints or written tables inside the
folder the cluster names in ``spark.checkpoint.dir``; that folder must be on
shared storage so a lost executor does not lose a round.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar import fs

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "lodestar", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Session with the settings every job here assumes: UTC, AQE and skew-join splitting on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    work_root(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting gets a fresh temporary folder, so tests can run anywhere; a cluster
    session without it is an error because a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="lodestar-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared work root."""
    return f"{work_root(spark)}/lodestar/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint and return the short-lineage copy.

    The rows are cached (memory, spilling to disk) while the checkpoint is
    written, so the plan runs once instead of once for the action and again
    for the checkpoint files.
    """
    work_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist(blocking=False)


def count_at_most(df: DataFrame, bound: int) -> int:
    """Row count of ``df`` if it is at most ``bound``, else ``bound + 1`` (reads no more than needed)."""
    return df.limit(bound + 1).count()


def checked_small(df: DataFrame, bound: int, what: str) -> DataFrame:
    """Return ``df`` marked for broadcast after proving it has at most ``bound`` rows.

    Raises ``ValueError`` beyond the bound.
    """
    if count_at_most(df, bound) > bound:
        raise ValueError(f"{what} has more than {bound} rows")
    return F.broadcast(df)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet under the shared work root and read it back: one job, a short
    lineage, and a copy that survives the loss of any executor.  Partitioning is not kept;
    use :func:`bucketed` where later joins rely on it."""
    return WorkTable(df, name).rows


class WorkTable:
    """A table written like by :func:`materialize` that a loop replaces by the next round's.

    With ``key`` it is hashed by that column into ``partitions``, as by :func:`bucketed`.
    """

    def __init__(self, df: DataFrame, name: str, key: str | None = None, partitions: int | None = None):
        self.path, self.key, self.partitions = new_work_dir(df.sparkSession, name), key, partitions
        if key:
            self.rows = _write_buckets(df, key, partitions or _shuffle_partitions(df), self.path)
        else:
            df.write.parquet(self.path)
            self.rows = df.sparkSession.read.parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Write ``df``, which may read this table, and delete the files that it takes the place of."""
        old, name = self.path, self.path.rsplit("/", 1)[1].rsplit("-", 1)[0]
        self.__init__(df, name, self.key, self.partitions)
        fs.delete(df.sparkSession, old)

    def delete(self) -> None:
        """Delete the files, once nothing reads them any more."""
        fs.delete(self.rows.sparkSession, self.path)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _write_buckets(df: DataFrame, key: str, n: int, path: str) -> DataFrame:
    """The table's name is only needed to say how it is partitioned and is dropped again; the files stay."""
    spark, name = df.sparkSession, "lodestar_" + path.rsplit("-", 1)[1]
    df.write.bucketBy(n, key).option("path", path).format("parquet").saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def bucketed(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` once, hashed by ``key``, so that later joins and groupings on ``key`` read it without a shuffle.

    Partitioning survives neither a checkpoint nor a plain Parquet copy; a bucketed table records it.
    """
    n = partitions or _shuffle_partitions(df)
    return _write_buckets(df.repartition(n, key), key, n, new_work_dir(df.sparkSession, "bucketed"))

"""Session helpers: a configured session and shared scratch folders.

Jobs that cut lineage or need somewhere to write intermediate tables use the folder
named by ``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "loomstat",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution on, stream state kept in RocksDB (off the
    JVM heap, checkpointed incrementally) and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is
    set, a local session gets a new temporary folder; any other master must configure one.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not root and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="loomstat-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/loomstat/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, spark: SparkSession, name: str):
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    This cuts the lineage (a lost executor recomputes from the written table, not from the
    sources) and gives later steps exact statistics for planning.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath)


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

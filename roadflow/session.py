"""Session helpers: sensible settings for the reshape and lineage cuts.

The wide count rows carry 96 reading columns plus keys.  Spark turns off the
vectorized Parquet reader and whole-stage code generation for plans wider
than ``spark.sql.codegen.maxFields`` (100 by default), so :func:`tune` raises
that limit for the session that runs these jobs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WIDE_ROW_FIELDS = 256
OPEN_FILES = 64  # so many dates a task writes side by side; beyond that it sorts its rows by date first
SCAN_BYTES = 16 << 20  # stored bytes a task reads; sums of count lines take some fifteen times as much memory
MERGE_BYTES = 4 << 20  # stored bytes of the count lines whose sums one task merges, at most


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on; returns the session."""
    spark.conf.set("spark.sql.codegen.maxFields", str(WIDE_ROW_FIELDS))
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(SCAN_BYTES))
    spark.conf.set("spark.sql.files.openCostInBytes", str(SCAN_BYTES // 32))  # a task still reads up to 32 small files
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def tune_merging(spark: SparkSession, path: str) -> None:
    """Let shuffles have more partitions for a larger table at ``path``, at least the session's number.

    Spark joins small partitions but never splits one for an aggregate, so with
    a fixed number the memory of each merging task would grow with the table.
    """
    table = spark._jvm.org.apache.hadoop.fs.Path(path)
    size = table.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(table).getLength()
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(max(least, -(-size // MERGE_BYTES))))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run what the block executes with another value of a runtime setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def build_session(
    master: str = "local[*]",
    app_name: str = "roadflow",
    shuffle_partitions: int = 8,
    driver_memory: str = "12g",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings used by the jobs.

    ``driver_memory`` matters in local mode, where the driver runs every task.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.maxFields", str(WIDE_ROW_FIELDS))
        .config("spark.sql.adaptive.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return tune(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data that the cluster names.

    Only where the session names none (a local run or a test) a new temporary
    folder of this machine is set and used.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadflow-checkpoints-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


_made: set[str] = set()


def new_scratch(spark: SparkSession) -> str:
    """Create a folder in the shared checkpoint folder that goes when the application ends."""
    folder = f"{checkpoint_dir(spark)}/roadflow-frames/{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    _made.add(folder)
    return folder


def drop_scratch(spark: SparkSession, folder: str) -> None:
    """Remove a folder made by :func:`new_scratch` in this run; any other path is refused."""
    if folder not in _made:
        raise ValueError(f"not a scratch folder of this run: {folder}")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _made.discard(folder)


def cut_lineage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch storage and read it back.

    The result depends only on the written files, which survive the loss of an
    executor.  One columnar write is cheaper than an RDD checkpoint, which
    computes the frame twice and stores serialized rows.  The files go when
    the application ends, or earlier when the caller passes a ``folder`` of
    :func:`new_scratch` and drops it.
    """
    spark = df.sparkSession
    path = f"{folder or new_scratch(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

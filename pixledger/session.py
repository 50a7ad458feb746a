"""Session helpers: a sensible local session, the shared folder for written tables, checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "pixledger") -> SparkSession:
    """A local session for development and tests; clusters bring their own session."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Landed images are small; many of them should share one scan task.
        .config("spark.sql.files.openCostInBytes", str(64 * 1024))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    It is ``spark.checkpoint.dir`` when the session names one, else the checkpoint folder already
    set on the context. A local session without either gets a fresh folder of its own; a cluster
    session without one is an error, because a folder on one machine is not visible elsewhere.
    The context's checkpoint folder is set to the result when it has none.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if conf:
        folder = conf
    elif current.isDefined():
        return str(current.get()).rstrip("/")
    elif spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="pixledger-")
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running catalogue jobs")
    if not current.isDefined():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes tables like ``materialize``; they are deleted when the block ends.

    Results that are read after the block must have been written by ``materialize`` inside it.
    """
    folders = []

    def write(df: DataFrame) -> DataFrame:
        folders.append(new_work_dir(spark, "scratch"))
        df.write.parquet(folders[-1])
        return spark.read.schema(df.schema).parquet(folders[-1])

    try:
        yield write
    finally:
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used where several branches of a plan need the same narrow table: they then read the written
    rows instead of each recomputing the upstream scans, and read only the columns they use. The
    write runs the upstream plan exactly once, and the written table survives the loss of any
    executor, unlike a cached or locally checkpointed copy. ``compression`` names another codec than the
    session's: ``zstd`` halves the room of hexadecimal hashes.
    """
    path = new_work_dir(df.sparkSession, "table")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Storage locations shared by the jobs of one Spark application.

Jobs that write tables (the master, the warehouse, saved models) write them
below the folder the cluster names in ``spark.checkpoint.dir``. That folder
must be on storage every executor can reach. Only a local-mode session
without the setting gets a private folder, which keeps tests self-contained.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "reachable by every executor")
        root = tempfile.mkdtemp(prefix="lotwise-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, unique within the application."""
    app = spark.sparkContext.applicationId
    return f"{scratch_root(spark)}/lotwise/{app}/{name}-{uuid.uuid4().hex[:12]}"


def stable_folder(spark: SparkSession, name: str, key: str) -> str:
    """A folder that is the same for the same key within one application."""
    app = spark.sparkContext.applicationId
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{scratch_root(spark)}/lotwise/{app}/{name}-{digest}"


def kept_folder(spark: SparkSession, name: str, key: str) -> str:
    """A folder that is the same for the same key in every application with the same ``spark.checkpoint.dir``."""
    return f"{scratch_root(spark)}/lotwise/kept/{name}-{hashlib.sha1(key.encode('utf-8')).hexdigest()[:16]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; a storage that can't be asked raises instead of answering no."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Run wide projections as many small methods instead of one large one, unless the session sets a limit.

    The JVM interprets methods above 8,000 bytes instead of compiling them, which
    takes a row of many parsed columns about twice the time.
    """
    if spark.conf.get(_METHOD_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(_METHOD_LIMIT, "8000")
    try:
        yield
    finally:
        spark.conf.unset(_METHOD_LIMIT)


# Lookup tables up to this many rows are shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows, else unchanged.

    Counting stops at ``limit + 1`` rows. Joining a large table to a small
    lookup this way never shuffles the large side, so a value held by a
    large share of its rows (one popular model) cannot overload one task.
    """
    small = df.limit(limit + 1).count() <= limit
    return F.broadcast(df) if small else df

"""Session settings and shared work folders.

Jobs that store layers or cut lineage need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the session and never replaced.  Only a local-mode session
without that setting gets a private folder, created here on first use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone so parsed trip times are never shifted."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored layers.

    Taken from ``spark.checkpoint.dir`` (session conf or SparkContext).
    A local session without it gets a fresh folder, which is also set as
    the SparkContext checkpoint folder.  A cluster session without it is an
    error: a machine-local folder would not be visible to executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; jobs that store layers need a shared folder"
        )
    root = tempfile.mkdtemp(prefix="tripkit-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the shared root for one run of one job."""
    path = f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table ``<data_dir>/<name>.parquet``.

    Zone-less timestamps are typed as session timestamps; with the session
    pinned to UTC (``use_utc``) their values are unchanged.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    ntz = [f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp_ntz"]
    if not ntz:
        return df
    use_utc(spark)
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})


def spread(df, partitions: int | None = None):
    """``df`` in enough partitions for CPU-heavy work on each row (features, scoring, Python helpers).

    A table that gives each core of the cluster two full read splits stays as
    it is read.  The rows of a smaller one, which may lie in a single file,
    are dealt evenly over ``partitions`` tasks, by default two for each core.
    """
    spark = df.sparkSession
    tasks = partitions or 2 * spark.sparkContext.defaultParallelism
    split = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df if size >= tasks * split else df.repartition(tasks)


def is_missing_path(error: Exception) -> bool:
    """Whether a read failed because nothing is stored there, and not for any other reason."""
    return any(sign in str(error) for sign in ("PATH_NOT_FOUND", "Input path does not exist"))

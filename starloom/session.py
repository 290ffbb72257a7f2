"""Session settings and shared storage for jobs.

Every job runs on the caller's ``SparkSession``.  Jobs that store tables write
them under the shared folder the cluster names in ``spark.checkpoint.dir``; a
local session without that setting gets a fresh temporary folder, while a
cluster session without it is refused, since executors must all see the
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime settings every job relies on: casts that fail rather than lose values,
# UTC wall-clock times, adaptive query
# execution with skew-join splitting and partition coalescing.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of ``JOB_CONF`` to ``spark`` and return it."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a new temporary folder, which is also made its checkpoint
    directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="starloom-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a directory; return the root."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one job run."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/starloom/{name}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed now and kept as Parquet in a new workspace, to be read any number of times.

    For rows as wide as a log's this takes a small part of the space of
    ``DataFrame.checkpoint``, which writes them uncompressed, and readers load only
    the columns that they use.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

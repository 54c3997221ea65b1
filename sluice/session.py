"""Session helpers: where jobs keep their working tables, and time-zone handling."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for working tables and stream checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``; it must be
    visible to every executor.  Only a local-mode session without the setting gets
    a private temporary folder (and the setting is filled in), so a cluster job
    never falls back to machine-local disk.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; cluster jobs need a shared folder for "
            "working tables and checkpoints")
    root = tempfile.mkdtemp(prefix="sluice-work-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Source timestamps are UTC wall-clock values; date/hour bucketing and text
    rendering in the jobs follow the session zone, so jobs fix it to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")

"""File-system helpers over Hadoop's FileSystem API, so the same code works on HDFS,
object stores and local disks alike."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_own_tree(spark: SparkSession, path: str) -> None:
    """Remove a directory this run created itself (never call it on a caller's path)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _is_local(master: str) -> bool:
    """True when driver and executors are one process (``local``, ``local[8]``)."""
    return master == "local" or master.startswith("local[")


def shared_root(spark: SparkSession) -> str:
    """The shared working folder of the cluster: ``spark.checkpoint.dir``.

    When a local session names none, a fresh temporary folder is made and registered as
    the checkpoint directory.  On a cluster that is an error: each machine would write to
    its own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not _is_local(master):
            raise ValueError(f"spark.checkpoint.dir must name a folder that all machines share (master {master})")
        root = tempfile.mkdtemp(prefix="aerolake-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return str(root).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared root (not created)."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"

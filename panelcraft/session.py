"""Session helpers: shared work folders and the settings the jobs expect.

Jobs that stage or export data write below the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never a machine-local temporary folder, so
files survive the loss of any executor and every executor can read them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (runtime coalescing
# and skew splitting), broadcasts decided only on sizes measured at run time
# (the static planner estimates sizes from files and never broadcasts), and
# UTC as the session time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a job must not fall back to a folder
    that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that stage or export data "
            "need a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder, also set as the one Spark writes checkpoints to.

    A session on a single machine that names none gets a temporary folder; on
    a cluster that is an error.
    """
    context = spark.sparkContext
    unset = not (spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir())
    if unset and context.master.split("[")[0] == "local":
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="checkpoints-"))
    root = checkpoint_root(spark)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session settings the jobs expect (runtime SQL settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be used with the os module."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the Hadoop file system behind it."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(hadoop_conf).exists(jpath))


def rename_path(spark: SparkSession, source: str, target: str) -> bool:
    """Atomically rename a folder on the Hadoop file system behind it."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(source)
    return bool(src.getFileSystem(hadoop_conf).rename(src, jvm.org.apache.hadoop.fs.Path(target)))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory())


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files in a folder, in bytes."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(jpath).getLength()


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a written folder (no markers, no hidden files)."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(hadoop_conf)
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)

"""Shared work folders.

Lineage cuts, stream checkpoints and staged tables go to the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only when no checkpoint folder is
set at all (a local session, a test) is a fresh private one made and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local one is made only if none is set."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all machines of the cluster share")
    if not root:
        root = tempfile.mkdtemp(prefix="moodscope-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unique folder path under the checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/{kind}/{uuid.uuid4().hex}"


def warehouse_root(spark: SparkSession) -> str:
    """Folder of the session catalog's tables (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, on any Hadoop file system."""
    files, folder = file_system(spark, path)
    return bool(files.exists(folder) and files.getFileStatus(folder).isDirectory())


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Path and size of every data file in ``folder`` and below; names that start with ``_`` or ``.`` are no data."""
    files, root = file_system(spark, folder)
    sizes: dict[str, int] = {}
    if files.exists(root):
        found = files.listFiles(root, True)
        while found.hasNext():
            file = found.next()
            if file.getPath().getName()[0] not in "_.":
                sizes[file.getPath().toString()] = file.getLen()
    return sizes


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, making the folders above ``target``; fails if ``target`` is taken."""
    files, path = file_system(spark, source)
    _, to = file_system(spark, target)
    files.mkdirs(to.getParent())
    if files.exists(to) or not files.rename(path, to):
        raise OSError(f"{source} can't be moved to {target}")


def delete_own(spark: SparkSession, folder: str) -> None:
    """Delete a work folder that the calling code made itself in this run."""
    files, path = file_system(spark, folder)
    files.delete(path, True)

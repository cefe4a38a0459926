"""The shared folder where jobs write checkpoints, staging tables and outputs.

On a cluster this is the folder named by ``spark.checkpoint.dir``, which
every executor can reach. It is read from the session; only a local-mode
session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local-mode session gets one if unset."""
    folder = spark.conf.get(CHECKPOINT_DIR, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="stationstats-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_DIR, folder)
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    system, target = _file_system(spark, path)
    return system.exists(target)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the caller made in this run."""
    system, target = _file_system(spark, path)
    system.delete(target, True)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    system, target = _file_system(spark, path)
    return [s.getPath().getName() for s in system.listStatus(target) if s.isDirectory()] if system.exists(target) else []


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files in a folder."""
    system, target = _file_system(spark, path)
    return system.getContentSummary(target).getLength()


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target

"""Intermediate tables in the folder that all executors share.

A staged table cuts the lineage: several branches of a job can read it
without computing it again, and a lost executor costs only the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationstats.sources.workspace import fresh_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back."""
    return read_staged(df, write_staged(df, name))


def write_staged(df: DataFrame, name: str) -> str:
    """Write ``df`` under the shared folder; returns the new folder's path."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return path


def read_staged(like: DataFrame, path: str) -> DataFrame:
    """The staged table at ``path``, with the columns of ``like``, empty tables included."""
    return like.sparkSession.read.schema(like.schema).parquet(path)


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`write_staged` returned in this run."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)

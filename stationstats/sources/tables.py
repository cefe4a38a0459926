"""Readers for the stored tables of a weather ingest folder.

A folder holds three Parquet tables:

``obs_lines``
    landed rows of delivered files: ``source_file, line_no, line, received_at``;
``prior_summaries``
    per-batch station-year sums and counts written by earlier ingest runs;
``batch_log``
    ``started`` / ``committed`` events of those runs.

Only the columns a query selects are read (Parquet column pruning), and
filters on them reach the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LANDED_LINES = "obs_lines"
PRIOR_SUMMARIES = "prior_summaries"
BATCH_LOG = "batch_log"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one before it is first written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows of delivered files, as stored."""
    return read_table(spark, folder, LANDED_LINES)


def prior_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRIOR_SUMMARIES)


def batch_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BATCH_LOG)

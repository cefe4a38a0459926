"""Screening job: accepted readings, a quarantine, and means over what was accepted.

Layout under the output folder, which must be new:

``accepted/``
    readings that passed, at most one per station, date and element;
``quarantine/``
    all others with their verdict;
``station_means/``
    mean minimum and maximum per station over accepted readings;
``verdicts/``
    the number of readings per verdict.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.operators import aggregates as A
from stationstats.operators import lines as L
from stationstats.operators import screening as S
from stationstats.sources.workspace import path_exists, remove_folder

ACCEPTED, QUARANTINE, MEANS, COUNTS = "accepted", "quarantine", "station_means", "verdicts"
SCREENED = "source_file string, line_no bigint, station_id string, date string, element string, value double, verdict string"


def screen_temperature_readings(landed: DataFrame, output: str) -> None:
    """Screen the readings of landed lines into a new folder."""
    spark = landed.sparkSession
    if path_exists(spark, output):
        raise FileExistsError(f"the folder exists: {output}")
    staging = f"{output.rstrip('/')}-staging-{uuid.uuid4().hex}"

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(staging, name))
        return spark.read.schema(df.schema).parquet(os.path.join(staging, name))

    readings = staged(L.temperature_readings(landed, ["date", "qflag"]), "readings")
    screened = staged(S.screen_readings(readings), "screened")
    passed = screened.where(F.col("verdict") == S.ACCEPTED)
    counts = screened.groupBy("verdict").agg(F.count(F.lit(1)).alias("readings"))
    passed.write.parquet(os.path.join(output, ACCEPTED))
    screened.where(F.col("verdict") != S.ACCEPTED).write.parquet(os.path.join(output, QUARANTINE))
    A.station_means(passed).write.parquet(os.path.join(output, MEANS))
    counts.coalesce(1).write.parquet(os.path.join(output, COUNTS))
    remove_folder(spark, staging)


def read_screened(spark: SparkSession, output: str) -> DataFrame:
    """All readings of a screening with their verdicts."""
    return spark.read.schema(SCREENED).parquet(os.path.join(output, ACCEPTED), os.path.join(output, QUARANTINE))

"""Ingest job: delivered lines to a typed observation table, a quarantine and counts.

Layout under the output folder:

``observations/``
    every file line that is not malformed, partitioned by ``year``;
``quarantine/``
    malformed lines with file, line number, text and reason;
``counts/``
    one row with the run's record counts.

Each file line is classified and de-duplicated once into a staging table
in the output folder, which cuts the lineage; the three outputs are then
read from it. Outputs are overwritten as a whole, and classification is a
pure function of the lines, so a rerun over the same files leaves them
unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.functions import parsing as P
from stationstats.operators import lines as L

OBSERVATIONS = "observations"
QUARANTINE = "quarantine"
COUNTS = "counts"
STAGING = "_classified"


def ingest_observations(landed: DataFrame, output: str) -> None:
    spark = landed.sparkSession
    staging = os.path.join(output, STAGING)
    cls = L.classify(landed, keep=["source_file", "line_no", "line"])
    kept_text = F.when(F.col("class") == P.MALFORMED, F.col("line")).alias("line")
    per_line = L.distinct_lines(
        cls.select(
            "source_file", "line_no", kept_text, "class", "reason",
            "station_id", "year", "element", "value",
        ),
        landed,
    )
    per_line.write.mode("overwrite").parquet(staging)
    lines = spark.read.parquet(staging)

    observations = lines.where(F.col("class") != P.MALFORMED).select(*L.OBSERVATION_COLUMNS)
    # Rebalance by year: adaptive execution splits a year that holds a large
    # share of lines over several writers and merges small ones.
    (
        observations.hint("rebalance", "year")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(os.path.join(output, OBSERVATIONS))
    )
    quarantine = lines.where(F.col("class") == P.MALFORMED).select(
        "source_file", "line_no", "line", "reason"
    )
    quarantine.write.mode("overwrite").parquet(os.path.join(output, QUARANTINE))

    def count_if(name: str) -> Column:
        return F.count(F.when(F.col("class") == name, F.lit(1)))

    kept = lines.where(F.col("class") == P.KEPT)
    counts = lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        count_if(P.MALFORMED).alias("n_malformed"),
        count_if(P.OTHER_ELEMENT).alias("n_other_element"),
        count_if(P.MISSING).alias("n_missing"),
        count_if(P.KEPT).alias("n_kept"),
        kept.select("station_id").distinct().agg(F.count(F.lit(1))).scalar().alias("n_stations"),
        kept.select("station_id", "year").distinct().agg(F.count(F.lit(1))).scalar().alias(
            "n_station_years"
        ),
    )
    counts.coalesce(1).write.mode("overwrite").parquet(os.path.join(output, COUNTS))


def read_observations(spark: SparkSession, output: str) -> DataFrame:
    schema = "source_file string, line_no bigint, station_id string, element string, value double, year int"
    obs = spark.read.schema(schema).parquet(os.path.join(output, OBSERVATIONS))
    return obs.select(*L.OBSERVATION_COLUMNS)

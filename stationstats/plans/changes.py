"""Compare two station means reports before the newer one is published.

Both reports are written as text under the output folder (``old/``, ``new/``)
and read back from it, so that what is compared is what readers would see.
``changes/`` lists the stations that differ, ``counts/`` how many are new,
gone, changed and unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.plans import reports as R

NEW, GONE, CHANGED, UNCHANGED = "new", "gone", "changed", "unchanged"

#: Means that differ by no more than this are the same.
TOLERANCE = 0.000001

#: The means are the last two fields; the id before them may hold commas.
LINE = r"(?s)^(.*), ([^,]*), ([^,]*)$"

CHANGES = "station_id string, change string, old_tmin double, new_tmin double, old_tmax double, new_tmax double"


def read_means(spark: SparkSession, path: str) -> DataFrame:
    """``station_id, mean_tmin, mean_tmax`` from the text of a station means report."""
    text = spark.read.option("lineSep", "\n").text(path)
    # Java's texts for doubles are read back exactly; NULL is none of them.
    mean = lambda i: F.regexp_extract("value", LINE, i).try_cast("double")
    return text.select(F.regexp_extract("value", LINE, 1).alias("station_id"), mean(2).alias("mean_tmin"), mean(3).alias("mean_tmax"))


def same_mean(a: Column, b: Column) -> Column:
    """Whether two means are equal; NaN, infinities and null equal only themselves."""
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= TOLERANCE, F.lit(False))


def compare_means(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every station of two tables of means with its ``change``, unchanged ones included."""
    both = old.select("station_id", F.lit(True).alias("was"), F.col("mean_tmin").alias("old_tmin"), F.col("mean_tmax").alias("old_tmax")).join(
        new.select("station_id", F.lit(True).alias("is"), F.col("mean_tmin").alias("new_tmin"), F.col("mean_tmax").alias("new_tmax")),
        "station_id", "full",
    )
    same = same_mean(F.col("old_tmin"), F.col("new_tmin")) & same_mean(F.col("old_tmax"), F.col("new_tmax"))
    change = (
        F.when(F.col("was").isNull(), NEW).when(F.col("is").isNull(), GONE).when(same, UNCHANGED).otherwise(CHANGED)
    )
    return both.select("station_id", change.alias("change"), "old_tmin", "new_tmin", "old_tmax", "new_tmax")


def report_changes(old: DataFrame, new: DataFrame, output: str) -> None:
    """Write both reports and what differs between them. Fails if a part of ``output`` exists."""
    spark = old.sparkSession
    for name, means in (("old", old), ("new", new)):
        R.write_report(R.format_means(means), os.path.join(output, name))
    compared = compare_means(*[read_means(spark, os.path.join(output, name)) for name in ("old", "new")])
    compared.where(F.col("change") != UNCHANGED).write.parquet(os.path.join(output, "changes"))
    kinds = [F.count_if(F.col("change") == kind).alias(kind) for kind in (NEW, GONE, CHANGED, UNCHANGED)]
    compared.agg(*kinds).write.parquet(os.path.join(output, "counts"))


def read_changes(spark: SparkSession, output: str) -> DataFrame:
    """The stations that differ."""
    return spark.read.schema(CHANGES).parquet(os.path.join(output, "changes"))

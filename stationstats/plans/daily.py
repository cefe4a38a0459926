"""Daily table job: one row per station and day, corrected by later deliveries.

Layout under the output folder:

``daily/year=<n>/``
    ``station_id, date`` and the day's newest value of each core element;
``observations/year=<n>/``
    every observation behind it, with the time its line first landed;
``quarantine/``
    malformed lines with their reason.

A run takes newly landed rows, whether they are new files, corrections or
deliveries already seen. It adds the observations that are new, and rebuilds
only the years that its lines touch, from all their observations: a correction
changes single values of a day, and a line delivered again later does not
become newer. Observations and quarantine only grow, and the rebuilt years
follow from them, so a run that stopped is repaired by running it again, and a
rerun changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationstats.functions import parsing as P
from stationstats.operators import lines as L
from stationstats.operators.climate import real_date
from stationstats.operators.deliveries import first_landings
from stationstats.sources.tables import read_or_empty
from stationstats.sources.workspace import path_exists, remove_folder

DAILY, OBSERVATIONS, QUARANTINE = "daily", "observations", "quarantine"

#: The elements with a column of their own.
CORE_ELEMENTS = ("TMAX", "TMIN", "PRCP", "SNOW", "SNWD")

MALFORMED = "source_file string, line_no bigint, line string, reason string"
OBSERVED = (
    "source_file string, line_no bigint, received_at timestamp, station_id string, date date, "
    "element string, value double, year int"
)
DAYS = "station_id string, date date, " + ", ".join(f"{e.lower()} double" for e in CORE_ELEMENTS)


def newest_values(observations: DataFrame) -> DataFrame:
    """One row per station and date with the newest value of each core element.

    The newest observation is the one whose line landed last, then that of the
    greatest file name, then that of the greatest line number.
    """
    order = F.struct("received_at", "source_file", "line_no")
    newest = [F.max_by("value", F.when(F.col("element") == e, order)).alias(e.lower()) for e in CORE_ELEMENTS]
    return observations.groupBy("station_id", "date").agg(*newest)


def corrected_days(observations: DataFrame) -> DataFrame:
    """:func:`newest_values` of observations that may hold several landings of a line.

    All rows of a line are of one station and date, so one shuffle and one sort
    serve both steps.
    """
    day = ("station_id", "date")
    return newest_values(first_landings(observations.repartition(*day), day))


def update_daily_table(landed: DataFrame, output: str) -> None:
    """Bring the daily table in ``output`` up to date with landed rows."""
    spark = landed.sparkSession
    staging = f"{output.rstrip('/')}-staging-{uuid.uuid4().hex}"
    lines, years = _stage_lines(landed, staging)

    malformed = lines.where("reason is not null").select("source_file", "line_no", "line", "reason")
    quarantine = os.path.join(output, QUARANTINE)
    known = read_or_empty(spark, quarantine, MALFORMED)
    malformed.join(known, L.LINE_KEY, "left_anti").write.mode("append").parquet(quarantine)

    observed = lines.where("reason is null").select("*", F.year("date").alias("year")).drop("line", "reason")
    touched = F.col("year").isin(years)
    history = os.path.join(output, OBSERVATIONS)
    new = observed
    if path_exists(spark, history):
        stored = read_or_empty(spark, history, OBSERVED).where(touched)
        landings = stored.groupBy(*L.LINE_KEY).agg(F.min("received_at").alias("known_at"))
        new = observed.join(landings, L.LINE_KEY, "left").where("known_at is null or received_at < known_at").drop("known_at")
    new.hint("rebalance", "year").write.mode("append").partitionBy("year").parquet(history)

    observations = read_or_empty(spark, history, OBSERVED).where(touched)
    days = corrected_days(observations.drop("year")).withColumn("year", F.year("date"))
    (
        days.hint("rebalance", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(os.path.join(output, DAILY))
    )
    remove_folder(spark, staging)


def _stage_lines(landed: DataFrame, path: str) -> tuple[DataFrame, list[int]]:
    """Malformed lines with their text, and dated observations of core elements, each file line once.

    Also returns the years of the observations, noted while these are written.
    Stretches of a file stay together, since similar rows take less space.
    """
    spark = landed.sparkSession
    rows = L.classify(landed, keep=["source_file", "line_no", "line", "received_at"]).withColumn("date", real_date("date"))
    bad = F.col("class") == P.MALFORMED
    wanted = F.col("date").isNotNull() & F.col("element").isin(*CORE_ELEMENTS) & ~P.is_missing_value(F.col("value"))
    chosen = rows.where(bad | wanted).select(
        "source_file", "line_no", "received_at", F.when(bad, F.col("line")).alias("line"),
        "reason", "station_id", "date", "element", "value", F.floor(F.col("line_no") / L.STRETCH).alias("stretch"),
    )
    dealt = chosen.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source_file", "stretch")
    staged = first_landings(dealt, ("stretch", "source_file")).drop("stretch")
    noted = Observation()
    staged.observe(noted, F.collect_set(F.year("date")).alias("years")).write.parquet(path)
    return spark.read.schema(staged.schema).parquet(path), sorted(noted.get["years"])


def read_daily(spark: SparkSession, output: str) -> DataFrame:
    """The daily table in ``output``."""
    return read_or_empty(spark, os.path.join(output, DAILY), DAYS + ", year int").drop("year")

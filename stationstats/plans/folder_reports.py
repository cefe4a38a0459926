"""The station means report for each folder of delivered files, in one distributed write.

Each folder has a report of its own, over the readings its files delivered,
whatever years these are for. Reports are text, written to
``folder=<name>/`` under the output folder; lines are those of the
station-means report. A folder that has a report already makes the job fail
before anything is written.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.functions import parsing as P
from stationstats.operators import aggregates as A
from stationstats.operators import lines as L
from stationstats.plans.reports import SEP, means_line
from stationstats.sources.text import scan_lines
from stationstats.sources.workspace import subfolders

#: How Spark names the partition of an empty text.
NO_NAME = "__HIVE_DEFAULT_PARTITION__"

#: Where a line of text ends.
LINE_END = r"\r\n|\n|\r"


def stored_text_lines(landed: DataFrame) -> DataFrame:
    """``source_file, line_no, part, line``: landed rows as text with any line ends.

    A stored row may hold carriage returns. One at its end belongs to the line
    feed that follows; others end lines of their own.
    """
    pieces = F.split(F.regexp_replace("line", r"\r\z", ""), LINE_END, -1)
    return landed.select("source_file", "line_no", F.posexplode(pieces).alias("part", "line"))


def folder_of(file: str) -> Column:
    """A file's name up to and without its last slash, empty if it has none."""
    return F.regexp_extract(file, r"(?s)^(.*)/", 1)


def folder_means(lines: DataFrame) -> DataFrame:
    """``folder, station_id, mean_tmin, mean_tmax`` of text lines, each counted once."""
    key = ["source_file", "line_no", "part"]
    kept = L.classify(lines, keep=key).where(F.col("class") == P.KEPT)
    readings = kept.select(*key, "station_id", "element", "value").dropDuplicates(key)
    return A.temperature_means(readings.withColumn("folder", folder_of("source_file")), ["folder", "station_id"])


def write_folder_reports(lines: DataFrame, output: str) -> None:
    """Write a report for each folder with files among the lines ``source_file, line_no, part, line``."""
    folders = lines.select(folder_of("source_file").alias("folder")).distinct()
    taken = folders.where(F.col("folder").isin(reported_folders(lines.sparkSession, output))).first()
    if taken:
        raise FileExistsError(f"the folder {taken.folder!r} has a report in {output}")
    text = folder_means(lines).select("folder", "station_id", means_line().alias("line"))
    (
        text.hint("rebalance", "folder")
        .sortWithinPartitions("folder", "station_id")
        .select("folder", "line")
        .write.mode("append")
        .option("lineSep", "\n")
        .partitionBy("folder")
        .text(output)
    )


def report_text_files(spark: SparkSession, path: str, output: str) -> None:
    """:func:`write_folder_reports` for text files, given as a file, a folder or a glob.

    Lines may end at a line feed, a carriage return or both.
    """
    write_folder_reports(scan_lines(spark, path, line_sep=None).withColumn("part", F.lit(0)), output)


def reported_folders(spark: SparkSession, output: str) -> list[str]:
    """The folders that have a report in ``output``."""
    names = [unquote(name.removeprefix("folder=")) for name in subfolders(spark, output) if name.startswith("folder=")]
    return ["" if name == NO_NAME else name for name in names]


def read_folder_reports(spark: SparkSession, output: str) -> DataFrame:
    """``folder, station_id, mean_tmin, mean_tmax`` as the reports in ``output`` have them."""
    text = spark.read.schema("value string, folder string").option("lineSep", "\n").text(output)
    means = F.split("value", SEP)
    return text.select(
        F.coalesce("folder", F.lit("")).alias("folder"),
        F.substring_index("value", ",", 1).alias("station_id"),
        F.element_at(means, -2).try_cast("double").alias("mean_tmin"),
        F.element_at(means, -1).try_cast("double").alias("mean_tmax"),
    )

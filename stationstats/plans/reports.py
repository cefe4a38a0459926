"""Report text and the two whole report jobs.

The station-means report has one line per station, ``ID, min, max``; the
time-series report has ``ID, [(year, min, max), ...]`` with years ascending.
A mean prints as ``NULL`` when its side has no readings, else as Java's
default text for a double (see :mod:`stationstats.functions.text`).

Reports are written as text part files: stations are hash-distributed over
the files, each station on exactly one line of exactly one file, lines in
each file ascending by station id bytes. Writing fails if the target
exists.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.functions import parsing as P
from stationstats.functions.text import text_or_null
from stationstats.operators import aggregates as A
from stationstats.operators import lines as L
from stationstats.sources.workspace import path_exists, remove_folder

SEP = ", "


def format_means(means: DataFrame) -> DataFrame:
    """``station_id, line`` with line ``ID, min, max``; minimum first."""
    return means.select("station_id", means_line().alias("line"))


def means_line() -> Column:
    """The line ``ID, min, max`` of a row of means."""
    return F.concat(
        F.col("station_id"), F.lit(SEP), text_or_null(F.col("mean_tmin")),
        F.lit(SEP), text_or_null(F.col("mean_tmax")),
    )


def format_yearly_series(station_year: DataFrame) -> DataFrame:
    """``station_id, line`` with line ``ID, [(year, min, max), ...]``, years ascending.

    Each year's entry is rendered on the flat station-year rows (inside
    generated code), then entries are gathered per station in year order.
    """
    entry = F.concat(
        F.lit("("), F.col("year").cast("string"), F.lit(SEP), text_or_null(F.col("mean_tmin")),
        F.lit(SEP), text_or_null(F.col("mean_tmax")), F.lit(")"),
    )
    rows = station_year.select("station_id", F.struct("year", entry.alias("text")).alias("e"))
    gathered = rows.groupBy("station_id").agg(F.sort_array(F.collect_list("e")).alias("_es"))
    # Taking the text field of every element is a plain field extraction
    # (generated code), not a per-element lambda.
    body = F.array_join(F.col("_es")["text"], SEP)
    line = F.concat(F.col("station_id"), F.lit(SEP + "["), body, F.lit("]"))
    return gathered.select("station_id", line.alias("line"))


def format_time_series(series: DataFrame) -> DataFrame:
    """``station_id, line`` from a ``station_id, series`` table (see
    :func:`stationstats.operators.aggregates.station_time_series`).

    Same text as :func:`format_yearly_series`, rendered element by element
    inside the array; prefer :func:`format_yearly_series` when the flat
    station-year rows are at hand.
    """

    def entry(e: Column) -> Column:
        return F.concat(
            F.lit("("), e["year"].cast("string"), F.lit(SEP), text_or_null(e["mean_tmin"]),
            F.lit(SEP), text_or_null(e["mean_tmax"]), F.lit(")"),
        )

    body = F.array_join(F.transform("series", entry), SEP)
    line = F.concat(F.col("station_id"), F.lit(SEP + "["), body, F.lit("]"))
    return series.select("station_id", line.alias("line"))


def write_report(
    report: DataFrame, path: str, num_files: int | None = None, mode: str = "errorifexists"
) -> None:
    """Write ``line`` as text part files, stations spread by hash, sorted in each file.

    By default fails if ``path`` exists. Lines are separated by ``\\n`` only.
    """
    spread = report.repartition(num_files, "station_id") if num_files else report.repartition(
        "station_id"
    )
    (
        spread.sortWithinPartitions("station_id")
        .select("line")
        .write.mode(mode)
        .option("lineSep", "\n")
        .text(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read report lines back as ``station_id, line`` (the id is the text before the first comma)."""
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.substring_index("value", ",", 1).alias("station_id"), F.col("value").alias("line"))


def file_balance(spark: SparkSession, path: str, num_files: int) -> DataFrame:
    """``file, stations, bytes, even_stations`` for each of a report's part files, as written.

    A file's size is that of its plain text. Spark writes no file for a part
    without lines; it has a row of zeros.
    """
    number = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int")
    text = spark.read.option("lineSep", "\n").text(path).select(number.alias("file"), F.octet_length("value").alias("length"))
    written = text.groupBy("file").agg(F.count(F.lit(1)).alias("stations"), F.sum(F.col("length") + 1).alias("bytes"))
    files = spark.range(num_files).select(F.col("id").cast("int").alias("file"))
    sizes = files.join(written, "file", "left").select(
        "file", F.coalesce("stations", F.lit(0)).alias("stations"), F.coalesce("bytes", F.lit(0)).alias("bytes")
    )
    total = written.agg(F.coalesce(F.sum("stations"), F.lit(0))).scalar()
    return sizes.withColumn("even_stations", total / F.lit(float(num_files)))


QUARANTINE = "_quarantine"


def _stage_lines(landed: DataFrame, path: str) -> DataFrame:
    """Classify once; keep kept and malformed file lines in a staged table.

    The table is written to ``path``, which cuts the lineage: the report and the quarantine both read it
    instead of classifying the lines twice. Only malformed lines carry
    their text.
    """
    cls = L.classify(landed, keep=["source_file", "line_no", "line"])
    wanted = cls.where(F.col("class").isin(P.KEPT, P.MALFORMED))
    text = F.when(F.col("class") == P.MALFORMED, F.col("line")).alias("line")
    staged = L.distinct_lines(
        wanted.select(
            "source_file", "line_no", text, "class", "reason",
            "station_id", "year", "element", "value",
        ),
        landed,
    )
    staged.write.parquet(path)
    return landed.sparkSession.read.schema(staged.schema).parquet(path)


def _run_report(landed: DataFrame, output: str, render, num_files: int | None) -> None:
    spark = landed.sparkSession
    if path_exists(spark, output):
        raise FileExistsError(f"the report folder exists: {output}")
    staging = f"{output.rstrip('/')}-staging-{uuid.uuid4().hex}"
    staged = _stage_lines(landed, staging)
    readings = staged.where(F.col("class") == P.KEPT).select(*L.OBSERVATION_COLUMNS)
    write_report(render(readings), output, num_files)
    bad = staged.where(F.col("class") == P.MALFORMED).select("source_file", "line_no", "line", "reason")
    bad.write.mode("errorifexists").parquet(os.path.join(output, QUARANTINE))
    remove_folder(spark, staging)


def station_means_report(landed: DataFrame, output: str, num_files: int | None = None) -> None:
    """Whole first job: landed lines to the station-means report folder.

    Fails if ``output`` exists. Malformed lines go to ``output/_quarantine``.
    """
    _run_report(landed, output, lambda r: format_means(A.station_means(r)), num_files)


def station_time_series_report(
    landed: DataFrame, output: str, num_files: int | None = None
) -> None:
    """Whole second job: landed lines to the station time-series report folder.

    Fails if ``output`` exists. Malformed lines go to ``output/_quarantine``.
    """
    _run_report(landed, output, lambda r: format_yearly_series(A.station_year_means(r)), num_files)

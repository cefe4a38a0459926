"""Delivery bookkeeping: which file lines landed, when, and how often.

A file may land several times: a re-delivery repeats every line under a
later ``received_at``, and a delivery appended twice repeats rows exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationstats.functions import parsing as P
from stationstats.operators import lines as L


def dedupe_deliveries(landed: DataFrame) -> DataFrame:
    """One row per file line with its text and the earliest time it landed.

    The line text is part of the grouping key (it is the same in every copy
    of a file line), which keeps the aggregate hash-based with a map-side
    partial step.
    """
    return landed.groupBy("source_file", "line_no", "line").agg(
        F.min("received_at").alias("received_at")
    )


def first_landings(rows: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per file line with the earliest ``received_at`` of its rows.

    All other columns follow from the line, so any copy's will do. Rows that
    are already dealt out by some of them (``dealt_by``) are not moved again,
    and leave in the order of these.
    """
    keys = [*dealt_by, *(name for name in L.LINE_KEY if name not in dealt_by)]
    others = [name for name in rows.columns if name not in (*keys, "received_at")]
    merged = rows.groupBy(*keys).agg(F.min("received_at").alias("received_at"), *[F.first(name).alias(name) for name in others])
    return merged.select(*rows.columns)


def delivery_audit(landed: DataFrame) -> DataFrame:
    """Per file: deliveries, first and last landing, rows, lines and exact repeats.

    Lines are counted from one row per file line, deliveries from one row per
    file and landing time; the two meet per file.
    """
    lines = landed.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("_rows"), F.size(F.collect_set("received_at")).alias("_pairs")
    )
    per_file = lines.groupBy("source_file").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("lines"), F.sum("_pairs").alias("_pairs")
    )
    return _deliveries(landed).join(per_file, "source_file").select(
        "source_file", "deliveries", "first_received_at", "last_received_at",
        F.col("rows").cast("bigint").alias("rows"), "lines",
        (F.col("rows") - F.col("_pairs")).cast("bigint").alias("exact_repeats"),
    )


def _deliveries(landed: DataFrame) -> DataFrame:
    """Per file, its deliveries and when the first and the last one landed."""
    times = landed.groupBy("source_file", "received_at").agg(F.lit(1).alias("_one"))
    return times.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def file_arrivals(landed: DataFrame) -> DataFrame:
    """Per file, when it first landed (its arrival), its deliveries and its lines."""
    lines = landed.select("source_file", "line_no").distinct().groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    return _deliveries(landed).join(lines, "source_file").select(
        "source_file", "first_received_at", "deliveries", "lines"
    )


def late_readings(landed: DataFrame) -> DataFrame:
    """Kept readings whose year is below the newest year already landed.

    Files enter in order of first delivery; files with the same first
    delivery time enter together. ``newest_year`` is the greatest kept year
    among files that entered strictly earlier.

    One aggregate per file gives its arrival and newest year, which repeated
    rows cannot change. Only the late readings are de-duplicated. The ordered
    scan runs over one row per arrival time.
    """
    rows = L.classify(landed, keep=["source_file", "line_no", "received_at"])
    kept = F.col("class") == P.KEPT
    files = rows.groupBy("source_file").agg(
        F.min("received_at").alias("entered"), F.max(F.when(kept, F.col("year"))).alias("_max_year")
    )
    per_arrival = files.groupBy("entered").agg(F.max("_max_year").alias("_arrival_max"))
    before = Window.orderBy("entered").rowsBetween(Window.unboundedPreceding, -1)
    newest = per_arrival.select("entered", F.max("_arrival_max").over(before).alias("newest_year"))
    per_file = files.join(newest, "entered").select("source_file", "newest_year")
    late = rows.where(kept).join(per_file, "source_file").where(F.col("year") < F.col("newest_year"))
    return L.distinct_lines(
        late.select(
            "source_file", "line_no", "station_id", "year", "newest_year",
            (F.col("newest_year") - F.col("year")).cast("int").alias("lag"),
        ),
        landed,
    )

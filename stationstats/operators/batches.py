"""Stored summaries of earlier ingest batches and their log.

A batch logs ``started`` with the files it reads, writes station-year
summaries, then logs ``committed``. A batch that stopped has no commit and
its rows must not count; a retried write repeats rows identically; and rows
can exist for a batch that never logged at all. Only committed batches
count, each of their rows once.

The log has a few rows per batch, far fewer than the summaries or lines,
but it still grows with the number of batches; joins against it are left
to the planner, which broadcasts it when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.operators.aggregates import SUMMARY_COLUMNS, add_summaries, with_means

STARTED = "started"
COMMITTED = "committed"


def committed_batches(log: DataFrame) -> DataFrame:
    """Batch ids with a committed row."""
    return log.where(F.col("status") == COMMITTED).select("batch_id").distinct()


def covered_files(log: DataFrame) -> DataFrame:
    """Files named by a started row of a committed batch."""
    started = log.where(F.col("status") == STARTED).join(committed_batches(log), "batch_id", "left_semi")
    return started.select(F.explode("source_files").alias("source_file")).distinct()


def committed_summaries(summaries: DataFrame, log: DataFrame) -> DataFrame:
    """Rows of committed batches, each (batch, station, year) once."""
    rows = summaries.join(committed_batches(log), "batch_id", "left_semi")
    return rows.dropDuplicates(["batch_id", "station_id", "year"])


def compact_summary_store(summaries: DataFrame, log: DataFrame) -> DataFrame:
    """One row per station and year over committed batches, with contributing batches."""
    rows = committed_summaries(summaries, log)
    return rows.groupBy("station_id", "year").agg(
        F.sum("tmin_sum").alias("tmin_sum"),
        F.sum("tmin_count").cast("bigint").alias("tmin_count"),
        F.sum("tmax_sum").alias("tmax_sum"),
        F.sum("tmax_count").cast("bigint").alias("tmax_count"),
        F.count(F.lit(1)).alias("n_batches"),
    )


def uncommitted_batches(summaries: DataFrame, log: DataFrame) -> DataFrame:
    """Batches without a commit: ``started`` ones and ``unlogged`` ones, with their
    stored rows and the number of files they named."""
    started = (
        log.where(F.col("status") == STARTED)
        .dropDuplicates(["batch_id", "status"])
        .select("batch_id", F.coalesce(F.size("source_files"), F.lit(0)).alias("_files"))
        .groupBy("batch_id").agg(F.sum("_files").cast("bigint").alias("files"))
    )
    rows = summaries.groupBy("batch_id").agg(F.count(F.lit(1)).alias("summary_rows"))
    ids = log.select("batch_id").union(summaries.select("batch_id")).distinct()
    open_ids = ids.join(committed_batches(log), "batch_id", "left_anti")
    out = open_ids.join(started, "batch_id", "left").join(rows, "batch_id", "left")
    state = F.when(F.col("files").isNotNull(), F.lit(STARTED)).otherwise(F.lit("unlogged"))
    return out.select(
        "batch_id",
        state.alias("state"),
        F.coalesce("summary_rows", F.lit(0)).cast("bigint").alias("summary_rows"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
    )


def pending_files(arrivals: DataFrame, log: DataFrame) -> DataFrame:
    """Delivered files no committed batch covers, from :func:`file_arrivals` rows."""
    return arrivals.join(covered_files(log), "source_file", "left_anti").select(
        "source_file", "first_received_at", "deliveries", "lines"
    )


def upsert_station_year_store(
    summaries: DataFrame, log: DataFrame, new_summaries: DataFrame
) -> DataFrame:
    """Committed stored summaries plus new station-year summaries, merged.

    ``new_summaries`` must come from lines of files no committed batch
    covers (see :func:`uncovered_lines`).
    """
    old = compact_summary_store(summaries, log).select("station_id", "year", *SUMMARY_COLUMNS)
    both = old.unionByName(new_summaries.select("station_id", "year", *SUMMARY_COLUMNS))
    return with_means(add_summaries(both, ["station_id", "year"]))


# Largest number of covered files broadcast to filter landed rows (a file
# name is well under 1 KB); beyond it the filter joins by a shuffle.
MAX_BROADCAST_FILES = 1_000_000


def uncovered_lines(landed: DataFrame, log: DataFrame, max_broadcast: int = MAX_BROADCAST_FILES) -> DataFrame:
    """Landed rows of files that no committed batch covers.

    The covered files come from the batch log, a small table, so counting
    them is cheap; up to ``max_broadcast`` of them are broadcast and the raw
    rows are filtered where they are read, without a shuffle.
    """
    covered = covered_files(log)
    side = F.broadcast(covered) if covered.count() <= max_broadcast else covered
    return landed.join(side, "source_file", "left_anti")


def store_station_means(store: DataFrame) -> DataFrame:
    """Station means over all years of a merged station-year store."""
    merged = add_summaries(store, ["station_id"])
    return with_means(merged).select("station_id", "mean_tmin", "mean_tmax")

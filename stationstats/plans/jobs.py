"""Whole jobs as functions of ``(spark, folder)`` that write to the shared folder.

Each writes its output under a new folder in the session's shared folder
(``spark.checkpoint.dir``) and returns the written result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationstats.operators import aggregates as A
from stationstats.operators import batches as B
from stationstats.operators import lines as L
from stationstats.plans import changes as CH
from stationstats.plans import daily as DT
from stationstats.plans import folder_reports as FR
from stationstats.plans import ingest as I
from stationstats.plans import reports as R
from stationstats.plans import screening as SC
from stationstats.plans import station_ids as SI
from stationstats.plans import store as ST
from stationstats.plans import versions as V
from stationstats.sources import tables as T
from stationstats.sources.workspace import fresh_dir

REPORT_FILES = 9


def station_means_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the first report job and return its lines as ``station_id, line``."""
    out = fresh_dir(spark, "station_means_report")
    R.station_means_report(T.landed_lines(spark, folder), out)
    return R.read_report(spark, out)


def station_time_series_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the second report job and return its lines as ``station_id, line``."""
    out = fresh_dir(spark, "station_time_series_report")
    R.station_time_series_report(T.landed_lines(spark, folder), out)
    return R.read_report(spark, out)


def ingest_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job and return the written observation table."""
    out = fresh_dir(spark, "ingest")
    I.ingest_observations(T.landed_lines(spark, folder), out)
    return I.read_observations(spark, out)


def upsert_station_year_store(spark: SparkSession, folder: str) -> DataFrame:
    """Run one logged upsert batch into a new store and return the merged store."""
    out = fresh_dir(spark, "store")
    ST.upsert(
        T.landed_lines(spark, folder), T.prior_summaries(spark, folder), T.batch_log(spark, folder), out
    )
    return ST.read_store(spark, out).select(
        "station_id", "year", "tmin_sum", "tmin_count", "tmax_sum", "tmax_count", "mean_tmin", "mean_tmax"
    )


def daily_station_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily table from all landed lines and return it."""
    out = fresh_dir(spark, "daily_station_table")
    DT.update_daily_table(T.landed_lines(spark, folder), out)
    return DT.read_daily(spark, out)


def screen_temperature_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the screening job and return every reading with its verdict."""
    out = fresh_dir(spark, "screened")
    SC.screen_temperature_readings(T.landed_lines(spark, folder), out)
    return SC.read_screened(spark, out)


def yearly_folder_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write one report per folder of delivered files and return the means in them."""
    out = fresh_dir(spark, "folder_reports")
    FR.write_folder_reports(FR.stored_text_lines(T.landed_lines(spark, folder)), out)
    return FR.read_folder_reports(spark, out)


def report_file_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Write the station means report to nine part files and measure them."""
    out = fresh_dir(spark, "report_files")
    R.station_means_report(T.landed_lines(spark, folder), out, num_files=REPORT_FILES)
    return R.file_balance(spark, out, REPORT_FILES)


def maintain_summary_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build the versions of the summary store, merge and expire them, and return each kept one's totals."""
    out = fresh_dir(spark, "summary_versions")
    store = V.maintain_summary_store(T.prior_summaries(spark, folder), T.batch_log(spark, folder), out)
    # Nobody else reads this new folder.
    store.remove_unused()
    return store.totals()


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the report over the stored summaries with the one that includes the newest deliveries."""
    out = fresh_dir(spark, "report_changes")
    log, prior = T.batch_log(spark, folder), T.prior_summaries(spark, folder)
    fresh = L.temperature_readings(B.uncovered_lines(T.landed_lines(spark, folder), log))
    store = B.upsert_station_year_store(prior, log, A.summarize(fresh, ["station_id", "year"]))
    CH.report_changes(B.store_station_means(B.compact_summary_store(prior, log)), B.store_station_means(store), out)
    return CH.read_changes(spark, out)


def unify_station_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table of id spellings and return the means per unified id."""
    out = fresh_dir(spark, "station_ids")
    SI.unify_station_ids(L.temperature_readings(T.landed_lines(spark, folder)), out)
    return SI.unified_means(SI.read_spellings(spark, out))


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the station-means report lines with the report writer; read them back."""
    out = fresh_dir(spark, "report")
    means = A.station_means(L.temperature_readings(T.landed_lines(spark, folder)))
    R.write_report(R.format_means(means), out)
    return R.read_report(spark, out)

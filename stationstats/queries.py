"""Every query of the library as a function of ``(spark, folder)``.

``folder`` holds the stored tables (see :mod:`stationstats.sources.tables`).
Each function reads what it needs and returns a DataFrame; nothing is
collected. They are thin compositions of the operators, which take and
return DataFrames and can be reused on any source of landed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.functions import parsing as P
from stationstats.operators import aggregates as A
from stationstats.operators import batches as B
from stationstats.operators import climate as K
from stationstats.operators import deliveries as D
from stationstats.operators import history as H
from stationstats.operators import lines as L
from stationstats.operators import quality as Q
from stationstats.operators import sketches as S
from stationstats.plans import reports as R
from stationstats.sources import tables as T


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return T.landed_lines(spark, folder)


def _readings(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    return L.temperature_readings(_landed(spark, folder), extra)


def _kept_rows(spark: SparkSession, folder: str) -> DataFrame:
    return L.kept_rows(_landed(spark, folder))


def _station_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.station_year_means(_readings(spark, folder))


def _station(spark: SparkSession, folder: str) -> DataFrame:
    return A.station_means(_readings(spark, folder))


# Lines, classes and readings.

def line_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every file line with its class, malformed reason and parsed station, year, element and value."""
    return L.line_classes(_landed(spark, folder))


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """File lines that cannot be parsed, with the first check each fails."""
    return L.malformed_records(_landed(spark, folder))


def parse_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observations of every line that is not malformed, any element."""
    return L.parse_observations(_landed(spark, folder))


def filter_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Observations of TMAX and TMIN only, in any letter case of the code."""
    return L.filter_elements(L.parse_observations(_landed(spark, folder)))


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Observations whose value is not the missing-value sentinel -9999."""
    return L.drop_missing(L.parse_observations(_landed(spark, folder)))


def temperature_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Kept readings: parsed, TMAX or TMIN, not missing; one row per file line."""
    return _readings(spark, folder)


# Means and summaries.

def station_means(spark: SparkSession, folder: str) -> DataFrame:
    """First report's numbers: mean minimum and maximum temperature per station."""
    return _station(spark, folder)


def station_year_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean minimum and maximum temperature per station and year."""
    return _station_year(spark, folder)


def station_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Second report's numbers: each station's yearly means in ascending year order."""
    return A.station_time_series(_readings(spark, folder))


def summarize_station(spark: SparkSession, folder: str) -> DataFrame:
    """Mergeable sums and counts of TMIN and TMAX readings per station."""
    return A.summarize(_readings(spark, folder), ["station_id"])


def summarize_station_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mergeable sums and counts per station and year, the storable partial result."""
    return A.summarize(_readings(spark, folder), ["station_id", "year"])


def summarize_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Sums and counts per delivered file and station, as separate batches would write them."""
    return A.summarize(_readings(spark, folder), ["source_file", "station_id"])


def merge_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Stored batch summaries added up per station and year, with count-weighted means."""
    return A.merge_summaries(T.prior_summaries(spark, folder), ["station_id", "year"])


def means_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Means per station and year, per station, and overall, in one table."""
    return A.means_rollup(_readings(spark, folder))


def country_means(spark: SparkSession, folder: str) -> DataFrame:
    """Means per country (first two characters of the station id) and its station count."""
    return A.country_means(_readings(spark, folder))


def decade_means(spark: SparkSession, folder: str) -> DataFrame:
    """Means per station and decade."""
    return A.decade_means(_readings(spark, folder))


def station_month_means(spark: SparkSession, folder: str) -> DataFrame:
    """Means per station and calendar month, pooled over years."""
    r = _readings(spark, folder, ["date"]).withColumn("month", P.month_of(F.col("date")))
    return A.station_month_means(r)


def year_means(spark: SparkSession, folder: str) -> DataFrame:
    """Reading-weighted means per year over all stations, and how many stations reported."""
    return A.year_means(_readings(spark, folder))


def diurnal_range(spark: SparkSession, folder: str) -> DataFrame:
    """Mean maximum minus mean minimum per station and year, where both are known."""
    return A.diurnal_range(_station_year(spark, folder))


def station_year_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest TMIN and highest TMAX reading per station and year."""
    return A.station_year_extremes(_kept_rows(spark, folder))


def flagged_excluded_means(spark: SparkSession, folder: str) -> DataFrame:
    """Station means without readings that carry a quality flag, and the flagged count."""
    return A.flagged_excluded_means(_readings(spark, folder, ["qflag"]))


def stations_missing_side(spark: SparkSession, folder: str) -> DataFrame:
    """Stations that never reported TMIN or never reported TMAX."""
    return A.stations_missing_side(A.station_means(_kept_rows(spark, folder)))


def one_sided_years(spark: SparkSession, folder: str) -> DataFrame:
    """Station-years with only minimum or only maximum readings."""
    return A.one_sided_years(A.station_year_means(_kept_rows(spark, folder)))


def station_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: span of years, years with each side, and gap years."""
    return A.station_year_coverage(A.station_year_means(_kept_rows(spark, folder)))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the years missing between its first and last year with readings."""
    return A.series_gaps(A.station_year_means(_kept_rows(spark, folder)))


# Rankings, trends and distributions.


# Sketches.

def approx_station_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct stations with a kept reading (HyperLogLog)."""
    # Distinct counting ignores repeated lines, so no de-duplication is needed.
    return S.approx_station_count(_kept_rows(spark, folder))


def approx_tmax_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of TMAX readings per station."""
    return S.approx_tmax_quantiles(_readings(spark, folder))


def heavy_hitter_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations holding about 1% or more of all parsed lines, with estimated counts."""
    return S.heavy_hitters(L.parsed_lines(_landed(spark, folder)), "station_id", 0.01)


# Line quality.

def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines read, lines per class, and distinct stations and station-years kept."""
    return Q.record_counts(_landed(spark, folder))


def malformed_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed lines per reason and the files they touch."""
    return Q.malformed_by_reason(L.malformed_lines(_landed(spark, folder)))


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines per class and the stations its kept lines feed."""
    return Q.file_quality_report(_landed(spark, folder))


def element_census(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines per element code exactly as written, exposing case and spacing variants."""
    return Q.element_census(L.parsed_lines(_landed(spark, folder), ["element_raw"]))


def year_element_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines per year and element, with missing values."""
    return Q.year_element_counts(L.parsed_lines(_landed(spark, folder)))


def station_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: parsed lines, other elements, missing and kept, and the missing share."""
    return Q.station_reading_counts(L.parsed_lines(_landed(spark, folder), ["class"]))


def quality_flag_census(spark: SparkSession, folder: str) -> DataFrame:
    """Kept readings per element and quality flag."""
    return Q.quality_flag_census(_readings(spark, folder, ["qflag"]))


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Station, date and element combinations reported more than once, and whether copies differ."""
    return Q.duplicate_readings(_readings(spark, folder, ["date"]))


def case_colliding_station_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids equal up to case and surrounding white space, kept apart by the jobs."""
    return Q.case_colliding_station_ids(_readings(spark, folder))


def min_above_max_days(spark: SparkSession, folder: str) -> DataFrame:
    """Station days whose reported minimum exceeds the reported maximum."""
    return Q.min_above_max_days(_kept_rows(spark, folder))


# Deliveries and arrival order.

def dedupe_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file line with its text and the earliest time it landed."""
    return D.dedupe_deliveries(_landed(spark, folder))


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: deliveries, first and last landing, rows, lines and exact repeats."""
    return D.delivery_audit(_landed(spark, folder))


def station_means_history(spark: SparkSession, folder: str) -> DataFrame:
    """Station means as they stood at the end of each month in which readings landed."""
    return H.station_means_history(_landed(spark, folder))


# Stored summaries and batches.

def compact_summary_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored summaries of committed batches compacted to one row per station and year."""
    return B.compact_summary_store(T.prior_summaries(spark, folder), T.batch_log(spark, folder))


def uncommitted_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches whose stored summaries must be discarded, started or unlogged."""
    return B.uncommitted_batches(T.prior_summaries(spark, folder), T.batch_log(spark, folder))


def upsert_station_year_store(spark: SparkSession, folder: str) -> DataFrame:
    """Committed stored summaries merged with summaries of the files not yet covered."""
    log = T.batch_log(spark, folder)
    fresh = L.temperature_readings(B.uncovered_lines(_landed(spark, folder), log))
    new = A.summarize(fresh, ["station_id", "year"])
    return B.upsert_station_year_store(T.prior_summaries(spark, folder), log, new)


def store_station_means(spark: SparkSession, folder: str) -> DataFrame:
    """Station means answered from the merged station-year store."""
    return B.store_station_means(upsert_station_year_store(spark, folder))


def incremental_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's yearly series answered from the merged station-year store."""
    return A.series_of(upsert_station_year_store(spark, folder))


# Report text.

def format_means(spark: SparkSession, folder: str) -> DataFrame:
    """First report's text line per station: ``ID, min, max``."""
    return R.format_means(_station(spark, folder))


def format_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Second report's text line per station: ``ID, [(year, min, max), ...]``."""
    return R.format_yearly_series(_station_year(spark, folder))


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Kept readings whose year is below the newest year already landed, with the lag."""
    return D.late_readings(_landed(spark, folder))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files that no committed batch covers, which a restarted ingest must read."""
    return B.pending_files(D.file_arrivals(_landed(spark, folder)), T.batch_log(spark, folder))


# Daily climate reports.

def climate_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Frost days, ice days, summer days and tropical nights per station and year."""
    return K.climate_indices(_landed(spark, folder))


def heat_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's runs of three or more consecutive days above 30 degrees."""
    return K.heat_waves(_landed(spark, folder))


def precipitation_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly precipitation total and number of wet days per station."""
    return K.precipitation_totals(_landed(spark, folder))


def series_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where each station's yearly mean maximum shifts most, as after a move."""
    return K.series_breaks(_station_year(spark, folder))


def station_element_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last date per station and element, to find records that stopped."""
    return K.station_element_span(_landed(spark, folder))


def tavg_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Reported daily averages against the midpoint of minimum and maximum, per station."""
    return K.tavg_consistency(_landed(spark, folder))

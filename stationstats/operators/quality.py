"""Data-quality reports over delivered lines: counts by class, censuses and checks.

Counts that depend on how many lines there are use each file line once
(see :mod:`stationstats.operators.lines`). Counts of distinct values
(stations, station-years) do not change when a line is repeated, so they
skip that de-duplication and only aggregate the distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.functions import parsing as P
from stationstats.operators import lines as L
from stationstats.operators.aggregates import TMAX, TMIN, side


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _class_is(name: str) -> Column:
    return F.col("class") == name


def record_counts(landed: DataFrame) -> DataFrame:
    """Lines read, lines per class, and distinct stations and station-years kept.

    One pass: file lines are de-duplicated on narrow columns, collapsed to
    counts per (class, station, year) — a table the size of the station-year
    grid — and that small table gives every figure.
    """
    cls = L.classify(landed)
    per_line = L.distinct_lines(cls.select("source_file", "line_no", "class", "station_id", "year"), landed)
    groups = per_line.groupBy("class", "station_id", "year").agg(F.count(F.lit(1)).alias("_n"))

    def lines_of(name: str) -> Column:
        return F.coalesce(F.sum(F.when(_class_is(name), F.col("_n"))), F.lit(0)).cast("bigint")

    kept = _class_is(P.KEPT)
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_lines"),
        lines_of(P.MALFORMED).alias("n_malformed"),
        lines_of(P.OTHER_ELEMENT).alias("n_other_element"),
        lines_of(P.MISSING).alias("n_missing"),
        lines_of(P.KEPT).alias("n_kept"),
        F.count_distinct(F.when(kept, F.col("station_id"))).alias("n_stations"),
        F.count(F.when(kept, F.lit(1))).alias("n_station_years"),
    )


def malformed_by_reason(malformed: DataFrame) -> DataFrame:
    """Malformed lines per reason and the number of files they touch."""
    return malformed.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("source_file").alias("files")
    )


def file_quality_report(landed: DataFrame) -> DataFrame:
    """Per delivered file, lines per class and the stations its kept lines feed."""
    cls = L.classify(landed)
    per_line = L.distinct_lines(cls.select("source_file", "line_no", "class", "station_id"), landed)
    return per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(_class_is(P.MALFORMED)).alias("malformed"),
        _count_if(_class_is(P.OTHER_ELEMENT)).alias("other_element"),
        _count_if(_class_is(P.MISSING)).alias("missing"),
        _count_if(_class_is(P.KEPT)).alias("kept"),
        F.count_distinct(F.when(_class_is(P.KEPT), F.col("station_id"))).alias("stations"),
    )


def element_census(parsed: DataFrame) -> DataFrame:
    """Parsed lines per element code exactly as written (case and spaces kept).

    Expects the ``element_raw`` column of parsed lines.
    """
    missing = P.is_missing_value(F.col("value"))
    out = parsed.groupBy(F.col("element_raw").alias("element")).agg(
        F.count(F.lit(1)).alias("lines"), _count_if(missing).alias("missing")
    )
    upper = F.upper("element")
    return out.select(
        "element",
        upper.alias("element_upper"),
        "lines",
        "missing",
        upper.isin(*P.TEMPERATURE_ELEMENTS).alias("temperature"),
    )


def year_element_counts(parsed: DataFrame) -> DataFrame:
    """Parsed lines per year and upper-cased element, with missing values."""
    return parsed.groupBy("year", "element").agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(P.is_missing_value(F.col("value"))).alias("missing"),
    )


def station_reading_counts(parsed: DataFrame) -> DataFrame:
    """Per station, parsed lines and how many are other elements, missing or kept.

    Expects the ``class`` column of parsed lines.
    """
    out = parsed.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(_class_is(P.OTHER_ELEMENT)).alias("other_element"),
        _count_if(_class_is(P.MISSING)).alias("missing"),
        _count_if(_class_is(P.KEPT)).alias("kept"),
    )
    denom = F.col("missing") + F.col("kept")
    share = F.when(denom > 0, F.col("missing") / denom)
    return out.withColumn("missing_share", share)


def quality_flag_census(readings_with_qflag: DataFrame) -> DataFrame:
    """Kept readings per element and quality flag (field 6 verbatim)."""
    return readings_with_qflag.groupBy("element", "qflag").agg(
        F.count(F.lit(1)).alias("readings")
    )


def duplicate_readings(readings_with_date: DataFrame) -> DataFrame:
    """Station, date and element combinations with more than one kept reading.

    ``distinct_values`` counts distinct numbers, NaN equal to NaN.
    """
    out = readings_with_date.groupBy("station_id", "date", "element").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("value").alias("distinct_values"),
    )
    return out.where(F.col("copies") > 1)


# Characters Java's String.trim removes from both ends: U+0000 to U+0020.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def case_colliding_station_ids(readings: DataFrame) -> DataFrame:
    """Station ids equal after trimming and upper-casing, which jobs keep apart."""
    per_id = readings.groupBy("station_id").agg(F.count(F.lit(1)).alias("_n"))
    folded = F.upper(F.regexp_replace("station_id", _EDGE_CONTROL, "")).alias("folded_id")
    groups = per_id.groupBy(folded).agg(
        F.array_sort(F.collect_list("station_id")).alias("variants"),
        F.sum("_n").cast("bigint").alias("readings"),
    )
    return groups.where(F.size("variants") >= 2)


def min_above_max_days(readings_with_date: DataFrame) -> DataFrame:
    """Station days whose greatest TMIN exceeds their least TMAX; NaN ignored."""
    r = readings_with_date.where(~F.isnan("value"))
    days = r.groupBy("station_id", "date").agg(
        F.max(side(TMIN)).alias("max_tmin"), F.min(side(TMAX)).alias("min_tmax")
    )
    return days.where(F.col("max_tmin") > F.col("min_tmax"))

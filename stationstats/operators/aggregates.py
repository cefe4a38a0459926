"""Temperature means and mergeable summaries.

All means are reading-weighted: every kept reading counts once, repeated
readings count again, TMIN and TMAX are separate sides and are not paired by
day. A side without readings is null, a NaN reading makes its mean NaN, and
infinities follow IEEE arithmetic.

Every aggregate here is a hash aggregate with a map-side partial step, so a
station holding a large share of all readings collapses to one partial row
per task before the shuffle; only (sum, count) pairs cross the network.
Coarser levels (station, country, year, all) are derived from finer
summaries rather than from the readings again, since sums and counts merge
exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TMIN = "TMIN"
TMAX = "TMAX"

SUMMARY_COLUMNS = ["tmin_sum", "tmin_count", "tmax_sum", "tmax_count"]


def side(element: str, value: Column | str = "value") -> Column:
    """The reading's value when it belongs to ``element``, else null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.col("element") == element, v)


def mean_columns() -> list[Column]:
    return [F.avg(side(TMIN)).alias("mean_tmin"), F.avg(side(TMAX)).alias("mean_tmax")]


def temperature_means(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean TMIN and TMAX per group of ``keys``."""
    return readings.groupBy(*keys).agg(*mean_columns())


def station_means(readings: DataFrame) -> DataFrame:
    """Mean minimum and maximum per station over all its readings; years are ignored."""
    return temperature_means(readings, ["station_id"])


def station_year_means(readings: DataFrame) -> DataFrame:
    """Mean minimum and maximum per station and year; years without readings are absent."""
    return temperature_means(readings, ["station_id", "year"])


def summarize(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum and count of each side per group; an empty side is (0.0, 0)."""
    return readings.groupBy(*keys).agg(
        F.coalesce(F.sum(side(TMIN)), F.lit(0.0)).alias("tmin_sum"),
        F.count(side(TMIN)).alias("tmin_count"),
        F.coalesce(F.sum(side(TMAX)), F.lit(0.0)).alias("tmax_sum"),
        F.count(side(TMAX)).alias("tmax_count"),
    )


def _ratio(total: str, count: str) -> Column:
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


def with_means(summaries: DataFrame) -> DataFrame:
    """Add count-weighted means to a summary table; null where a count is 0."""
    return summaries.withColumn("mean_tmin", _ratio("tmin_sum", "tmin_count")).withColumn(
        "mean_tmax", _ratio("tmax_sum", "tmax_count")
    )


def add_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total the sums and counts of summary rows per group of ``keys``."""
    return summaries.groupBy(*keys).agg(
        F.sum("tmin_sum").alias("tmin_sum"),
        F.sum("tmin_count").cast("bigint").alias("tmin_count"),
        F.sum("tmax_sum").alias("tmax_sum"),
        F.sum("tmax_count").cast("bigint").alias("tmax_count"),
    )


def merge_summaries(summaries: DataFrame, keys: Sequence[str] = ("station_id", "year")) -> DataFrame:
    """Add summaries from separate batches and derive count-weighted means.

    The result does not depend on how the rows were split into batches.
    """
    return with_means(add_summaries(summaries, list(keys)))


def series_of(yearly: DataFrame, key: str = "station_id") -> DataFrame:
    """Gather yearly rows into one ascending ``series`` array per station.

    Each station contributes one element per year, so an array is bounded by
    the number of years, however many readings the station has.
    """
    entry = F.struct("year", "mean_tmin", "mean_tmax")
    return yearly.groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("series"))


def station_time_series(readings: DataFrame) -> DataFrame:
    """One row per station with its yearly means in ascending year order."""
    return series_of(station_year_means(readings))


def means_rollup(readings: DataFrame) -> DataFrame:
    """Means per station and year, per station and overall, in one table.

    Station-year sums and counts are rolled up, so the readings are
    aggregated once and the three levels come from that small table.
    """
    sy = summarize(readings, ["station_id", "year"]).withColumn(
        "readings", F.col("tmin_count") + F.col("tmax_count")
    )
    rolled = sy.rollup("station_id", "year").agg(
        F.sum("tmin_sum").alias("tmin_sum"),
        F.sum("tmin_count").alias("tmin_count"),
        F.sum("tmax_sum").alias("tmax_sum"),
        F.sum("tmax_count").alias("tmax_count"),
        F.sum("readings").cast("bigint").alias("readings"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("station_year"))
        .when(F.col("_gid") == 1, F.lit("station"))
        .otherwise(F.lit("all"))
    )
    return with_means(rolled).select(
        level.alias("level"), "station_id", "year", "mean_tmin", "mean_tmax", "readings"
    )


def country_means(readings: DataFrame) -> DataFrame:
    """Means per country (first two characters of the station id) and its station count."""
    per_station = summarize(readings, ["station_id"])
    country = F.substring("station_id", 1, 2).alias("country")
    totals = per_station.groupBy(country).agg(
        F.sum("tmin_sum").alias("tmin_sum"),
        F.sum("tmin_count").alias("tmin_count"),
        F.sum("tmax_sum").alias("tmax_sum"),
        F.sum("tmax_count").alias("tmax_count"),
        F.count(F.lit(1)).alias("stations"),
    )
    return with_means(totals).select("country", "mean_tmin", "mean_tmax", "stations")


def decade_means(readings: DataFrame) -> DataFrame:
    """Means per station and decade (year rounded down to a multiple of 10)."""
    decade = (F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("int").alias("decade")
    return readings.groupBy("station_id", decade).agg(*mean_columns())


def station_month_means(readings_with_month: DataFrame) -> DataFrame:
    """Means per station and calendar month, pooled over years.

    Expects a ``month`` column; readings without a valid month are left out.
    """
    r = readings_with_month.where(F.col("month").isNotNull())
    return r.groupBy("station_id", "month").agg(
        *mean_columns(), F.count(F.lit(1)).alias("readings")
    )


def year_means(readings: DataFrame) -> DataFrame:
    """Means per year over all stations, reading-weighted, and the stations reporting."""
    sy = summarize(readings, ["station_id", "year"])
    totals = sy.groupBy("year").agg(
        F.sum("tmin_sum").alias("tmin_sum"),
        F.sum("tmin_count").alias("tmin_count"),
        F.sum("tmax_sum").alias("tmax_sum"),
        F.sum("tmax_count").alias("tmax_count"),
        F.count(F.lit(1)).alias("stations"),
    )
    return with_means(totals).select("year", "mean_tmin", "mean_tmax", "stations")


def diurnal_range(station_year: DataFrame) -> DataFrame:
    """Mean maximum minus mean minimum where both are known."""
    both = station_year.where(F.col("mean_tmin").isNotNull() & F.col("mean_tmax").isNotNull())
    return both.select(
        "station_id", "year", (F.col("mean_tmax") - F.col("mean_tmin")).alias("dtr")
    )


def _not_nan(value: str = "value") -> Column:
    return ~F.isnan(F.col(value))


def station_year_extremes(readings: DataFrame) -> DataFrame:
    """Lowest TMIN and highest TMAX per station and year; NaN left out."""
    return readings.groupBy("station_id", "year").agg(
        F.min(F.when(_not_nan(), side(TMIN))).alias("lowest_tmin"),
        F.max(F.when(_not_nan(), side(TMAX))).alias("highest_tmax"),
    )


def flagged_excluded_means(readings_with_qflag: DataFrame) -> DataFrame:
    """Station means over readings without a quality flag, and the flagged count."""
    unflagged = F.col("qflag") == ""
    return readings_with_qflag.groupBy("station_id").agg(
        F.avg(F.when(unflagged, side(TMIN))).alias("mean_tmin"),
        F.avg(F.when(unflagged, side(TMAX))).alias("mean_tmax"),
        F.count(F.when(~unflagged, F.lit(1))).alias("flagged"),
    )


def stations_missing_side(means: DataFrame) -> DataFrame:
    """Stations with exactly one mean absent, and which side it is."""
    one = F.col("mean_tmin").isNull() != F.col("mean_tmax").isNull()
    missing = F.when(F.col("mean_tmin").isNull(), F.lit(TMIN)).otherwise(F.lit(TMAX))
    return means.where(one).select("station_id", missing.alias("missing"))


def one_sided_years(station_year: DataFrame) -> DataFrame:
    """Station-years with only minimum or only maximum readings."""
    one = F.col("mean_tmin").isNull() != F.col("mean_tmax").isNull()
    missing = F.when(F.col("mean_tmin").isNull(), F.lit(TMIN)).otherwise(F.lit(TMAX))
    return station_year.where(one).select("station_id", "year", missing.alias("missing"))


def station_year_coverage(station_year: DataFrame) -> DataFrame:
    """Span of years per station, years with each side, and gap years."""
    agg = station_year.groupBy("station_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("years"),
        F.count("mean_tmin").alias("tmin_years"),
        F.count("mean_tmax").alias("tmax_years"),
    )
    gaps = (F.col("last_year") - F.col("first_year") + 1 - F.col("years")).cast("bigint")
    return agg.withColumn("gap_years", gaps)


def series_gaps(station_year: DataFrame) -> DataFrame:
    """Years missing between each station's first and last year, for stations with gaps."""
    agg = station_year.groupBy("station_id").agg(
        F.min("year").alias("_first"), F.max("year").alias("_last"),
        F.count(F.lit(1)).alias("_years"), F.collect_list("year").alias("_have"),
    )
    gappy = agg.where(F.col("_last") - F.col("_first") + 1 > F.col("_years"))
    missing = F.array_except(F.sequence("_first", "_last"), F.col("_have"))
    return gappy.select("station_id", missing.alias("missing_years"))

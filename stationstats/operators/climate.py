"""Daily climate reports: threshold days, heat waves, rain, breaks and gaps in records.

All take landed rows, but for ``series_breaks``, which takes station-year
means. Values are in tenths of a degree or of a millimetre. NaN passes no
threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationstats.functions import parsing as P
from stationstats.operators import lines as L
from stationstats.operators.analytics import finite


def real_date(text: str) -> Column:
    """The date written as exactly eight digits, or null if there is no such day."""
    iso = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when((F.length(text) == 8) & F.col(text).rlike("^[0-9]{8}"), iso.try_cast("date"))


def climate_indices(landed: DataFrame) -> DataFrame:
    """Frost days, ice days, summer days and tropical nights per station and year.

    Days are distinct, so repeated lines need no removal first.
    """
    kept = L.classify(landed, keep=[]).where(F.col("class") == P.KEPT)
    low, high, value = F.col("element") == "TMIN", F.col("element") == "TMAX", F.col("value")
    number = ~F.isnan("value")
    tests = {
        "tmin_days": low,
        "tmax_days": high,
        "frost_days": low & number & (value < 0),
        "tropical_nights": low & number & (value > 200),
        "ice_days": high & number & (value < 0),
        "summer_days": high & number & (value > 250),
    }
    days = kept.groupBy("station_id", "year", "date").agg(*[F.bool_or(test).alias(name) for name, test in tests.items()])
    return days.groupBy("station_id", "year").agg(*[F.count_if(name).alias(name) for name in tests])


def heat_waves(landed: DataFrame, above: float = 300.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with a maximum above ``above``."""
    kept = L.classify(landed, keep=[]).where((F.col("class") == P.KEPT) & (F.col("element") == "TMAX"))
    hot = kept.where(finite("value") & (F.col("value") > above)).withColumn("day", real_date("date"))
    days = hot.where("day is not null").groupBy("station_id", "day").agg(F.max("value").alias("peak"))
    # Within a run, the date and its number among the hot days advance together.
    number = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", number)).groupBy("station_id", "run")
    found = runs.agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count(F.lit(1)).alias("days"), F.max("peak").alias("peak")
    )
    return found.where(F.col("days") >= min_days).drop("run")


def precipitation_totals(landed: DataFrame, wet: float = 10.0) -> DataFrame:
    """Precipitation readings, their sum and the days with ``wet`` or more, per station and year."""
    parsed = L.classify(landed).where((F.col("class") != P.MALFORMED) & (F.col("element") == "PRCP"))
    readings = L.distinct_lines(L.drop_missing(parsed).select(*L.LINE_KEY, "station_id", "year", "date", "value"), landed)
    is_wet = ~F.isnan("value") & (F.col("value") >= wet)
    days = readings.groupBy("station_id", "year", "date").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("value").alias("total"), F.bool_or(is_wet).alias("wet")
    )
    return days.groupBy("station_id", "year").agg(
        F.sum("readings").alias("readings"), F.sum("total").alias("total"), F.count_if("wet").alias("wet_days")
    )


def station_element_span(landed: DataFrame) -> DataFrame:
    """First and last date per station and element, and how far each lags the station's latest."""
    parsed = L.drop_missing(L.classify(landed, keep=[]).where(F.col("class") != P.MALFORMED))
    dated = parsed.select("station_id", "element", real_date("date").alias("day")).where("day is not null")
    spans = dated.groupBy("station_id", "element").agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"))
    latest = F.max("last_date").over(Window.partitionBy("station_id"))
    return spans.withColumn("days_behind", F.datediff(latest, "last_date"))


def tavg_consistency(landed: DataFrame, tolerance: float = 50.0) -> DataFrame:
    """Reported daily averages against the midpoint of the day's minimum and maximum, per station."""
    parsed = L.classify(landed).where((F.col("class") != P.MALFORMED) & F.col("element").isin("TMIN", "TMAX", "TAVG"))
    readings = L.drop_missing(parsed.where(finite("value"))).select(*L.LINE_KEY, "station_id", "date", "element", "value")
    values = L.distinct_lines(readings, landed).groupBy("station_id", "date", "element", "value").agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy("station_id", "date")
    lowest = F.min(F.when(F.col("element") == "TMIN", F.col("value"))).over(day)
    highest = F.max(F.when(F.col("element") == "TMAX", F.col("value"))).over(day)
    averages = values.withColumn("midpoint", (lowest + highest) / 2).where("element = 'TAVG'")
    apart = averages.withColumn("apart", F.abs(F.col("value") - F.col("midpoint")))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    compared = total(F.col("apart").isNotNull())
    return apart.groupBy("station_id").agg(
        F.sum("n").alias("tavg_readings"),
        compared.alias("compared"),
        total(F.col("apart") > tolerance).alias("disagreements"),
        F.try_divide(F.sum(F.col("apart") * F.col("n")), compared).alias("mean_difference"),
    )


def series_breaks(station_year: DataFrame, min_years: int = 10) -> DataFrame:
    """Where each station's yearly mean maximum shifts most (standard normal homogeneity test)."""
    years = station_year.where(finite("mean_tmax")).select("station_id", "year", F.col("mean_tmax").alias("x"))
    station = Window.partitionBy("station_id")
    so_far = station.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    years = years.select(
        "*",
        F.count("x").over(station).alias("n"),
        F.avg("x").over(station).alias("mean"),
        F.stddev_pop("x").over(station).alias("spread"),
        (F.min("x").over(station) != F.max("x").over(station)).alias("varies"),
    )
    years = years.where(F.col("varies") & (F.col("n") >= min_years)).withColumn("off", F.col("x") - F.col("mean"))
    split = years.select(
        "*",
        F.count("x").over(so_far).alias("k"),
        F.avg("off").over(so_far).alias("before"),
        (F.sum("off").over(station) - F.sum("off").over(so_far)).alias("rest"),
    ).where("k < n")
    after = F.col("rest") / (F.col("n") - F.col("k"))
    a, b = F.col("before") / F.col("spread"), after / F.col("spread")
    scored = split.withColumn("t", F.col("k") * a * a + (F.col("n") - F.col("k")) * b * b).withColumn("shift", after - F.col("before"))
    # Rounded, so that ties are ties whatever the order of additions.
    first_best = F.struct(F.round("t", 9), -F.col("year"))
    return scored.groupBy("station_id").agg(
        F.first("n").alias("years"),
        F.max_by("year", first_best).alias("break_year"),
        F.max("t").alias("statistic"),
        F.max_by("shift", first_best).alias("shift"),
    )

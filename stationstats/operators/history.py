"""Station means as they stood at the end of each delivery month.

A reading belongs to the month in which its file line first landed. The
readings are summarized once per station and month; a month's means come from
the running sums of these small rows, so no reading is looked at again for
each later month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationstats.functions import parsing as P
from stationstats.operators import aggregates as A
from stationstats.operators import lines as L
from stationstats.operators.deliveries import first_landings

MICROS_A_DAY = 86_400_000_000


def utc_month(at: Column) -> Column:
    """The UTC month of a time as ``YYYY-MM``, whatever the session's time zone."""
    days = F.floor(F.unix_micros(at) / MICROS_A_DAY).cast("int")
    return F.substring(F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string"), 1, 7)


def station_means_history(landed: DataFrame) -> DataFrame:
    """``station_id, month, new_readings, readings, mean_tmin, mean_tmax``.

    There is a row for each month in which a reading of the station landed.
    ``readings`` and the means cover those that landed in it or earlier.
    """
    kept = L.classify(landed, keep=[*L.LINE_KEY, "received_at"]).where(F.col("class") == P.KEPT)
    readings = first_landings(kept.select(*L.LINE_KEY, "received_at", "station_id", "element", "value"))
    monthly = A.summarize(readings.withColumn("month", utc_month(F.col("received_at"))), ["station_id", "month"])
    so_far = Window.partitionBy("station_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = monthly.select(
        "station_id",
        "month",
        (F.col("tmin_count") + F.col("tmax_count")).alias("new_readings"),
        *[F.sum(name).over(so_far).alias(name) for name in A.SUMMARY_COLUMNS],
    )
    return A.with_means(running).select(
        "station_id", "month", "new_readings",
        (F.col("tmin_count") + F.col("tmax_count")).alias("readings"),
        "mean_tmin", "mean_tmax",
    )

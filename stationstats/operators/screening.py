"""Screen temperature readings: each gets the first verdict that applies to it.

``flagged``
    the source marked the reading's quality;
``impossible``
    no air temperature: not a number, below -90 or above 60 degrees;
``conflict``
    the same station, date and element has another value;
``inverted``
    the day's minimum is above its maximum, which condemns both;
``repeat``
    the same reading came earlier, by file and line;
``accepted``
    none of these, so at most one reading per station, date and element.

Every verdict is judged only among readings that no earlier one took: a
flagged value starts no conflict, and values in conflict invert nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.operators.lines import LINE_KEY

FLAGGED, IMPOSSIBLE, CONFLICT, INVERTED, REPEAT, ACCEPTED = VERDICTS = (
    "flagged", "impossible", "conflict", "inverted", "repeat", "accepted",
)
DAY = ["station_id", "date"]

#: Air temperatures that can occur, in tenths of a degree.
LOWEST, HIGHEST = -900.0, 600.0


def screen_readings(readings: DataFrame) -> DataFrame:
    """Add ``verdict`` to readings with the columns ``date`` and ``qflag``.

    What a day's readings say together fits one row, which is aggregated
    before the shuffle and joined back; a station day with very many readings
    can be split between tasks. The readings are used twice, so pass a stored
    table.
    """
    value = F.col("value")
    own = (
        F.when(F.col("qflag") != "", FLAGGED)
        .when(F.isnan(value) | (value < LOWEST) | (value > HIGHEST), IMPOSSIBLE)
    )
    judged = readings.withColumn("own", own)

    def open_side(element: str) -> list[Column]:
        here = F.col("own").isNull() & (F.col("element") == element)
        return [
            F.min(F.when(here, value)).alias(f"{element}_low"),
            F.max(F.when(here, value)).alias(f"{element}_high"),
            F.min(F.when(here, F.struct(*LINE_KEY))).alias(f"{element}_first"),
        ]

    days = judged.groupBy(*DAY).agg(*open_side("TMIN"), *open_side("TMAX"))
    of_element = lambda what: F.when(F.col("element") == "TMIN", F.col(f"TMIN_{what}")).otherwise(F.col(f"TMAX_{what}"))
    agreed = (F.col("TMIN_low") == F.col("TMIN_high")) & (F.col("TMAX_low") == F.col("TMAX_high"))
    verdict = (
        F.when(F.col("own").isNotNull(), F.col("own"))
        .when(of_element("low") != of_element("high"), CONFLICT)
        .when(agreed & (F.col("TMIN_low") > F.col("TMAX_low")), INVERTED)
        .when(F.struct(*LINE_KEY) != of_element("first"), REPEAT)
        .otherwise(ACCEPTED)
    )
    return judged.join(days, DAY).select(*LINE_KEY, *DAY, "element", "value", verdict.alias("verdict"))

"""Bring differently spelled ids of one station together.

Delivered files write some ids in lower case, with white space around them,
or with Greek capitals that look like Latin ones. The readings are summarized
once per spelling; ``spellings/`` under the output folder maps each spelling to its unified
id, with its sums and counts, and the means of a unified id come from those.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.operators import aggregates as A

#: White space and control characters up to U+0020.
BLANKS = "".join(map(chr, range(0x21)))

#: Greek capitals and the Latin letters that look like them.
GREEK = "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
LATIN = "ABEZHIKMNOPTYX"

SPELLINGS = "station_id string, unified_id string, tmin_sum double, tmin_count bigint, tmax_sum double, tmax_count bigint"


def unified_id(station_id: Column) -> Column:
    """The id without blanks around it, in upper case and Latin letters."""
    return F.translate(F.upper(F.btrim(station_id, F.lit(BLANKS))), GREEK, LATIN)


def unify_station_ids(readings: DataFrame, output: str) -> None:
    """Write the table of spellings of all stations of ``readings``. Fails if it exists."""
    spelled = A.summarize(readings, ["station_id"])
    spelled = spelled.select("station_id", unified_id(F.col("station_id")).alias("unified_id"), *A.SUMMARY_COLUMNS)
    spelled.write.parquet(os.path.join(output, "spellings"))


def read_spellings(spark: SparkSession, output: str) -> DataFrame:
    """Each spelling with its unified id and summary."""
    return spark.read.schema(SPELLINGS).parquet(os.path.join(output, "spellings"))


def unified_means(spellings: DataFrame) -> DataFrame:
    """``unified_id, spellings, readings, mean_tmin, mean_tmax``, spellings ascending by their bytes."""
    names = spellings.groupBy("unified_id").agg(F.sort_array(F.collect_set("station_id")).alias("spellings"))
    means = A.merge_summaries(spellings, ["unified_id"])
    return names.join(means, "unified_id").select(
        "unified_id", "spellings", (F.col("tmin_count") + F.col("tmax_count")).alias("readings"), "mean_tmin", "mean_tmax"
    )

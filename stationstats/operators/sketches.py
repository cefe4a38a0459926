"""Small-memory estimates: distinct stations, quantiles and heavy hitters.

Each is one aggregate whose per-task state is a fixed-size sketch that
merges across tasks, so the memory used does not grow with the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.operators.aggregates import TMAX


def approx_station_count(stations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ``station_id``; ``rsd`` is its relative
    standard deviation (1% keeps the estimate within 5% with near certainty)."""
    return stations.agg(
        F.approx_count_distinct("station_id", rsd).cast("double").alias("stations_estimate")
    )


def approx_tmax_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of each station's TMAX readings.

    The rank error is at most readings / ``accuracy``.
    """
    tmax = readings.where((F.col("element") == TMAX) & ~F.isnan("value"))
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    out = tmax.groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return out.select(
        "station_id", "readings",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def heavy_hitters(
    keys: DataFrame,
    column: str = "station_id",
    share: float = 0.01,
    tracked: int = 10000,
) -> DataFrame:
    """Keys holding about ``share`` or more of all rows, with estimated counts.

    A frequent-items sketch tracking ``tracked`` keys per task estimates
    each count within roughly 3.5 / ``tracked`` of the total. The cut-off is
    three quarters of ``share``: every key at ``share`` or above is kept and
    no key below half of it is, with the estimate error well inside both
    margins.
    """
    top = int(round(1.0 / (0.75 * share))) + 1
    agg = keys.agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k(`{column}`, {top}, {tracked})").alias("_top"),
    )
    items = agg.select("_total", F.explode("_top").alias("_t"))
    return items.where(F.col("_t.count") >= F.lit(0.75 * share) * F.col("_total")).select(
        F.col("_t.item").alias(column), F.col("_t.count").cast("double").alias("lines_estimate")
    )

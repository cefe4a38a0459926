"""Algebraic laws: summaries merge to the same means however lines are split."""

from __future__ import annotations

from compare import diff_rows
from pyspark.sql import functions as F

from stationstats.operators import aggregates as A
from stationstats.operators import lines as L
from stationstats.sources import tables as T


def test_merge_of_any_split_equals_station_means(spark, sf001):
    readings = L.temperature_readings(T.landed_lines(spark, sf001))
    direct = A.station_means(readings)
    parts = readings.withColumn("part", F.abs(F.hash("source_file", "line_no")) % 3)
    summaries = A.summarize(parts, ["part", "station_id"])
    merged = A.merge_summaries(summaries, ["station_id"]).select("station_id", "mean_tmin", "mean_tmax")
    assert diff_rows(merged.collect(), direct.collect()) == []


def test_file_summaries_add_up_to_station_summaries(spark, sf001):
    readings = L.temperature_readings(T.landed_lines(spark, sf001))
    by_file = A.summarize(readings, ["source_file", "station_id"])
    added = A.add_summaries(by_file, ["station_id"])
    direct = A.summarize(readings, ["station_id"])
    assert diff_rows(added.collect(), direct.collect()) == []


def test_rollup_levels_agree(spark, sf001):
    readings = L.temperature_readings(T.landed_lines(spark, sf001))
    rolled = A.means_rollup(readings)
    station = rolled.where(F.col("level") == "station").select("station_id", "mean_tmin", "mean_tmax")
    assert diff_rows(station.collect(), A.station_means(readings).collect()) == []
    total = rolled.where(F.col("level") == "all").collect()
    assert len(total) == 1 and total[0].readings == readings.count()


def test_line_classes_add_up(spark, odd):
    from stationstats.operators import quality as Q

    counts = Q.record_counts(T.landed_lines(spark, odd)).collect()[0]
    assert counts.n_malformed + counts.n_other_element + counts.n_missing + counts.n_kept == counts.n_lines

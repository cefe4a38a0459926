"""Upsert job: fold newly delivered lines into the station-year summary store.

The job keeps its own batch log and summary rows next to the store, in the
same shapes as the stored tables it starts from:

``batch_log/``
    ``started`` (with the files the batch reads) and ``committed`` events;
``summaries/batch_id=<n>/``
    station-year sums and counts written by batch ``n``;
``store/batch_id=<n>/``
    one row per station and year over all batches committed up to ``n``, with means.

A run picks the next batch id, logs it as started with the files no
committed batch covers, writes that batch's summaries, merges them with the
newest committed store into a new version of it, and then logs the batch as
committed. Readers take the newest committed version, so a run that stops at
any step leaves the store as it was, and its files stay uncovered: the next
run reads them again, and nothing is counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.operators import aggregates as A
from stationstats.operators import batches as B
from stationstats.operators import lines as L
from stationstats.sources.tables import read_or_empty

LOG = "batch_log"
SUMMARIES = "summaries"
STORE = "store"

FILES_PER_LOG_ROW = 10_000

LOG_SCHEMA = "batch_id bigint, status string, logged_at timestamp, source_files array<string>"


def _summary_schema() -> str:
    return (
        "batch_id bigint, station_id string, year int, tmin_sum double, tmin_count bigint, "
        "tmax_sum double, tmax_count bigint"
    )


def upsert(landed: DataFrame, prior: DataFrame, log: DataFrame, store_dir: str) -> int:
    """Run one upsert batch; returns its batch id."""
    spark = landed.sparkSession
    own_log_path = os.path.join(store_dir, LOG)
    own_rows_path = os.path.join(store_dir, SUMMARIES)
    logs = log.select("batch_id", "status", "logged_at", "source_files").unionByName(
        read_or_empty(spark, own_log_path, LOG_SCHEMA)
    )
    rows = prior.select(*_summary_schema_columns()).unionByName(
        read_or_empty(spark, own_rows_path, _summary_schema()).select(*_summary_schema_columns())
    )
    last = logs.select("batch_id").unionByName(rows.select("batch_id")).agg(F.max("batch_id")).first()[0]
    batch_id = int(last or 0) + 1

    fresh = B.uncovered_lines(landed, logs)
    # A log row names a bounded number of files, however many have landed.
    files = fresh.select("source_file").distinct()
    parts = max(1, -(-files.count() // FILES_PER_LOG_ROW))
    part = F.pmod(F.xxhash64("source_file"), F.lit(parts))
    named = files.groupBy(part) if parts > 1 else files.groupBy()
    started = named.agg(F.sort_array(F.collect_list("source_file")).alias("source_files")).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(B.STARTED).alias("status"),
        F.current_timestamp().alias("logged_at"),
        "source_files",
    )
    started.write.mode("append").parquet(own_log_path)

    summaries = A.summarize(L.temperature_readings(fresh), ["station_id", "year"])
    # Each batch owns one partition folder, so a rerun of the same id
    # replaces exactly its own rows.
    summaries.write.mode("overwrite").parquet(os.path.join(own_rows_path, f"batch_id={batch_id}"))
    before = _newest_store(spark, store_dir)
    if before is None:
        before = B.compact_summary_store(prior.select(*_summary_schema_columns()), log)
    columns = [c for c in _summary_schema_columns() if c != "batch_id"]
    new = spark.read.schema(summaries.schema).parquet(os.path.join(own_rows_path, f"batch_id={batch_id}"))
    both = before.select(*columns).unionByName(new.select(*columns))
    store = A.with_means(A.add_summaries(both, ["station_id", "year"]))
    store.write.mode("overwrite").parquet(os.path.join(store_dir, STORE, f"batch_id={batch_id}"))
    committed = spark.createDataFrame([(batch_id, B.COMMITTED, None, None)], LOG_SCHEMA).withColumn(
        "logged_at", F.current_timestamp()
    )
    committed.write.mode("append").parquet(own_log_path)
    return batch_id


def _newest_store(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The store as of the newest committed batch of this folder, if there is one."""
    log = read_or_empty(spark, os.path.join(store_dir, LOG), LOG_SCHEMA)
    newest = B.committed_batches(log).agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return spark.read.parquet(os.path.join(store_dir, STORE, f"batch_id={newest}"))


def _summary_schema_columns() -> list[str]:
    return ["batch_id", "station_id", "year", "tmin_sum", "tmin_count", "tmax_sum", "tmax_count"]


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The store of the newest committed batch."""
    store = _newest_store(spark, store_dir)
    if store is None:
        raise FileNotFoundError(f"no committed batch in {store_dir}")
    return store

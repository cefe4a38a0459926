"""Versions of the summary store: one per committed batch, merged and expired under readers.

Layout under the store's folder:

``rows/<write>/added=<version>/``
    summary rows by the version that added them, and ``rows/<write>/`` where such folders were merged;
``catalog/<n>/``
    every version with its batch, commit time and the folders it reads.

A version holds its own batch's rows and those of all earlier versions. Each
row carries the version that added it, so a version is the rows up to its
number in the folders it names, and merging folders changes no version.

Every step writes new folders first and then a new catalog. Readers take the
newest complete catalog, so a step that stopped has changed nothing, and
running it again does what is left. Folders that no version names any more stay until
:meth:`SummaryVersions.remove_unused` is called, so that readers that began
before can finish.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationstats.operators import batches as B
from stationstats.operators.aggregates import SUMMARY_COLUMNS
from stationstats.sources.tables import read_or_empty
from stationstats.sources.workspace import folder_bytes, path_exists, remove_folder, subfolders

CATALOG, ROWS = "catalog", "rows"

VERSIONS = "version bigint, batch_id bigint, committed_at timestamp, expired boolean, folders array<string>"
SUMMARIES = (
    "version bigint, batch_id bigint, station_id string, year int, "
    "tmin_sum double, tmin_count bigint, tmax_sum double, tmax_count bigint"
)

#: Folders with fewer bytes than this are merged.
SMALL_FOLDER = 128 * 1024 * 1024
KEEP = dt.timedelta(days=60)


class SummaryVersions:
    """The versions kept in one folder. One writer at a time; any number of readers."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self.spark = spark
        self.store_dir = store_dir
        self._made: list[str] = []

    def catalog(self) -> DataFrame:
        """All versions ever made; expired ones are marked and name no folders."""
        path = os.path.join(self.store_dir, CATALOG)
        complete = [n for n in self._catalogs() if path_exists(self.spark, os.path.join(path, str(n), "_SUCCESS"))]
        return read_or_empty(self.spark, os.path.join(path, str(max(complete, default=0))), VERSIONS)

    def read(self, version: int | None = None) -> DataFrame:
        """The summary rows of a kept version; of the newest one by default."""
        kept = self.catalog().where("not expired")
        chosen = kept if version is None else kept.where(F.col("version") == version)
        newest = chosen.orderBy(F.desc("version")).first()
        if newest is None:
            raise LookupError(f"no such version in {self.store_dir}: {version or 'newest'}")
        return self._read_folders(newest.folders).where(F.col("version") <= newest.version)

    def add_batches(self, summaries: DataFrame, log: DataFrame) -> None:
        """Add a version for each committed batch that has none yet, in order of commit.

        All of them are written together, each to a folder of its own.
        """
        known = self.catalog()
        last = known.orderBy(F.desc("version")).first()
        before, folders = (last.version, last.folders) if last else (0, [])
        commits = log.where(F.col("status") == B.COMMITTED).groupBy("batch_id").agg(F.min("logged_at").alias("committed_at"))
        # The window runs over one row per new batch.
        place = F.row_number().over(Window.orderBy("committed_at", "batch_id")) + F.lit(before)
        new = commits.join(known, "batch_id", "left_anti").withColumn("version", place.cast("bigint"))
        if new.isEmpty():
            return
        rows = B.committed_summaries(summaries, log).join(new.select("batch_id", "version"), "batch_id")
        write = self._new_folder()
        added = self._typed(rows).withColumn("added", F.col("version")).hint("rebalance", "added")
        added.write.partitionBy("added").parquet(os.path.join(self.store_dir, write))
        # A batch without rows has a version, but no folder.
        names = [name for name in subfolders(self.spark, os.path.join(self.store_dir, write)) if name.startswith("added=")]
        self._made += [f"{write}/{name}" for name in names]
        own = F.lit(sorted(int(name.removeprefix("added=")) for name in names)).cast("array<bigint>")
        own = F.transform(F.filter(own, lambda v: v <= F.col("version")), lambda v: F.concat(F.lit(f"{write}/added="), v.cast("string")))
        named = F.concat(F.lit(folders).cast("array<string>"), own)
        self._publish(known.unionByName(new.select("version", "batch_id", "committed_at", F.lit(False).alias("expired"), named.alias("folders"))))

    def merge_folders(self, small: int = SMALL_FOLDER) -> None:
        """Write the rows of all folders below ``small`` bytes into one; larger ones stay as they are."""
        last = self.catalog().where("not expired").orderBy(F.desc("version")).first()
        folders = last.folders if last else []
        merged = [name for name in folders if folder_bytes(self.spark, os.path.join(self.store_dir, name)) < small]
        if len(merged) < 2:
            return
        write = self._new_folder()
        rows = self._read_folders(merged).hint("rebalance").sortWithinPartitions("version", "station_id", "year")
        rows.write.parquet(os.path.join(self.store_dir, write))
        self._made.append(write)
        old = F.lit(merged)
        renamed = F.concat(F.array_except("folders", old), F.array(F.lit(write)))
        self._publish(self.catalog().withColumn("folders", F.when(F.arrays_overlap("folders", old), renamed).otherwise(F.col("folders"))))

    def expire(self, keep: dt.timedelta = KEEP) -> None:
        """Expire versions committed more than ``keep`` before the newest one, which stays."""
        known = self.catalog()
        last = known.orderBy(F.desc("version")).first()
        if last is None:
            return
        age = F.unix_micros(F.lit(last.committed_at)) - F.unix_micros("committed_at")
        over = (age > keep // dt.timedelta(microseconds=1)) & (F.col("version") != last.version)
        if known.where(over & ~F.col("expired")).isEmpty():
            return
        folders = F.when(over, F.array().cast("array<string>")).otherwise(F.col("folders"))
        self._publish(known.withColumn("folders", folders).withColumn("expired", F.col("expired") | over))

    def unused(self) -> list[str]:
        """Folders of rows made through this object that no kept version reads."""
        used = {r[0] for r in self.catalog().select(F.explode("folders")).distinct().collect()}
        return [name for name in self._made if name not in used]

    def remove_unused(self) -> None:
        """Delete the folders of :meth:`unused`. Call it once readers that began before the last merge are done.

        Folders left by earlier runs are not touched; the store's owner can
        delete those that the catalog doesn't name.
        """
        for name in self.unused():
            remove_folder(self.spark, os.path.join(self.store_dir, name))
            self._made.remove(name)

    def totals(self) -> DataFrame:
        """One row per kept version with its station-years and the totals over its rows.

        The rows are read once, and each version's totals follow from those of the
        version before it.
        """
        known = self.catalog()
        last = known.orderBy(F.desc("version")).first()
        rows = self._read_folders(last.folders if last else [])
        sums = rows.groupBy("version").agg(*[F.sum(name).alias(name) for name in SUMMARY_COLUMNS])
        first = rows.groupBy("station_id", "year").agg(F.min("version").alias("version"))
        first = first.groupBy("version").agg(F.count(F.lit(1)).alias("station_years"))
        so_far = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        per_version = known.join(sums, "version", "left").join(first, "version", "left")
        columns = {"station_years": "bigint", "tmin_sum": "double", "tmin_count": "bigint", "tmax_sum": "double", "tmax_count": "bigint"}
        running = [F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(kind).alias(name) for name, kind in columns.items()]
        return (
            per_version.select("version", "batch_id", "committed_at", "expired", *running)
            .where("not expired")
            .drop("expired")
        )

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SUMMARIES)
        return self.spark.read.schema(SUMMARIES).parquet(*[os.path.join(self.store_dir, name) for name in folders])

    def _typed(self, rows: DataFrame) -> DataFrame:
        fields = self.spark.createDataFrame([], SUMMARIES).schema.fields
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])

    def _new_folder(self) -> str:
        return f"{ROWS}/{uuid.uuid4().hex}"

    def _catalogs(self) -> list[int]:
        return [int(name) for name in subfolders(self.spark, os.path.join(self.store_dir, CATALOG)) if name.isdigit()]

    def _publish(self, catalog: DataFrame) -> None:
        """Make ``catalog`` the newest one; two writers at once can't publish the same number."""
        number = max(self._catalogs(), default=0) + 1
        catalog.coalesce(1).write.mode("errorifexists").parquet(os.path.join(self.store_dir, CATALOG, str(number)))


def maintain_summary_store(summaries: DataFrame, log: DataFrame, store_dir: str, keep: dt.timedelta = KEEP) -> SummaryVersions:
    """Bring the versions in ``store_dir`` up to date: add, merge and expire. Running it again finishes what a stop left open."""
    store = SummaryVersions(summaries.sparkSession, store_dir)
    store.add_batches(summaries, log)
    store.expire(keep)
    store.merge_folders()
    return store

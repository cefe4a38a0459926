"""Read delivered text files as lines with file name and line number.

``spark.read.text`` splits large files into blocks read by separate tasks,
and a line that crosses a block boundary belongs to the block where it
starts. Within a task, lines come in file order, and
``monotonically_increasing_id`` numbers them consecutively. The lines are
read once and staged with their block and number; a line's number in its
file is then the count of lines in the file's earlier blocks plus its place
in its own, both taken from the staged table. Where a later read would cut
the blocks makes no difference, and no file is gathered into a single task.

Lines end at ``\\n`` unless another separator is given, so a carriage return
stays part of its line.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationstats.sources.workspace import fresh_dir

# Largest number of read splits whose offset table is broadcast. A row holds
# a path and two numbers, so this is about 20 MB at 200 bytes a path.
MAX_BROADCAST_SPLITS = 100_000


def scan_lines(
    spark: SparkSession,
    path: str,
    max_broadcast_splits: int = MAX_BROADCAST_SPLITS,
    line_sep: str | None = "\n",
    staging: str | None = None,
) -> DataFrame:
    """``source_file, line_no, line, received_at`` for every line under ``path``.

    ``path`` is a folder, a file or a glob. ``source_file`` is the file's
    path relative to the folder, or to the last folder before the first
    wildcard; a single file has its own name. ``received_at`` is the file's
    modification time, standing for when it landed. ``line_sep=None`` ends
    lines at a line feed, a carriage return or both. The lines are staged in
    ``staging``, by default a new folder in the session's shared folder.

    Up to ``max_broadcast_splits`` block offsets are broadcast to the lines,
    so the lines themselves are not shuffled; beyond that the join shuffles.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    raw = reader.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.monotonically_increasing_id().alias("_id"),
    )
    staging = staging or fresh_dir(spark, "scanned-lines")
    raw.write.parquet(staging)
    lines = spark.read.schema(raw.schema).parquet(staging)
    blocks = lines.groupBy("_path", "_block").agg(F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_path",
        "_block",
        # Names are worked out once for a block, not for every line.
        _file_name(path).alias("source_file"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first_id") + 1).alias("_shift"),
    )
    # Staged too, so that counting the blocks and joining them read the lines once.
    staged_offsets = fresh_dir(spark, "line-offsets")
    offsets.write.parquet(staged_offsets)
    offsets = spark.read.schema(offsets.schema).parquet(staged_offsets)
    side = F.broadcast(offsets) if offsets.count() <= max_broadcast_splits else offsets
    line_no = (F.col("_id") + F.col("_shift")).cast("bigint")
    return lines.join(side, ["_path", "_block"]).select("source_file", line_no.alias("line_no"), "line", "received_at")


def _file_name(path: str) -> Column:
    """The name of the file at ``_path``, relative to the scanned ``path``."""
    # The reader gives URIs; a plus sign in a name is not a space.
    plain = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    plain = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    root = _path_part(path)
    if re.search(r"[*?\[{]", root):
        root = re.split(r"[*?\[{]", root)[0].rpartition("/")[0]
    own = F.substring_index(plain, "/", -1)
    return F.when(plain == root, own).otherwise(F.substring(plain, len(root) + 2, 1 << 20))


def _path_part(path: str) -> str:
    """The path component of ``path`` (absolute for a local path), no trailing slash."""
    if "://" in path or path.startswith("file:"):
        part = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path)
    else:
        part = os.path.abspath(path)
    return part.rstrip("/")

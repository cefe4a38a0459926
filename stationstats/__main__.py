"""Command line: ``python -m stationstats JOB INPUT_FOLDER OUTPUT_FOLDER``.

JOB is ``station-means`` (first report), ``time-series`` (second report),
``ingest`` or ``upsert`` (fold new files into the station-year summary
store). INPUT_FOLDER holds the ``obs_lines`` table (and, for ``upsert``,
``prior_summaries`` and ``batch_log``); OUTPUT_FOLDER must not exist for
the reports. Run it with ``spark-submit`` on a cluster
or with plain ``python`` for a local session.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import SparkSession

from stationstats.plans import ingest as I
from stationstats.plans import reports as R
from stationstats.plans import store as ST
from stationstats.sources import tables as T
from stationstats.sources.text import scan_lines
from stationstats.sources.workspace import remove_folder

JOBS = {
    "station-means": R.station_means_report,
    "time-series": R.station_time_series_report,
    "ingest": I.ingest_observations,
    "upsert": ST.upsert,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stationstats", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder holding the obs_lines table")
    parser.add_argument("output", help="output folder")
    parser.add_argument("--files", type=int, default=None, help="number of report files")
    parser.add_argument(
        "--text", action="store_true",
        help="INPUT_FOLDER holds delivered text files instead of the obs_lines table",
    )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"stationstats-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    staging = f"{args.output.rstrip('/')}-scanned-{uuid.uuid4().hex}"
    landed = scan_lines(spark, args.input, staging=staging) if args.text else T.landed_lines(spark, args.input)
    if args.job == "ingest":
        JOBS[args.job](landed, args.output)
    elif args.job == "upsert":
        prior, log = T.prior_summaries(spark, args.input), T.batch_log(spark, args.input)
        JOBS[args.job](landed, prior, log, args.output)
    else:
        JOBS[args.job](landed, args.output, args.files)
    if args.text:
        remove_folder(spark, staging)


if __name__ == "__main__":
    main()

"""From landed rows to classified file lines and temperature readings.

Landed rows are what ingestion sees: ``source_file, line_no, line,
received_at``. A file can land more than once (a re-delivery repeats every
line under a later ``received_at``) and a delivery can be appended twice, so
a file line is identified by ``(source_file, line_no)`` and counted once.

Every line falls in exactly one class, the first that applies:

``malformed``
    fewer than four fields (``missing_field``), a value that is not a number
    (``bad_value``), or a date without a year (``bad_date``);
``other_element``
    an element other than TMAX or TMIN;
``missing``
    a value equal to -9999;
``kept``
    a temperature reading.

Classification is a projection of the line alone, and every copy of a file
line carries the same text. So the operators here classify and project
first, and de-duplicate afterwards on the narrow projected rows: the shuffle
that removes re-deliveries moves a few small columns, never the raw text
(which may carry remarks of thousands of characters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from stationstats.functions import parsing as P

LINE_KEY = ["source_file", "line_no"]

#: Lines of a file that are de-duplicated by the same task.
STRETCH = 8192

#: Landed rows for each task that de-duplicates lines, about. It sorts them in some 300 MB.
ROWS_PER_TASK = 4_000_000

OBSERVATION_COLUMNS = ["source_file", "line_no", "station_id", "year", "element", "value"]


CLASSIFIED_COLUMNS = [
    "class", "reason", "station_id", "year", "element", "value", "date", "element_raw", "qflag",
]


def classify(landed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add class, reason and parsed fields to each landed row.

    ``keep`` names the input columns to carry along (default: the file line
    key). The result has one row per input row; nothing is de-duplicated.

    The work is staged so that every costly step runs once per row: one
    split of a short prefix, one test per field, one cast. The last step is
    a one-row ``inline``, which keeps a later filter on ``class`` above the
    classification instead of letting the optimizer copy the whole
    classification into a filter next to the scan.
    """
    keep = LINE_KEY if keep is None else keep
    # Only the first six fields are ever read, so split a short prefix cut
    # at the sixth comma rather than the whole line, which may carry a
    # remark of thousands of characters.
    split = landed.select(
        *keep, "line", P.split_fields(F.substring_index("line", ",", 6)).alias("_f")
    )
    f = F.col("_f")
    fields = split.select(
        *keep,
        "line",
        P.field(f, 1).alias("_station"),
        P.field(f, 2).alias("_date"),
        P.field(f, 3).alias("_element_raw"),
        P.field(f, 4).alias("_token"),
        P.field(f, 6).alias("_field6"),
    )
    token = F.col("_token")
    tests = fields.select(
        *keep,
        "_station", "_date", "_element_raw", "_field6",
        # Four fields once trailing empty ones are dropped: a non-empty
        # fourth field settles it; only an empty one needs the whole line.
        F.when(token.isNull(), F.lit(False))
        .when(token != "", F.lit(True))
        .otherwise(P.has_four_fields(F.col("line")))
        .alias("_four"),
        P.reads_as_double(token).alias("_numeric"),
        P.has_year(F.col("_date")).alias("_dated"),
        token.try_cast("double").alias("_value"),
        F.upper("_element_raw").alias("_element"),
        F.substring("_date", 1, 4).try_cast("int").alias("_year"),
    )
    reason = (
        F.when(~F.col("_four"), F.lit(P.MISSING_FIELD))
        .when(~F.col("_numeric"), F.lit(P.BAD_VALUE))
        .when(~F.col("_dated"), F.lit(P.BAD_DATE))
    )
    with_reason = tests.withColumn("_reason", reason)
    ok = F.col("_reason").isNull()
    cls = (
        F.when(~ok, F.lit(P.MALFORMED))
        .when(~F.col("_element").isin(*P.TEMPERATURE_ELEMENTS), F.lit(P.OTHER_ELEMENT))
        .when(P.is_missing_value(F.col("_value")), F.lit(P.MISSING))
        .otherwise(F.lit(P.KEPT))
    )
    out = {
        "class": cls,
        "reason": F.col("_reason"),
        "station_id": F.when(ok, F.col("_station")),
        "year": F.when(ok, F.col("_year")),
        "element": F.when(ok, F.col("_element")),
        "value": F.when(ok, F.col("_value")),
        # Raw fields some reports look at: the date text, the element as
        # written, and the quality flag (field 6, empty when absent).
        "date": F.when(ok, F.col("_date")),
        "element_raw": F.when(ok, F.col("_element_raw")),
        "qflag": F.when(ok, F.coalesce(F.col("_field6"), F.lit(""))),
    }
    return with_reason.select(
        *keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in out.items()])))
    )


def distinct_lines(df: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """One row per file line ``(source_file, line_no)``.

    All copies of a file line hold the same text, so every column here is a
    function of the line and any copy stands for the line. Floating values are
    carried, not grouped on, so a -0.0 reading keeps its sign.

    Rows are sorted only after the shuffle, by as many tasks as the session has
    shuffle partitions, or more if ``landed``, the rows that ``df`` was made
    from, are many. So a task's memory depends neither on the size of the table
    nor on how small tasks are merged. Counting the rows of a stored table reads
    no data.
    Stretches of a file stay together, which keeps later groups by file,
    station or date few in each task.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if landed is not None:
        tasks = max(tasks, -(-landed.count() // ROWS_PER_TASK))
    dealt = df.withColumn("_stretch", F.floor(F.col("line_no") / STRETCH)).repartition(tasks, "source_file", "_stretch")
    # Line numbers come first, since they sort faster than file names.
    return dealt.dropDuplicates(["line_no", "source_file", "_stretch"]).drop("_stretch")


def distinct_wide_lines(df: DataFrame) -> DataFrame:
    """:func:`distinct_lines` for rows that carry the line text.

    Grouping on every non-floating column (text included) keeps a hash
    aggregate, which beats sorting wide rows; floating columns are carried
    with ``first`` so -0.0 keeps its sign.
    """
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    keys = [c for c in df.columns if c not in floating]
    if not floating:
        return df.distinct()
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in floating]).select(*df.columns)


def file_lines(landed: DataFrame) -> DataFrame:
    """Each distinct file line once, with its text: ``source_file, line_no, line``."""
    return distinct_wide_lines(landed.select("source_file", "line_no", "line"))


def line_classes(landed: DataFrame) -> DataFrame:
    """Every file line with its class, reason and parsed station, year, element and value."""
    cls = classify(file_lines(landed), keep=["source_file", "line_no", "line"])
    return cls.select(
        "source_file", "line_no", "line", "class", "reason", "station_id", "year", "element", "value"
    )


def malformed_records(landed: DataFrame) -> DataFrame:
    """File lines that cannot be parsed, with the first check each fails."""
    cls = classify(landed, keep=["source_file", "line_no", "line"])
    bad = cls.where(F.col("class") == P.MALFORMED)
    return distinct_wide_lines(bad.select("source_file", "line_no", "line", "reason"))


def malformed_lines(landed: DataFrame) -> DataFrame:
    """Malformed file lines without their text: ``source_file, line_no, reason``."""
    bad = classify(landed).where(F.col("class") == P.MALFORMED)
    return distinct_lines(bad.select("source_file", "line_no", "reason"), landed)


def parsed_lines(landed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct file lines that are not malformed, with class and parsed fields.

    ``extra`` adds more of the classified columns (``date``, ``qflag``,
    ``element_raw``, ``class``).
    """
    extra = extra or []
    cls = classify(landed)
    good = cls.where(F.col("class") != P.MALFORMED)
    return distinct_lines(good.select(*OBSERVATION_COLUMNS, *extra), landed)


def parse_observations(landed: DataFrame) -> DataFrame:
    """Typed observations of every line that is not malformed, any element."""
    return parsed_lines(landed)


def filter_elements(observations: DataFrame) -> DataFrame:
    """Keep TMAX and TMIN observations; the element is already upper-cased."""
    return observations.where(F.col("element").isin(*P.TEMPERATURE_ELEMENTS))


def drop_missing(observations: DataFrame, sentinel: float = P.MISSING_SENTINEL) -> DataFrame:
    """Drop observations whose value equals the sentinel numerically; NaN stays."""
    return observations.where(~(F.col("value") == F.lit(float(sentinel))))


def temperature_readings(landed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Kept readings: parsed, TMAX or TMIN, not missing; one row per file line.

    ``extra`` adds more of the classified columns (``date``, ``qflag``).
    """
    extra = extra or []
    cls = classify(landed)
    kept = cls.where(F.col("class") == P.KEPT)
    return distinct_lines(kept.select(*OBSERVATION_COLUMNS, *extra), landed)


def kept_rows(landed: DataFrame) -> DataFrame:
    """Kept readings of every landed row, repeated lines included.

    Enough for minima, maxima and existence, which repeats cannot change,
    and spares the shuffle that removes them.
    """
    return classify(landed).where(F.col("class") == P.KEPT)

"""Column expressions that read one delivered weather line.

A delivered line is ``station_id,YYYYMMDD,element,value[,mflag,qflag,sflag,time,...]``.
The rules are those of a Java program that splits and parses the line, so
numbers and fields read exactly as Java reads them:

* fields are split at every comma; quotes mean nothing;
* trailing empty fields do not count (``"a,b,c,,,"`` has three fields);
* the value is a number as ``Double.parseDouble`` reads it;
* the year is the first four characters of the date, four ASCII digits or a
  sign and three digits;
* the element matches TMAX or TMIN in any letter case but is not trimmed.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line classes, in the order the checks apply.
MALFORMED = "malformed"
OTHER_ELEMENT = "other_element"
MISSING = "missing"
KEPT = "kept"

# Reasons a line is malformed, in the order the checks apply.
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"
BAD_DATE = "bad_date"

# The value that marks a missing reading.
MISSING_SENTINEL = -9999.0

# Number syntax accepted by Java's Double.parseDouble: leading and trailing
# characters up to U+0020 are ignored; then an optional sign and NaN,
# Infinity, a decimal literal with optional exponent and d/f suffix, or a
# hexadecimal literal with a binary exponent.
JAVA_DOUBLE_PATTERN = (
    r"^[\x00-\x20]*[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
    r")[\x00-\x20]*\z"
)

# A date whose first four characters make a year: four ASCII digits, or a
# sign and three.
YEAR_PREFIX_PATTERN = r"^(?:[0-9]{4}|[+-][0-9]{3})"

# At least four fields once trailing empty fields are dropped: three commas,
# then a non-comma character somewhere after them.
FOUR_FIELDS_PATTERN = r"(?s)^(?:[^,]*,){3},*[^,]"

TEMPERATURE_ELEMENTS = ("TMAX", "TMIN")


def split_fields(line: Column) -> Column:
    """All comma-separated fields of the line, trailing empty ones included."""
    return F.split(line, ",", -1)


def field(fields: Column, position: int) -> Column:
    """Field at 1-based ``position``, or null when the line is shorter."""
    return F.get(fields, position - 1)


def has_four_fields(line: Column) -> Column:
    return line.rlike(FOUR_FIELDS_PATTERN)


def is_java_double(token: Column) -> Column:
    return token.rlike(JAVA_DOUBLE_PATTERN)


def reads_as_double(token: Column) -> Column:
    """:func:`is_java_double`, with the pattern tested only where it matters.

    Spark's cast calls Java's parser first, so a finite result settles it;
    the pattern tells Java's spellings of NaN and infinity from others.
    """
    value = token.try_cast("double")
    return F.when(F.abs(value) < float("inf"), F.lit(True)).otherwise(is_java_double(token))


def has_year(date: Column) -> Column:
    return date.rlike(YEAR_PREFIX_PATTERN)


def is_missing_value(value: Column) -> Column:
    """True when the value equals the sentinel numerically (-9999.0 included)."""
    return value == F.lit(MISSING_SENTINEL)


def month_of(date: Column) -> Column:
    """Calendar month from characters 5 and 6 of the date, when 01 to 12."""
    mm = F.substring(date, 5, 2)
    return F.when(mm.rlike(r"^(?:0[1-9]|1[0-2])\z"), mm.cast("int"))

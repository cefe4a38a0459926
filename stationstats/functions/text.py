"""Render doubles as Java's default text, with the shortest digits.

Reports print a mean the way ``Double.toString`` does on current JVMs: the
fewest significant digits that read back to the same double (the closest
such digits when there is a choice), at least one digit after the point,
scientific form (``5.0E-4``, ``1.0E7``) when the magnitude is below 10^-3 or
at least 10^7, and ``NaN``, ``Infinity``, ``-Infinity``.

Spark's double-to-string cast uses the JVM it runs on, and older JVMs
sometimes print more digits than needed (``1.0E23`` comes out as
``9.999999999999999E22``). So the cast is checked: the 17-digit mantissa
``m`` is cut to one digit fewer than the cast printed, rounding both down
and up with exact integer arithmetic; if either reads back to the same
double, the cast was not shortest and the shortest cut is searched for.
All of it is built-in expressions evaluated inside the JVM; the search is
a higher-order function that runs only for those rare values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = 17


def _significant_digits(text: Column) -> Column:
    """Number of significant digits in a plain or scientific decimal text."""
    mantissa = F.regexp_extract(text, r"^-?([0-9.]+)", 1)
    digits = F.regexp_replace(mantissa, r"\.", "")
    return F.length(F.regexp_replace(F.regexp_replace(digits, r"^0+", ""), r"0+$", ""))


def _cut_pair(m: Column, exp: Column, p: Column) -> tuple[Column, Column, Column]:
    """``m`` (17 digits, last digit at 10^exp) cut to ``p`` significant digits,
    rounded down and up, as texts; and whether rounding down is nearer."""
    unit = F.pow(F.lit(10.0), F.lit(_DIGITS) - p).try_cast("bigint")
    rem = m % unit
    down = m - rem
    tail = F.concat(F.lit("e"), exp.cast("string"))
    down_t = F.concat(down.cast("string"), tail)
    up_t = F.concat((down + unit).cast("string"), tail)
    return down_t, up_t, rem * 2 < unit


def _cuts(m: Column, exp: Column, p: Column) -> Column:
    """Both cuts of :func:`_cut_pair`, the nearer one first."""
    down_t, up_t, down_nearer = _cut_pair(m, exp, p)
    return F.when(down_nearer, F.array(down_t, up_t)).otherwise(F.array(up_t, down_t))


def _reads_back(text: Column, magnitude: Column) -> Column:
    return text.try_cast("double") == magnitude


def _layout(text: Column) -> Column:
    """Lay out ``<digits>e<exp>`` (exp of the last digit) as Double.toString does."""
    raw = F.regexp_extract(text, r"^([0-9]+)e", 1)
    last_exp = F.regexp_extract(text, r"e(-?[0-9]+)$", 1).try_cast("int")
    digits = F.regexp_replace(raw, r"0+$", "")
    exp = last_exp + F.length(raw) - 1
    n = F.length(digits)
    int_len = exp + 1
    int_part = F.when(n > int_len, F.substring(digits, F.lit(1), int_len)).otherwise(
        F.rpad(digits, int_len, F.lit("0"))
    )
    tail = F.when(n > int_len, F.substring(digits, int_len + 1, F.lit(_DIGITS + 2))).otherwise(
        F.lit("")
    )
    plain_big = F.concat(int_part, F.lit("."), F.when(tail == "", F.lit("0")).otherwise(tail))
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    frac = F.substring(digits, 2, _DIGITS + 2)
    scientific = F.concat(
        F.substring(digits, 1, 1), F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac),
        F.lit("E"), exp.cast("string"),
    )
    plain = F.when(exp >= 0, plain_big).otherwise(plain_small)
    return F.when((exp >= -3) & (exp < 7), plain).otherwise(scientific)


def java_double_text(value: Column) -> Column:
    """Text of a double as Java prints it, shortest digits; null stays null."""
    cast_text = value.cast("string")
    magnitude = F.abs(value)
    sci = F.call_function("format_string", F.lit("%.16e"), magnitude)
    m = F.regexp_replace(F.regexp_extract(sci, r"^([0-9.]+)e", 1), r"\.", "").try_cast("bigint")
    exp = F.regexp_extract(sci, r"e([+-][0-9]+)$", 1).try_cast("int") - (_DIGITS - 1)
    n = _significant_digits(cast_text)
    finite_nonzero = (~F.isnan(value)) & (magnitude != F.lit(float("inf"))) & (value != 0)
    down_t, up_t, _ = _cut_pair(m, exp, F.least(n - 1, F.lit(_DIGITS)))
    shorter = _reads_back(down_t, magnitude) | _reads_back(up_t, magnitude)
    needs_fix = finite_nonzero & (n > 1) & shorter
    candidates = F.flatten(
        F.transform(F.sequence(F.lit(1), F.lit(_DIGITS)), lambda p: _cuts(m, exp, p))
    )
    first = F.slice(F.filter(candidates, lambda t: _reads_back(t, magnitude)), 1, 1)
    # The layout runs inside the function on the one chosen text, so the
    # search stays a single expression evaluated only in the rare branch.
    shortest = F.get(F.transform(first, _layout), 0)
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(needs_fix, F.concat(sign, shortest)).otherwise(cast_text)


def text_or_null(value: Column) -> Column:
    """Java text of a mean, or ``NULL`` when the mean is absent."""
    return F.coalesce(java_double_text(value), F.lit("NULL"))

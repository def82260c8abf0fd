"""Strict text-to-value parsing as JVM column expressions.

Spark's own casts are lenient in ways the panel must not be ('1d' casts to
1.0, '2020' to a date), so every parse is guarded by a pattern first and then
done with a ``try_`` function, which yields null instead of raising under ANSI.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# The two accepted date layouts of a price line: a day, or a day and a time. No line break may follow, which a cast would trim.
STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def parse_number(text: Column) -> Column:
    """The text as a double when it is a plain decimal number, else null (never NaN)."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_stamp(text: Column) -> Column:
    """The text as a timestamp when it is a valid day or day-and-time, else null.

    Calendar-invalid values such as 2021-02-30 give null as well.
    """
    return F.when(text.rlike(STAMP_PATTERN), text.try_cast("timestamp"))


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def ticker_from_path(path: Column) -> Column:
    """Ticker of a delivered file: its name without the last extension, upper-cased."""
    return F.upper(F.regexp_replace(file_name(path), r"\.[^.]*$", ""))


def normalize_ticker(text: Column) -> Column:
    """A requested ticker name trimmed and upper-cased; empty names become null."""
    t = F.upper(F.trim(text))
    return F.when(F.length(t) > 0, t)


def nan_to_null(c: Column) -> Column:
    """Null in place of NaN, so counts and averages skip it."""
    return F.when(~F.isnan(c), c)

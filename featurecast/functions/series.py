"""Parsing of headerless monthly CSV export lines (``yyyy-MM,value``).

A line is split at commas.  The first field must start with a four-digit
year, '-', and a one- or two-digit month; later text in the field is ignored.
Month 13 means January of the next year (and 0 December of the previous one).
The value is the second field, trimmed of control characters and spaces; it
is read as a decimal number, ``NaN`` or ``[+-]Infinity``.  A missing, empty or
unreadable value becomes 0.0, while a line without a year-month start fails
the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MONTH_START_PATTERN = r"^([0-9]{4})-([0-9]{1,2})"
# First field of a regular line: exactly yyyy-MM with month 01-12.
REGULAR_MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# A decimal number as a CSV export writes it: sign, digits, fraction, exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INFINITY_PATTERN = r"^[+-]?Infinity\z"
# Characters up to U+0020 (space, tab, CR, other controls) at either end.
EDGE_BLANKS_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+$"
TRAILING_BLANKS_PATTERN = r"[\x00-\x20]+$"

MS_PER_DAY = 86_400_000


def month_start_ms(first_field: Column) -> Column:
    """Epoch milliseconds (UTC) of the first day of the field's month.

    Fails the job with ``Invalid timestamp format: <field>`` when the field
    does not start with a year-month.
    """
    ok = first_field.rlike(MONTH_START_PATTERN)
    year = F.regexp_extract(first_field, MONTH_START_PATTERN, 1).cast("int")
    month = F.regexp_extract(first_field, MONTH_START_PATTERN, 2).cast("int")
    y = F.when(ok, year + F.floor((month - 1) / 12).cast("int"))
    m = F.when(ok, F.pmod(month - 1, F.lit(12)) + 1)
    start = F.unix_date(F.make_date(y, m, F.lit(1))).cast("long") * F.lit(MS_PER_DAY)
    message = F.concat(F.lit("Invalid timestamp format: "), F.coalesce(first_field, F.lit("null")))
    return F.when(ok, start).otherwise(F.raise_error(message))


def trim_blanks(text: Column) -> Column:
    """Trim characters up to U+0020 from both ends, as Java's String.trim."""
    return F.regexp_replace(text, EDGE_BLANKS_PATTERN, "")


def value_kind(field: Column) -> Column:
    """Classify a value field: 'number', 'nan', 'infinity' or 'default'."""
    t = trim_blanks(field)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), F.lit("number"))
        .when(t == F.lit("NaN"), F.lit("nan"))
        .when(t.rlike(INFINITY_PATTERN), F.lit("infinity"))
        .otherwise(F.lit("default"))
    )


def parse_value(field: Column) -> Column:
    """Read a value field as double; missing or unreadable text gives 0.0."""
    t = trim_blanks(field)
    readable = t.rlike(DECIMAL_PATTERN) | (t == F.lit("NaN")) | t.rlike(INFINITY_PATTERN)
    return F.when(readable, t.try_cast("double")).otherwise(F.lit(0.0))


def split_fields(line: Column) -> Column:
    """Split a line at every comma, keeping empty trailing fields."""
    return F.split(line, ",", -1)


def parse_series_line(line: Column) -> tuple[Column, Column]:
    """Return ``(timestamp, value)`` Columns for an export line."""
    fields = split_fields(line)
    first = F.get(fields, 0)
    return month_start_ms(first), parse_value(F.get(fields, 1))

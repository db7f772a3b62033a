"""Date-part extraction from ``yyyy-MM-dd`` text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A date text: exactly four ASCII digits, '-', month 01-12, '-', day 01-31 and
# nothing else (``\z`` so that a trailing line break does not match).
DATE_TEXT_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\z"


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def date_parts(text: Column) -> tuple[Column, Column, Column]:
    """Split date text into ``(year int, month string, day string)``.

    The text must match ``yyyy-MM-dd`` exactly and the year must not be 0000.
    A day past the end of its month is clamped to the month's last day, so
    ``2023-02-30`` gives 2023, '02', '28'.  NULL or any other text gives three
    NULLs; the row itself is kept.
    """
    ok = text.rlike(DATE_TEXT_PATTERN) & (F.substring(text, 1, 4) != F.lit("0000"))
    year = F.when(ok, F.substring(text, 1, 4).cast("int"))
    month = F.when(ok, F.substring(text, 6, 2).cast("int"))
    day = F.when(ok, F.substring(text, 9, 2).cast("int"))
    first = F.make_date(year, month, F.lit(1))
    date = F.least(F.date_add(first, day - 1), F.last_day(first))
    return (
        F.year(date),
        _two_digits(F.month(date)),
        _two_digits(F.dayofmonth(date)),
    )

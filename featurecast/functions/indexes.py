"""Validation of category indexes for one-hot encoding.

A category index must be a whole, non-negative number that fits in a 32-bit
int.  ``index_problem`` describes what is wrong with a value (NULL when it is
valid), so a job can either report bad rows or fail on them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

# Messages of the one-hot encoder, kept word for word.
NULL_MESSAGE = "Null value not supported."
NEGATIVE_MESSAGE = "Negative value not supported."
NOT_INTEGER_TEMPLATE = ("Value ", " cannot be parsed as indexed integer.")


def shortest_decimal(value: Column) -> Column:
    """The shortest decimal text that reads back as the same double.

    It has at least one fractional digit, and an exponent from 10^7 on and below
    10^-3: ``0.5``, ``3.0E9``, ``2.0E23``, ``1.0E-9``.
    """
    def first_exact(most_digits: int, form: str) -> Column:
        texts = F.transform(F.sequence(F.lit(1), F.lit(most_digits)), lambda digits: F.call_function(
            "format_string", F.concat(F.lit("%."), digits.cast("string"), F.lit(form)), value))
        return F.get(F.filter(texts, lambda text: text.cast("double") == value), 0)

    size = F.abs(value)
    with_exponent = F.regexp_replace(first_exact(16, "E"), r"E\+?(-?)0*", "E$1")
    return (F.when(F.isnan(value) | (size == float("inf")) | (size == 0.0), value.cast("string"))
            .when((size >= 1e7) | (size < 1e-3), with_exponent)
            .otherwise(first_exact(20, "f")))


def index_problem(value: Column, as_text: Callable[[Column], Column] = shortest_decimal) -> Column:
    """Return the error message for an invalid index, or NULL if it is valid.

    The value is widened to double first.  NaN, fractions and values outside
    the int range are not indexes; the message shows the value as its
    :func:`shortest_decimal`.  ``-0.0`` counts as 0.
    """
    v = value.cast("double")
    as_int = v.try_cast("int")
    whole = as_int.isNotNull() & (as_int.cast("double") == v)
    return (
        F.when(v.isNull(), F.lit(NULL_MESSAGE))
        .when(~whole, F.concat(F.lit(NOT_INTEGER_TEMPLATE[0]), as_text(v),
                               F.lit(NOT_INTEGER_TEMPLATE[1])))
        .when(v < 0, F.lit(NEGATIVE_MESSAGE))
    )


def checked_index(value: Column) -> Column:
    """Return the value as an int index, failing the job on an invalid one.

    The message shows the value as Spark casts it to text, which compiles into the
    job; older Java versions give a few large values more digits than they need.
    """
    problem = index_problem(value, lambda v: v.cast("string"))
    return F.when(problem.isNull(), value.cast("double").cast("int")).otherwise(
        F.raise_error(problem)
    )

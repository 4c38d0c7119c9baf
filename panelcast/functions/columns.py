"""Scalar column expressions used across the library.

All of them run inside Spark's generated code and stay valid with ANSI mode on:
division goes through ``try_divide``, so a zero divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value is kept."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def missing(c: str | Column) -> Column:
    """True where a cell is NULL or NaN."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is zero or either side is NULL."""
    return F.try_divide(col_of(a), col_of(b))


def share_pct(part: str | Column, whole: str | Column) -> Column:
    """Part as a percentage of the whole, such as the employment rate."""
    return safe_div(part, whole) * F.lit(100.0)


def per_capita(total: str | Column, population: str | Column) -> Column:
    """A total divided by the population."""
    return safe_div(total, population)


def apply_share(share: str | Column, total: str | Column) -> Column:
    """A share applied to a total, such as the labour share times GDP: the wage bill."""
    return col_of(share) * col_of(total)


def pct_change(current: str | Column, previous: str | Column) -> Column:
    """(current / previous - 1) * 100; NULL for a NULL operand or a zero previous value."""
    return (safe_div(current, previous) - F.lit(1.0)) * F.lit(100.0)


def log_positive(c: str | Column) -> Column:
    """Natural logarithm; NULL for NULL, zero or negative values."""
    c = col_of(c)
    return F.when(c > 0, F.log(c))


def growth_direction(c: str | Column) -> Column:
    """'contraction' below zero, 'expansion' at or above zero, NULL for NULL."""
    c = col_of(c)
    return F.when(c < 0, F.lit("contraction")).when(c >= 0, F.lit("expansion"))


def year_start(year: str | Column) -> Column:
    """1 January of a year, as a date."""
    return F.make_date(col_of(year), F.lit(1), F.lit(1))

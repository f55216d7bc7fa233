"""Exact money and rating arithmetic.

Amounts stay decimals end to end: ``quantity * unit_price`` is exact and so is its
sum. Means are taken as ``sum / count`` in decimal and rounded once, at the scale
asked for, so no value is rounded twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schemas import REVENUE


def line_amount(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Exact amount of one line: ``decimal(21,2)``; its sum is ``decimal(31,2)``."""
    return F.col(quantity) * F.col(unit_price)


def revenue_sum(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    return F.sum(line_amount(quantity, unit_price)).cast(REVENUE)


def exact_mean(total: Column, count: Column, scale: int, precision: int = 14,
               half_even: bool = False, total_scale: int = 0) -> Column:
    """``total / count`` as a decimal rounded once to ``scale`` places.

    ``total`` is read as ``decimal(20, total_scale)``; dividing it by a
    ``decimal(20,0)`` count keeps at least 18 fractional digits, far more than any
    rounding here needs, so halves are decided on the exact quotient: away from zero
    by default, to even with ``half_even``.
    """
    quotient = total.cast(T.DecimalType(20, total_scale)) / count.cast(T.DecimalType(20, 0))
    rounded = F.bround(quotient, scale) if half_even else F.round(quotient, scale)
    return rounded.cast(T.DecimalType(precision, scale))


def mean_decimal(column: str, scale: int, precision: int = 14, half_even: bool = False,
                 column_scale: int = 0) -> Column:
    """Aggregate: exact mean of a decimal (of ``column_scale`` places) or integer column."""
    return exact_mean(F.sum(F.col(column)), F.count(F.col(column)), scale, precision, half_even,
                      column_scale)


def mean_rating(column: str = "rating", half_even: bool = False) -> Column:
    """Aggregate: mean rating to one decimal, as a double."""
    return mean_decimal(column, 1, 14, half_even).cast(T.DoubleType())


def utc_date(ts: Column) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

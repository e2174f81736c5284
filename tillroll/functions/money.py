"""Exact monetary arithmetic. Amounts avoid floating point, so totals reconcile to the cent."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.columns import ColumnOrName, as_column, coalesce_zero

DOLLARS = DecimalType(16, 2)
DOLLAR_TOTAL = DecimalType(26, 2)

_CENT = Decimal("0.01")
_MAX_CENTS = 10**DOLLARS.precision - 1
_BILLION = 10**9


def cents_to_dollars(cents: ColumnOrName) -> Column:
    """Convert integer cents to dollars. Overflow raises an error regardless of ANSI mode."""
    cents = as_column(cents)
    overflow = F.raise_error(
        F.format_string("%d cents is too large for a dollar amount", cents)
    )
    dollars = (cents * F.lit(_CENT)).cast(DOLLARS)
    return F.when(~cents.between(-_MAX_CENTS, _MAX_CENTS), overflow).otherwise(dollars)


def cents_to_wide_dollars(cents: ColumnOrName) -> Column:
    """Convert integer cents to dollars as `DOLLAR_TOTAL`, which is wide enough for any amount."""
    return (as_column(cents) * F.lit(_CENT)).cast(DOLLAR_TOTAL)


def cents_sum(cents: ColumnOrName) -> Column:
    """Sum integer cents to an exact dollar total, or null if there are no non-null values.

    Summing integers is about twice as fast as summing decimals, so prefer this on fact tables.
    Whole billions and remainders are summed separately to avoid overflow on very large amounts.
    """
    cents = as_column(cents)
    billions = F.sum(F.call_function("div", cents, F.lit(_BILLION))).cast(
        "decimal(19,0)"
    )
    return cents_to_wide_dollars(billions * _BILLION + F.sum(cents % _BILLION))


def cents_sum_or_zero(cents: ColumnOrName) -> Column:
    """Sum integer cents to an exact dollar total, or zero if there are no non-null values."""
    return coalesce_zero(cents_sum(cents))


def dollar_sum(dollars: ColumnOrName) -> Column:
    """Sum dollar amounts exactly, returning null if there are no non-null values."""
    return F.sum(dollars).cast(DOLLAR_TOTAL)


def dollar_sum_or_zero(dollars: ColumnOrName) -> Column:
    """Sum dollar amounts exactly, returning zero if there are no non-null values."""
    return coalesce_zero(dollar_sum(dollars))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles to avoid early decimal rounding. Return null if `denominator` is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )

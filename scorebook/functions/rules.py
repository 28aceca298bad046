"""Value rules of the mart's declared types, as column predicates and casts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorebook.functions.measures import col

# Largest magnitude a DECIMAL(5,2) column holds.
DECIMAL_5_2_MAX = Decimal("999.99")

# An ISO calendar date written exactly as four, two and two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def too_long(c: str | Column, limit: int) -> Column:
    """Text longer than ``limit`` Unicode characters, spaces included."""
    return F.length(col(c)) > F.lit(limit)


def rounded_2(c: str | Column) -> Column:
    """The value rounded half-up to two places."""
    return F.round(col(c), 2)


def out_of_decimal_5_2(c: str | Column) -> Column:
    """Outside -999.99..999.99 once rounded half-up to two places."""
    return F.abs(rounded_2(c)) > F.lit(DECIMAL_5_2_MAX)


def to_decimal_5_2(c: str | Column) -> Column:
    """Round half-up to two places; null when the value does not fit DECIMAL(5,2)."""
    return F.when(~out_of_decimal_5_2(c), rounded_2(c).cast("decimal(5,2)"))


def iso_date(c: str | Column) -> Column:
    """The date written exactly YYYY-MM-DD, or null when the text is not such a valid date."""
    return F.when(col(c).rlike(ISO_DATE_PATTERN), F.try_to_date(col(c), "yyyy-MM-dd"))


def not_iso_date(c: str | Column) -> Column:
    """A non-null text that is not a valid calendar date written YYYY-MM-DD."""
    return col(c).isNotNull() & iso_date(c).isNull()

"""Parsing and exact arithmetic helpers as Column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric text: optional sign, digits with optional fraction or a leading-point
# fraction, optional exponent, no spaces.
NUMERIC_TEXT = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Infinity spelled 'inf' or 'infinity' in any case, with an optional sign.
INFINITE_TEXT = r"\A[+-]?(?i:inf|infinity)\z"
# A year-month-day date with one- or two-digit month and day.
LOOSE_DATE_TEXT = r"\A\d{4}-\d{1,2}-\d{1,2}\z"
# A date written exactly YYYY-MM-DD.
ISO_DATE_TEXT = r"\A\d{4}-\d{2}-\d{2}\z"
# ISO-8601 date and time ending in Z or an offset +HH:MM / -HH:MM.
ZONED_TIMESTAMP_TEXT = (
    r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})\z")


def is_numeric_text(col: Column) -> Column:
    """True for finite or infinite numeric text; null for null input."""
    return col.rlike(NUMERIC_TEXT) | col.rlike(INFINITE_TEXT)


def coerce_number(col: Column) -> Column:
    """Numeric text as a double (infinities kept); anything else null."""
    return F.when(col.rlike(NUMERIC_TEXT), col.try_cast("double")).when(
        col.rlike(INFINITE_TEXT),
        F.when(col.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))


def is_finite(col: Column) -> Column:
    """True for a double that is neither infinite nor NaN."""
    return ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def coerce_date(col: Column) -> Column:
    """A real year-month-day date with one- or two-digit parts, else null."""
    return F.when(col.rlike(LOOSE_DATE_TEXT), F.try_to_date(col, "yyyy-M-d"))


def iso_date(col: Column) -> Column:
    """A real date written exactly YYYY-MM-DD, else null."""
    return F.when(col.rlike(ISO_DATE_TEXT), F.try_to_date(col, "yyyy-MM-dd"))


def is_zoned_timestamp(col: Column) -> Column:
    """ISO-8601 date and time that parses and carries Z or an explicit offset."""
    return col.rlike(ZONED_TIMESTAMP_TEXT) & col.try_cast("timestamp").isNotNull()


def month_key(date_col: Column) -> Column:
    """Calendar month of a date as YYYY-MM text."""
    return F.date_format(date_col, "yyyy-MM")


def weekday_monday0(date_col: Column) -> Column:
    """Day of week with Monday = 0 through Sunday = 6."""
    return F.weekday(date_col)


def round_half_even_ratio(numerator: Column, denominator: Column, decimals: int = 2,
                          scale: int = 0) -> Column:
    """(numerator * 10^scale) / denominator rounded half-to-even at ``decimals``, exactly.

    Works on exact decimals: the quotient is taken in integers of the last kept
    digit, and the remainder decides the rounding. Null when the divisor is 0.
    """
    dec = "decimal(38,0)"
    factor = 10 ** (decimals + scale)
    num = numerator.cast(dec) * F.lit(factor).cast(dec)
    den = denominator.cast(dec)
    sign = F.signum(num) * F.signum(den)
    a, b = F.abs(num), F.abs(den)
    q = F.floor(a / b).cast(dec)
    r = a - q * b
    twice = r * F.lit(2).cast(dec)
    rounded = F.when(twice > b, q + 1).when(
        (twice == b) & (F.pmod(q, F.lit(2).cast(dec)) == 1), q + 1).otherwise(q)
    value = (rounded * sign).cast("double") / F.lit(10.0 ** decimals)
    return F.when(den != 0, value)

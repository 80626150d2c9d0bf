"""Ratio and rounding helpers that use decimal arithmetic so that ties are detected exactly."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, try_divide, when

# Dividing two operands of this type gives 14 decimal places.
_OPERAND_TYPE = "DECIMAL(24,4)"


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient, or 0 if the divisor is zero or either operand is null."""
    dividend, divisor = (
        col(c) if isinstance(c, str) else c for c in (dividend, divisor)
    )
    return coalesce(
        try_divide(dividend.cast(_OPERAND_TYPE), divisor.cast(_OPERAND_TYPE)), lit(0)
    )


def ratio(dividend: Column | str, divisor: Column | str, scale: int = 0) -> Column:
    """Return the quotient rounded half to even, or 0 if the divisor is zero."""
    return bround(safe_divide(dividend, divisor), scale)


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage rounded to one decimal place, or 0 if the denominator is zero."""
    numerator = col(numerator) if isinstance(numerator, str) else numerator
    return ratio(100 * numerator, denominator, 1)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum the values, optionally filtered by ``where``, returning 0 instead of null."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def rates_within_tolerance(
    left: tuple[str, str], right: tuple[str, str], tolerance: float
) -> Column:
    """Check whether two rates differ by at most ``tolerance`` percentage points.

    Each rate is a ``(numerator, denominator)`` pair. Cross-multiplying instead of dividing keeps
    the boundary exact. A rate with a zero denominator is treated as 0.
    """
    (a, b), (c, d) = (
        (
            when(col(denominator) == 0, 0)
            .otherwise(col(numerator))
            .cast(_OPERAND_TYPE),
            when(col(denominator) == 0, 1)
            .otherwise(col(denominator))
            .cast(_OPERAND_TYPE),
        )
        for numerator, denominator in (left, right)
    )
    return 100 * F.abs(a * d - c * b) <= Decimal(str(tolerance)) * F.abs(b * d)

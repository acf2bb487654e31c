"""Monetary arithmetic with totals that are independent of Spark's summation order.

Amounts are doubles because the feed may contain NaN and infinity. A naive sum of doubles varies
with partitioning and accumulates floating-point error over billions of rows, so amounts are
converted to exactly representable values before summing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STEPS_PER_UNIT = 2.0**10
_LARGEST_SPLIT_AMOUNT = 2.0**43


def round_to_cents(amount: Column) -> Column:
    """Round half up using the double's shortest decimal representation, so 1.005 becomes 1.01.

    Spark's `round` does this through a string conversion. The arithmetic fast path is several times
    faster and gives the same result unless the amount is very large or close to a half cent.
    """
    nearest_cents = F.rint(amount * 100)
    use_fast_path = (
        F.abs(amount * 100 - nearest_cents) < 0.499
    ) & nearest_cents.between(1, 1e11)
    return F.when(use_fast_path, nearest_cents / 100).otherwise(F.round(amount, 2))


def cents(column: str = "net_amount") -> Column:
    """Convert an already rounded amount to whole cents. Totals are exact up to 90 trillion."""
    return F.rint(F.col(column) * 100)


def sum_amounts(column: str = "net_amount", where: Column | None = None) -> Column:
    """Sum already rounded amounts exactly, treating rows that don't match `where` as 0."""
    amount_cents = (
        cents(column) if where is None else F.when(where, cents(column)).otherwise(0.0)
    )
    return F.sum(amount_cents) / 100


def split_for_summing(amount: Column) -> tuple[Column, Column]:
    """Split an unrounded amount into a multiple of 1/1024 and a residual, to be summed separately.

    The multiples sum exactly, and the residuals are too small for their rounding error to affect
    the least significant bit of the total.
    """
    quantized = F.rint(amount * _STEPS_PER_UNIT) / _STEPS_PER_UNIT
    coarse = F.when(F.abs(amount) < _LARGEST_SPLIT_AMOUNT, quantized).otherwise(amount)
    return coarse, F.nanvl(amount - coarse, F.lit(0.0))


def is_finite(column: Column | str) -> Column:
    """Check whether a value is finite: false for NaN and +/-infinity, null for null input."""
    return F.abs(column) < float("inf")

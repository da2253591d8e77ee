"""Safe arithmetic helpers for division by zero, floating-point error and non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this threshold are treated as floating-point error.
TOLERANCE = 1e-9


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null, and normalize negative zero to 0."""
    # x - x is 0 for finite x and NaN otherwise. Avoiding a conditional lets Spark evaluate x only once.
    return F.nanvl(value + (value - value), F.lit(None))


def clip(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp ``value`` to the given bounds. The value must not be null."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def zero_if_negligible(value: Column) -> Column:
    """Replace values whose magnitude is below ``TOLERANCE`` with 0."""
    return F.when(F.abs(value) < TOLERANCE, 0.0).otherwise(value)


def exceeds_limit(amount: Column, limit: Column) -> Column:
    """Check whether ``amount`` exceeds ``limit`` by more than ``TOLERANCE``."""
    return amount - limit > TOLERANCE

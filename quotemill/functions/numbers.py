"""Null-safe arithmetic on prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(value) < INFINITY


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return ``new / old - 1``, or null if either input is null or ``old`` is 0."""
    return F.try_divide(new, old) - 1


def clip(value: Column | str, low: float = -INFINITY, high: float = INFINITY) -> Column:
    """Clip a value to ``[low, high]``. Unlike plain ``greatest`` or ``least``, this preserves nulls."""
    return F.when(
        column(value).isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def round_half_away_from_zero(value: Column | str, decimals: int) -> Column:
    """Round to ``decimals`` places, with ties away from zero, without using decimal arithmetic."""
    scale = 10.0**decimals
    scaled = F.abs(value) * scale
    return F.when(
        scaled < 2.0**52, F.signum(value) * F.floor(scaled + 0.5) / scale
    ).otherwise(column(value))

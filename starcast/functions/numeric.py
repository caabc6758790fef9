"""Numeric helpers shared by scores, features and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STARS = 1.0
MAX_STARS = 5.0


def clip(value: Column, low: float = MIN_STARS, high: float = MAX_STARS) -> Column:
    """Clip ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_for_determinism(value: Column | str) -> Column:
    """Round ``value`` to nine decimal places so that ranks and buckets do not depend on summation order."""
    return F.rint((F.col(value) if isinstance(value, str) else value) * 1e9) / 1e9


def rmse(error: Column) -> Column:
    """Aggregate ``error`` into the root mean squared error, or null if there are no rows."""
    return F.sqrt(F.avg(error * error))


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)

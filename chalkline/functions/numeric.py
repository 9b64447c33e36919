"""Column expressions for rates and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exp, lit, rint, try_divide


def safe_divide(
    numerator: Column, denominator: Column, default: Column | float | None = 0.0
) -> Column:
    """Return the quotient as a double, or ``default`` if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(default).cast("double"))


def to_three_places(value: Column) -> Column:
    """Round half to even at three decimal places, scaling by 1000 in double precision."""
    return rint(value * 1000.0) / 1000.0


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def null_to_zero(count: Column | str) -> Column:
    """Replace a null count, such as one from an outer join or an empty sum, with 0."""
    return coalesce(count, lit(0))

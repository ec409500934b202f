"""Percentages and growth rates of registration counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_sql(numerator: str, denominator: str) -> str:
    """Build Spark SQL for a percentage, which is null if `denominator` is null or 0.

    Both arguments are integer expressions. The result is rounded to two decimals, half away from
    zero, using integer arithmetic: doubles would round 23 / 160 to 14.37 instead of 14.38.
    """
    numerator = f"CAST({numerator} AS DECIMAL(20))"
    denominator = f"CAST({denominator} AS DECIMAL(20))"
    rounding_offset = f"IF({numerator} < 0, -{denominator}, {denominator})"
    return f"((20000 * {numerator} + {rounding_offset}) DIV (2 * NULLIF({denominator}, 0))) / 100D"


def percent(numerator: str, denominator: str) -> Column:
    """Return the `percent_sql` expression as a Column."""
    return F.expr(percent_sql(numerator, denominator))


def growth(current: str, prior: str) -> Column:
    """Return the fractional change from `prior` to `current`; a null or zero `current` gives -1."""
    return F.try_divide(F.zeroifnull(current) - F.col(prior), prior)

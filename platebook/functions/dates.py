"""Registration date parsing, integer date and month keys, and prior-year date arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PREFIX_PATTERN = r"\A *+(?!0000)\d{4}-\d\d-\d\d(?![^ T])"


def parse_iso_date(col_name: str) -> Column:
    """Parse column `col_name` as a `yyyy-MM-dd` date; invalid values become null and never raise.

    Surrounding spaces are allowed, and anything after a space or `T`, such as a time, is ignored.
    The regex rejects values that a plain cast would accept, such as `2024-05` or `2024-5-1`.
    """
    column = F.col(col_name)
    return F.when(column.rlike(_ISO_DATE_PREFIX_PATTERN), column.try_cast("date"))


def to_month_key(date_col: Column | str) -> Column:
    """Convert a date to an integer `yyyyMM` month key."""
    return F.year(date_col) * 100 + F.month(date_col)


def to_date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer `yyyyMMdd` date key."""
    return to_month_key(date_col) * 100 + F.dayofmonth(date_col)


def subtract_one_year(date_col: Column | str) -> Column:
    """Return the same date one year earlier; 29 February maps to 28 February."""
    return F.add_months(date_col, -12)


def get_prior_period_end(start_date: Column, end_date: Column) -> Column:
    """Return the end of the prior-year period that corresponds to `start_date` through `end_date`.

    A multi-day period ending at month end maps to the prior year's month end, so February 2017 is
    compared with all 29 days of February 2016. A single day is compared with a single day.
    """
    ends_at_month_end = (start_date < end_date) & (end_date == F.last_day(end_date))
    prior_end_date = subtract_one_year(end_date)
    return F.when(ends_at_month_end, F.last_day(prior_end_date)).otherwise(
        prior_end_date
    )

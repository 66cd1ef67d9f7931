"""Month helpers. Files and parameters use YYYYMM (``periodo``); tables use the month's start date (``period``)."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Range of valid six-digit YYYYMM values.
MIN_MONTH = 100001
MAX_MONTH = 999912


def is_valid_month(column: str = "periodo") -> Column:
    """Return whether the value has six digits and ends in 01 to 12, or null for null input."""
    range_check = f"{column} >= {MIN_MONTH} AND {column} <= {MAX_MONTH}"
    return F.expr(f"{range_check} AND {column} % 100 >= 1 AND {column} % 100 <= 12")


def month_to_date(column: str = "periodo") -> Column:
    """Convert a YYYYMM month to its start date, or null if invalid. Independent of time zone."""
    return F.when(
        is_valid_month(column),
        F.expr(f"make_date(int({column} DIV 100), {column} % 100, 1)"),
    )


def date_to_month(period: Column | str) -> Column:
    """Convert a date to a YYYYMM integer."""
    return F.year(period) * 100 + F.month(period)


def month_start(period: str = "period") -> Column:
    """Cast a month's start date to a midnight timestamp without time zone."""
    return F.col(period).cast("timestamp_ntz").alias("month_start")


def month_index(period: Column | str) -> Column:
    """Return a sequential month index, so that subtracting two indices gives the difference in months."""
    return F.year(period) * 12 + F.month(period)


def month_diff(end: Column | str, start: Column | str) -> Column:
    return month_index(end) - month_index(start)


def month_start_date(month: int) -> datetime.date:
    """Return the start date of a YYYYMM integer month. Raise ``ValueError`` for any other input."""
    is_valid = (
        isinstance(month, int)
        and MIN_MONTH <= month <= MAX_MONTH
        and 1 <= month % 100 <= 12
    )
    if not is_valid:
        raise ValueError(f"{month!r} is not a month written YYYYMM")
    return datetime.date(month // 100, month % 100, 1)


def shift_month(month: int, offset: int) -> int:
    """Add ``offset`` months to a YYYYMM month."""
    start_date = month_start_date(month)
    year, index = divmod(start_date.year * 12 + start_date.month - 1 + offset, 12)
    return year * 100 + index + 1


def year_bounds(year: int) -> tuple[int, int]:
    """Return January and December of ``year`` as YYYYMM."""
    return year * 100 + 1, year * 100 + 12


def validation_cutoffs(origin: int, horizon: int, n_windows: int) -> list[int]:
    """Return the cut-offs of consecutive validation windows ending at ``origin``, earliest first."""
    return [
        shift_month(origin, -window * horizon) for window in range(n_windows, 0, -1)
    ]

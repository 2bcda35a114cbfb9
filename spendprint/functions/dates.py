"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size of the contiguous integer range of each calendar field.
CALENDAR_SPANS = {
    "quarter": 4,
    "month": 12,
    "day": 31,
    "hour": 24,
    "weekofyear": 53,
    "weekday": 7,
}

_SATURDAY = 5


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def calendar_parts(column: str) -> dict[str, Column]:
    """Extract calendar fields from a timestamp. Weeks are ISO weeks, and Monday is weekday 0."""
    day = F.col(column).cast("date")
    weekday = F.weekday(day)
    return {
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "hour": F.hour(column),
        "weekofyear": F.weekofyear(day),
        "weekday": weekday,
        "weekend": (weekday >= _SATURDAY).cast("int"),
    }


def month_start(column: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.col(column).cast("date"), "month")


def month_starts(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month from that of ``start_date`` through that of ``end_date``."""
    start_month, end_month = (
        day.year * 12 + day.month - 1 for day in (start_date, end_date)
    )
    return [
        date(index // 12, index % 12 + 1, 1)
        for index in range(start_month, end_month + 1)
    ]


def elapsed_days(column: str, as_of: date) -> Column:
    """Count calendar days from a date or timestamp to ``as_of``; negative for later dates."""
    return F.datediff(midnight(as_of), column)


def month_diff(age_days: Column, lag_col: str = "month_lag") -> Column:
    """Estimate the age of the card's reference month: purchase age in 30-day months plus lag."""
    return (F.floor(age_days / 30) + F.col(lag_col)).cast("int")


def whole_days_between(start_col: str, end_col: str) -> Column:
    """Count the 24-hour periods between two timestamps, rounding down."""
    start_ts, end_ts = (
        F.col(name).cast("timestamp_ntz") for name in (start_col, end_col)
    )
    return F.floor(_interval_to_seconds(end_ts - start_ts) / 86400).cast("int")


def epoch_seconds(column: str) -> Column:
    """Convert a timestamp to wall-clock seconds since 1970-01-01 00:00, for use as model input."""
    return _interval_to_seconds(F.col(column) - midnight(date(1970, 1, 1))).cast(
        "double"
    )


def in_run_up(column: str, holiday: date, days: int = 30) -> Column:
    """Check whether a timestamp is 0 to ``days`` whole days before the start of the holiday."""
    timestamp = F.col(column)
    return (timestamp > midnight(holiday - timedelta(days + 1))) & (
        timestamp <= midnight(holiday)
    )


def _interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18,6)")

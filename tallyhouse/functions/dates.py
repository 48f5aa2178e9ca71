"""UTC date and interval helpers that are independent of the session time zone."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. Plain timestamp subtraction uses wall-clock time, which shifts with DST."""
    return F.unix_micros(end) - F.unix_micros(start)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def is_in_dates(column: str, days: Collection[date]) -> Column:
    """Check whether a date is in ``days``. Uses SQL since ``isin`` makes several JVM calls for each date."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return F.expr(f"`{column}` IN ({date_literals})" if days else "false")


def is_on_utc_days(column: str, days: Collection[date]) -> Column:
    """Check whether a timestamp falls on one of the UTC ``days``.

    The range predicates are logically redundant, but enable Parquet predicate pushdown.
    """
    days_by_month = [
        list(month_days)
        for _, month_days in groupby(sorted(days), lambda day: day.replace(day=1))
    ]
    range_predicates = (
        f"`{column}` >= TIMESTAMP '{month_days[0]} 00:00:00Z' AND `{column}` <= TIMESTAMP '{month_days[-1]} {time.max}Z'"
        for month_days in days_by_month
    )
    epoch_days = ", ".join(str((day - EPOCH.date()).days) for day in days)
    day_predicate = f"floor(unix_seconds(`{column}`) / 86400) IN ({epoch_days})"
    return F.expr(
        f"({' OR '.join(range_predicates)}) AND {day_predicate}" if days else "false"
    )


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def micros_to_datetime(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def parse_timestamp(text: str, end_of_day: bool = False) -> datetime:
    """Parse an ISO 8601 string, assuming UTC if it has no offset.

    A date without a time resolves to midnight, or to its last microsecond if ``end_of_day`` is set.
    """
    try:
        return datetime.combine(
            date.fromisoformat(text), time.max if end_of_day else time.min, UTC
        )
    except ValueError:
        timestamp = datetime.fromisoformat(text)
        return (
            timestamp.astimezone(UTC)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=UTC)
        )


@dataclass(frozen=True)
class Interval:
    """A time range with inclusive bounds. A bound of None leaves that side unbounded."""

    start: datetime | None
    end: datetime | None

    def __post_init__(self) -> None:
        if any(
            bound is not None and bound.tzinfo is None
            for bound in (self.start, self.end)
        ):
            raise ValueError("The ends of an interval need a time zone.")
        if self.start and self.end and self.end < self.start:
            raise ValueError(
                f"The interval ends ({self.end}) before it starts ({self.start})."
            )

    @classmethod
    def parse(cls, start: str | None, end: str | None) -> Interval:
        return cls(
            parse_timestamp(start) if start else None,
            parse_timestamp(end, end_of_day=True) if end else None,
        )

    @classmethod
    def month(cls, month: str) -> Interval:
        """Return the interval covering a UTC month given as YYYY-MM."""
        first_day = date.fromisoformat(f"{month}-01")
        return cls.parse(
            f"{month}-01", f"{month}-{monthrange(first_day.year, first_day.month)[1]}"
        )

    def days(self) -> list[date]:
        """Return the UTC dates in the interval. Both bounds must be set."""
        first_day = self.start.date()
        return [
            first_day + timedelta(offset)
            for offset in range((self.end.date() - first_day).days + 1)
        ]

    def contains(self, column: str) -> Column:
        timestamp = F.col(column)
        start_predicate = (
            timestamp >= self.start if self.start else timestamp.isNotNull()
        )
        return (
            start_predicate & (timestamp <= self.end) if self.end else start_predicate
        )

"""The as-of time of a run and the calendar months that it reports on.

No metric depends on the wall clock. Ages, open-ended durations and reporting windows are all
measured against one as-of time, so reruns are deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

AS_OF = datetime(2025, 1, 1, tzinfo=UTC)
REPORTING_MONTHS = 24


def month_number_of(day: date) -> int:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return day.year * 12 + day.month - 1


def month_start_utc(month_number: int) -> datetime:
    """Return midnight UTC on the first day of the given month."""
    year, month = divmod(month_number, 12)
    return datetime(year, month + 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of month numbers."""

    first: int
    last: int

    @classmethod
    def before(cls, as_of: datetime, num_months: int = REPORTING_MONTHS) -> MonthRange:
        """Return the last `num_months` complete months before `as_of`."""
        current_month = month_number_of(as_of)
        return cls(current_month - num_months, current_month - 1)

    @property
    def opening(self) -> datetime:
        """The inclusive start timestamp of the range."""
        return month_start_utc(self.first)

    @property
    def close(self) -> datetime:
        """The exclusive end timestamp of the range."""
        return month_start_utc(self.last + 1)

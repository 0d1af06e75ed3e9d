"""Tests for the time spine and date dimension against Python's standard library."""

import calendar
from datetime import date, timedelta

from pledgemart.models.calendar import dim_date, time_spine
from tests.support import values

DAYS = [date(2020, 1, 1) + timedelta(days=offset) for offset in range(4018)]


def expected_date_attributes(day):
    month_end = day.replace(day=calendar.monthrange(day.year, day.month)[1])
    return {
        "date_key": int(f"{day:%Y%m%d}"),
        "full_date": day,
        "year": day.year,
        "quarter": (day.month + 2) // 3,
        "month": day.month,
        "month_name": f"{day:%B}",
        "week_of_year": day.isocalendar().week,
        "day_of_month": day.day,
        "day_of_week": day.isoweekday() % 7 + 1,
        "day_name": f"{day:%A}",
        "is_weekend": day.isoweekday() >= 6,
        "is_month_start": day.day == 1,
        "is_month_end": day == month_end,
        "month_start_date": day.replace(day=1),
        "month_end_date": month_end,
    }


def test_time_spine_covers_every_day_from_2020_through_2030(spark):
    assert DAYS[-1] == date(2030, 12, 31)
    assert values(time_spine(spark)) == [(day,) for day in DAYS]


def test_dim_date_attributes_match_python_calendar(spark):
    assert dim_date(spark).toArrow().to_pylist() == [
        expected_date_attributes(day) for day in DAYS
    ]

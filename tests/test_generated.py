"""Generated dimensions against Python's calendar, and quantiles against exact ranks."""

from __future__ import annotations

import calendar
import datetime as dt

from pulsemart.operators.calendar import CALENDAR_DAYS, DIM_DATES_COLUMNS, dim_dates, dim_times
from pulsemart.plans import jobs


def _minus_year(d: dt.date) -> dt.date:
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return d.replace(year=d.year - 1, day=28)


def _sunday_start(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=(d.weekday() + 1) % 7)


def expected_calendar_row(d: dt.date) -> tuple:
    py, yoy = _minus_year(d), d - dt.timedelta(days=364)
    month_end = d.replace(day=calendar.monthrange(d.year, d.month)[1])
    py_month_end = py.replace(day=calendar.monthrange(py.year, py.month)[1])
    q_start = dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
    q_last_month = q_start.month + 2
    q_end = dt.date(d.year, q_last_month, calendar.monthrange(d.year, q_last_month)[1])
    iso_start = d - dt.timedelta(days=d.weekday())
    yoy_iso = yoy - dt.timedelta(days=yoy.weekday())
    return (
        d, d - dt.timedelta(days=1), d + dt.timedelta(days=1), py, yoy,
        (d.weekday() + 1) % 7 + 1, d.isoweekday(), d.strftime("%A"), d.strftime("%a"), d.day,
        d.timetuple().tm_yday, _sunday_start(d), _sunday_start(d) + dt.timedelta(days=6),
        _sunday_start(yoy), _sunday_start(yoy) + dt.timedelta(days=6), d.isocalendar()[1],
        iso_start, iso_start + dt.timedelta(days=6), yoy_iso, yoy_iso + dt.timedelta(days=6),
        d.isocalendar()[1], yoy.isocalendar()[1], yoy.isocalendar()[1], d.month, d.strftime("%B"),
        d.strftime("%b"), d.replace(day=1), month_end, py.replace(day=1), py_month_end,
        (d.month - 1) // 3 + 1, q_start, q_end, d.year, dt.date(d.year, 1, 1), dt.date(d.year, 12, 31),
    )


def test_calendar_matches_python_for_every_day(spark):
    rows = dim_dates(spark).collect()
    assert len(rows) == CALENDAR_DAYS
    assert list(rows[0].asDict()) == DIM_DATES_COLUMNS
    for row in rows:
        assert tuple(row) == expected_calendar_row(row["date_day"]), row["date_day"]


def test_clock_matches_python(spark):
    rows = sorted(tuple(r) for r in dim_times(spark).collect())
    assert len(rows) == 86_400
    for i, (text, h, m, s, period) in enumerate(rows):
        assert (h, m, s) == (i // 3600, i // 60 % 60, i % 60)
        assert text == f"{h:02d}:{m:02d}:{s:02d}"
        assert period == ("Night" if h < 6 else "Morning" if h < 12 else "Afternoon" if h < 18 else "Evening")


def test_quantiles_within_the_rank_error_bound(spark, sf001):
    got = {r["activity_name"]: r for r in jobs.heart_rate_quantiles_by_activity(spark, sf001).collect()}
    star = jobs.star_view(spark, sf001).where("heart_rate IS NOT NULL").select("activity_name", "heart_rate")
    values: dict[str, list[int]] = {}
    for r in star.collect():
        values.setdefault(r["activity_name"], []).append(r["heart_rate"])
    assert set(got) == set(values)
    for name, hrs in values.items():
        assert got[name]["readings"] == len(hrs)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[name][col]
            assert v in hrs
            at_most = sum(1 for x in hrs if x <= v) / len(hrs)
            below = sum(1 for x in hrs if x < v) / len(hrs)
            assert at_most >= q - 0.01 and below <= q + 0.01

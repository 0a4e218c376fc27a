"""Generated dimensions: the calendar and the time of day.

Both are built from ``spark.range`` and built-in date functions, so they cost
one narrow stage. Their sizes are fixed by their ranges (73,049 days and
86,400 seconds by default), which is what makes them safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.functions.columns import format_clock, shift_years, time_of_day

CALENDAR_START = "1900-01-01"
CALENDAR_END = "2100-01-01"  # exclusive
CALENDAR_DAYS = 73_049
DAY_SECONDS = 86_400

# English day names, Sunday first (the order of dayofweek 1..7).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

DIM_DATES_COLUMNS = [
    "date_day", "prior_date_day", "next_date_day", "prior_year_date_day",
    "prior_year_over_year_date_day", "day_of_week", "day_of_week_iso",
    "day_of_week_name", "day_of_week_name_short", "day_of_month", "day_of_year",
    "week_start_date", "week_end_date", "prior_year_week_start_date",
    "prior_year_week_end_date", "week_of_year", "iso_week_start_date",
    "iso_week_end_date", "prior_year_iso_week_start_date",
    "prior_year_iso_week_end_date", "iso_week_of_year", "prior_year_week_of_year",
    "prior_year_iso_week_of_year", "month_of_year", "month_name", "month_name_short",
    "month_start_date", "month_end_date", "prior_year_month_start_date",
    "prior_year_month_end_date", "quarter_of_year", "quarter_start_date",
    "quarter_end_date", "year_number", "year_start_date", "year_end_date",
]
DIM_TIMES_COLUMNS = ["hh_mm_ss", "hour", "minute", "second", "time_of_day"]


def _name(names: list[str], one_based_index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), one_based_index)


def _week_start(d: Column) -> Column:
    return F.date_sub(d, F.dayofweek(d) - 1)


def _iso_week_start(d: Column) -> Column:
    return F.date_sub(d, F.weekday(d))


def date_spine(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
               name: str = "date_day", partitions: int = 4) -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end``."""
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    return spark.range(0, days, 1, partitions).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias(name))


def calendar_columns(d: Column) -> list[Column]:
    """The 36 calendar attributes of a date column, in dimension order."""
    py = shift_years(d, -1)
    yoy = F.date_sub(d, 364)
    month_start = F.trunc(d, "month")
    quarter_start = F.trunc(d, "quarter")
    return [
        d.alias("date_day"),
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        py.alias("prior_year_date_day"),
        yoy.alias("prior_year_over_year_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        (F.weekday(d) + 1).alias("day_of_week_iso"),
        _name(DAY_NAMES, F.dayofweek(d)).alias("day_of_week_name"),
        F.substring(_name(DAY_NAMES, F.dayofweek(d)), 1, 3).alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        _week_start(d).alias("week_start_date"),
        F.date_add(_week_start(d), 6).alias("week_end_date"),
        _week_start(yoy).alias("prior_year_week_start_date"),
        F.date_add(_week_start(yoy), 6).alias("prior_year_week_end_date"),
        F.weekofyear(d).alias("week_of_year"),
        _iso_week_start(d).alias("iso_week_start_date"),
        F.date_add(_iso_week_start(d), 6).alias("iso_week_end_date"),
        _iso_week_start(yoy).alias("prior_year_iso_week_start_date"),
        F.date_add(_iso_week_start(yoy), 6).alias("prior_year_iso_week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        F.weekofyear(yoy).alias("prior_year_week_of_year"),
        F.weekofyear(yoy).alias("prior_year_iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        _name(MONTH_NAMES, F.month(d)).alias("month_name"),
        F.substring(_name(MONTH_NAMES, F.month(d)), 1, 3).alias("month_name_short"),
        month_start.alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(py, "month").alias("prior_year_month_start_date"),
        F.last_day(py).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        quarter_start.alias("quarter_start_date"),
        F.last_day(F.add_months(quarter_start, 2)).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("year_end_date"),
    ]


def dim_dates(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The calendar dimension: one row per day in ``[start, end)``, 36 columns."""
    return date_spine(spark, start, end, "_d").select(*calendar_columns(F.col("_d")))


def dim_times(spark: SparkSession) -> DataFrame:
    """The time-of-day dimension: one row per second of a day."""
    s = F.col("id")
    hour = F.floor(s / 3600).cast("int")
    minute = (F.floor(s / 60) % 60).cast("int")
    second = (s % 60).cast("int")
    return (spark.range(0, DAY_SECONDS, 1, 4)
            .select(hour.alias("hour"), minute.alias("minute"), second.alias("second"))
            .select(format_clock("hour", "minute", "second").alias("hh_mm_ss"),
                    "hour", "minute", "second", time_of_day("hour").alias("time_of_day")))


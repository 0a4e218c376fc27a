"""The warehouse's declared data-quality assertions, grouped by table.

Each ``*_checks`` function returns the assertions declared for one table as
``pulsemart.operators.quality.Check`` objects; ``*_report`` functions run
them with ``quality_report`` (one row per check, failure counts only).
``full_suite_report`` runs all 192 assertions over raw, staged and serving
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.columns import parse_integer
from pulsemart.operators import quality as q
from pulsemart.operators.calendar import (
    CALENDAR_DAYS, DAY_NAMES, DAY_SECONDS, DIM_TIMES_COLUMNS, MONTH_NAMES,
)
from pulsemart.plans.serving import DIM_ACTIVITIES_COLUMNS, DIM_USERS_COLUMNS, FACT_COLUMNS
from pulsemart.plans.staging import READING_CUTOFF
from pulsemart.sources.raw import (
    ACTIVITY_CHANGES_COLUMNS, HR_RAW_COLUMNS, USER_CHANGES_COLUMNS,
)

#: Collection window of readings, in epoch seconds (2024-04-01 to 2026-01-01 01:00 UTC).
EPOCH_MIN, EPOCH_MAX = 1711929600, 1767229200
#: Layout of lake file paths written by the topic sink.
LAKE_PATH_PATTERN = "topics/hr-data-topic/year=%/month=%/day=%/hour=%/hr-data-topic+_+%.json"
#: Accepted race codes.
RACE_CODES = ["W", "H", "B", "A", "O"]
#: Accepted blood types.
BLOOD_TYPES = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]
#: Day periods of the time-of-day dimension.
DAY_PERIODS = ["Morning", "Afternoon", "Evening", "Night"]
#: Columns the calendar must contain.
CALENDAR_REQUIRED = ["date_day", "day_of_week", "day_of_week_name", "day_of_month", "day_of_year",
                     "week_of_year", "month_of_year", "month_name", "year_number"]
DATE_TEXT = r"\d\d\d\d-\d\d-\d\d"
MONTH_START_TEXT = r"\d\d\d\d-\d\d-01"
TIMESTAMP_MILLIS_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}\s\d\d:\d\d:\d\d\.\d\d\d"


def _date_text(col: str):
    return lambda: F.col(col).cast("date").cast("string")


# --- raw tables ----------------------------------------------------------------------------------

def raw_readings_checks() -> list[q.Check]:
    return [
        q.not_null("_raw_id", "raw_id_not_null"),
        q.not_null("_extracted_at", "extracted_at_not_null"),
        q.not_null("meta", "meta_not_null"),
        q.not_null("user_id", "user_id_not_null"),
        q.not_null("timestamp", "timestamp_not_null"),
        q.not_null("heart_rate", "heart_rate_not_null"),
        q.integer_text_between("timestamp", EPOCH_MIN, EPOCH_MAX, "timestamp_between"),
        q.integer_text_between("heart_rate", 5, 300, "heart_rate_between"),
        q.matches_like("_source_file", LAKE_PATH_PATTERN, "source_file_like"),
        q.no_ingest_errors(),
        q.unique("_raw_id", name="raw_id_unique"),
        q.unique("user_id", "timestamp", name="user_second_unique"),
        q.columns_match(HR_RAW_COLUMNS),
    ]


def user_changes_checks(countries: DataFrame, with_columns_match: bool = False) -> list[q.Check]:
    checks = [
        q.not_null("_raw_id", "raw_id_not_null"),
        q.not_null("_extracted_at", "extracted_at_not_null"),
        q.not_null("user_id", "user_id_not_null"),
        q.unique("_raw_id", name="raw_id_unique"),
        q.unique("user_id", "_cdc_updated_at", name="change_unique"),
        q.no_ingest_errors(),
        q.between("user_id", 10001, 19999, "user_id_between"),
        q.between("height", 100, 300, "height_between"),
        q.between("weight", 30, 500, "weight_between"),
        q.between("date_of_birth", 19000101, 20991231, "date_of_birth_between", strict=True,
                  where=lambda: F.col("date_of_birth") > 0),
        q.accepted_values("race", RACE_CODES, "race_accepted"),
        q.accepted_values("blood_type", BLOOD_TYPES, "blood_type_accepted"),
        q.relationship("origin_country_code", countries, "alpha2", "origin_code_exists"),
        q.relationship("origin_country_name", countries, "name", "origin_name_exists"),
        q.relationship("address_country_code", countries, "alpha2", "address_code_exists"),
        q.relationship("address_country_name", countries, "name", "address_name_exists"),
    ]
    if with_columns_match:
        checks.append(q.columns_match(USER_CHANGES_COLUMNS))
    return checks


def activity_changes_checks() -> list[q.Check]:
    return [
        q.not_null("_raw_id", "raw_id_not_null"),
        q.not_null("_extracted_at", "extracted_at_not_null"),
        q.not_null("activity_id", "activity_id_not_null"),
        q.unique("_raw_id", name="raw_id_unique"),
        q.unique("activity_id", "_cdc_updated_at", name="change_unique"),
        q.no_ingest_errors(),
        q.between("activity_id", 20000, 20999, "activity_id_between"),
        q.columns_match(ACTIVITY_CHANGES_COLUMNS),
    ]


def seed_checks() -> list[q.Check]:
    return [
        q.unique("name", name="name_unique"),
        q.not_null("name", "name_not_null"),
        q.unique("alpha2", name="alpha2_unique"),
        q.not_null("alpha2", "alpha2_not_null"),
        q.length_equals("alpha2", 2, "alpha2_length"),
    ]


# --- staged tables -------------------------------------------------------------------------------

def staging_report(readings: DataFrame, users: DataFrame, activities: DataFrame) -> DataFrame:
    r = q.quality_report(readings, [
        q.not_null("user_id", "readings_user_id_not_null"),
        q.not_null("timestamp", "readings_timestamp_not_null"),
        q.not_null("heart_rate", "readings_heart_rate_not_null"),
        q.not_null("activity_id", "readings_activity_id_not_null"),
        q.number_text_between("latitude", -90, 90, "readings_latitude_between"),
        q.number_text_between("longitude", -180, 180, "readings_longitude_between"),
    ])
    u = q.quality_report(users, [q.not_null("user_id", "users_user_id_not_null")])
    a = q.quality_report(activities, [q.not_null("activity_id", "activities_activity_id_not_null")])
    return q.union_reports([r, u, a])


# --- serving tables ------------------------------------------------------------------------------

def _scd_checks(key: str, id_col: str, not_null_cols: list[str], declared: list[str]) -> list[q.Check]:
    return [
        q.unique(key, name=f"{key}_unique"),
        *[q.not_null(c) for c in not_null_cols],
        q.scd_continuity(id_col),
        q.columns_match(declared),
        q.row_check("end_after_start",
                    lambda: F.col("end_date").isNotNull() & ~(F.col("end_date") > F.col("start_date"))),
        q.increasing("start_date", [id_col], "start_date_increasing"),
        q.increasing("end_date", [id_col], "end_date_increasing", non_null_only=True),
    ]


def dim_users_checks() -> list[q.Check]:
    return _scd_checks("user_key", "user_id",
                       ["user_key", "user_id", "first_name", "last_name", "date_of_birth",
                        "address", "address_country", "start_date"], DIM_USERS_COLUMNS)


def dim_activities_checks() -> list[q.Check]:
    return _scd_checks("activity_key", "activity_id",
                       ["activity_key", "activity_id", "activity_name", "start_date"],
                       DIM_ACTIVITIES_COLUMNS)


def dim_times_checks() -> list[q.Check]:
    return [
        q.row_count(DAY_SECONDS),
        q.columns_match(DIM_TIMES_COLUMNS),
        q.not_null("hh_mm_ss"),
        q.unique("hh_mm_ss", name="hh_mm_ss_unique"),
        q.matches_regex(lambda: F.col("hh_mm_ss"), r"\d\d:\d\d:\d\d", "hh_mm_ss_format"),
        q.between("hour", 0, 23, "hour_between"),
        q.between("minute", 0, 59, "minute_between"),
        q.between("second", 0, 59, "second_between"),
        q.not_null("time_of_day"),
        q.accepted_values("time_of_day", DAY_PERIODS, "time_of_day_accepted"),
    ]


def fact_checks(users: DataFrame, activities: DataFrame, dates: DataFrame, times: DataFrame) -> list[q.Check]:
    def rendered() -> F.Column:
        return F.date_format("event_datetime", "yyyy-MM-dd HH:mm:ss.SSS")
    return [
        q.unique("user_key", "activity_key", "event_datetime", name="grain_unique"),
        q.columns_match(FACT_COLUMNS),
        q.not_null("user_key"), q.not_null("activity_key"), q.not_null("event_date"),
        q.not_null("event_time"), q.not_null("event_datetime"),
        q.relationship("user_key", users, "user_key", "user_key_exists"),
        q.relationship("activity_key", activities, "activity_key", "activity_key_exists"),
        q.relationship("event_date", dates, "date_day", "event_date_exists"),
        q.relationship("event_time", times, "hh_mm_ss", "event_time_exists"),
        q.matches_regex(rendered, TIMESTAMP_MILLIS_TEXT, "event_datetime_format"),
    ]


# Calendar assertions: (column, tests) where tests name the kinds declared for it.
# Kinds: n = not NULL, u = unique, f = date text format, m = month-start format,
# b = between (lo, hi), a = accepted list, o = offset from a base date.
_YEAR_FORMAT = {"year_start_date": r"\d\d\d\d-01-01", "year_end_date": r"\d\d\d\d-12-31"}
_WEEK_NUMBER = (1, 53)


def dim_dates_checks() -> list[q.Check]:
    checks: list[q.Check] = [
        q.date_coverage("date_day", "1900-01-01", "2099-12-31", "date_coverage"),
        q.row_count(CALENDAR_DAYS),
        q.columns_contain(CALENDAR_REQUIRED),
    ]
    pairs = [("week_end_date", "week_start_date"),
             ("prior_year_week_end_date", "prior_year_week_start_date"),
             ("week_start_date", "prior_year_week_start_date"),
             ("iso_week_end_date", "iso_week_start_date"),
             ("prior_year_iso_week_end_date", "prior_year_iso_week_start_date"),
             ("iso_week_start_date", "prior_year_iso_week_start_date"),
             ("month_end_date", "month_start_date"),
             ("prior_year_month_end_date", "prior_year_month_start_date"),
             ("quarter_end_date", "quarter_start_date"),
             ("year_end_date", "year_start_date")]
    checks += [q.pair_greater(a, b, f"{a}_after_{b}") for a, b in pairs]

    def fmt(col: str, pattern: str = DATE_TEXT) -> q.Check:
        return q.matches_regex(_date_text(col), pattern, f"{col}_format")

    for col in ["date_day", "prior_date_day", "next_date_day"]:
        checks += [q.not_null(col), q.unique(col, name=f"{col}_unique"), fmt(col)]
    checks.append(q.date_offset("prior_date_day", "date_day", "prior_date_day_offset", days=-1))
    checks.append(q.date_offset("next_date_day", "date_day", "next_date_day_offset", days=1))
    checks += [q.not_null("prior_year_date_day"), fmt("prior_year_date_day"),
               q.date_offset("prior_year_date_day", "date_day", "prior_year_date_day_offset", years=-1)]
    checks += [q.not_null("prior_year_over_year_date_day"), fmt("prior_year_over_year_date_day")]
    ranges = {"day_of_week": (1, 7), "day_of_week_iso": (1, 7), "day_of_month": (1, 31),
              "day_of_year": (1, 366), "week_of_year": _WEEK_NUMBER,
              "iso_week_of_year": _WEEK_NUMBER, "prior_year_week_of_year": _WEEK_NUMBER,
              "prior_year_iso_week_of_year": _WEEK_NUMBER, "month_of_year": (1, 12),
              "quarter_of_year": (1, 4), "year_number": (1900, 2099)}
    for col, (lo, hi) in ranges.items():
        checks += [q.not_null(col), q.between(col, lo, hi, f"{col}_between")]
    lists = {"day_of_week_name": DAY_NAMES, "day_of_week_name_short": [d[:3] for d in DAY_NAMES],
             "month_name": MONTH_NAMES, "month_name_short": [m[:3] for m in MONTH_NAMES]}
    for col, values in lists.items():
        checks += [q.not_null(col), q.accepted_values(col, values, f"{col}_accepted")]
    for col in ["week_start_date", "week_end_date", "prior_year_week_start_date",
                "prior_year_week_end_date", "iso_week_start_date", "iso_week_end_date",
                "prior_year_iso_week_start_date", "prior_year_iso_week_end_date",
                "month_end_date", "prior_year_month_end_date", "quarter_end_date"]:
        checks += [q.not_null(col), fmt(col)]
    for col in ["month_start_date", "prior_year_month_start_date", "quarter_start_date"]:
        checks += [q.not_null(col), fmt(col, MONTH_START_TEXT)]
    checks.append(q.date_offset("prior_year_month_start_date", "month_start_date",
                                "prior_year_month_start_date_offset", years=-1))
    for col, pattern in _YEAR_FORMAT.items():
        checks += [q.not_null(col), fmt(col, pattern)]
    return checks


# --- one-off assertions ----------------------------------------------------------------------------

def staged_reconciliation(raw: DataFrame, staged: DataFrame, cutoff: int = READING_CUTOFF) -> DataFrame:
    """(expected, actual) when staged readings differ from raw minus test traffic."""
    return q.row_reconciliation(raw, staged, parse_integer("timestamp") <= F.lit(cutoff))


def one_off_report(raw: DataFrame, staged: DataFrame, user_changes: DataFrame,
                   countries: DataFrame) -> DataFrame:
    recon = staged_reconciliation(raw, staged).agg(F.count(F.lit(1)).cast("long").alias("failures"))
    mapping = q.quality_report(user_changes, [
        q.lookup_mapping("address_country_code", "address_country_name", countries,
                         "address_country_mapping"),
        q.lookup_mapping("origin_country_code", "origin_country_name", countries,
                         "origin_country_mapping"),
    ])
    return q.union_reports([
        recon.select(F.lit("staged_row_reconciliation").alias("check_name"), "failures"), mapping])

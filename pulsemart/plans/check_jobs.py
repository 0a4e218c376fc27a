"""Runnable data-quality jobs: reports of failure counts and detailed violations.

Each function takes a session and the folder of raw tables, builds the
tables it checks (lazily, through ``Warehouse``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.operators import quality as q
from pulsemart.operators.calendar import DIM_TIMES_COLUMNS
from pulsemart.plans import checks, suites
from pulsemart.plans.incremental import quality_suite
from pulsemart.plans.pipeline import Warehouse
from pulsemart.plans.serving import DIM_ACTIVITIES_COLUMNS, DIM_USERS_COLUMNS, FACT_COLUMNS
from pulsemart.sources.raw import (
    ACTIVITY_CHANGES_COLUMNS, HR_RAW_COLUMNS, USER_CHANGES_COLUMNS,
)

#: Build instant and allowed staleness of the fact (one day and one minute).
FRESHNESS_NOW = "2026-01-01 02:31:00"
FRESHNESS_MAX_LAG = 86_460


def _dims(wh: Warehouse) -> dict:
    return {"dim_users": (wh.dim_users, "user_id"), "dim_activities": (wh.dim_activities, "activity_id")}


# --- reports (one failure count per assertion) -------------------------------------------------------

def raw_readings_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Declared assertions on the raw readings table."""
    return q.quality_report(Warehouse(spark, raw_dir).raw.hr_raw, suites.raw_readings_checks())


def user_changes_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Declared assertions on the raw user change log."""
    raw = Warehouse(spark, raw_dir).raw
    return q.quality_report(raw.user_changes, suites.user_changes_checks(raw.country_codes))


def activity_changes_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Declared assertions on the raw activity change log."""
    return q.quality_report(Warehouse(spark, raw_dir).raw.activity_changes,
                            suites.activity_changes_checks())


def staging_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Declared assertions on the three staged tables."""
    wh = Warehouse(spark, raw_dir)
    return suites.staging_report(wh.staged_readings, wh.staged_users, wh.staged_activities)


def dim_users_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 14 declared assertions on the user dimension."""
    return q.quality_report(Warehouse(spark, raw_dir).dim_users, suites.dim_users_checks())


def dim_activities_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 10 declared assertions on the activity dimension."""
    return q.quality_report(Warehouse(spark, raw_dir).dim_activities, suites.dim_activities_checks())


def fact_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 12 declared assertions on the heart-rate fact."""
    wh = Warehouse(spark, raw_dir)
    return q.quality_report(wh.fact, suites.fact_checks(wh.dim_users, wh.dim_activities,
                                                        wh.dim_dates, wh.dim_times))


def dim_times_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 10 declared assertions on the time-of-day dimension."""
    return q.quality_report(Warehouse(spark, raw_dir).dim_times, suites.dim_times_checks())


def dim_dates_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 92 declared assertions on the calendar dimension."""
    return q.quality_report(Warehouse(spark, raw_dir).dim_dates, suites.dim_dates_checks())


def full_suite(wh: Warehouse) -> DataFrame:
    """All 192 declared assertions: ``table_name``, ``check_name``, ``failures``."""
    return quality_suite(wh.raw, wh.staged_readings, wh.staged_users, wh.staged_activities,
                         wh.dim_users, wh.dim_activities, wh.dim_dates, wh.dim_times, wh.fact)


def quality_suite_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All 192 declared assertions over raw, staged and serving tables."""
    return full_suite(Warehouse(spark, raw_dir))


# --- detailed checks ---------------------------------------------------------------------------------

def check_readings_ingest_errors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw readings whose loader envelope reports errors."""
    return checks.readings_ingest_errors(Warehouse(spark, raw_dir).raw.hr_raw)


def check_readings_unique_user_second(spark: SparkSession, raw_dir: str) -> DataFrame:
    """User-and-second pairs that occur more than once among raw readings."""
    return checks.readings_unique_user_second(Warehouse(spark, raw_dir).raw.hr_raw)


def check_readings_epoch_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw readings outside the collection window."""
    return checks.readings_epoch_range(Warehouse(spark, raw_dir).raw.hr_raw)


def check_readings_heart_rate_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw readings with an implausible heart rate."""
    return checks.readings_heart_rate_range(Warehouse(spark, raw_dir).raw.hr_raw)


def check_readings_source_path(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw readings whose lake path breaks the hourly folder layout."""
    return checks.readings_source_path(Warehouse(spark, raw_dir).raw.hr_raw)


def check_raw_columns_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Columns missing from or extra in each raw table."""
    raw = Warehouse(spark, raw_dir).raw
    return checks.raw_columns_match(spark, {
        "hr_raw": (raw.hr_raw.columns, HR_RAW_COLUMNS),
        "user_changes": (raw.user_changes.columns, USER_CHANGES_COLUMNS),
        "activity_changes": (raw.activity_changes.columns, ACTIVITY_CHANGES_COLUMNS),
    })


def check_users_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Race and blood-type codes outside their accepted lists."""
    return checks.users_accepted_values(Warehouse(spark, raw_dir).raw.user_changes)


def check_users_ranges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """User changes with an id, height, weight or birth date out of range."""
    return checks.users_ranges(Warehouse(spark, raw_dir).raw.user_changes)


def check_users_country_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Country codes and names of users missing from the country list."""
    raw = Warehouse(spark, raw_dir).raw
    return checks.users_country_relationships(raw.user_changes, raw.country_codes)


def check_users_country_mapping(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Users whose country name disagrees with the list's name for the code."""
    raw = Warehouse(spark, raw_dir).raw
    return checks.users_country_mapping(raw.user_changes, raw.country_codes)


def check_change_log_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keys whose change time occurs more than once in a change log."""
    raw = Warehouse(spark, raw_dir).raw
    return checks.change_log_duplicates({"user_changes": (raw.user_changes, "user_id"),
                                         "activity_changes": (raw.activity_changes, "activity_id")})


def check_seed_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing, repeated or malformed entries of the country list."""
    return checks.seed_codes(Warehouse(spark, raw_dir).raw.country_codes)


def check_scd_continuity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dimension versions whose end does not meet the next version's start."""
    return checks.scd_continuity(_dims(Warehouse(spark, raw_dir)))


def check_scd_increasing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated version starts or ends within a key."""
    return checks.scd_increasing(_dims(Warehouse(spark, raw_dir)))


def check_dim_end_after_start(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Zero-length or inverted version intervals."""
    return checks.dim_end_after_start(_dims(Warehouse(spark, raw_dir)))


def check_reading_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar days on which no reading arrived, and readings dated outside the calendar."""
    return checks.reading_days(Warehouse(spark, raw_dir).staged_readings)


def check_dates_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days of 1900-2099 missing from the calendar."""
    return checks.dates_coverage(Warehouse(spark, raw_dir).dim_dates)


def check_dimension_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Generated dimensions whose row count differs from the declared one."""
    wh = Warehouse(spark, raw_dir)
    return checks.dimension_row_counts(wh.dim_dates, wh.dim_times)


def check_date_offsets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar columns that are not their base date shifted by the declared offset."""
    return checks.date_offsets(Warehouse(spark, raw_dir).dim_dates)


def check_fact_formats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact event times that do not render in their declared formats."""
    return checks.fact_formats(Warehouse(spark, raw_dir).fact)


def check_fact_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL or orphan dimension keys in the fact."""
    wh = Warehouse(spark, raw_dir)
    return checks.fact_relationships(wh.fact, {
        "user_key": (wh.dim_users, "user_key"),
        "activity_key": (wh.dim_activities, "activity_key"),
        "event_date": (wh.dim_dates, "date_day"),
        "event_time": (wh.dim_times, "hh_mm_ss"),
    })


def check_fact_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows repeating the grain of user version, activity version and second."""
    return checks.fact_unique(Warehouse(spark, raw_dir).fact)


def check_staged_row_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged reading count against raw readings minus test traffic."""
    wh = Warehouse(spark, raw_dir)
    return checks.staged_row_reconciliation(wh.raw.hr_raw, wh.staged_readings, wh.cutoff)


def check_fact_freshness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether the newest fact reading is recent enough at build time."""
    return checks.fact_freshness(Warehouse(spark, raw_dir).fact, FRESHNESS_NOW, FRESHNESS_MAX_LAG)


def check_serving_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Schema drift of the serving tables."""
    wh = Warehouse(spark, raw_dir)
    return checks.serving_columns(spark, {
        "dim_users": (wh.dim_users.columns, DIM_USERS_COLUMNS),
        "dim_activities": (wh.dim_activities.columns, DIM_ACTIVITIES_COLUMNS),
        "dim_times": (wh.dim_times.columns, DIM_TIMES_COLUMNS),
        "fct_heart_rates": (wh.fact.columns, FACT_COLUMNS),
    }, wh.dim_dates.columns)


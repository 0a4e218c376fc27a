"""Runnable jobs: each takes a session and the folder of raw tables.

Every function here reads the raw tables of ``raw_dir`` and returns a
DataFrame; jobs that build tables write them under the session's shared
working folder (``spark.checkpoint.dir``) and return them read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.operators.calendar import dim_dates, dim_times
from pulsemart.operators.incremental import filter_new_rows, high_water_mark
from pulsemart.plans import analytics, incremental, research, serving, staging
from pulsemart.plans.pipeline import Warehouse
from pulsemart.session import new_run_dir
from pulsemart.sources import changelog, files, messages
from pulsemart.sources.tables import materialize, name_published, publish, write_clustered

#: Extract-time cursor used by the partial-refresh and late-day jobs.
DEFAULT_CURSOR = "2025-06-01 02:45:00"


# --- analyses over the star view -------------------------------------------------------------

def dashboard_europe_avg(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Average heart rate by activity and sex for residents of European countries."""
    return analytics.regional_dashboard(Warehouse(spark, raw_dir).star)


def rate_by_activity_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Heart rate by activity and country of residence."""
    return analytics.rate_by_activity_region(Warehouse(spark, raw_dir).star)


def rate_by_activity_demographics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Heart rate by activity, sex and ten-year age band."""
    return analytics.rate_by_activity_demographics(Warehouse(spark, raw_dir).star)


def seasonal_profile_by_user(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each user's heart rate per season (flipped south of the equator)."""
    return analytics.seasonal_profile_by_user(Warehouse(spark, raw_dir).star)


def seasonal_profile_by_cohort(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seasonal heart rate by country of residence and age band."""
    return analytics.seasonal_profile_by_cohort(Warehouse(spark, raw_dir).star)


def activity_likelihood(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Likelihood of each activity per country of residence and time of day."""
    return analytics.activity_likelihood(Warehouse(spark, raw_dir).star)


def heart_rate_quantiles_by_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of heart rate per activity."""
    return analytics.heart_rate_quantiles(Warehouse(spark, raw_dir).star)


def star_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fact joined to all four dimensions, one wide row per fact row."""
    return Warehouse(spark, raw_dir).star


def exercise_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One summary row per exercise of the fact."""
    wh = Warehouse(spark, raw_dir)
    return analytics.exercise_summary(wh.fact, wh.dim_activities)


def unmatched_readings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged readings the fact drops, with the reason."""
    wh = Warehouse(spark, raw_dir)
    return analytics.unmatched_readings(wh.staged_readings, wh.dim_users, wh.dim_activities,
                                        as_of=wh.as_of)


def users_as_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The user dimension as it stood at the cohort instant."""
    return analytics.users_as_of(Warehouse(spark, raw_dir).dim_users)


def dedupe_readings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One staged reading per user and second, earliest extract kept."""
    return analytics.dedupe_readings(Warehouse(spark, raw_dir).staged_readings)


def late_reading_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Event dates touched by readings extracted after the refresh cursor."""
    return analytics.late_reading_days(Warehouse(spark, raw_dir).staged_readings, DEFAULT_CURSOR)


# --- staging (incremental appends) -----------------------------------------------------------

def stage_readings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load staged readings into a new staging table by extract-time mark."""
    wh = Warehouse(spark, raw_dir)
    return staging.load_staged(spark, wh.staged_readings, new_run_dir(spark, "stg_heart_rates"))


def stage_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the staged user change log into a new staging table."""
    wh = Warehouse(spark, raw_dir)
    return staging.load_staged(spark, wh.staged_users, new_run_dir(spark, "stg_users"))


def stage_activities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the staged activity change log into a new staging table."""
    wh = Warehouse(spark, raw_dir)
    return staging.load_staged(spark, wh.staged_activities, new_run_dir(spark, "stg_activities"))


# --- serving builds ------------------------------------------------------------------------------

def build_dim_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the type 2 user dimension (deletes end every version)."""
    dim = Warehouse(spark, raw_dir).dim_users
    return materialize(dim, new_run_dir(spark, "dim_users"),
                       sort_by=("date_of_birth", "user_id", "start_date"))


def build_dim_activities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the type 2 activity dimension."""
    dim = Warehouse(spark, raw_dir).dim_activities
    return materialize(dim, new_run_dir(spark, "dim_activities"),
                       sort_by=("activity_id", "start_date"))


def dim_users_preceding_version(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The user dimension where a delete closes only the current version."""
    return Warehouse(spark, raw_dir).dim_users_corrected


def build_dim_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the calendar dimension (1900-01-01 to 2099-12-31)."""
    return materialize(dim_dates(spark), new_run_dir(spark, "dim_dates"))


def build_dim_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the time-of-day dimension (86,400 seconds)."""
    return materialize(dim_times(spark), new_run_dir(spark, "dim_times"),
                       sort_by=("hour", "minute", "second"))


def build_fact_heart_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the heart-rate fact, partitioned by event date."""
    fact = Warehouse(spark, raw_dir).fact
    out = write_clustered(fact, new_run_dir(spark, "fct_heart_rates"), "event_date",
                          order=("user_key", "event_datetime"))
    return out.select(*serving.FACT_COLUMNS)


def build_fact_corrected(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fact with non-overlapping versions, half-open intervals and kept orphans."""
    return Warehouse(spark, raw_dir).fact_corrected


# --- sources and sinks ---------------------------------------------------------------------------

def decode_messages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed readings decoded from the device topic's stored messages."""
    return messages.decode_messages(Warehouse(spark, raw_dir).raw.hr_messages)


def encode_messages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Device-topic messages encoded from raw readings."""
    return messages.encode_messages(Warehouse(spark, raw_dir).raw.hr_raw)


def export_csv(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export the activity dimension as headed CSV files and read them back."""
    dim = Warehouse(spark, raw_dir).dim_activities
    return files.export_csv(dim, new_run_dir(spark, "dim_activities_csv"))


def snapshot_to_change_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Change log of users derived from consecutive nightly copies."""
    changes = changelog.snapshot_changes(Warehouse(spark, raw_dir).raw.user_snapshots)
    return changelog.append_change_log(spark, changes, new_run_dir(spark, "user_change_log"))


# --- incremental maintenance and publishing --------------------------------------------------------

def _until(rows: DataFrame, cursor: str = DEFAULT_CURSOR) -> DataFrame:
    """Staged rows extracted up to the cursor."""
    return rows.where(F.col("extracted_at") <= F.lit(cursor).cast("timestamp_ntz"))


def merge_user_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the user dimension on one night's changes, then merge the next night's in place."""
    wh = Warehouse(spark, raw_dir)
    run = new_run_dir(spark, "dim_users_merge")
    table = incremental.users_table(spark, f"{run}/dim_users")
    first = staging.load_staged(spark, _until(wh.staged_users), f"{run}/stg_users")
    table.create(serving.dim_users(first))
    mark = high_water_mark(first, "extracted_at")
    staged_all = staging.load_staged(spark, wh.staged_users, f"{run}/stg_users")
    incremental.merge_user_dimension(table, staged_all, filter_new_rows(staged_all, "extracted_at", mark))
    return table.read()


def refresh_fact_late_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the fact on readings up to the cursor, then absorb later readings by date."""
    wh = Warehouse(spark, raw_dir)
    run = new_run_dir(spark, "fact_refresh")
    fact = incremental.fact_table(spark, f"{run}/fct_heart_rates")
    users = materialize(wh.dim_users, f"{run}/dim_users")
    acts = materialize(wh.dim_activities, f"{run}/dim_activities")
    first = staging.load_staged(spark, _until(wh.staged_readings), f"{run}/stg_heart_rates")
    fact.create(serving.fact_heart_rates(first, users, acts, as_of=wh.as_of))
    mark = high_water_mark(first, "extracted_at")
    staged_all = staging.load_staged(spark, wh.staged_readings, f"{run}/stg_heart_rates")
    dates = incremental.reading_dates(filter_new_rows(staged_all, "extracted_at", mark))
    incremental.refresh_fact_dates(fact, staged_all, users, acts, dates, wh.as_of)
    return fact.read()


def nightly_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the nightly build into a fresh warehouse folder; return the published fact."""
    return incremental.nightly_build(spark, raw_dir, new_run_dir(spark, "warehouse")).fact


def publish_if_valid(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check a candidate user dimension and publish it only if every blocking check passes."""
    dim = Warehouse(spark, raw_dir).dim_users
    return incremental.publish_if_valid(spark, dim, new_run_dir(spark, "published"), "dim_users",
                                        incremental.publish_checks())


# --- further analyses ------------------------------------------------------------------------------

def daily_user_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-user daily rollup of readings, exercises and heart rate."""
    return analytics.daily_user_summary(Warehouse(spark, raw_dir).star)


def extract_lag_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Extract lag of staged readings per event day."""
    return analytics.extract_lag_by_day(Warehouse(spark, raw_dir).staged_readings)


def _refresh_fact_for_changes(spark: SparkSession, raw_dir: str, kind: str, cursor: str) -> DataFrame:
    """Store the fact on changes of one dimension up to the cursor, then absorb its later changes."""
    wh = Warehouse(spark, raw_dir)
    run = new_run_dir(spark, f"fact_{kind}_refresh")
    fact = incremental.fact_table(spark, f"{run}/fct_heart_rates")
    readings = incremental.readings_table(spark, f"{run}/stg_heart_rates")
    readings.create(wh.staged_readings.withColumn("event_date", incremental.event_date()))
    staged, build, other = ((wh.staged_users, serving.dim_users, wh.dim_activities) if kind == "user"
                            else (wh.staged_activities, serving.dim_activities, wh.dim_users))
    other = materialize(other, f"{run}/other")
    dims = lambda dim: {"users": dim, "activities": other} if kind == "user" else {"users": other, "activities": dim}
    before = materialize(build(staging.load_staged(spark, _until(staged, cursor), f"{run}/stg")), f"{run}/before")
    fact.create(serving.fact_heart_rates(readings.read(), **dims(before), as_of=wh.as_of))
    after = materialize(build(staging.load_staged(spark, staged, f"{run}/stg")), f"{run}/after")
    dates = incremental.dates_in_spans(readings.read(), incremental.changed_spans(before, after, kind, wh.as_of), kind)
    incremental.refresh_fact_dates(fact, readings.read(), **dims(after), dates=dates, as_of=wh.as_of)
    return fact.read()


def refresh_fact_for_user_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Absorb late user changes into the stored fact, rebuilding only days on which a reading meets another version."""
    return _refresh_fact_for_changes(spark, raw_dir, "user", DEFAULT_CURSOR)


def refresh_fact_for_activity_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Absorb late renames, deletes and re-inserts of activities into the stored fact in the same way."""
    return _refresh_fact_for_changes(spark, raw_dir, "activity", "2025-01-01 00:00:00")


def publish_sql_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the warehouse, let its tables answer to schema.table in SQL, and count the rows of each by that name."""
    warehouse = new_run_dir(spark, "warehouse")
    publish(spark, warehouse, incremental.build_warehouse(spark, raw_dir, warehouse))
    counts = [f"SELECT '{schema}' AS schema_name, '{table}' AS table_name, count(*) AS row_count FROM {schema}.{table}"
              for schema, _, table in (name.partition(".") for name in name_published(spark, warehouse)) if table not in incremental.DERIVED]
    return spark.sql(" UNION ALL ".join(counts))


def dashboard_data(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the warehouse, then answer the dashboard from its monthly sums by their SQL name."""
    warehouse = new_run_dir(spark, "warehouse")
    publish(spark, warehouse, incremental.build_warehouse(spark, raw_dir, warehouse))
    name_published(spark, warehouse)
    return analytics.dashboard(spark.table("serving.monthly_heart_rates"))


def reconcile_users_with_copies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Users whose state replayed from the change log differs from a nightly copy."""
    raw = Warehouse(spark, raw_dir).raw
    return changelog.differences_from_copies(raw.user_changes, raw.user_snapshots)


def unusual_readings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Readings more than three standard deviations from what is usual for that user in that activity."""
    return analytics.unusual_readings(Warehouse(spark, raw_dir).staged_readings)


def predict_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How likely each activity is, given country, time of day and heart rate."""
    return analytics.predict_activity(Warehouse(spark, raw_dir).star)


# --- studies ---------------------------------------------------------------------------------------

def message_fields(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fields that the device messages carry, with their JSON types and first and last arrival."""
    return messages.message_fields(Warehouse(spark, raw_dir).raw.hr_messages)


def release_readings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Readings for outside researchers, in which no person can be singled out by country, sex and age."""
    wh = Warehouse(spark, raw_dir)
    # Stored once: both the groups of persons and the released rows are taken from it.
    readings = materialize(research.identified_readings(wh.fact, wh.dim_users, wh.dim_activities), f"{new_run_dir(spark, 'release')}/readings")
    return research.release_readings(readings, research.current_traits(wh.raw.user_changes))


def heart_rate_effects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What activity, country, sex, age and season each change in heart rate, the others held equal."""
    return research.heart_rate_effects(Warehouse(spark, raw_dir).star)


def figures_by_publication(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each month's average heart rate as every monthly publication gave it."""
    wh = Warehouse(spark, raw_dir)
    return research.figures_by_publication(wh.staged_readings, wh.staged_users, wh.staged_activities)

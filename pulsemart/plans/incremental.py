"""Incremental maintenance of the serving tables, the nightly build and guarded publishing.

* ``merge_user_dimension`` upserts newly staged user changes into a stored user dimension. It writes
  only users with new changes (from their full change history, because a delete can end every version
  of a user); readers take each user from the latest merge. Keys of existing versions do
  not change, because a version's key is fixed by its user and start.
* ``changed_spans`` compares the versions of a dimension before and after a change, and tells for which
  times of which keys a reading now meets other versions.
* ``refresh_fact_dates`` rebuilds only the fact's affected event dates. A day can be rebuilt alone
  because the exercise window is partitioned by date.
* ``nightly_build`` stages the three sources by high-water mark, merges what changed into the
  dimensions and the fact, runs the quality suite and publishes everything in one step.
* ``publish_if_valid`` writes a candidate apart, checks it, and publishes it
  only if every blocking check passes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.functions.columns import close_open_end, epoch_to_timestamp, parse_integer
from pulsemart.operators import quality as q
from pulsemart.operators.calendar import dim_dates, dim_times
from pulsemart.operators.incremental import filter_new_rows, high_water_mark, read_table_if_exists
from pulsemart.operators.joins import broadcast_if_small, lookup_join
from pulsemart.operators.temporal import point_in_time_join
from pulsemart.plans import analytics, serving, staging, suites
from pulsemart.sources.raw import RawTables
from pulsemart.sources.slices import SlicedTable
from pulsemart.sources.tables import materialize, publish, read_published, stored_at

#: Raw tables that the warehouse is built from.
SOURCES = ("hr_raw", "user_changes", "activity_changes", "country_codes")
#: Published beside the twelve warehouse tables, and made from them.
DERIVED = ("build", "monthly_heart_rates", "quality_report")
#: Up to so many days are named in the filter that prunes a table to them; more are joined.
NAMED_DAYS = 1000


# --- stored tables ----------------------------------------------------------------------------

def event_date():
    """The UTC event date of a staged or raw reading; NULL if its epoch is no integer."""
    return F.to_date(epoch_to_timestamp(parse_integer("timestamp")))


def readings_table(spark: SparkSession, path: str) -> SlicedTable:
    """Readings by event date, raw or staged ones; sorted, so that some days are read without the others."""
    return SlicedTable(spark, path, "event_date", order=("event_date",))


def fact_table(spark: SparkSession, path: str) -> SlicedTable:
    """The heart-rate fact by event date."""
    return SlicedTable(spark, path, "event_date", folders=True, order=("user_key", "event_datetime"))


def users_table(spark: SparkSession, path: str) -> SlicedTable:
    """The user dimension by user."""
    return SlicedTable(spark, path, "user_id", order=("date_of_birth", "user_id", "start_date"))


def merge_user_dimension(table: SlicedTable, staged_all: DataFrame, new_staged: DataFrame,
                         delete_policy: str = "all_versions") -> bool:
    """Merge newly staged changes into a stored user dimension; whether there were any.

    ``staged_all`` is the staged change log including ``new_staged``.
    """
    changed = new_staged.select("user_id").distinct()
    return table.replace(serving.dim_users(lookup_join(staged_all, changed, "user_id", "left_semi"), delete_policy), changed)


# --- the fact, refreshed by event date -----------------------------------------------------------

def reading_dates(staged: DataFrame) -> DataFrame:
    """Distinct UTC event dates of staged readings."""
    return staged.select(event_date().alias("event_date")).where("event_date IS NOT NULL").distinct()


def changed_spans(before: DataFrame, after: DataFrame, kind: str, as_of: str | None,
                  as_of_before: str | None = None) -> DataFrame:
    """``id``, ``first`` and ``last``: the times at which a ``kind`` (user or activity) meets other versions than before.

    A version that only ends earlier or later counts between both ends; one that is new or gone counts
    as a whole. Open versions end at ``as_of``, before the change at ``as_of_before`` (default: the same).
    """
    def versions(dim: DataFrame, until: str | None, sign: int) -> DataFrame:
        return dim.select(F.col(f"{kind}_id").alias("id"), F.col(f"{kind}_key").alias("key"), "start_date",
                          close_open_end("end_date", until).alias("end"), F.lit(sign).alias("sign"))

    both = versions(before, as_of_before or as_of, -1).union(versions(after, as_of, 1))
    changed = both.groupBy("id", "key", "start_date", "end").agg(F.sum("sign").alias("more")).where("more <> 0")
    return (changed.groupBy("id", "key", "start_date")
            .agg(F.sum("more").alias("more"), F.min("end").alias("least"), F.max("end").alias("last"))
            .select("id", F.when(F.col("more") == 0, F.col("least")).otherwise(F.col("start_date")).alias("first"), "last"))


def dates_in_spans(staged: DataFrame, spans: DataFrame, kind: str) -> DataFrame:
    """Event dates with readings of a user or activity at a time that ``changed_spans`` found."""
    timed = staged.select(f"{kind}_id", epoch_to_timestamp(parse_integer("timestamp")).alias("time"))
    spans, small = broadcast_if_small(spans, serving.ACTIVITY_BROADCAST_ROWS)
    hit = point_in_time_join(timed, spans, event_key=f"{kind}_id", version_key="id", time_col="time", start_col="first", end_col="last",
                             how="left_semi", broadcast_versions=small, salt_buckets=1 if small else serving.ACTIVITY_JOIN_SALT)
    return hit.select(F.to_date("time").alias("event_date")).distinct()


def on_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """``rows`` (has event_date) of the given days; a stored table is read for these days only."""
    named = [row[0] for row in days.select("event_date").distinct().limit(NAMED_DAYS + 1).collect()]
    if len(named) > NAMED_DAYS:
        return lookup_join(rows, days.select("event_date").distinct(), "event_date", "left_semi")
    return rows.where(F.col("event_date").isin(named)) if named else rows.where("false")


def months_with_changes(fact: DataFrame, dates: DataFrame, changed: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """``month`` of all fact rows whose star rows may differ: their day was rebuilt, or a version they refer to
    is another than before. ``changed`` holds the name, the old and the new rows of each dimension."""
    months = [dates.select("event_date")]
    for kind, before, after in changed:
        keys = before.exceptAll(after).union(after.exceptAll(before)).select(f"{kind}_key").distinct()
        months.append(lookup_join(fact.select(f"{kind}_key", "event_date"), keys, f"{kind}_key", "left_semi").select("event_date"))
    return reduce(DataFrame.union, months).select(F.trunc("event_date", "month").alias("month")).distinct()


def refresh_fact_dates(fact: SlicedTable, staged: DataFrame, users: DataFrame, activities: DataFrame,
                       dates: DataFrame, as_of: str | None) -> bool:
    """Rebuild the fact's rows for ``dates`` (event_date) only; whether there were any.

    Days whose rows all disappeared end empty. ``staged`` may bring its event_date along, by which it is then pruned.
    """
    if "event_date" not in staged.columns:
        staged = staged.withColumn("event_date", event_date())
    rebuilt = serving.fact_heart_rates(on_days(staged, dates), users, activities, as_of=as_of)
    return fact.replace(rebuilt, dates)


# --- guarded publishing --------------------------------------------------------------------------

def publish_checks() -> list[q.Check]:
    """Blocking checks of the user dimension before it may be published."""
    return [
        q.not_null("user_key"),
        q.unique("user_key", name="user_key_unique"),
        q.not_null("start_date"),
        q.row_check("end_after_start",
                    lambda: F.col("end_date").isNotNull() & ~(F.col("end_date") > F.col("start_date"))),
        q.scd_continuity("user_id"),
    ]


def publish_if_valid(spark: SparkSession, candidate: DataFrame, root: str, name: str,
                     checks: Sequence[q.Check]) -> DataFrame:
    """Write ``candidate`` apart, check it, publish only if every check passes.

    Returns ``check_name, failures, published``. On failure the previously
    published version (if any) stays what consumers read.
    """
    location = f"{root}/_candidates/{name}-{uuid.uuid4().hex[:12]}"
    stored = materialize(candidate, location)
    report = q.quality_report(stored, checks).collect()
    ok = all(r["failures"] == 0 for r in report)
    if ok:
        publish(spark, root, {name: stored_at(location)})
    return spark.createDataFrame([(r["check_name"], r["failures"], ok) for r in report],
                                 "check_name string, failures bigint, published boolean")


# --- the nightly build ---------------------------------------------------------------------------

@dataclass
class NightlyResult:
    fact: DataFrame
    report: DataFrame
    staged_readings: DataFrame
    staged_users: DataFrame
    staged_activities: DataFrame


def _build_state(as_of: str | None, marks: dict[str, object]) -> str:
    """A query for what a build has taken in: ``as_of`` and the latest extract time of each source."""
    values = {"as_of": as_of, **marks}
    return "SELECT " + ", ".join(f"CAST({'NULL' if value is None else repr(str(value))} AS TIMESTAMP_NTZ) AS {name}" for name, value in values.items())


def build_warehouse(spark: SparkSession, raw_dir: str, warehouse: str, as_of: str | None = serving.DEFAULT_AS_OF) -> dict[str, str]:
    """Bring all tables under ``warehouse`` up to date; returns the query of each by its name, ready to publish.

    What is new is judged against the published build, so a build that failed halfway is simply repeated. Only
    users with new changes and event dates whose rows can differ are written. Raw tables are named where they are.
    """
    raw, run = RawTables(spark, raw_dir), uuid.uuid4().hex[:12]
    stg, srv = f"{warehouse}/staging", f"{warehouse}/serving"
    last = read_published(spark, warehouse, "serving.build")
    last = None if last is None else last.first()

    readings = readings_table(spark, f"{stg}/stg_heart_rates")
    staged = staging.stage_readings(raw.hr_raw).withColumn("event_date", event_date())
    if readings.exists:
        readings.add(filter_new_rows(staged, "extracted_at", high_water_mark(readings.read(), "extracted_at")))
    else:
        readings.create(staged)
    staged = readings.read()
    users = staging.load_staged(spark, staging.stage_users(raw.user_changes), f"{stg}/stg_users")
    activities = staging.load_staged(spark, staging.stage_activities(raw.activity_changes), f"{stg}/stg_activities")
    marks = {"readings_until": high_water_mark(staged, "extracted_at"), "users_until": high_water_mark(users, "extracted_at"),
             "activities_until": high_water_mark(activities, "extracted_at")}

    dim_u, fact = users_table(spark, f"{srv}/dim_users"), fact_table(spark, f"{srv}/fct_heart_rates")
    monthly = SlicedTable(spark, f"{srv}/monthly_heart_rates", "month")
    dim_a = materialize(serving.dim_activities(activities), f"{srv}/dim_activities/run={run}", sort_by=("activity_id", "start_date"))
    if last is None:
        dim_u.create(serving.dim_users(users))
        fact.create(serving.fact_heart_rates(staged, dim_u.read(), dim_a, as_of=as_of))
        monthly.create(analytics.monthly_heart_rates(serving.star_view(fact.read(), dim_u.read(), dim_a)))
    else:
        merge_user_dimension(dim_u, users, filter_new_rows(users, "extracted_at", last["users_until"]))
        dates = reading_dates(filter_new_rows(staged, "extracted_at", last["readings_until"]))
        versions = [("user", read_published(spark, warehouse, "serving.dim_users"), dim_u.read().select(*serving.DIM_USERS_COLUMNS)),
                    ("activity", read_published(spark, warehouse, "serving.dim_activities"), dim_a)]
        for kind, before, after in versions:
            spans = changed_spans(before, after, kind, as_of, last["as_of"] and str(last["as_of"]))
            if not spans.isEmpty():
                dates = dates.union(dates_in_spans(staged, spans, kind))
        dates = materialize(dates.distinct(), f"{srv}/changed_days/run={run}")
        refresh_fact_dates(fact, staged, dim_u.read(), dim_a, dates, as_of)
        months = months_with_changes(fact.read(), dates, versions)
        days = fact.read().withColumn("month", F.trunc("event_date", "month"))
        monthly.replace(analytics.monthly_heart_rates(serving.star_view(
            lookup_join(days, months, "month", "left_semi").drop("month"), dim_u.read(), dim_a)), months)

    for name, build, order in (("dim_dates", dim_dates, ()), ("dim_times", dim_times, ("hour", "minute", "second"))):
        if read_table_if_exists(spark, f"{srv}/{name}") is None:
            materialize(build(spark), f"{srv}/{name}", sort_by=order)
    return {
        **{f"raw.{name}": stored_at(f"{raw_dir.rstrip('/')}/{name}.parquet") for name in SOURCES},
        "staging.stg_heart_rates": readings.query(staging.STAGED_READINGS_COLUMNS),
        "staging.stg_users": stored_at(f"{stg}/stg_users"),
        "staging.stg_activities": stored_at(f"{stg}/stg_activities"),
        "serving.dim_users": dim_u.query(serving.DIM_USERS_COLUMNS),
        "serving.dim_activities": stored_at(f"{srv}/dim_activities/run={run}"),
        "serving.dim_dates": stored_at(f"{srv}/dim_dates"),
        "serving.dim_times": stored_at(f"{srv}/dim_times"),
        "serving.fct_heart_rates": fact.query(serving.FACT_COLUMNS),
        "serving.monthly_heart_rates": monthly.query(),
        "serving.build": _build_state(as_of, marks),
    }


def nightly_build(spark: SparkSession, raw_dir: str, warehouse: str,
                  as_of: str | None = serving.DEFAULT_AS_OF) -> NightlyResult:
    """Stage, build, test and publish the warehouse under ``warehouse``.

    Meant to run once a day after the nightly extract (02:30 UTC) from any scheduler. A rerun with no new raw
    rows writes no staged row and no fact row. Failing checks are reported but do not block publishing here; see
    ``publish_if_valid`` for a blocking gate.
    """
    tables = build_warehouse(spark, raw_dir, warehouse, as_of)
    new = {name: spark.sql(query) for name, query in tables.items()}
    staged = [new[f"staging.{name}"] for name in ("stg_heart_rates", "stg_users", "stg_activities")]
    report_path = f"{warehouse}/reports/quality/run={uuid.uuid4().hex[:12]}"
    report = materialize(quality_suite(RawTables(spark, raw_dir), *staged, *(new[f"serving.{name}"] for name in (
        "dim_users", "dim_activities", "dim_dates", "dim_times", "fct_heart_rates"))), report_path)
    publish(spark, warehouse, {**tables, "serving.quality_report": stored_at(report_path)})
    return NightlyResult(new["serving.fct_heart_rates"], report, *staged)


def quality_suite(raw: RawTables, readings: DataFrame, users: DataFrame, acts: DataFrame,
                  dim_u: DataFrame, dim_a: DataFrame, dates: DataFrame, times: DataFrame,
                  fact: DataFrame) -> DataFrame:
    """All declared assertions over the given tables: table, check and failure count."""
    reports = [
        q.quality_report(raw.hr_raw, suites.raw_readings_checks(), "hr_raw"),
        q.quality_report(raw.user_changes,
                         suites.user_changes_checks(raw.country_codes, with_columns_match=True),
                         "user_changes"),
        q.quality_report(raw.activity_changes, suites.activity_changes_checks(), "activity_changes"),
        suites.staging_report(readings, users, acts).select(
            F.lit("staging").alias("table_name"), "check_name", "failures"),
        q.quality_report(dates, suites.dim_dates_checks(), "dim_dates"),
        q.quality_report(times, suites.dim_times_checks(), "dim_times"),
        q.quality_report(dim_u, suites.dim_users_checks(), "dim_users"),
        q.quality_report(dim_a, suites.dim_activities_checks(), "dim_activities"),
        q.quality_report(fact, suites.fact_checks(dim_u, dim_a, dates, times), "fct_heart_rates"),
        q.quality_report(raw.country_codes, suites.seed_checks(), "country_codes"),
        suites.one_off_report(raw.hr_raw, readings, raw.user_changes, raw.country_codes).select(
            F.lit("one_off").alias("table_name"), "check_name", "failures"),
    ]
    return q.union_reports(reports)

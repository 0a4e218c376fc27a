"""The warehouse over several nights: equal to one build, atomic, and written only where something changed."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F
from test_incremental import files, written_days

from pulsemart.plans import analytics, incremental, jobs, serving
from pulsemart.plans.pipeline import Warehouse
from pulsemart.sources.tables import name_published, publish, read_published

TABLES = ("staging.stg_heart_rates", "serving.dim_users", "serving.dim_activities", "serving.fct_heart_rates")


def raw_until(spark, source, folder, cursor, more=None):
    """The raw tables as they were when ``cursor`` was the latest extract; ``more`` readings are added."""
    for name in incremental.SOURCES:
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        if "_extracted_at" in rows.columns:
            rows = rows.where(F.col("_extracted_at") <= F.lit(cursor).cast("timestamp_ntz"))
        if name == "hr_raw" and more is not None:
            rows = rows.unionByName(more)
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def nights(spark, sf0001, tmp_path_factory):
    """A warehouse after three nights, and the raw tables of the last one."""
    root = str(tmp_path_factory.mktemp("nights"))
    for night, cursor in enumerate(("2024-12-31 12:00:00", "2025-06-01 12:00:00", "2026-12-31 12:00:00")):
        raw = raw_until(spark, sf0001, f"{root}/raw{night}", cursor)
        publish(spark, f"{root}/warehouse", incremental.build_warehouse(spark, raw, f"{root}/warehouse"))
    return raw, f"{root}/warehouse"


def test_nights_equal_one_build(spark, nights):
    raw, folder = nights
    whole = Warehouse(spark, raw)
    for name, wanted in zip(TABLES, (whole.staged_readings, whole.dim_users, whole.dim_activities, whole.fact)):
        assert_same_rows(read_published(spark, folder, name).collect(), wanted.collect(), label=name)
    assert_same_rows(read_published(spark, folder, "serving.monthly_heart_rates").collect(),
                     analytics.monthly_heart_rates(whole.star).collect(), label="monthly sums")


def test_one_late_reading_writes_its_day_only_and_nothing_new_writes_no_day(spark, nights, tmp_dir):
    raw, folder = nights
    before = files(f"{folder}/serving")
    incremental.build_warehouse(spark, raw, folder)
    assert not written_days(before, files(f"{folder}/serving"))
    late = (spark.read.parquet(f"{raw}/hr_raw.parquet").where("timestamp = '1735689600' OR timestamp > '1735689600'").limit(1)
            .withColumn("_extracted_at", F.lit("2027-01-01 02:30:00").cast("timestamp_ntz")).withColumn("_raw_id", F.lit("late")))
    day = late.select(F.to_date(F.timestamp_seconds(F.col("timestamp").cast("bigint")))).first()[0]
    more = raw_until(spark, raw, f"{tmp_dir}/raw", "2026-12-31 12:00:00", spark.createDataFrame(late.collect(), late.schema))
    before = files(f"{folder}/serving")
    tables = incremental.build_warehouse(spark, more, folder)
    assert written_days(before, files(f"{folder}/serving")) <= {str(day)}
    assert_same_rows(spark.sql(tables["serving.fct_heart_rates"]).collect(), Warehouse(spark, more).fact.collect(), label="late")


def test_names_switch_together_and_last_for_other_sessions(spark, sf0001, tmp_dir):
    publish(spark, tmp_dir, {"trial.a": "SELECT 1 AS x", "trial.b": "SELECT 1 AS x"})
    with pytest.raises(Exception, match="made up for the test"):
        publish(spark, tmp_dir, {"trial.a": "SELECT 2 AS x", "trial.b": _fail()})
    assert name_published(spark, tmp_dir) == ["trial.a", "trial.b"]
    other = spark.newSession()
    assert [other.table(name).first()[0] for name in ("trial.a", "trial.b")] == [1, 1]
    assert publish(spark, tmp_dir, {"trial.b": "SELECT 3 AS x"}) == 2
    name_published(spark, tmp_dir)
    assert [other.table(name).first()[0] for name in ("trial.a", "trial.b")] == [1, 3]


def _fail():
    raise RuntimeError("made up for the test")


def test_activity_changes_leave_other_days_alone(spark, sf0001, tmp_dir):
    wh = Warehouse(spark, sf0001)
    before = serving.dim_activities(wh.staged_activities.where("extracted_at <= TIMESTAMP_NTZ'2025-01-01 00:00:00'"))
    fact = incremental.fact_table(spark, tmp_dir)
    fact.create(serving.fact_heart_rates(wh.staged_readings, wh.dim_users, before, as_of=wh.as_of))
    stored = files(tmp_dir)
    spans = incremental.changed_spans(before, wh.dim_activities, "activity", wh.as_of)
    dates = incremental.dates_in_spans(wh.staged_readings, spans, "activity")
    assert incremental.refresh_fact_dates(fact, wh.staged_readings, wh.dim_users, wh.dim_activities, dates, wh.as_of)
    assert_same_rows(fact.read().select(*wh.fact.columns).collect(), wh.fact.collect(), label="activity changes")
    changed = [r[0] for r in spans.select("id").distinct().collect()]
    theirs = incremental.reading_dates(wh.staged_readings.where(F.col("activity_id").isin(changed)))
    assert written_days(stored, files(tmp_dir)) <= {str(r[0]) for r in theirs.collect()}
    again = incremental.changed_spans(wh.dim_activities, wh.dim_activities, "activity", wh.as_of)
    assert again.isEmpty()


def test_job_for_activity_changes_equals_a_full_build(spark, sf001):
    refreshed = jobs.refresh_fact_for_activity_changes(spark, sf001)
    assert_same_rows(refreshed.collect(), Warehouse(spark, sf001).fact.collect(), label="activity refresh")


def test_a_moved_end_changes_only_the_time_between(spark):
    schema = "user_id string, user_key string, start_date timestamp_ntz, end_date timestamp_ntz"
    make = lambda *rows: spark.sql(" UNION ALL ".join(
        f"SELECT '{i}' AS user_id, '{k}' AS user_key, TIMESTAMP_NTZ'2024-01-{s:02d}' AS start_date, {'NULL' if e is None else f'''TIMESTAMP_NTZ'2024-01-{e:02d}' '''} AS end_date"
        for i, k, s, e in rows)).to(spark.createDataFrame([], schema).schema)
    before = make(("a", "a1", 1, None), ("b", "b1", 1, None), ("c", "c1", 2, 5))
    after = make(("a", "a1", 1, 9), ("a", "a9", 9, None), ("b", "b1", 1, None), ("c", "c1", 2, 5), ("c", "c1", 2, 5))
    spans = incremental.changed_spans(before, after, "user", "2024-01-31 00:00:00").collect()
    assert sorted((r["id"], r["first"].day, r["last"].day) for r in spans) == [("a", 9, 31), ("a", 9, 31), ("c", 2, 5)]

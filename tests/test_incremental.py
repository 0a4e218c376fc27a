"""Incremental maintenance equals a full rebuild; publishing is guarded."""

from __future__ import annotations

import os

from helpers import assert_same_rows
from pyspark.sql import functions as F

from pulsemart.operators.incremental import append_incremental
from pulsemart.plans import incremental, jobs, serving, staging
from pulsemart.plans.pipeline import Warehouse
from pulsemart.sources.tables import read_published


def files(folder):
    """Data files under a folder with their modification times."""
    return {os.path.join(top, name): os.path.getmtime(os.path.join(top, name))
            for top, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def written_days(before, after):
    """Event dates of the fact for which files were added."""
    return {path.split("event_date=")[1].split("/")[0] for path in after.keys() - before.keys() if "event_date=" in path}


def test_staging_in_two_loads_equals_one(spark, sf001, tmp_dir):
    wh = Warehouse(spark, sf001)
    staged = wh.staged_readings
    cut = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    target = f"{tmp_dir}/stg"
    append_incremental(spark, staged.where(F.col("extracted_at") <= cut), target, "extracted_at")
    append_incremental(spark, staged, target, "extracted_at")
    append_incremental(spark, staged, target, "extracted_at")
    assert_same_rows(spark.read.parquet(target).collect(), staged.collect(), label="two loads")


def test_empty_target_counts_as_first_run(spark, sf0001, tmp_dir):
    staged = Warehouse(spark, sf0001).staged_activities
    staged.limit(0).write.parquet(f"{tmp_dir}/empty")
    out = staging.load_staged(spark, staged, f"{tmp_dir}/empty")
    assert out.count() == staged.count()


def test_merge_equals_full_build_and_keeps_keys(spark, sf001):
    merged = jobs.merge_user_dimension(spark, sf001)
    full = Warehouse(spark, sf001).dim_users
    assert_same_rows(merged.collect(), full.collect(), label="merge")
    before = serving.dim_users(Warehouse(spark, sf001).staged_users.where(
        F.col("extracted_at") <= F.lit(jobs.DEFAULT_CURSOR).cast("timestamp_ntz")))
    old_keys = {r[0] for r in before.select("user_key").collect()}
    assert old_keys <= {r[0] for r in merged.select("user_key").collect()}


def test_refresh_equals_full_build(spark, sf001):
    refreshed = jobs.refresh_fact_late_days(spark, sf001)
    full = Warehouse(spark, sf001).fact
    assert_same_rows(refreshed.collect(), full.collect(), label="refresh")


def test_refresh_leaves_other_days_and_clears_emptied_days(spark, sf0001, tmp_dir):
    wh = Warehouse(spark, sf0001)
    fact = incremental.fact_table(spark, f"{tmp_dir}/fact")
    fact.create(wh.fact)
    days = sorted(r[0] for r in fact.read().select("event_date").distinct().collect())
    target, before = days[0], files(tmp_dir)
    dates = spark.createDataFrame([(target,)], "event_date date")
    assert incremental.refresh_fact_dates(fact, wh.staged_readings.limit(0), wh.dim_users, wh.dim_activities, dates, wh.as_of)
    out = fact.read()
    assert out.where(F.col("event_date") == F.lit(target)).count() == 0
    assert out.count() == wh.fact.where(F.col("event_date") != F.lit(target)).count()
    assert before.items() <= files(tmp_dir).items() and not written_days(before, files(tmp_dir))


def test_nightly_rerun_changes_nothing(spark, sf0001, tmp_dir):
    first = incremental.nightly_build(spark, sf0001, tmp_dir)
    rows = first.fact.collect()
    staged_counts = [first.staged_readings.count(), first.staged_users.count(), first.staged_activities.count()]
    second = incremental.nightly_build(spark, sf0001, tmp_dir)
    assert [second.staged_readings.count(), second.staged_users.count(),
            second.staged_activities.count()] == staged_counts
    assert_same_rows(second.fact.collect(), rows, label="rerun")
    assert_same_rows(rows, Warehouse(spark, sf0001).fact.collect(), label="nightly vs build")
    assert second.report.count() == 192


def test_publish_keeps_previous_version_on_failure(spark, sf0001, tmp_dir):
    good = Warehouse(spark, sf0001).dim_users_corrected.dropDuplicates(["user_key"])
    report = incremental.publish_if_valid(spark, good, tmp_dir, "dim_users", incremental.publish_checks())
    published_first = read_published(spark, tmp_dir, "dim_users")
    if all(r["published"] for r in report.collect()):
        assert published_first is not None
    bad = Warehouse(spark, sf0001).dim_users.unionByName(Warehouse(spark, sf0001).dim_users)
    report = incremental.publish_if_valid(spark, bad, tmp_dir, "dim_users", incremental.publish_checks())
    rows = report.collect()
    assert not any(r["published"] for r in rows)
    assert any(r["failures"] > 0 for r in rows)
    after = read_published(spark, tmp_dir, "dim_users")
    if published_first is None:
        assert after is None
    else:
        assert_same_rows(after.collect(), published_first.collect(), label="kept")


def test_analyses_over_published_tables_equal_in_memory(spark, sf0001, tmp_dir):
    from pulsemart.plans import analytics
    from pulsemart.plans.pipeline import PublishedWarehouse
    incremental.nightly_build(spark, sf0001, tmp_dir)
    published = PublishedWarehouse(spark, tmp_dir)
    memory = Warehouse(spark, sf0001)
    assert_same_rows(analytics.rate_by_activity_region(published.star).collect(),
                     analytics.rate_by_activity_region(memory.star).collect(), label="published")
    pruned = published.fact.where("event_date = DATE'2024-06-01'")
    assert pruned.count() == memory.fact.where("event_date = DATE'2024-06-01'").count()


def test_refresh_for_user_changes_equals_full_build(spark, sf001):
    refreshed = jobs.refresh_fact_for_user_changes(spark, sf001)
    assert_same_rows(refreshed.collect(), Warehouse(spark, sf001).fact.collect(), label="user refresh")

"""Results do not depend on the session time zone (zoneless UTC throughout)."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows

ZONE_SENSITIVE = ["build_fact_heart_rates", "star_view", "activity_likelihood",
                  "seasonal_profile_by_user", "late_reading_days", "check_fact_freshness",
                  "check_fact_unique", "user_changes_quality_report"]


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_incremental_marks_ignore_the_session_zone(new_york, sf0001, tmp_dir):
    from pyspark.sql import functions as F

    from pulsemart.operators.incremental import append_incremental
    from pulsemart.plans.pipeline import Warehouse
    staged = Warehouse(new_york, sf0001).staged_readings
    cut = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    target = f"{tmp_dir}/stg"
    append_incremental(new_york, staged.where(F.col("extracted_at") <= cut), target, "extracted_at")
    append_incremental(new_york, staged, target, "extracted_at")
    assert_same_rows(new_york.read.parquet(target).collect(), staged.collect(), label="marks")

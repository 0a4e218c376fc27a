"""Change logs from nightly copies: expected-result SQL and rerun behaviour."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, duck
from pulsemart.plans.expected_sql import expected_sql
from pulsemart.sources.changelog import append_change_log, snapshot_changes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_changes_match_expected_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = snapshot_changes(spark.read.parquet(f"{path}/user_snapshots.parquet"))
    expected = duck(path).execute(expected_sql("snapshot_to_change_log")).fetchall()
    assert_same_rows(got.collect(), expected, label="snapshot_changes")


def test_append_change_log_twice_adds_nothing(spark, sf001, tmp_dir):
    changes = snapshot_changes(spark.read.parquet(f"{sf001}/user_snapshots.parquet"))
    first = append_change_log(spark, changes, f"{tmp_dir}/log").count()
    second = append_change_log(spark, changes, f"{tmp_dir}/log").count()
    assert first == second == changes.count()

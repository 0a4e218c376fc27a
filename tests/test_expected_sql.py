"""Queries compared with their expected-result SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, duck
from pulsemart.plans import check_jobs, jobs
from pulsemart.plans.expected_sql import available, expected_sql

# Queries whose expected-result SQL fixes every value (ties broken the same way).
EXACT = [name for name in available() if name not in {"dedupe_readings"}]


def job(name):
    return getattr(jobs, name, None) or getattr(check_jobs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_query_matches_expected_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    df = job(name)(spark, path)
    expected = duck(path).execute(expected_sql(name)).fetchall()
    assert_same_rows(df.collect(), expected, label=name)


def test_dedupe_readings_matches_on_keys_and_counts(spark, sf001):
    df = jobs.dedupe_readings(spark, sf001)
    cols = ["user_id", "timestamp", "extracted_at", "copies"]
    expected = duck(sf001).execute(
        f"SELECT {', '.join(cols)} FROM ({expected_sql('dedupe_readings')})").fetchall()
    assert_same_rows(df.select(*cols).collect(), expected, label="dedupe_readings")

"""Values that broken devices and careless writers send: nothing stops, nothing is lost.

All messages, readings and texts here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from pulsemart.plans import checks

WILD_EPOCHS = [1712343601, 1712343601000, 99999999999999, -99999999999999, 2**63 - 1]


def _messages(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "offset bigint, text string").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.lit("2024-04-06 00:00:00").cast("timestamp_ntz").alias("timestamp"),
        F.lit(None).cast("binary").alias("key"), F.col("text").cast("binary").alias("value"))


def test_heart_rate_range_keeps_readings_beyond_the_column(spark):
    rates = ["80", "4", "301", "99999999999", "9" * 25, "x", None]
    raw = spark.createDataFrame([(str(i), "1", r) for i, r in enumerate(rates)], "_raw_id string, user_id string, heart_rate string")
    found = {r["_raw_id"]: r["heart_rate"] for r in checks.readings_heart_rate_range(raw).collect()}
    assert found == {"1": 4, "2": 301, "3": None, "4": None}


def test_reading_days_lists_gaps_and_foreign_dates(spark):
    day = 86_400
    staged = spark.createDataFrame([(str(t),) for t in [1712400000, 1712400000 + 3 * day, *WILD_EPOCHS[1:3]]], "timestamp string")
    found = sorted((str(r["event_date"]), r["problem"], r["readings"]) for r in checks.reading_days(staged).collect())
    assert found == [("2024-04-07", "no_readings", 0), ("2024-04-08", "no_readings", 0), ("None", "outside_calendar", 2)]
    assert checks.reading_days(staged.limit(0)).count() == 0

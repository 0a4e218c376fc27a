"""Physical plan shapes: built-in expressions only, hash joins, shared shuffles, pruning."""

from __future__ import annotations

import re

import pytest

from pulsemart.plans import jobs
from pulsemart.plans.pipeline import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return Warehouse(spark, sf001)


def test_no_python_in_the_main_plans(wh, capsys):
    for df in (wh.fact, wh.star, wh.fact_corrected):
        text = plan_text(df, capsys)
        assert not any(node in text for node in PYTHON_NODES)


def test_as_of_join_is_an_equi_join(spark, sf001, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(Warehouse(spark, sf001).fact, capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text


def test_exercise_window_uses_one_shuffle(wh, capsys):
    text = plan_text(wh.fact, capsys)
    exchanges = re.findall(r"Exchange\s*\nInput \[\d+\]: .*\nArguments: hashpartitioning\(([^)]*)\)", text)
    window_keys = [e for e in exchanges if "event_date" in e and "latitude" in e]
    assert len(window_keys) == 1
    assert text.count("Window (") >= 1


def test_fact_is_pruned_by_event_date(spark, sf001, capsys):
    fact = jobs.build_fact_heart_rates(spark, sf001)
    text = plan_text(fact.where("event_date = DATE'2024-06-01'"), capsys)
    assert re.search(r"PartitionFilters: \[.*event_date.*\]", text)


def test_extract_mark_reaches_the_scan(wh, capsys):
    df = wh.staged_readings.where("extracted_at > TIMESTAMP_NTZ'2025-06-01 02:45:00'")
    text = plan_text(df, capsys)
    assert re.search(r"PushedFilters: \[.*_extracted_at.*\]", text)


def test_projection_reads_only_needed_columns(wh, capsys):
    text = plan_text(wh.staged_readings.select("user_id"), capsys)
    schema = re.search(r"ReadSchema: (struct<.*>)", text).group(1)
    assert "heart_rate" not in schema and "_source_file" not in schema


def test_salt_spreads_a_hot_user_over_tasks(spark):
    from pyspark.sql import functions as F

    from pulsemart.operators.temporal import point_in_time_join
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # Made-up readings: one user holds a third of them.
        events = spark.range(0, 30_000).select(
            F.when(F.col("id") % 3 == 0, F.lit("10007")).otherwise((F.col("id") % 500 + 20000).cast("string"))
            .alias("user_id"),
            F.expr("timestampadd(SECOND, id, TIMESTAMP_NTZ'2024-06-01 00:00:00')").alias("t"))
        versions = spark.range(0, 500).select(
            (F.col("id") + 20000).cast("string").alias("uid"),
            F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("s"),
            F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("e")).unionByName(
            spark.createDataFrame([("10007",)], "uid string").select(
                "uid", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("s"),
                F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("e")))
        joined = point_in_time_join(events, versions, event_key="user_id", version_key="uid", time_col="t",
                                    start_col="s", end_col="e", salt_buckets=8)
        hot = joined.where("user_id = '10007'").select(F.spark_partition_id().alias("p"))
        assert hot.count() == 10_000
        assert hot.distinct().count() >= 4
        plain = point_in_time_join(events, versions, event_key="user_id", version_key="uid", time_col="t",
                                   start_col="s", end_col="e")
        assert plain.where("user_id = '10007'").select(F.spark_partition_id()).distinct().count() == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_unused_exercise_statistics_are_pruned(wh, capsys):
    from pulsemart.plans.analytics import regional_dashboard
    text = plan_text(regional_dashboard(wh.star), capsys)
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^\n]*)", text)
    assert not any("latitude" in e and "event_date" in e for e in exchanges)

"""Each check finds defects planted into otherwise clean tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsemart.operators import quality as q
from pulsemart.operators.calendar import dim_dates, dim_times
from pulsemart.plans import checks, suites
from pulsemart.plans.pipeline import Warehouse


@pytest.fixture(scope="module")
def wh(spark, sf0001):
    return Warehouse(spark, sf0001)


def _report(df, checks_):
    return {r["check_name"]: r["failures"] for r in q.quality_report(df, checks_).collect()}


def test_user_change_checks_find_planted_values(spark, wh):
    changes = wh.raw.user_changes
    # Made-up bad rows for the test.
    bad = (changes.limit(4).withColumn("_raw_id", F.concat(F.lit("planted-"), F.col("_raw_id")))
           .withColumn("race", F.lit("w")).withColumn("blood_type", F.lit("0+"))
           .withColumn("height", F.lit(999).cast("smallint")).withColumn("weight", F.lit(None).cast("smallint"))
           .withColumn("date_of_birth", F.lit(19000101)).withColumn("user_id", F.lit(9999).cast("bigint"))
           .withColumn("address_country_code", F.lit("ZZ"))
           .withColumn("origin_country_name", F.lit("Nowhere")))
    planted = changes.unionByName(bad)
    values = {(r["column_name"], r["value"], r["rows"]) for r in checks.users_accepted_values(planted).collect()}
    assert ("race", "w", 4) in values and ("blood_type", "0+", 4) in values
    ranges = {(r["check_name"], r["value"]) for r in checks.users_ranges(planted).collect()
              if r["_raw_id"].startswith("planted-")}
    assert ranges == {("user_id", 9999), ("height", 999), ("date_of_birth", 19000101)}
    rel = {(r["column_name"], r["value"]) for r in
           checks.users_country_relationships(planted, wh.raw.country_codes).collect()}
    assert ("address_country_code", "ZZ") in rel and ("origin_country_name", "Nowhere") in rel
    report = _report(planted, suites.user_changes_checks(wh.raw.country_codes))
    assert report["race_accepted"] >= 1 and report["blood_type_accepted"] >= 1
    assert report["height_between"] >= 4 and report["user_id_between"] >= 4
    assert report["raw_id_unique"] == 0 and report["address_code_exists"] >= 4


def test_country_mapping_finds_wrong_names(spark, wh):
    changes = wh.raw.user_changes.where("address_country_code IS NOT NULL").limit(3)
    codes = {r["alpha2"]: r["name"] for r in wh.raw.country_codes.collect()}
    code = next(iter(codes))
    planted = (changes.withColumn("address_country_code", F.lit(code))
               .withColumn("address_country_name", F.lit("Not " + codes[code])))
    rows = checks.users_country_mapping(planted, wh.raw.country_codes).where("kind = 'address'").collect()
    assert len(rows) == 3 and all(r["correct_name"] == codes[code] for r in rows)


def test_seed_checks_find_duplicates_nulls_and_lengths(spark, wh):
    seed = wh.raw.country_codes
    planted = seed.unionByName(spark.createDataFrame(
        [("Arvandia", "AV"), ("Longcode", "ABC"), ("Nullcode", None)], "name string, alpha2 string"))
    found = {(r["check_name"], r["value"]) for r in checks.seed_codes(planted).collect()}
    assert ("name_unique", "Arvandia") in found and ("alpha2_unique", "AV") in found
    assert ("alpha2_length", "ABC") in found and ("alpha2_not_null", None) in found
    report = _report(planted, suites.seed_checks())
    assert report["alpha2_length"] == 1 and report["alpha2_not_null"] == 1 and report["name_unique"] == 1


def test_calendar_checks_find_gaps_offsets_and_counts(spark):
    dates = dim_dates(spark)
    gap = dates.where(F.col("date_day") != F.lit("2000-02-29").cast("date"))
    broken = gap.withColumn("prior_year_date_day",
                            F.when(F.col("date_day") == F.lit("2024-02-29").cast("date"),
                                   F.lit("2023-03-01").cast("date")).otherwise(F.col("prior_year_date_day")))
    assert [r[0] for r in checks.dates_coverage(broken).collect()] == [dt.date(2000, 2, 29)]
    offsets = checks.date_offsets(broken).collect()
    assert [(r["date_day"], r["column_name"], r["stored"], r["expected"]) for r in offsets] == [
        (dt.date(2024, 2, 29), "prior_year_date_day", dt.date(2023, 3, 1), dt.date(2023, 2, 28))]
    counts = checks.dimension_row_counts(broken, dim_times(spark).limit(10)).collect()
    assert {(r["table_name"], r["expected"], r["actual"]) for r in counts} == {
        ("dim_dates", 73049, 73048), ("dim_times", 86400, 10)}
    report = _report(broken, suites.dim_dates_checks())
    assert report["date_coverage"] == 1 and report["row_count"] == 1
    assert report["prior_year_date_day_offset"] == 1
    assert sum(report.values()) == 3


def test_time_checks_find_planted_rows(spark):
    times = dim_times(spark)
    planted = times.unionByName(spark.createDataFrame(
        [("1:2:3", 25, 61, 0, "Dusk")], "hh_mm_ss string, hour int, minute int, second int, time_of_day string"))
    report = _report(planted, suites.dim_times_checks())
    assert report == {"row_count": 1, "columns_match": 0, "hh_mm_ss_not_null": 0, "hh_mm_ss_unique": 0,
                      "hh_mm_ss_format": 1, "hour_between": 1, "minute_between": 1, "second_between": 0,
                      "time_of_day_not_null": 0, "time_of_day_accepted": 1}


def test_fact_checks_find_nulls_orphans_formats_and_staleness(spark, wh):
    fact = wh.fact
    first = fact.limit(2)
    planted = (fact.unionByName(first.withColumn("user_key", F.lit(None).cast("string")))
               .unionByName(first.withColumn("activity_key", F.lit("no-such-key")))
               .unionByName(first.withColumn("event_time", F.lit("7:5:1"))))
    rel = {(r["column_name"], r["value"], r["problem"], r["rows"]) for r in checks.fact_relationships(planted, {
        "user_key": (wh.dim_users, "user_key"), "activity_key": (wh.dim_activities, "activity_key"),
        "event_date": (wh.dim_dates, "date_day"), "event_time": (wh.dim_times, "hh_mm_ss")}).collect()}
    assert rel == {("user_key", None, "null", 2), ("activity_key", "no-such-key", "orphan", 2),
                   ("event_time", "7:5:1", "orphan", 2)}
    formats = {(r["column_name"], r["rendered"], r["rows"]) for r in checks.fact_formats(planted).collect()}
    assert formats == {("event_time", "7:5:1", 2)}
    fresh = checks.fact_freshness(fact, "2030-01-01 00:00:00", 86_460).first()
    assert fresh["stale"] and fresh["lag_seconds"] > 86_460
    empty = checks.fact_freshness(fact.limit(0), "2030-01-01 00:00:00", 86_460).first()
    assert empty["newest"] is None and empty["stale"]


def test_schema_checks_find_missing_and_extra_columns(spark, wh):
    raw = wh.raw.hr_raw.drop("heart_rate").withColumn("Extra_Col", F.lit(1))
    rows = {(r["table_name"], r["column_name"], r["problem"]) for r in checks.raw_columns_match(
        spark, {"hr_raw": (raw.columns, ["_raw_id", "_extracted_at", "_ingest_meta", "_source_file",
                                         "_source_modified_at", "meta", "user_id", "timestamp",
                                         "heart_rate"])}).collect()}
    assert rows == {("hr_raw", "heart_rate", "missing"), ("hr_raw", "extra_col", "extra")}
    served = checks.serving_columns(spark, {}, ["date_day", "DAY_OF_WEEK"])
    missing = {r["column_name"] for r in served.collect()}
    assert "day_of_week" not in missing and "month_name" in missing


def test_scd_checks_find_overlaps_and_repeats(spark, wh):
    dims = {"dim_users": (wh.dim_users, "user_id"), "dim_activities": (wh.dim_activities, "activity_id")}
    breaks = checks.scd_continuity(dims).collect()
    assert all(r["end_date"] != r["next_start_date"] for r in breaks)
    doubled = {"dim_users": (wh.dim_users.unionByName(wh.dim_users.limit(1)), "user_id")}
    rep = checks.scd_increasing(doubled).where("column_name = 'start_date'").collect()
    assert any(r["violations"] >= 1 for r in rep)

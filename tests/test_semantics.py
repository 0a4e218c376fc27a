"""Small hand-built cases for the warehouse's semantic decisions, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsemart.functions.columns import (
    age_in_years, int_to_date, rounded_mean, season, shift_years, surrogate_key, time_of_day,
)
from pulsemart.operators import quality as q
from pulsemart.operators.incremental import append_incremental
from pulsemart.plans import checks, serving, staging

DAY = "2024-06-01"
AS_OF = "2026-01-01 00:00:00"
USER_COLS = ("user_id string, first_name string, last_name string, date_of_birth int, sex string, "
             "height int, weight int, blood_type string, race string, origin_country_code string, "
             "origin_country_name string, address string, address_country_code string, "
             "address_country_name string, last_update timestamp_ntz, deleted_at timestamp_ntz, "
             "extracted_at timestamp_ntz")


def ts(hhmm: str, day: str = DAY) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {hhmm}:00")


def epoch(t: dt.datetime) -> str:
    return str(int(t.replace(tzinfo=dt.timezone.utc).timestamp()))


def staged_users(spark, changes):
    """changes: (user_id, time, is_delete, weight); made-up people for the test."""
    rows = []
    for uid, t, is_delete, weight in changes:
        if is_delete:
            rows.append((uid, None, None, 0, None, None, None, None, None, None, None, None, None,
                         None, None, t, t + dt.timedelta(hours=15)))
        else:
            rows.append((uid, "Ann", "Lee", 19800101, "F", 170, weight, "A+", "W", "AV", "Arvandia",
                         "1 Road", "AV", "Arvandia", t, None, t + dt.timedelta(hours=15)))
    return spark.createDataFrame(rows, USER_COLS)


def staged_activities(spark):
    return spark.createDataFrame(
        [("20001", "Walk", ts("00:00", "2024-04-01"), None, ts("02:30", "2024-04-02"))],
        "activity_id string, activity_name string, last_update timestamp_ntz, "
        "deleted_at timestamp_ntz, extracted_at timestamp_ntz")


def readings(spark, rows):
    """rows: (user_id, time, heart_rate, latitude); made-up readings for the test."""
    return spark.createDataFrame(
        [(u, epoch(t), hr, "20001", lat, "2.5", ts("02:30", "2024-07-01")) for u, t, hr, lat in rows],
        "user_id string, timestamp string, heart_rate int, activity_id string, latitude string, "
        "longitude string, extracted_at timestamp_ntz")


def versions(dim):
    return sorted((r["start_date"], r["end_date"]) for r in dim.collect())


def test_update_makes_consecutive_versions(spark):
    dim = serving.dim_users(staged_users(spark, [("10001", ts("10:00"), False, 60),
                                                 ("10001", ts("11:00"), False, 62)]))
    assert versions(dim) == [(ts("10:00"), ts("11:00")), (ts("11:00"), None)]


def test_update_then_delete_default_and_corrected(spark):
    changes = staged_users(spark, [("10001", ts("10:00"), False, 60), ("10001", ts("11:00"), False, 62),
                                   ("10001", ts("12:00"), True, None)])
    reading = readings(spark, [("10001", ts("11:30"), 100, "1.5")])
    acts = serving.dim_activities(staged_activities(spark))

    default = serving.dim_users(changes)
    assert versions(default) == [(ts("10:00"), ts("12:00")), (ts("11:00"), ts("12:00"))]
    assert serving.fact_heart_rates(reading, default, acts, AS_OF).count() == 2
    assert q.scd_breaks(default, "user_id").count() == 1

    fixed = serving.dim_users(changes, delete_policy="preceding_version")
    assert versions(fixed) == [(ts("10:00"), ts("11:00")), (ts("11:00"), ts("12:00"))]
    assert serving.fact_heart_rates(reading, fixed, acts, AS_OF).count() == 1
    assert q.scd_breaks(fixed, "user_id").count() == 0


def test_reinsert_after_delete(spark):
    changes = staged_users(spark, [("10001", ts("10:00"), False, 60), ("10001", ts("11:00"), True, None),
                                   ("10001", ts("12:00"), False, 61)])
    default = serving.dim_users(changes)
    assert versions(default) == [(ts("10:00"), ts("11:00")), (ts("12:00"), ts("11:00"))]
    bad = default.where(F.col("end_date").isNotNull() & ~(F.col("end_date") > F.col("start_date")))
    assert bad.count() == 1
    fixed = serving.dim_users(changes, delete_policy="preceding_version")
    assert versions(fixed) == [(ts("10:00"), ts("11:00")), (ts("12:00"), None)]
    assert q.scd_breaks(fixed, "user_id").count() == 1


def test_reading_on_a_version_boundary(spark):
    dim = serving.dim_users(staged_users(spark, [("10001", ts("10:00"), False, 60),
                                                 ("10001", ts("11:00"), False, 62)]))
    acts = serving.dim_activities(staged_activities(spark))
    r = readings(spark, [("10001", ts("11:00"), 100, "1.5")])
    assert serving.fact_heart_rates(r, dim, acts, AS_OF).count() == 2
    assert serving.fact_heart_rates(r, dim, acts, AS_OF, bounds="half_open").count() == 1


def test_unmatched_readings_inner_and_left(spark):
    dim = serving.dim_users(staged_users(spark, [("10001", ts("10:00"), False, 60)]))
    acts = serving.dim_activities(staged_activities(spark))
    r = readings(spark, [("10001", ts("09:00"), 90, "1.5"),               # before the first version
                         ("10001", ts("10:00", "2026-02-01"), 91, "1.5"),  # after as_of
                         ("99999", ts("10:30"), 92, "1.5")])               # unknown user
    assert serving.fact_heart_rates(r, dim, acts, AS_OF).count() == 0
    kept = serving.fact_heart_rates(r, dim, acts, AS_OF, how="left")
    assert kept.count() == 3 and kept.where("user_key IS NULL").count() == 3
    from pulsemart.plans.analytics import unmatched_readings
    reasons = sorted(x["reason"] for x in unmatched_readings(r, dim, acts, AS_OF).collect())
    assert reasons == ["no_user_version", "no_user_version", "unknown_user"]


def test_cutoff_and_reconciliation(spark):
    raw = spark.createDataFrame([("1712343600",), ("1712343601",), (None,)], "timestamp string").select(
        F.lit("1").alias("_raw_id"), F.lit(None).cast("timestamp_ntz").alias("_extracted_at"),
        F.lit(None).cast("struct<activity_id:string,location:struct<latitude:string,longitude:string>>")
        .alias("meta"), F.lit("10001").alias("user_id"), "timestamp", F.lit("80").alias("heart_rate"))
    staged = staging.stage_readings(raw)
    assert [r["timestamp"] for r in staged.collect()] == ["1712343601"]
    gap = checks.staged_row_reconciliation(raw, staged, staging.READING_CUTOFF).collect()
    assert [(r["expected"], r["actual"]) for r in gap] == [(2, 1)]


def test_incremental_mark_is_strict_and_empty_target_loads(spark, tmp_dir):
    df = spark.createDataFrame([(1, ts("10:00")), (2, ts("11:00"))], "v int, extracted_at timestamp_ntz")
    append_incremental(spark, df, f"{tmp_dir}/t", "extracted_at")
    late_same_mark = spark.createDataFrame([(3, ts("11:00"))], "v int, extracted_at timestamp_ntz")
    append_incremental(spark, late_same_mark, f"{tmp_dir}/t", "extracted_at")
    assert sorted(r["v"] for r in spark.read.parquet(f"{tmp_dir}/t").collect()) == [1, 2]
    df.limit(0).write.parquet(f"{tmp_dir}/empty")
    append_incremental(spark, df, f"{tmp_dir}/empty", "extracted_at")
    assert spark.read.parquet(f"{tmp_dir}/empty").count() == 2


def test_birth_dates(spark):
    df = spark.createDataFrame([(19240229,), (19900230,), (0,), (None,)], "d int")
    got = [r[0] for r in df.select(int_to_date("d")).collect()]
    assert got == [dt.date(1924, 2, 29), None, None, None]


def test_exercise_window_statistics(spark):
    dim = serving.dim_users(staged_users(spark, [("10001", ts("08:00"), False, 60)]))
    acts = serving.dim_activities(staged_activities(spark))
    r = readings(spark, [("10001", ts("10:00"), 100, "1.5"), ("10001", ts("10:01"), 110, "1.5"),
                         ("10001", ts("10:02"), 101, "1.5")])
    rows = sorted(serving.fact_heart_rates(r, dim, acts, AS_OF).collect(), key=lambda x: x["event_datetime"])
    assert [x["previous_heart_rate"] for x in rows] == [None, 100, 110]
    assert {(x["max_heart_rate"], x["min_heart_rate"], x["avg_heart_rate"]) for x in rows} == {(110, 100, 103.67)}
    assert rows[0]["event_time"] == "10:00:00"


def test_exercises_split_at_midnight_and_by_coordinate_text(spark):
    dim = serving.dim_users(staged_users(spark, [("10001", ts("08:00"), False, 60)]))
    acts = serving.dim_activities(staged_activities(spark))
    r = readings(spark, [("10001", ts("23:59"), 100, "1.5"),
                         ("10001", ts("00:00", "2024-06-02"), 120, "1.5"),
                         ("10001", ts("00:01", "2024-06-02"), 140, "1.50")])
    rows = serving.fact_heart_rates(r, dim, acts, AS_OF).collect()
    assert all(x["previous_heart_rate"] is None for x in rows)
    assert sorted(x["avg_heart_rate"] for x in rows) == [100.0, 120.0, 140.0]


def test_surrogate_keys(spark):
    df = spark.createDataFrame(
        [("10001", ts("11:17")), ("10001", ts("11:17")), ("10001", ts("11:17") + dt.timedelta(microseconds=1)),
         (None, ts("11:17"))], "u string, t timestamp_ntz")
    keys = [r[0] for r in df.select(surrogate_key("u", "t")).collect()]
    assert keys[0] == keys[1] and len(set(keys)) == 3 and all(k is not None for k in keys)


def test_rounding_half_up(spark):
    df = spark.createDataFrame([(1607, 40), (1, 8), (0, 0)], "s bigint, n bigint")
    assert [r[0] for r in df.select(rounded_mean("s", "n")).collect()] == [40.18, 0.13, None]


def test_time_of_day(spark):
    df = spark.createDataFrame([(h,) for h in (5, 6, 11, 12, 17, 18)], "h int")
    assert [r[0] for r in df.select(time_of_day("h")).collect()] == [
        "Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening"]


def test_leap_day_minus_a_year(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2024, 3, 1),)], "d date")
    assert [r[0] for r in df.select(shift_years("d", -1)).collect()] == [dt.date(2023, 2, 28), dt.date(2023, 3, 1)]


def test_age_counts_leap_birthday_on_march_first(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2023, 2, 28)),
                                (dt.date(2000, 2, 29), dt.date(2023, 3, 1)),
                                (dt.date(2000, 6, 1), dt.date(2024, 6, 1))], "b date, d date")
    assert [r[0] for r in df.select(age_in_years("b", "d")).collect()] == [22, 23, 24]


def test_seasons_flip_south(spark):
    df = spark.createDataFrame([(1, False), (1, True), (4, False), (4, True), (7, True), (10, False)],
                               "m int, s boolean")
    assert [r[0] for r in df.select(season("m", F.col("s"))).collect()] == [
        "winter", "summer", "spring", "autumn", "winter", "autumn"]


@pytest.mark.parametrize("policy", ["all_versions", "preceding_version"])
def test_keys_fixed_by_user_and_start(spark, policy):
    dim = serving.dim_users(staged_users(spark, [("10001", ts("10:00"), False, 60),
                                                 ("10001", ts("11:00"), False, 62)]), policy)
    expected = spark.createDataFrame([("10001", ts("10:00")), ("10001", ts("11:00"))], "u string, t timestamp_ntz")
    want = {r[0] for r in expected.select(surrogate_key("u", "t")).collect()}
    assert {r["user_key"] for r in dim.collect()} == want


def test_cast_and_json_helpers(spark):
    from pulsemart.functions.columns import cast_columns, json_path, json_text
    df = spark.createDataFrame([("12", "x", '{"a": {"b": "7"}}')], "n string, s string, j string")
    lenient = cast_columns(df, {"n": "int", "s": "int"}, lenient=True).first()
    assert (lenient["n"], lenient["s"]) == (12, None)
    row = df.select(json_path("j", "$.a.b", "int").alias("b"), json_path("j", "$.z").alias("z"),
                    json_text(F.struct(F.lit(1).alias("k"))).alias("t")).first()
    assert (row["b"], row["z"], row["t"]) == (7, None, '{"k":1}')


def test_layer_names():
    from pulsemart.sources.tables import layer_schema
    assert layer_schema(" serving ") == "serving" and layer_schema(None) == "warehouse"


def test_shuffle_partitions_follow_input_size():
    from pulsemart.session import shuffle_partitions_for
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024 ** 4) == 819_200

"""Serving layer: the versioned dimensions, the heart-rate fact and the star view.

Data flow: staged change logs -> ``dim_users`` / ``dim_activities`` (type 2
versions); staged readings + both dimensions -> ``fact_heart_rates``
(point-in-time joins, then per-exercise window statistics); fact + dimensions
-> ``star_view`` for analysis.

Shuffles: one per dimension (the version window by business key), one for the
user as-of join (by user id, salted so a hot user spreads over several tasks),
none for the activity join (a size-checked broadcast), one for the exercise
window, which computes previous, maximum, minimum and mean in a single sort,
and one for the star view's join on the user version key (salted as well).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.functions.columns import (
    clock_text, close_open_end, epoch_to_timestamp, int_to_date, parse_integer,
    rounded_mean, surrogate_key, time_of_day,
)
from pulsemart.operators.calendar import CALENDAR_END, CALENDAR_START
from pulsemart.operators.joins import broadcast_if_small, salted_join
from pulsemart.operators.temporal import point_in_time_join, scd2

#: Instant that closes open versions when none is given by the caller.
DEFAULT_AS_OF = "2026-01-01 00:00:00"

DIM_USERS_COLUMNS = ["user_key", "user_id", "first_name", "last_name", "date_of_birth", "sex",
                     "height", "weight", "blood_type", "race", "origin_country", "address",
                     "address_country", "start_date", "end_date"]
DIM_ACTIVITIES_COLUMNS = ["activity_key", "activity_id", "activity_name", "start_date", "end_date"]
FACT_COLUMNS = ["user_key", "activity_key", "event_date", "event_time", "event_datetime",
                "heart_rate", "previous_heart_rate", "max_heart_rate", "min_heart_rate",
                "avg_heart_rate", "latitude", "longitude"]
EXERCISE_KEYS = ["user_key", "activity_id", "latitude", "longitude", "event_date"]
STAR_COLUMNS = ["user_key", "activity_key", "event_datetime", "heart_rate", "avg_heart_rate",
                "latitude", "longitude", "user_id", "sex", "date_of_birth", "race", "blood_type",
                "address_country", "activity_id", "activity_name", "month_of_year",
                "year_number", "time_of_day"]

#: Activities are a short reference list; broadcast them up to this many versions.
ACTIVITY_BROADCAST_ROWS = 100_000
#: Salt factor for the user as-of join (spreads a hot user over this many tasks).
USER_JOIN_SALT = 8
#: Tasks that share one activity's readings: there are few activities, so each has many.
ACTIVITY_JOIN_SALT = 64


def dim_users(staged_users: DataFrame, delete_policy: str = "all_versions") -> DataFrame:
    """Type 2 user dimension: one row per user version, 15 columns.

    ``delete_policy="all_versions"`` reproduces the warehouse's delete
    handling (a delete ends every version of the user);
    ``"preceding_version"`` ends only the version current at the delete.
    """
    v = scd2(staged_users, "user_id", delete_policy=delete_policy)
    return v.select(
        surrogate_key("user_id", "start_date").alias("user_key"),
        "user_id", "first_name", "last_name",
        int_to_date("date_of_birth").alias("date_of_birth"),
        "sex", "height", "weight", "blood_type", "race",
        F.col("origin_country_name").alias("origin_country"),
        "address",
        F.col("address_country_name").alias("address_country"),
        "start_date", "end_date",
    )


def dim_activities(staged_activities: DataFrame, delete_policy: str = "all_versions") -> DataFrame:
    """Type 2 activity dimension: one row per activity version, 5 columns."""
    v = scd2(staged_activities, "activity_id", delete_policy=delete_policy)
    return v.select(
        surrogate_key("activity_id", "start_date").alias("activity_key"),
        "activity_id", "activity_name", "start_date", "end_date",
    )


def typed_readings(staged_readings: DataFrame) -> DataFrame:
    """Staged readings with numeric epoch and event timestamp."""
    epoch = parse_integer("timestamp")
    return staged_readings.select(
        "user_id", "activity_id", "latitude", "longitude", "heart_rate",
        epoch.alias("epoch"), epoch_to_timestamp(epoch).alias("event_datetime"))


def exercise_window_stats(df: DataFrame, keys: Sequence[str] = EXERCISE_KEYS,
                          order: Sequence[str] = ("epoch", "heart_rate")) -> DataFrame:
    """Per-exercise previous, maximum, minimum and rounded mean heart rate.

    Windows over the same partitioning share one shuffle and one sort. NULL
    keys form their own exercise; NULL heart rates are ignored by the
    statistics.
    """
    whole = Window.partitionBy(*keys)
    ordered = whole.orderBy(*order)
    hr = F.col("heart_rate")
    return (df
            .withColumn("previous_heart_rate", F.lag(hr).over(ordered))
            .withColumn("max_heart_rate", F.max(hr).over(whole))
            .withColumn("min_heart_rate", F.min(hr).over(whole))
            .withColumn("avg_heart_rate",
                        rounded_mean(F.sum(hr).over(whole), F.count(hr).over(whole))))


def fact_heart_rates(staged_readings: DataFrame, users: DataFrame, activities: DataFrame,
                     as_of: str | None = DEFAULT_AS_OF, bounds: str = "closed",
                     how: str = "inner", user_salt: int = USER_JOIN_SALT,
                     broadcast_activities: bool | None = None) -> DataFrame:
    """The heart-rate fact: readings joined to the valid user and activity versions.

    ``bounds`` and ``how`` choose closed or half-open validity intervals and
    inner or left joins. With ``how="left"`` unmatched readings stay with NULL
    keys and exercises are also split by user id. ``broadcast_activities``
    passes on an earlier size check of the activity dimension (checked here
    when None).
    """
    readings = typed_readings(staged_readings)
    u = users.select(F.col("user_id").alias("_u_id"), "user_key",
                     F.col("start_date").alias("_u_start"),
                     close_open_end("end_date", as_of).alias("_u_end"))
    a = activities.select(F.col("activity_id").alias("_a_id"), "activity_key",
                          F.col("start_date").alias("_a_start"),
                          close_open_end("end_date", as_of).alias("_a_end"))
    a_small = (broadcast_if_small(a, ACTIVITY_BROADCAST_ROWS)[1] if broadcast_activities is None
               else broadcast_activities)
    joined = point_in_time_join(readings, u, event_key="user_id", version_key="_u_id",
                                time_col="event_datetime", start_col="_u_start", end_col="_u_end",
                                bounds=bounds, how=how, salt_buckets=user_salt)
    joined = point_in_time_join(joined, a, event_key="activity_id", version_key="_a_id",
                                time_col="event_datetime", start_col="_a_start", end_col="_a_end",
                                bounds=bounds, how=how, broadcast_versions=a_small,
                                salt_buckets=1 if a_small else ACTIVITY_JOIN_SALT)
    joined = joined.withColumn("event_date", F.to_date("event_datetime"))
    keys = EXERCISE_KEYS if how == "inner" else ["user_id", *EXERCISE_KEYS]
    stats = exercise_window_stats(joined, keys)
    return stats.select(
        "user_key", "activity_key", "event_date",
        clock_text("event_datetime").alias("event_time"),
        "event_datetime", "heart_rate", "previous_heart_rate", "max_heart_rate",
        "min_heart_rate", "avg_heart_rate", "latitude", "longitude")


def star_view(fact: DataFrame, users: DataFrame, activities: DataFrame,
              dates: DataFrame | None = None, times: DataFrame | None = None,
              broadcast_activities: bool | None = None) -> DataFrame:
    """One wide row per fact row and matching row of each dimension.

    ``dates`` and ``times`` default to the generated calendar and clock. Those
    have exactly one row per day of 1900-2099 and per second of a day, so the
    joins are replaced by the same columns computed in place (plus the
    calendar's range as a filter); passing tables joins them by broadcast.
    """
    u = users.select("user_key", "user_id", "sex", "date_of_birth", "race", "blood_type",
                     "address_country")
    a = activities.select("activity_key", "activity_id", "activity_name")
    a_small = (broadcast_if_small(a, ACTIVITY_BROADCAST_ROWS)[1] if broadcast_activities is None
               else broadcast_activities)
    facts = fact.select("user_key", "activity_key", "event_date", "event_time", "event_datetime",
                        "heart_rate", "avg_heart_rate", "latitude", "longitude")
    spread_by = ["event_datetime", "latitude", "longitude"]
    out = salted_join(facts, u, "user_key", buckets=USER_JOIN_SALT, salt_by=spread_by)
    out = (out.join(F.broadcast(a), "activity_key") if a_small
           else salted_join(out, a, "activity_key", buckets=ACTIVITY_JOIN_SALT, salt_by=spread_by))
    if dates is None:
        out = (out.where((F.col("event_date") >= F.lit(CALENDAR_START).cast("date"))
                         & (F.col("event_date") < F.lit(CALENDAR_END).cast("date")))
               .withColumn("month_of_year", F.month("event_date"))
               .withColumn("year_number", F.year("event_date")))
    else:
        d = dates.select(F.col("date_day").alias("event_date"), "month_of_year", "year_number")
        out = out.join(F.broadcast(d), "event_date")
    if times is None:
        out = (out.where(F.col("event_time").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"))
               .withColumn("time_of_day", time_of_day(F.substring("event_time", 1, 2).cast("int"))))
    else:
        t = times.select(F.col("hh_mm_ss").alias("event_time"), "time_of_day")
        out = out.join(F.broadcast(t), "event_time")
    return out.select(*STAR_COLUMNS)

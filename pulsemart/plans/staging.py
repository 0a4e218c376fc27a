"""Staging: flatten and type the three raw sources.

Raw tables keep the loader's envelope and text payloads; the staged tables are
flat and typed, and are loaded incrementally by extract time (see
``pulsemart.operators.incremental``). All three are narrow projections, so
staging never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.functions.columns import parse_integer
from pulsemart.operators.incremental import append_incremental, read_table_if_exists

#: Readings at or before this epoch (2024-04-05 19:00:00 UTC) are test traffic.
READING_CUTOFF = 1712343600

STAGED_READINGS_COLUMNS = ["user_id", "timestamp", "heart_rate", "activity_id",
                           "latitude", "longitude", "extracted_at"]
STAGED_USERS_COLUMNS = ["user_id", "first_name", "last_name", "date_of_birth", "sex", "height",
                        "weight", "blood_type", "race", "origin_country_code",
                        "origin_country_name", "address", "address_country_code",
                        "address_country_name", "last_update", "deleted_at", "extracted_at"]
STAGED_ACTIVITIES_COLUMNS = ["activity_id", "activity_name", "last_update", "deleted_at",
                             "extracted_at"]


def filter_after_cutoff(df: DataFrame, epoch_text: str = "timestamp",
                        cutoff: int = READING_CUTOFF) -> DataFrame:
    """Keep rows whose epoch text is an integer strictly above ``cutoff``.

    NULL and non-integer epochs are dropped with the test traffic.
    """
    return df.where(parse_integer(epoch_text) > F.lit(cutoff))


def stage_readings(raw: DataFrame, cutoff: int = READING_CUTOFF) -> DataFrame:
    """Raw readings to 7 flat columns, test traffic dropped, repeats kept.

    Identifiers, epoch and coordinates stay text; the heart rate becomes an
    integer (NULL when its text is not one); a NULL ``meta`` or location gives
    NULL fields.
    """
    return filter_after_cutoff(raw, "timestamp", cutoff).select(
        F.col("user_id"),
        F.col("timestamp"),
        parse_integer("heart_rate", "int").alias("heart_rate"),
        F.col("meta.activity_id").alias("activity_id"),
        F.col("meta.location.latitude").alias("latitude"),
        F.col("meta.location.longitude").alias("longitude"),
        F.col("_extracted_at").alias("extracted_at"),
    )


def stage_users(raw: DataFrame) -> DataFrame:
    """User change log to 17 typed columns; tombstones and repeats are kept."""
    return raw.select(
        F.col("user_id").cast("string").alias("user_id"),
        "first_name", "last_name",
        F.col("date_of_birth").cast("int").alias("date_of_birth"),
        "sex",
        F.col("height").cast("int").alias("height"),
        F.col("weight").cast("int").alias("weight"),
        "blood_type", "race", "origin_country_code", "origin_country_name",
        "address", "address_country_code", "address_country_name",
        F.col("last_update").cast("timestamp_ntz").alias("last_update"),
        F.col("_cdc_deleted_at").cast("timestamp_ntz").alias("deleted_at"),
        F.col("_extracted_at").cast("timestamp_ntz").alias("extracted_at"),
    )


def stage_activities(raw: DataFrame) -> DataFrame:
    """Activity change log to 5 typed columns; tombstones and repeats are kept."""
    return raw.select(
        F.col("activity_id").cast("string").alias("activity_id"),
        "activity_name",
        F.col("last_update").cast("timestamp_ntz").alias("last_update"),
        F.col("_cdc_deleted_at").cast("timestamp_ntz").alias("deleted_at"),
        F.col("_extracted_at").cast("timestamp_ntz").alias("extracted_at"),
    )


def load_staged(spark: SparkSession, staged: DataFrame, target: str) -> DataFrame:
    """Append staged rows past the target's extract-time mark; return the target.

    The first run (missing or empty target) loads everything; a rerun adds
    nothing.
    """
    append_incremental(spark, staged, target, "extracted_at")
    return read_table_if_exists(spark, target, staged.schema)

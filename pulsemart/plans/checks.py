"""Detailed check results: the violating rows or values behind each assertion.

Where a report counts failures, these functions list them, so an operator
can see which readings, users or versions broke a rule. Each takes the
tables it checks as DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.functions.columns import epoch_to_timestamp, parse_integer
from pulsemart.operators import quality as q
from pulsemart.operators.calendar import CALENDAR_DAYS, DAY_SECONDS
from pulsemart.plans.suites import (
    BLOOD_TYPES, CALENDAR_REQUIRED, EPOCH_MAX, EPOCH_MIN, LAKE_PATH_PATTERN, RACE_CODES,
    TIMESTAMP_MILLIS_TEXT,
)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return q.union_reports(list(frames))


# --- raw readings --------------------------------------------------------------------------------

def readings_ingest_errors(raw: DataFrame) -> DataFrame:
    m = F.col("_ingest_meta")
    clean = m["errors"].isNotNull() & (F.size(m["errors"]) == 0)
    return raw.where(m.isNotNull() & ~clean).select(
        "_raw_id", "_source_file", m["errors"].alias("errors"))


def readings_unique_user_second(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("user_id", "timestamp").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def readings_epoch_range(raw: DataFrame, lo: int = EPOCH_MIN, hi: int = EPOCH_MAX) -> DataFrame:
    epoch = parse_integer("timestamp")
    return (raw.select("_raw_id", "user_id", epoch.alias("epoch"))
            .where(F.col("epoch").isNotNull() & ~F.col("epoch").between(lo, hi)))


def readings_heart_rate_range(raw: DataFrame, lo: int = 5, hi: int = 300) -> DataFrame:
    """Readings whose heart rate is an integer out of range; one too large for the column is NULL there."""
    hr = parse_integer("heart_rate", "decimal(38,0)")
    return (raw.select("_raw_id", "user_id", hr.alias("_hr"))
            .where(F.col("_hr").isNotNull() & ~F.col("_hr").between(lo, hi))
            .select("_raw_id", "user_id", F.col("_hr").try_cast("int").alias("heart_rate")))


def reading_days(staged: DataFrame, first: str = "1900-01-01", last: str = "2099-12-31") -> DataFrame:
    """Days between the first and the last reading on which none arrived, and the number of
    readings dated outside the calendar (``first`` to ``last``), such as broken clocks send."""
    day = F.to_date(epoch_to_timestamp(parse_integer("timestamp")))
    counts = (staged.groupBy(F.when(day.between(F.lit(first).cast("date"), F.lit(last).cast("date")), day).alias("event_date"))
              .agg(F.count(F.lit(1)).alias("readings")))
    span = counts.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    empty = (span.select(F.explode(F.sequence("first", "last")).alias("event_date")).join(counts, "event_date", "left_anti")
             .select("event_date", F.lit("no_readings").alias("problem"), F.lit(0).cast("bigint").alias("readings")))
    outside = counts.where("event_date IS NULL").select("event_date", F.lit("outside_calendar").alias("problem"), "readings")
    return empty.union(outside)


def readings_source_path(raw: DataFrame, pattern: str = LAKE_PATH_PATTERN) -> DataFrame:
    return raw.where(~F.col("_source_file").like(pattern)).select("_raw_id", "_source_file")


def raw_columns_match(spark: SparkSession, tables: dict[str, tuple[Sequence[str], Sequence[str]]]) -> DataFrame:
    """(table, lower-case column, 'missing' | 'extra') from column names only.

    ``tables`` maps a table name to (actual columns, declared columns).
    """
    rows = [(t, c, p) for t, (actual, declared) in tables.items()
            for c, p in q.column_problems(actual, declared)]
    return spark.createDataFrame(rows, "table_name string, column_name string, problem string")


def staged_row_reconciliation(raw: DataFrame, staged: DataFrame, cutoff: int) -> DataFrame:
    return q.row_reconciliation(raw, staged, parse_integer("timestamp") <= F.lit(cutoff))


# --- change logs and the seed ----------------------------------------------------------------------

def change_log_duplicates(logs: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys whose change time occurs more than once; ``logs`` maps name to (log, id column)."""
    frames = [
        df.where(F.col(id_col).isNotNull() & F.col("_cdc_updated_at").isNotNull())
        .groupBy(F.col(id_col).cast("bigint").alias("id"), F.col("_cdc_updated_at").alias("changed_at"))
        .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        .select(F.lit(name).alias("table_name"), "id", "changed_at", "copies")
        for name, (df, id_col) in logs.items()]
    return _union(frames)


def users_accepted_values(changes: DataFrame) -> DataFrame:
    return _union([
        q.unaccepted_values(changes, "race", RACE_CODES).select(
            F.lit("race").alias("column_name"), "value", "rows"),
        q.unaccepted_values(changes, "blood_type", BLOOD_TYPES).select(
            F.lit("blood_type").alias("column_name"), "value", "rows"),
    ])


def users_ranges(changes: DataFrame) -> DataFrame:
    """(row id, check, offending value) for ids, heights, weights and birth dates out of range."""
    rules = [
        ("user_id", F.col("user_id"), ~F.col("user_id").between(10001, 19999)),
        ("height", F.col("height"), ~F.col("height").between(100, 300)),
        ("weight", F.col("weight"), ~F.col("weight").between(30, 500)),
        ("date_of_birth", F.col("date_of_birth"),
         (F.col("date_of_birth") > 0)
         & ~((F.col("date_of_birth") > 19000101) & (F.col("date_of_birth") < 20991231))),
    ]
    found = F.array_compact(F.array(*[
        F.when(F.coalesce(bad, F.lit(False)), F.struct(F.lit(name).alias("check_name"),
                                                       value.cast("bigint").alias("value")))
        for name, value, bad in rules]))
    return (changes.select("_raw_id", F.explode(found).alias("_v"))
            .select("_raw_id", "_v.check_name", "_v.value"))


def users_country_relationships(changes: DataFrame, countries: DataFrame) -> DataFrame:
    cols = [("origin_country_code", "alpha2"), ("address_country_code", "alpha2"),
            ("origin_country_name", "name"), ("address_country_name", "name")]
    return _union([
        q.orphans(changes, col, countries, field).select(
            "_raw_id", F.lit(col).alias("column_name"), F.col(col).alias("value"))
        for col, field in cols])


def users_country_mapping(changes: DataFrame, countries: DataFrame) -> DataFrame:
    kinds = [("address", "address_country_code", "address_country_name"),
             ("origin", "origin_country_code", "origin_country_name")]
    return _union([
        q.mapping_mismatches(changes, code, name, countries).select(
            "_raw_id", F.lit(kind).alias("kind"), F.col(code).alias("country_code"),
            F.col(name).alias("country_name"), "correct_name")
        for kind, code, name in kinds])


def seed_codes(countries: DataFrame) -> DataFrame:
    nulls = [countries.agg(F.count_if(F.col(c).isNull()).alias("rows"))
             .where(F.col("rows") > 0)
             .select(F.lit(f"{c}_not_null").alias("check_name"), F.lit(None).cast("string").alias("value"), "rows")
             for c in ("name", "alpha2")]
    dups = [q.duplicate_values(countries, F.col(c)).select(
        F.lit(f"{c}_unique").alias("check_name"), F.col("value").cast("string"), "rows")
        for c in ("name", "alpha2")]
    length = (countries.where(F.col("alpha2").isNotNull() & (F.length("alpha2") != 2))
              .groupBy("alpha2").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit("alpha2_length").alias("check_name"), F.col("alpha2").alias("value"), "rows"))
    return _union([*nulls, *dups, length])


# --- dimensions ------------------------------------------------------------------------------------

def _dims(dims: dict[str, tuple[DataFrame, str]]):
    for name, (df, id_col) in dims.items():
        yield name, df.withColumn("_id", F.col(id_col).cast("string"))


def scd_continuity(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Versions whose end does not meet the next version's start; ``dims`` maps name to (dim, id)."""
    return _union([
        q.scd_breaks(df, "_id").select(F.lit(name).alias("table_name"), F.col("_id").alias("id"),
                                       "start_date", "end_date", "next_start_date")
        for name, df in _dims(dims)])


def scd_increasing(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Repeated version starts (or non-NULL ends) within a key, with the excess count."""
    frames = []
    for name, df in _dims(dims):
        for col in ("start_date", "end_date"):
            frames.append(
                df.where(F.col(col).isNotNull()).groupBy("_id", col)
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                        F.col("_id").alias("id"), F.col(col).alias("value"),
                        (F.col("_n") - 1).alias("violations")))
    return _union(frames)


def dim_end_after_start(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    return _union([
        df.where(F.col("end_date").isNotNull() & ~(F.col("end_date") > F.col("start_date")))
        .select(F.lit(name).alias("table_name"), F.col("_id").alias("id"), "start_date", "end_date")
        for name, df in _dims(dims)])


def serving_columns(spark: SparkSession, exact: dict[str, tuple[Sequence[str], Sequence[str]]],
                    dates_columns: Sequence[str]) -> DataFrame:
    rows = [(t, c, p) for t, (actual, declared) in exact.items()
            for c, p in q.column_problems(actual, declared)]
    rows += [("dim_dates", c, p) for c, p in q.column_problems(dates_columns, CALENDAR_REQUIRED, exact=False)]
    return spark.createDataFrame(rows, "table_name string, column_name string, problem string")


# --- generated dimensions --------------------------------------------------------------------------

def dates_coverage(dates: DataFrame, start: str = "1900-01-01", end: str = "2099-12-31") -> DataFrame:
    return q.missing_days(dates, "date_day", start, end)


def date_offsets(dates: DataFrame) -> DataFrame:
    """Calendar rows whose derived dates differ from their base date plus the offset."""
    rules = [("prior_date_day", "date_day", -1, 0), ("next_date_day", "date_day", 1, 0),
             ("prior_year_date_day", "date_day", 0, -1),
             ("prior_year_month_start_date", "month_start_date", 0, -1)]
    found = F.array_compact(F.array(*[
        F.when(F.col(col) != q.expected_offset(F.col(base), days, years),
               F.struct(F.lit(col).alias("column_name"), F.col(col).alias("stored"),
                        q.expected_offset(F.col(base), days, years).alias("expected")))
        for col, base, days, years in rules]))
    return (dates.select("date_day", F.explode(found).alias("_v"))
            .select("date_day", "_v.column_name", "_v.stored", "_v.expected"))


def dimension_row_counts(dates: DataFrame, times: DataFrame) -> DataFrame:
    counts = [dates.agg(F.count(F.lit(1)).alias("actual")).select(
        F.lit("dim_dates").alias("table_name"), F.lit(CALENDAR_DAYS).cast("bigint").alias("expected"), "actual"),
        times.agg(F.count(F.lit(1)).alias("actual")).select(
        F.lit("dim_times").alias("table_name"), F.lit(DAY_SECONDS).cast("bigint").alias("expected"), "actual")]
    return _union(counts).where(F.col("expected") != F.col("actual"))


# --- the fact --------------------------------------------------------------------------------------

def fact_unique(fact: DataFrame) -> DataFrame:
    keys = ["user_key", "activity_key", "event_datetime"]
    return (fact.where(F.col("user_key").isNotNull() & F.col("activity_key").isNotNull()
                       & F.col("event_datetime").isNotNull())
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def fact_relationships(fact: DataFrame, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """NULL keys and orphan keys of the fact; ``parents`` maps fact column to (dimension, key)."""
    frames = []
    for col, (parent, field) in parents.items():
        frames.append(fact.agg(F.count_if(F.col(col).isNull()).alias("rows")).where(F.col("rows") > 0)
                      .select(F.lit(col).alias("column_name"), F.lit(None).cast("string").alias("value"),
                              F.lit("null").alias("problem"), "rows"))
        frames.append(q.orphan_counts(fact, col, parent, field)
                      .select(F.lit(col).alias("column_name"), F.col("value").cast("string").alias("value"),
                              F.lit("orphan").alias("problem"), "rows"))
    return _union(frames)


def fact_formats(fact: DataFrame) -> DataFrame:
    """Rendered event times lacking their declared text format, with row counts."""
    rules = [("event_datetime", F.date_format("event_datetime", "yyyy-MM-dd HH:mm:ss.SSS"),
              TIMESTAMP_MILLIS_TEXT),
             ("event_time", F.col("event_time"), r"\d\d:\d\d:\d\d"),
             ("event_date", F.col("event_date").cast("date").cast("string"), r"\d{4}-\d{2}-\d{2}")]
    found = F.array_compact(F.array(*[
        F.when(~text.rlike(pattern), F.struct(F.lit(col).alias("column_name"), text.alias("rendered")))
        for col, text, pattern in rules]))
    return (fact.select(F.explode(found).alias("_v"))
            .groupBy("_v.column_name", "_v.rendered").agg(F.count(F.lit(1)).alias("rows")))


def fact_freshness(fact: DataFrame, now: str, max_lag_seconds: int) -> DataFrame:
    return q.freshness(fact, "event_datetime", now, max_lag_seconds)


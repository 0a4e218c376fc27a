"""Analyses over the star view and the fact: the dashboard and research questions.

All of them are single ``groupBy`` aggregations over the star view, so Spark
combines partial aggregates on the map side before the shuffle; a hot user or
activity therefore costs no more than one partial row per task. Distinct
users use ``count_distinct`` inside the same aggregation; distinct exercises
(several key columns, NULL equal to NULL) are a distinct projection followed
by a count, which also aggregates partially.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.functions.columns import (
    age_in_years, epoch_to_timestamp, parse_integer, rounded_mean, season,
)
from pulsemart.operators.joins import broadcast_if_small, lookup_join
from pulsemart.operators.temporal import covers, valid_at

#: Countries of residence counted as Europe on the dashboard.
EUROPEAN_COUNTRIES = ["Arvandia", "Belmora", "Calvessa", "Doranth", "Elbrecht", "Fenmarch",
                      "Grelland", "Hallvik", "Istrona", "Jorvale", "Korsett"]
#: Countries of residence in the southern hemisphere, whose seasons are flipped.
SOUTHERN_COUNTRIES = ["Lunaria", "Marvosa", "Zeloria", "Brisk Islands", "Ondara", "São Teval"]
#: Activities are a short reference list; a prediction names each of them.
MOST_ACTIVITIES = 10_000
#: Instant of the point-in-time user view when none is given.
DEFAULT_COHORT_AT = "2025-01-01 00:00:00"


def _hr_stats(with_min_max: bool = True) -> list[Column]:
    hr = F.col("heart_rate")
    out = [F.count(F.lit(1)).alias("readings"), F.avg(hr).cast("double").alias("avg_heart_rate")]
    if with_min_max:
        out += [F.min(hr).cast("int").alias("min_heart_rate"),
                F.max(hr).cast("int").alias("max_heart_rate")]
    return out


def age_band(star: DataFrame) -> Column:
    """Ten-year band of the user's completed age on the reading's date."""
    age = age_in_years("date_of_birth", F.to_date("event_datetime"))
    return (F.floor(age / 10) * 10).cast("int")


def with_season(star: DataFrame, southern: Sequence[str] = SOUTHERN_COUNTRIES) -> DataFrame:
    """Adds ``season`` from the reading's month, flipped for southern residents."""
    is_south = F.coalesce(F.col("address_country").isin(list(southern)), F.lit(False))
    return star.withColumn("season", season(F.month("event_datetime"), is_south))


def regional_dashboard(star: DataFrame, countries: Sequence[str] = EUROPEAN_COUNTRIES,
                       by: Sequence[str] = ("activity_name", "sex")) -> DataFrame:
    """Readings and mean heart rate for users living in ``countries``."""
    return (star.where(F.col("address_country").isin(list(countries)))
            .groupBy(*by).agg(*_hr_stats(with_min_max=False)))


def rate_by_activity_region(star: DataFrame) -> DataFrame:
    """Heart rate by activity and country of residence, with distinct users."""
    return (star.groupBy("activity_name", "address_country")
            .agg(*_hr_stats(), F.count_distinct("user_id").alias("users"))
            .select("activity_name", "address_country", "readings", "users", "avg_heart_rate",
                    "min_heart_rate", "max_heart_rate"))


def rate_by_activity_demographics(star: DataFrame) -> DataFrame:
    """Heart rate by activity, sex and ten-year age band."""
    return (star.withColumn("age_band", age_band(star))
            .groupBy("activity_name", "sex", "age_band").agg(*_hr_stats())
            .select("activity_name", "sex", "age_band", "readings", "avg_heart_rate",
                    "min_heart_rate", "max_heart_rate"))


def seasonal_profile_by_user(star: DataFrame, southern: Sequence[str] = SOUTHERN_COUNTRIES) -> DataFrame:
    """Each user's heart rate per season."""
    return (with_season(star, southern).groupBy("user_id", "season").agg(*_hr_stats())
            .select("user_id", "season", "readings", "avg_heart_rate", "min_heart_rate",
                    "max_heart_rate"))


def seasonal_profile_by_cohort(star: DataFrame, southern: Sequence[str] = SOUTHERN_COUNTRIES) -> DataFrame:
    """Seasonal heart rate by country of residence and age band, with distinct users."""
    return (with_season(star, southern).withColumn("age_band", age_band(star))
            .groupBy("address_country", "age_band", "season")
            .agg(*_hr_stats(with_min_max=False), F.count_distinct("user_id").alias("users"))
            .select("address_country", "age_band", "season", "readings", "users",
                    "avg_heart_rate"))


def activity_likelihood(star: DataFrame) -> DataFrame:
    """Share of exercises of each activity per country of residence and time of day.

    An exercise is a distinct (user version, activity, place, day); one that
    spans two periods of the day counts in both.
    """
    keys = ["address_country", "time_of_day", "activity_name"]
    exercise = ["user_key", "activity_id", "latitude", "longitude", "_day"]
    counts = (star.withColumn("_day", F.to_date("event_datetime"))
              .select(*keys, *exercise).distinct()
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("exercises")))
    per_cell = Window.partitionBy("address_country", "time_of_day")
    return counts.withColumn("likelihood",
                             F.col("exercises") / F.sum("exercises").over(per_cell))


def heart_rate_quantiles(star: DataFrame, by: Sequence[str] = ("activity_name",),
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of heart rate per group.

    ``percentile_approx`` keeps a mergeable sketch per group, so the cost does
    not grow with the group's size; relative rank error is ``1/accuracy``.
    """
    q = F.percentile_approx("heart_rate", [0.5, 0.9], accuracy)
    return (star.where(F.col("heart_rate").isNotNull())
            .groupBy(*by).agg(F.count("heart_rate").alias("readings"), q.alias("_q"))
            .select(*by, "readings", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def exercise_summary(fact: DataFrame, activities: DataFrame) -> DataFrame:
    """One row per exercise with count, first and last reading and heart-rate statistics."""
    keys = ["user_key", "activity_id", "latitude", "longitude", "event_date"]
    hr = F.col("heart_rate")
    return (fact.join(activities.select("activity_key", "activity_id"), "activity_key")
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("event_datetime").alias("first_reading"),
                 F.max("event_datetime").alias("last_reading"),
                 F.max(hr).alias("max_heart_rate"), F.min(hr).alias("min_heart_rate"),
                 rounded_mean(F.sum(hr), F.count(hr)).alias("avg_heart_rate")))


def unmatched_readings(staged: DataFrame, users: DataFrame, activities: DataFrame,
                       as_of: str, bounds: str = "closed", salt_buckets: int = 8) -> DataFrame:
    """Staged readings the fact drops, each with the first reason that applies.

    Reasons, in order: ``unknown_user`` (no version has its user id),
    ``no_user_version`` (none covers its time), ``unknown_activity``,
    ``no_activity_version``. Each reading meets at most one row per dimension, which lists the
    spans of all versions, so one pass finds every reason and repeats stay repeats. The joins are salted:
    a hot user or activity, or readings without any id, spread over ``salt_buckets`` tasks.
    """
    end = F.coalesce(F.col("end_date"), F.lit(as_of).cast("timestamp_ntz"))
    time = epoch_to_timestamp(parse_integer("timestamp"))
    columns = ["user_id", "timestamp", "activity_id", "heart_rate", "extracted_at"]
    found = staged.select(*columns, time.alias("_t"), F.pmod(F.xxhash64("*"), F.lit(salt_buckets)).alias("_salt"))
    reason = F.lit(None).cast("string")
    for kind, versions in (("activity", activities), ("user", users)):
        spans = (versions.groupBy(F.col(f"{kind}_id").cast("string").alias("_id"))
                 .agg(F.collect_list(F.struct(F.col("start_date").alias("start"), end.alias("end"))).alias(f"_{kind}"))
                 .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))))
        found = found.join(spans, (F.col(f"{kind}_id") == F.col("_id")) & (F.col("_salt") == F.col("_part")), "left").drop("_id", "_part")
        valid = F.exists(f"_{kind}", lambda span: covers(F.col("_t"), span["start"], span["end"], bounds))
        reason = (F.when(F.col(f"_{kind}").isNull(), f"unknown_{kind}")
                  .when(~F.coalesce(valid, F.lit(False)), f"no_{kind}_version").otherwise(reason))
    return found.select(*columns, reason.alias("reason")).where("reason IS NOT NULL")


def users_as_of(users: DataFrame, at: str = DEFAULT_COHORT_AT) -> DataFrame:
    """Dimension rows valid at ``at``, as a cohort looked at that instant."""
    return valid_at(users, at)


def dedupe_readings(staged: DataFrame) -> DataFrame:
    """One staged reading per user and second, keeping the earliest-extracted copy.

    ``min`` of a struct led by the extract time picks that copy in the same
    partial aggregation that counts the copies.
    """
    first = F.min(F.struct("extracted_at", "heart_rate", "activity_id", "latitude", "longitude"))
    return (staged.groupBy("user_id", "timestamp")
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
            .select("user_id", "timestamp", "_f.heart_rate", "_f.activity_id", "_f.latitude",
                    "_f.longitude", "_f.extracted_at", "copies"))


def late_reading_days(staged: DataFrame, cursor: str) -> DataFrame:
    """Event dates touched by readings extracted after ``cursor``."""
    t = epoch_to_timestamp(parse_integer("timestamp"))
    return (staged.where(F.col("extracted_at") > F.lit(cursor).cast("timestamp_ntz"))
            .groupBy(F.to_date(t).alias("event_date"))
            .agg(F.count(F.lit(1)).alias("new_readings"),
                 F.min("extracted_at").alias("first_extracted_at"),
                 F.max("extracted_at").alias("last_extracted_at")))


def daily_user_summary(star: DataFrame) -> DataFrame:
    """One row per user and day: readings, exercises, activities and heart-rate statistics.

    Exercises are distinct (user version, activity, place) on that day, NULL
    equal to NULL; the mean is unrounded over non-NULL heart rates.
    """
    day = F.to_date("event_datetime").alias("event_date")
    hr = F.col("heart_rate")
    exercise = F.struct("user_key", "activity_id", "latitude", "longitude")
    return star.groupBy("user_id", day).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct(exercise).alias("exercises"),
        F.count_distinct("activity_name").alias("activities"), F.min(hr).alias("min_heart_rate"),
        F.max(hr).alias("max_heart_rate"), F.avg(hr).alias("avg_heart_rate"))


def extract_lag_by_day(staged: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """How late readings of each event day were extracted.

    Lag is whole seconds from the event time to the extract time, rounded
    down (negative when a device clock runs ahead). Returns
    readings, readings later than ``late_after_seconds``, and the greatest
    and mean lag per UTC event date: the horizon a partial refresh must cover.
    """
    t = epoch_to_timestamp(parse_integer("timestamp"))
    lag = F.floor(F.timestamp_diff("MICROSECOND", t, F.col("extracted_at")) / F.lit(1_000_000))
    return (staged.select(F.to_date(t).alias("event_date"), lag.alias("_lag"))
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("_lag") > late_after_seconds).alias("late_readings"),
                 F.max("_lag").alias("max_lag_seconds"), F.avg("_lag").alias("avg_lag_seconds")))


# --- the stored dashboard ---------------------------------------------------------------------------

DASHBOARD_FILTERS = ["address_country", "activity_name", "sex", "age_band"]


def monthly_heart_rates(star: DataFrame) -> DataFrame:
    """Sums and counts of heart rate by month and everything the dashboard filters on.

    Unlike means they can be added up, under any filter and over any months, and a month can be replaced alone.
    """
    return (star.where("heart_rate IS NOT NULL")
            .withColumn("month", F.trunc("event_datetime", "month")).withColumn("age_band", age_band(star))
            .groupBy("month", *DASHBOARD_FILTERS)
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("heart_rate").alias("heart_rate_total")))


def dashboard(monthly: DataFrame, countries: Sequence[str] = EUROPEAN_COUNTRIES) -> DataFrame:
    """The dashboard's rows for users living in ``countries``, from the stored monthly sums."""
    return (monthly.where(F.col("address_country").isin(list(countries)))
            .withColumn("avg_heart_rate", F.col("heart_rate_total") / F.col("readings")))


# --- unusual readings -------------------------------------------------------------------------------

def unusual_readings(staged: DataFrame, k: int = 3) -> DataFrame:
    """Readings more than ``k`` standard deviations from the mean of their user in their activity.

    Counts, sums and squares are whole numbers, so the comparison is exact. Readings are first counted by value:
    a user has few different heart rates, so what is far off is found on a small table, and only
    those values are looked up among the readings.
    """
    keys = ["user_id", "activity_id"]
    known = staged.where("user_id IS NOT NULL AND activity_id IS NOT NULL AND heart_rate IS NOT NULL")
    whole, exact = Window.partitionBy(*keys), lambda x: F.col(x).cast("decimal(19,0)")
    rate = exact("heart_rate")
    counts = (known.groupBy(*keys, "heart_rate").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("readings", F.sum("rows").over(whole))
              .withColumn("total", F.sum((exact("rows") * rate).cast("decimal(19,0)")).over(whole).cast("decimal(19,0)"))
              .withColumn("squares", F.sum((exact("rows") * rate * rate).cast("decimal(28,0)")).over(whole).cast("decimal(28,0)")))
    n, total = exact("readings"), F.col("total")
    off = (n * rate - total).cast("decimal(19,0)")
    spread = (F.col("readings").cast("decimal(10,0)") * F.col("squares") - total * total).cast("decimal(36,0)")
    far = counts.where(off * off > spread * F.lit(k * k).cast("decimal(2,0)")).select(
        *keys, "heart_rate", "readings", (total.cast("double") / F.col("readings")).alias("mean_heart_rate"),
        (F.sqrt(spread.cast("double")) / F.col("readings")).alias("deviation"))
    return lookup_join(known, far, [*keys, "heart_rate"]).select(
        "user_id", "timestamp", "activity_id", "heart_rate", "readings", "mean_heart_rate", "deviation")


# --- how likely an activity is ------------------------------------------------------------------------

#: What an activity is predicted from, the most telling first.
CIRCUMSTANCES = ["heart_rate_band", "time_of_day", "address_country"]


def predict_activity(star: DataFrame, split: str = "2025-07-01 00:00:00", weight: float = 30.0) -> DataFrame:
    """How likely each activity is for every country, time of day and heart-rate band seen from ``split`` on.

    Learned from earlier readings. The shares of activities among all readings are refined by those within the same
    heart-rate band, then also the same time of day, then also the same country. At each step the coarser estimate counts
    like ``weight`` readings, so rare circumstances stay near it and no activity becomes impossible.
    """
    rows = star.where("heart_rate IS NOT NULL").select(
        "activity_id", "time_of_day", "address_country", "event_datetime", (F.floor(F.col("heart_rate") / 10) * 10).cast("int").alias("heart_rate_band"))
    early = F.col("event_datetime") < F.lit(split).cast("timestamp_ntz")
    counts = rows.where(early).groupBy("activity_id", *CIRCUMSTANCES).agg(F.count(F.lit(1)).alias("rows"))
    shares = counts.groupBy("activity_id").agg(F.sum("rows").alias("rows"))
    shares, small = broadcast_if_small(shares, MOST_ACTIVITIES)
    if not small:
        raise ValueError(f"more than {MOST_ACTIVITIES} activities")
    listed = [(row["activity_id"], row["rows"]) for row in shares.collect()]
    total = sum(count for _, count in listed)
    known = F.array(*(F.struct(F.lit(name).cast("string").alias("activity_id"), F.lit(count / total).alias("likelihood")) for name, count in listed))
    found = rows.where(~early).select(*CIRCUMSTANCES).distinct()
    found = found.select(*CIRCUMSTANCES, F.inline(known)) if listed else found.select(*CIRCUMSTANCES, F.lit("").alias("activity_id"), F.lit(0.0).alias("likelihood")).limit(0)
    for depth in range(1, len(CIRCUMSTANCES) + 1):
        given = CIRCUMSTANCES[:depth]
        here = counts.groupBy("activity_id", *given).agg(F.sum("rows").alias("rows")).withColumn("all", F.sum("rows").over(Window.partitionBy(*given)))
        of_group = here.groupBy(*given).agg(F.first("all").alias("all"), F.map_from_entries(F.collect_list(F.struct("activity_id", "rows"))).alias("by_activity"))
        same = F.lit(True)
        for name in given:
            same = same & found[name].eqNullSafe(of_group[name])
        found = found.join(of_group, same, "left").select(
            *(found[name] for name in CIRCUMSTANCES), "activity_id",
            ((F.coalesce(F.try_element_at("by_activity", "activity_id"), F.lit(0)) + F.lit(weight) * F.col("likelihood"))
             / (F.coalesce("all", F.lit(0)) + F.lit(weight))).alias("likelihood"))
    return found.select("address_country", "time_of_day", "heart_rate_band", "activity_id", "likelihood")

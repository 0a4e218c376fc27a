"""Studies on the warehouse: data for outside researchers, separate effects, and when figures are settled."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.functions.columns import close_open_end, epoch_to_timestamp, int_to_date, parse_integer
from pulsemart.operators.joins import broadcast_if_small, lookup_join, salted_join
from pulsemart.operators.temporal import point_in_time_join, scd2
from pulsemart.plans import analytics, serving

# --- readings for outside researchers -------------------------------------------------------------

#: Least number of persons that share country, sex and decade of birth in a release.
LEAST_PERSONS = 5
#: What outsiders may know of a person; the first two are given up, in this order, where too few share them.
TRAITS = ["address_country", "birth_decade", "sex"]


def current_traits(user_changes: DataFrame) -> DataFrame:
    """Country, sex and decade of birth of each user by the latest change that isn't a delete."""
    latest = F.max(F.struct("_cdc_updated_at", "_cdc_position", "_extracted_at", "_raw_id",
                            F.col("address_country_name").alias("address_country"), "sex", "date_of_birth"))
    decade = (F.floor(F.year(int_to_date("_latest.date_of_birth")) / 10) * 10).cast("int")
    return (user_changes.where("last_update IS NOT NULL").groupBy(F.col("user_id").cast("string").alias("user_id"))
            .agg(latest.alias("_latest")).select("user_id", "_latest.address_country", "_latest.sex", decade.alias("birth_decade")))


def blurred_groups(persons: DataFrame, least: int = LEAST_PERSONS) -> DataFrame:
    """For every combination of traits among ``persons``, the ``group``, what may be ``released`` of it.

    A combination that fewer than ``least`` persons share gives up the country and joins others that had to; if
    they are still too few, the decade of birth too. Combinations that stay rare even then are missing.
    Only counts are compared, so the work after the first count doesn't grow with the number of persons.
    """
    groups = persons.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("persons"))
    groups = groups.withColumn("given_up", F.when(F.col("persons") < least, 1).otherwise(0))
    for depth in (1, 2):
        together = F.sum("persons").over(Window.partitionBy("given_up", *TRAITS[depth:]))
        rare = (F.col("given_up") == depth) & (together < least)
        groups = groups.withColumn("given_up", F.when(rare, depth + 1).otherwise(F.col("given_up")))
    released = [F.when(F.col("given_up") <= place, F.col(name)).alias(name) for place, name in enumerate(TRAITS)]
    return groups.where("given_up <= 2").select(F.struct(*TRAITS).alias("group"), F.struct(*released).alias("released"))


def release_readings(readings: DataFrame, traits: DataFrame, least: int = LEAST_PERSONS, key: str | None = None) -> DataFrame:
    """``readings`` (user_id, activity_id, event_datetime, heart_rate) in which country, sex and age single out nobody.

    ``traits`` comes from ``current_traits``. Persons are named by a digest with ``key``; without one, a key is drawn
    and forgotten, so that nobody can trace them. Times count from the person's first reading. Readings of persons
    whose traits stay rare are left out.
    """
    first = readings.groupBy("user_id").agg(F.min("event_datetime").alias("_first"))
    persons = first.join(traits, "user_id")
    person = F.sha2(F.concat_ws(":", F.lit(key or secrets.token_hex(32)), "user_id"), 256)
    known = lookup_join(persons.withColumn("group", F.struct(*TRAITS)), blurred_groups(persons, least), "group").select(
        "user_id", "_first", person.alias("person"), "released.*")
    return salted_join(readings, known, "user_id", salt_by=["event_datetime", "heart_rate"]).select(
        "person", "address_country", "sex", "birth_decade", "activity_id",
        F.timestamp_diff("SECOND", F.col("_first"), F.col("event_datetime")).alias("seconds"), "heart_rate")


def identified_readings(fact: DataFrame, users: DataFrame, activities: DataFrame) -> DataFrame:
    """One row per fact row with the ids behind its keys; a key that several versions share counts once."""
    facts = fact.select("user_key", "activity_key", "event_datetime", "heart_rate")
    named = salted_join(facts, users.select("user_key", "user_id").distinct(), "user_key", salt_by=["event_datetime", "heart_rate"])
    return lookup_join(named, activities.select("activity_key", "activity_id").distinct(), "activity_key").select(
        "user_id", "activity_id", "event_datetime", "heart_rate")


# --- what changes heart rate, all else equal --------------------------------------------------------

FACTORS = ["activity_id", "address_country", "sex", "age_band", "season"]
#: Pairs of levels that one driver can solve for: a thousand countries, activities and age bands together.
MOST_PAIRS = 1_000_000


def heart_rate_effects(star: DataFrame) -> DataFrame:
    """How much each level of ``FACTORS`` changes heart rate when the other four are held equal.

    A reading is expected at the mean of all readings plus the effects of its five levels, fitted by least squares. That takes no
    more than how often each pair of levels occurs together, which Spark counts; the equations for the few levels are
    then solved at once. Within a factor, effects weighted by readings add up to 0.
    """
    spark = star.sparkSession
    rows = analytics.with_season(star.where("heart_rate IS NOT NULL")).withColumn("age_band", analytics.age_band(star))
    cells = rows.groupBy(*FACTORS).agg(F.count(F.lit(1)).alias("readings"), F.sum("heart_rate").alias("total"))
    levels = F.array(*(F.struct(F.lit(name).alias("factor"), F.col(name).cast("string").alias("level")) for name in FACTORS))
    pairs = (cells.select(levels.alias("levels"), "readings", "total")
             .select("levels", F.explode("levels").alias("one"), "readings", "total")
             .select("one", F.explode("levels").alias("other"), "readings", "total")
             .groupBy("one", "other").agg(F.sum("readings").alias("readings"), F.sum("total").alias("total")))
    found = pairs.limit(MOST_PAIRS + 1).collect()
    if len(found) > MOST_PAIRS:
        raise ValueError(f"more than {MOST_PAIRS} pairs of levels")
    own = {tuple(row["one"]): (row["readings"], row["total"]) for row in found if row["one"] == row["other"]}
    place = {level: i for i, level in enumerate(own)}
    readings, totals = (np.array([pair[i] for pair in own.values()], dtype=float) for i in (0, 1))
    together = np.zeros((len(own), len(own)))
    for row in found:
        together[place[tuple(row["one"])], place[tuple(row["other"])]] = row["readings"]
    schema = "factor string, level string, readings bigint, mean_heart_rate double, effect double"
    if not own:
        return spark.createDataFrame([], schema)
    mean = totals.sum() / readings.sum()
    effects = np.linalg.lstsq(together, totals - mean * readings, rcond=None)[0]
    for name in FACTORS:
        members = [i for (factor, _), i in place.items() if factor == name]
        effects[members] -= np.average(effects[members], weights=readings[members])
    return spark.createDataFrame([(*level, count, total / count, float(effects[place[level]]))
                                  for level, (count, total) in own.items()], schema)


# --- when published figures are settled ---------------------------------------------------------------

#: The nightly build of the first of every month.
MONTHLY_PUBLICATIONS = [f"{year}-{month:02}-01 03:00:00" for year in (2024, 2025, 2026) for month in range(1, 13)
                        if (2024, 5) <= (year, month) <= (2026, 1)]
#: Stands for the end of a version that is still open; each publication ends it at its own instant.
OPEN_END = "9999-12-31 00:00:00"


def _first_from(time: str, instants: Column) -> Column:
    """The place, from 0, of the first of ``instants`` that isn't before ``time``; their number if all are."""
    return F.size(F.filter(instants, lambda instant: instant < F.col(time)))


def versions_by_publication(changes: DataFrame, kind: str, instants: Column, count: int) -> DataFrame:
    """Validity intervals of each user or activity (``kind``), with the publications that knew them so.

    A late change alters only the intervals around it, and only from the publication that first saw it. Most
    intervals therefore hold for a long run of publications and take one row, from ``since`` to ``until``.
    """
    key = f"{kind}_id"
    seen = (changes.withColumn("_since", _first_from("extracted_at", instants)).where(F.col("_since") < count)
            .withColumn("_at", F.explode(F.sequence("_since", F.lit(count - 1)))).withColumn("_known", F.struct("_at", key)))
    same = [key, "start_date", "end_date"]
    copy = F.row_number().over(Window.partitionBy(*same, "_at").orderBy("extracted_at"))
    run = F.col("_at") - F.row_number().over(Window.partitionBy(*same, "_copy").orderBy("_at"))
    return (scd2(seen, "_known").withColumn("_copy", copy).withColumn("_run", run).groupBy(*same, "_copy", "_run")
            .agg(F.min("_at").alias(f"{kind}_since"), F.max("_at").alias(f"{kind}_until"))
            .select(F.col(key).alias(f"_{key}"), F.col("start_date").alias(f"{kind}_start"), F.col("end_date").isNull().alias(f"{kind}_open"),
                    close_open_end("end_date", OPEN_END).alias(f"{kind}_end"), f"{kind}_since", f"{kind}_until"))


def figures_by_publication(staged_readings: DataFrame, staged_users: DataFrame, staged_activities: DataFrame,
                           published: Sequence[str] = MONTHLY_PUBLICATIONS) -> DataFrame:
    """Each month's average heart rate as the fact published at each instant of ``published`` (ascending) gave it.

    The fact isn't built once per publication. A reading meets its versions once, each pair of them together with the run of
    publications in which it holds; readings are then counted by month and run, and only these counts are spread over publications.
    """
    instants = F.array(*(F.lit(instant).cast("timestamp_ntz") for instant in published))
    count = len(published)
    readings = (staged_readings.where("heart_rate IS NOT NULL")
                .where(F.col("extracted_at") <= F.lit(published[-1]).cast("timestamp_ntz"))
                .select("user_id", "activity_id", "heart_rate", "extracted_at",
                        epoch_to_timestamp(parse_integer("timestamp")).alias("event_datetime")))
    users, activities = (versions_by_publication(changes, kind, instants, count)
                         for changes, kind in ((staged_users, "user"), (staged_activities, "activity")))
    small = broadcast_if_small(activities, serving.ACTIVITY_BROADCAST_ROWS)[1]
    for kind, versions, settings in (("user", users, {"salt_buckets": serving.USER_JOIN_SALT}),
                                     ("activity", activities, {"broadcast_versions": small, "salt_buckets": 1 if small else serving.ACTIVITY_JOIN_SALT})):
        readings = point_in_time_join(readings, versions, event_key=f"{kind}_id", version_key=f"_{kind}_id", time_col="event_datetime",
                                      start_col=f"{kind}_start", end_col=f"{kind}_end", **settings)
    # An open version ends at the publication's instant, so readings dated later wait for a later publication.
    reached = F.when(F.col("user_open") | F.col("activity_open"), _first_from("event_datetime", instants)).otherwise(0)
    since = F.greatest("user_since", "activity_since", _first_from("extracted_at", instants), reached)
    runs = (readings.select(F.trunc("event_datetime", "month").alias("month"), "heart_rate", since.alias("since"),
                            F.least("user_until", "activity_until").alias("until")).where("since <= until")
            .groupBy("month", "since", "until").agg(F.count(F.lit(1)).alias("readings"), F.sum("heart_rate").alias("total")))
    return (runs.withColumn("_at", F.explode(F.sequence("since", "until"))).groupBy("_at", "month")
            .agg(F.sum("readings").alias("readings"), F.sum("total").alias("heart_rate_total"))
            .select(instants[F.col("_at")].alias("published_at"), "month", "readings", "heart_rate_total",
                    (F.col("heart_rate_total") / F.col("readings")).alias("avg_heart_rate")))

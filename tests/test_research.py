"""Message fields, released readings, separate effects and published figures. Messages and persons are made up."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from pulsemart.plans import analytics, jobs, research
from pulsemart.plans.pipeline import Warehouse


def test_fields_of_the_topic_count_every_message(spark, sf001):
    found = {(r["path"], r["type"]): r["messages"] for r in jobs.message_fields(spark, sf001).collect()}
    decoded = jobs.decode_messages(spark, sf001)
    assert found.get((None, None), 0) == decoded.where("NOT valid").count()
    texts = [json.loads(r[0]) for r in Warehouse(spark, sf001).raw.hr_messages.join(decoded.where("valid"), ["partition", "offset"]).select(F.col("value").cast("string")).collect()]
    assert found["meta", "object"] == sum(isinstance(text.get("meta"), dict) for text in texts)
    assert found["user_id", "string"] == sum(isinstance(text.get("user_id"), str) for text in texts)


def released_by_hand(traits, least):
    """What is released of each person, by giving up country and then decade person by person."""
    out, left = {}, dict(traits)
    for hidden in (0, 1, 2):
        blurred = {who: (None,) * hidden + seen[hidden:] for who, seen in left.items()}
        shared = Counter(blurred.values())
        out |= {who: seen for who, seen in blurred.items() if shared[seen] >= least}
        left = {who: seen for who, seen in left.items() if who not in out}
    return out


@pytest.mark.parametrize("least", [2, 5])
def test_nobody_is_singled_out(spark, sf001, least):
    wh = Warehouse(spark, sf001)
    readings = research.identified_readings(wh.fact, wh.dim_users, wh.dim_activities).cache()
    assert readings.count() == wh.fact.count()
    traits = research.current_traits(wh.raw.user_changes)
    persons = {r["user_id"]: (r["address_country"], r["birth_decade"], r["sex"])
               for r in traits.join(readings.select("user_id").distinct(), "user_id").collect()}
    allowed = released_by_hand(persons, least)
    rows, first = readings.collect(), {}
    for row in rows:
        first[row["user_id"]] = min(row["event_datetime"], first.get(row["user_id"], row["event_datetime"]))
    expected = [(*allowed[r["user_id"]], r["activity_id"], int((r["event_datetime"] - first[r["user_id"]]).total_seconds()), r["heart_rate"])
                for r in rows if r["user_id"] in allowed]
    released = research.release_readings(readings, traits, least).collect()
    assert_same_rows([(r["address_country"], r["birth_decade"], r["sex"], *r[4:]) for r in released], expected)
    assert len({r["person"] for r in released}) == len(allowed) < len(persons)
    readings.unpersist()


def test_unknown_traits_form_groups_too(spark):
    kinds = [(None, None, "F")] * 3 + [("Belmora", 1980, "M")] * 2 + [("Doranth", 1980, "M")] + [("Doranth", 1990, "M")]
    persons = {str(i): kind for i, kind in enumerate(kinds)}
    traits = spark.createDataFrame([(who, *kind) for who, kind in persons.items()], "user_id string, address_country string, birth_decade int, sex string")
    readings = traits.select("user_id", F.lit("run").alias("activity_id"), F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("event_datetime"), F.lit(70).alias("heart_rate"))
    found = research.release_readings(readings, traits, 3).select("address_country", "birth_decade", "sex").collect()
    assert_same_rows(found, released_by_hand(persons, 3).values())
    assert len(found) == 6 and research.release_readings(readings.limit(0), traits).count() == 0


def test_effects_explain_the_mean_of_every_level(spark, sf001, tmp_dir):
    jobs.star_view(spark, sf001).write.parquet(f"{tmp_dir}/star")
    star = spark.read.parquet(f"{tmp_dir}/star")
    found = research.heart_rate_effects(star).collect()
    effects = {(r["factor"], r["level"]): r["effect"] for r in found}
    rows = analytics.with_season(star.where("heart_rate IS NOT NULL")).withColumn("age_band", analytics.age_band(star)).select(
        *(F.col(name).cast("string") for name in research.FACTORS), "heart_rate").collect()
    mean, expected = np.mean([r["heart_rate"] for r in rows]), defaultdict(list)
    for row in rows:
        levels = list(zip(research.FACTORS, row[:-1], strict=True))
        for level in levels:
            expected[level].append((mean + sum(effects[x] for x in levels), row["heart_rate"]))
    assert expected.keys() == effects.keys()
    for r in found:
        fitted, real = np.mean(expected[r["factor"], r["level"]], axis=0)
        assert abs(fitted - real) < 1e-3 and abs(real - r["mean_heart_rate"]) < 1e-6 and len(expected[r["factor"], r["level"]]) == r["readings"]
    for name in research.FACTORS:
        assert abs(sum(r["effect"] * r["readings"] for r in found if r["factor"] == name)) < 1e-3 * len(rows)
    assert research.heart_rate_effects(star.limit(0)).count() == 0


def test_later_rows_never_alter_published_figures(spark, sf001):
    wh, until = Warehouse(spark, sf001), F.lit("2025-03-01 03:00:00").cast("timestamp_ntz")
    tables = [wh.staged_readings, wh.staged_users, wh.staged_activities]
    whole = research.figures_by_publication(*tables).where(F.col("published_at") <= until)
    early = research.figures_by_publication(*(table.where(F.col("extracted_at") <= until) for table in tables)).where(F.col("published_at") <= until)
    assert_same_rows(whole.collect(), early.collect())

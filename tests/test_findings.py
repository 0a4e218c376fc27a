"""Unusual readings, activity predictions and the audit of change capture."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from pulsemart.plans import analytics, jobs
from pulsemart.sources.changelog import differences_from_copies


def test_unusual_readings_are_exact_at_the_boundary(spark):
    # 9 readings of 60 and one of 70: the odd one is exactly 3 deviations off. With ten it is further off.
    staged = [("edge", "run", 60)] * 9 + [("edge", "run", 70)] + [("far", "run", 60)] * 10 + [("far", "run", 70)] * 1 \
        + [("same", "run", 60)] * 5 + [(None, "run", 999), ("far", None, 999), ("far", "run", None)]
    rows = spark.createDataFrame([(u, "1735689600", a, h) for u, a, h in staged], "user_id string, timestamp string, activity_id string, heart_rate int")
    found = analytics.unusual_readings(rows).collect()
    assert [(r["user_id"], r["heart_rate"], r["readings"]) for r in found] == [("far", 70, 11)]
    assert math.isclose(found[0]["mean_heart_rate"], 670 / 11) and math.isclose(found[0]["deviation"], math.sqrt(11 * 40900 - 670**2) / 11)


def test_predictions_beat_plain_shares_and_depend_on_earlier_readings_only(spark, sf001, tmp_dir):
    jobs.star_view(spark, sf001).where("heart_rate IS NOT NULL").write.parquet(f"{tmp_dir}/star")
    star = spark.read.parquet(f"{tmp_dir}/star")
    found = {tuple(r)[:4]: r["likelihood"] for r in analytics.predict_activity(star).collect()}
    rows = star.select("address_country", "time_of_day", (F.floor(F.col("heart_rate") / 10) * 10).cast("int"), "activity_id",
                       F.expr("event_datetime < TIMESTAMP_NTZ'2025-07-01 00:00:00'")).collect()
    shares = Counter(r[3] for r in rows if r[4])
    tested = [r for r in rows if not r[4] and r[3] in shares]
    loss = sum(-math.log(found[tuple(r)[:4]]) for r in tested)
    plain = sum(-math.log(shares[r[3]] / shares.total()) for r in tested)
    assert loss <= 0.95 * plain
    sums = defaultdict(float)
    for key, likelihood in found.items():
        sums[key[:3]] += likelihood
    assert all(abs(total - 1) < 1e-6 for total in sums.values()) and min(found.values()) > 0
    later = F.col("event_datetime") >= F.lit("2025-07-01 00:00:00").cast("timestamp_ntz")
    fewer = {tuple(r)[:4]: r["likelihood"] for r in analytics.predict_activity(star.where(~later | (F.col("heart_rate") % 3 == 0))).collect()}
    assert fewer and all(math.isclose(found[key], likelihood) for key, likelihood in fewer.items())
    assert analytics.predict_activity(star.where(later)).count() == 0


def test_changes_delivered_again_dont_change_the_audit(spark, data_root):
    changes, copies = (spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in ("user_changes", "user_snapshots"))
    again = changes.withColumn("_extracted_at", F.col("_extracted_at") + F.expr("INTERVAL 9 DAYS")).withColumn("_raw_id", F.concat("_raw_id", F.lit("-2")))
    once, twice = (sorted(map(str, differences_from_copies(log, copies).collect())) for log in (changes, changes.union(again)))
    assert once and once == twice
    assert differences_from_copies(changes, copies.limit(0)).count() == 0
    missing = differences_from_copies(changes.limit(0), copies)
    assert missing.where("problem = 'only_in_copy'").count() == copies.select("snapshot_at", "user_id").distinct().count()

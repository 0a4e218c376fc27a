"""Small building blocks used by callers composing their own jobs."""

from __future__ import annotations

from helpers import assert_same_rows
from pyspark.sql import functions as F

from pulsemart.functions.columns import clock_text
from pulsemart.operators.incremental import row_counts
from pulsemart.operators.joins import lookup_join
from pulsemart.operators.quality import like_regex
from pulsemart.plans import incremental
from pulsemart.plans.pipeline import Warehouse
from pulsemart.session import RECOMMENDED_CONF, apply_recommended_conf
from pulsemart.sources.tables import materialize_table


def test_lookup_join_and_row_counts(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    changes, countries = wh.raw.user_changes, wh.raw.country_codes
    joined = lookup_join(changes, countries.withColumnRenamed("alpha2", "address_country_code"),
                         "address_country_code")
    known = changes.join(countries, changes["address_country_code"] == countries["alpha2"], "left_semi")
    assert joined.count() == known.count()
    counts = row_counts(changes, F.col("_cdc_deleted_at").isNotNull()).first()
    assert counts["total"] == changes.count()
    assert counts["matching"] == changes.where("_cdc_deleted_at IS NOT NULL").count()


def test_materialize_table_uses_layer_folders(spark, sf0001, tmp_dir):
    dim = Warehouse(spark, sf0001).dim_activities
    out = materialize_table(dim, tmp_dir, " serving ", "dim_activities", "r1", sort_by=("activity_id",))
    assert_same_rows(out.collect(), dim.collect(), label="materialize_table")
    assert spark.read.parquet(f"{tmp_dir}/serving/dim_activities/run=r1").count() == dim.count()


def test_recommended_settings_apply(spark):
    apply_recommended_conf(spark)
    for key, value in RECOMMENDED_CONF.items():
        assert spark.conf.get(key) == value


def test_suite_names_are_unique_and_complete(spark, sf0001):
    from pulsemart.plans.check_jobs import quality_suite_report
    rows = quality_suite_report(spark, sf0001).collect()
    names = [(r["table_name"], r["check_name"]) for r in rows]
    assert len(names) == 192 == len(set(names))
    per_table = {}
    for table, _ in names:
        per_table[table] = per_table.get(table, 0) + 1
    assert per_table == {"hr_raw": 13, "user_changes": 17, "activity_changes": 8, "staging": 8,
                         "dim_dates": 92, "dim_times": 10, "dim_users": 14, "dim_activities": 10,
                         "fct_heart_rates": 12, "country_codes": 5, "one_off": 3}


def test_like_regex_matches_what_like_matches(spark):
    texts = spark.createDataFrame([(x,) for x in ("a/b+1.json", "a/b+12.json", "a/\nb+1.json", "a/b+1.json\n", "xa/b+1.json", "a%b", "a1b", "", None)], "t string")
    for pattern in ("a/%b+_.json", "%", "_%", "a\\%b", "a_b", ""):
        assert texts.where(~F.col("t").like(pattern).eqNullSafe(F.col("t").rlike(like_regex(pattern)))).count() == 0, pattern


def test_clock_text_has_two_digits_for_each_part(spark):
    times = spark.sql("SELECT explode(array('2025-03-01 01:02:03.9', '1969-12-31 23:59:59', '2025-01-01 00:00:00')) AS t").select(F.col("t").cast("timestamp_ntz"))
    assert [row[0] for row in times.select(clock_text("t")).collect()] == ["01:02:03", "23:59:59", "00:00:00"]

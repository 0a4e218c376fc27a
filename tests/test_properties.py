"""Properties of the versioned dimensions over generated change logs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pulsemart.plans import serving
from pulsemart.plans.pipeline import Warehouse

BASE = dt.datetime(2024, 6, 1)
USER_COLS = ("user_id string, first_name string, last_name string, date_of_birth int, sex string, "
             "height int, weight int, blood_type string, race string, origin_country_code string, "
             "origin_country_name string, address string, address_country_code string, "
             "address_country_name string, last_update timestamp_ntz, deleted_at timestamp_ntz, "
             "extracted_at timestamp_ntz")

# A change: (user, minute offset, is a delete, weight); generated, not real people.
changes_strategy = st.lists(
    st.tuples(st.sampled_from(["10001", "10002"]), st.integers(0, 30), st.booleans(),
              st.integers(50, 60)),
    min_size=1, max_size=8)


def _staged(spark, changes):
    rows = []
    for i, (uid, minute, is_delete, weight) in enumerate(changes):
        t = BASE + dt.timedelta(minutes=minute)
        ext = BASE + dt.timedelta(days=1, seconds=i)
        if is_delete:
            rows.append((uid, None, None, 0, None, None, None, None, None, None, None, None, None,
                         None, None, t, ext))
        else:
            rows.append((uid, "A", "B", 19800101, "F", 170, weight, "A+", "W", "AV", "Arvandia", "x",
                         "AV", "Arvandia", t, None, ext))
    return spark.createDataFrame(rows, USER_COLS)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(changes=changes_strategy)
def test_preceding_version_intervals_never_overlap(spark, changes):
    dim = serving.dim_users(_staged(spark, changes), delete_policy="preceding_version").collect()
    live = sum(1 for c in changes if not c[2])
    assert len(dim) == live
    by_user: dict[str, list] = {}
    for r in dim:
        by_user.setdefault(r["user_id"], []).append((r["start_date"], r["end_date"]))
    for intervals in by_user.values():
        intervals.sort(key=lambda v: (v[0], v[1] is None, v[1]))
        for (s1, e1), (s2, _) in zip(intervals, intervals[1:]):
            assert e1 is not None and s1 <= e1 <= s2
        # Half-open matching: any instant lies in at most one version.
        for minute in range(0, 32):
            t = BASE + dt.timedelta(minutes=minute, seconds=30)
            hits = [1 for s, e in intervals if s <= t and (e is None or t < e)]
            assert len(hits) <= 1


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(changes=changes_strategy)
def test_default_policy_makes_one_row_per_version_and_tombstone(spark, changes):
    dim = serving.dim_users(_staged(spark, changes)).collect()
    expected = 0
    for uid in {c[0] for c in changes}:
        live = sum(1 for c in changes if c[0] == uid and not c[2])
        deletes = sum(1 for c in changes if c[0] == uid and c[2])
        expected += live * max(deletes, 1)
    assert len(dim) == expected


def test_corrected_fact_has_one_row_per_staged_reading(spark, data_root):
    import os
    for folder in ("sf0.01", "odd"):
        wh = Warehouse(spark, os.path.join(data_root, folder))
        assert wh.fact_corrected.count() == wh.staged_readings.count()

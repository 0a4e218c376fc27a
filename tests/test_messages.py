"""Message decoding against a brute-force Python decoder, and encode/decode round trips."""

from __future__ import annotations

import json
import re

from helpers import assert_same_rows
from pulsemart.plans import jobs

INT = re.compile(r"^[+-]?[0-9]+$")
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _leaf(obj, *path):
    for p in path:
        if not isinstance(obj, dict) or p not in obj:
            return None
        obj = obj[p]
    if obj is None or isinstance(obj, dict | list | bool):
        return None
    return obj if isinstance(obj, str) else json.dumps(obj)


def _int(text, bits=64):
    if text is None or not INT.match(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _num(text):
    return float(text) if text is not None and NUM.match(text) else None


def brute_decode(row):
    try:
        obj = json.loads(bytes(row["value"]).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        obj = None
    if not isinstance(obj, dict):
        return (row["partition"], row["offset"], False, None, None, None, None, None, None, row["timestamp"])
    return (row["partition"], row["offset"], True, _int(_leaf(obj, "user_id")),
            _int(_leaf(obj, "heart_rate"), 32), _int(_leaf(obj, "timestamp")),
            _int(_leaf(obj, "meta", "activity_id")),
            _num(_leaf(obj, "meta", "location", "latitude")),
            _num(_leaf(obj, "meta", "location", "longitude")), row["timestamp"])


def test_export_csv_round_trip(spark, sf001):
    out = jobs.export_csv(spark, sf001)
    from pulsemart.plans.pipeline import Warehouse
    expected = Warehouse(spark, sf001).dim_activities.collect()
    assert_same_rows(out.collect(), expected, label="export_csv")

"""Tables updated slice by slice, against a plain list of rows."""

from __future__ import annotations

import random

from pulsemart.sources.slices import SlicedTable

SCHEMA = "day int, x int"


def test_any_order_of_updates_equals_a_list(spark, tmp_dir):
    draw = random.Random(4)
    for folders in (False, True):
        table, rows = SlicedTable(spark, f"{tmp_dir}/{folders}", "day", folders), []
        frame = lambda values: spark.createDataFrame(values, SCHEMA)
        some = lambda days, most: [(draw.choice(days), draw.randrange(100)) for _ in range(draw.randint(0, most))]
        days = [None, 1, 2, 3, 4]
        for step in range(9):
            kind = "create" if step in (0, 6) else draw.choice(["add", "replace", "fold"])
            if kind == "create":
                rows = some(days, 0 if step else 6)
                table.create(frame(rows))
            elif kind == "add":
                new = some(days, 3)
                assert table.add(frame(new)) == bool(new)
                rows = rows + new
            elif kind == "replace":
                named = draw.sample(days, draw.randint(0, 2))
                new = some(named, 3) if named else []
                assert table.replace(frame(new), frame([(day, 0) for day in named])) == bool(named)
                rows = [row for row in rows if row[0] not in named] + new
            else:
                table.fold()
            assert sorted(map(tuple, table.read().collect()), key=str) == sorted(rows, key=str), kind
            assert table.read().where("day = 2").count() == sum(row[0] == 2 for row in rows)


def test_a_query_keeps_its_answer_and_a_failed_update_changes_nothing(spark, tmp_dir):
    table = SlicedTable(spark, tmp_dir, "day")
    table.create(spark.createDataFrame([(1, 1), (2, 2)], SCHEMA))
    query = table.query(["x"])
    table.replace(spark.createDataFrame([(1, 5)], SCHEMA), spark.createDataFrame([(1,)], "day int"))
    assert sorted(r[0] for r in spark.sql(query).collect()) == [1, 2]
    failing = spark.range(1).selectExpr("1 AS day", "int(raise_error('made up for the test')) AS x")
    try:
        table.replace(failing, failing.select("day"))
    except Exception as error:
        assert "made up for the test" in str(error)
    assert sorted(r["x"] for r in table.read().collect()) == [2, 5]

"""Tables that change slice by slice, without rewriting or deleting a file.

A slice is all rows with one value of a column: a day of the fact, a user of the dimension.
An update writes only the slices that it changes, as a run of its own, and then appends one line to
the table's log. That line makes the whole update visible at once; an update that fails before it leaves
the table as it was. Readers take a slice from the run that replaced it last and from the runs that added to it since.

``fold`` writes the current rows as one run, so that reading doesn't get slower with the number of
updates. One writer at a time is assumed, as in a nightly schedule.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from pulsemart.operators.incremental import read_table_if_exists

#: kind is whole (the run stands for the entire table), replace (for its slices) or add (new rows only).
LOG_SCHEMA = "version bigint, run string, kind string, filled boolean, columns string"


def relation(path: str) -> str:
    """The SQL name of the Parquet table in a folder."""
    return f"parquet.`{path.replace('`', '``')}`"


class SlicedTable:
    """The table at ``path`` with slices by column ``by``; ``folders`` gives every slice folders of its own to prune by."""

    def __init__(self, spark: SparkSession, path: str, by: str, folders: bool = False, order: Sequence[str] = ()):
        self.spark, self.path, self.by, self.folders, self.order = spark, path, by, folders, order

    def _log(self) -> list[Row]:
        """The updates since the table was last written as a whole, oldest first."""
        log = read_table_if_exists(self.spark, f"{self.path}/log", StructType.fromDDL(LOG_SCHEMA))
        entries = [] if log is None else log.orderBy("version").collect()
        return entries[max([i for i, entry in enumerate(entries) if entry["kind"] == "whole"], default=0):]

    @property
    def exists(self) -> bool:
        return bool(self._log())

    def _write(self, rows: DataFrame, run: str, kind: str) -> bool:
        """Write ``rows`` as a run and, unless they only add nothing, enter it in the log."""
        target = f"{self.path}/rows/run={run}"
        if self.folders:
            rows = rows.hint("rebalance", self.by)
        if self.order:
            rows = rows.sortWithinPartitions(*[self.by] * self.folders, *self.order)
        writer = rows.write.partitionBy(self.by) if self.folders else rows.write
        writer.parquet(target)
        filled = not self.spark.read.schema(rows.schema).parquet(target).isEmpty()
        if not filled and kind == "add" and self.exists:
            return False
        version = max([entry["version"] for entry in self._log()], default=0) + 1
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
        entry = self.spark.createDataFrame([(version, run, kind, filled, columns)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return True

    def create(self, rows: DataFrame) -> None:
        """Make ``rows`` the entire table."""
        self._write(rows, uuid.uuid4().hex[:12], "whole")

    def add(self, rows: DataFrame) -> bool:
        """Add ``rows`` to their slices; whether there were any."""
        return self._write(rows, uuid.uuid4().hex[:12], "add")

    def replace(self, rows: DataFrame, slices: DataFrame) -> bool:
        """Replace the ``slices`` (has the column ``by``) by ``rows``; whether there were any.

        A slice without rows ends empty. Without slices nothing is computed or written but an empty list.
        """
        run = uuid.uuid4().hex[:12]
        target = f"{self.path}/slices/run={run}"
        slices.select(self.by).distinct().write.parquet(target)
        if self.spark.read.parquet(target).isEmpty():
            return False
        return self._write(rows, run, "replace")

    def fold(self) -> None:
        """Write the current rows as one run. Files of earlier runs stay for those who still read them."""
        self.create(self.read())

    def query(self, columns: Sequence[str] | None = None) -> str:
        """SQL that reads the table as it is now, whatever is written to it later."""
        log = self._log()
        if not log:
            raise ValueError(f"nothing was written to {self.path} yet")
        kinds = {field.name: field.dataType.simpleString() for field in StructType.fromDDL(log[0]["columns"])}
        names = ", ".join(f"`{name}`" for name in columns or kinds)
        runs, replaced = [entry for entry in log if entry["filled"]], [entry for entry in log if entry["kind"] == "replace"]
        if not runs:
            return f"SELECT {names} FROM (SELECT {', '.join(f'CAST(NULL AS {kind}) AS `{name}`' for name, kind in kinds.items())}) WHERE false"
        # The type of a folder's name is only guessed by the reader.
        typed = ", ".join(f"CAST(`{name}` AS {kind}) AS `{name}`" if name == self.by else f"`{name}`" for name, kind in kinds.items())
        rows = " UNION ALL ".join(f"SELECT {typed}, {entry['version']} AS _version FROM {relation(self.path + '/rows/run=' + entry['run'])}" for entry in runs)
        if not replaced:
            return f"SELECT {names} FROM ({rows})"
        slices = " UNION ALL ".join(f"SELECT `{self.by}` AS _slice, {entry['version']} AS _since FROM {relation(self.path + '/slices/run=' + entry['run'])}"
                                    for entry in replaced)
        return (f"SELECT {names} FROM ({rows}) LEFT JOIN (SELECT _slice, max(_since) AS _since FROM ({slices}) GROUP BY _slice) "
                f"ON `{self.by}` <=> _slice WHERE _version >= coalesce(_since, 0)")

    def read(self) -> DataFrame:
        """The current rows."""
        return self.spark.sql(self.query())

"""Reading operational tables from a relational database over JDBC.

The table is read in parallel ranges of its numeric primary key: one small
query fetches the key's minimum and maximum, then Spark issues one range
query per partition. The driver needs the database's JDBC driver on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Minimum and maximum of a numeric key column (one small query)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def read_operational_table(spark: SparkSession, url: str, table: str, column: str,
                           num_partitions: int = 8,
                           properties: dict[str, str] | None = None) -> DataFrame:
    """The whole table, read in ``num_partitions`` parallel ranges of ``column``.

    Rows outside the bounds (inserted after the bounds query) still land in
    the first or last range, so nothing is missed.
    """
    lo, hi = key_bounds(spark, url, table, column, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=properties or {})

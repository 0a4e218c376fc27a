"""Incremental loading: high-water marks and append-only targets.

The first run loads everything; later runs load only rows whose cursor is
strictly above the target's maximum. The mark is read with one aggregate and
passed on as a literal, so the filter reaches the Parquet scan as a pushed
predicate. An existing but empty target counts as a first run.
"""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: What Spark reports for a folder that is missing or holds no data files.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_table_if_exists(spark: SparkSession, path: str, schema: StructType | None = None,
                         fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() in NOTHING_WRITTEN:
            return None
        raise


def high_water_mark(df: DataFrame | None, cursor: str) -> Any:
    """Greatest cursor value of a table; None when it is missing or empty."""
    if df is None:
        return None
    return df.agg(F.max(cursor).alias("m")).first()["m"]


def typed_literal(value: Any, data_type) -> Column:
    """A literal of the given type; times are built from their text, so no zone applies."""
    if isinstance(value, dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(data_type)
    return F.lit(value).cast(data_type)


def filter_new_rows(df: DataFrame, cursor: str, mark: Any) -> DataFrame:
    """Rows strictly past the mark (all rows when there is no mark)."""
    if mark is None:
        return df
    return df.where(F.col(cursor) > typed_literal(mark, df.schema[cursor].dataType))


def append_incremental(spark: SparkSession, df: DataFrame, target: str, cursor: str,
                       partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Append the rows of ``df`` past the target's high-water mark.

    Returns the appended rows (lazily). A rerun over the same input appends
    nothing; loading in several runs equals loading once as long as each
    extract lands whole.
    """
    existing = read_table_if_exists(spark, target, df.schema)
    mark = high_water_mark(existing, cursor)
    new_rows = filter_new_rows(df, cursor, mark)
    writer = new_rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return new_rows


def row_counts(df: DataFrame, predicate) -> DataFrame:
    """Total and filtered row counts in one scan: columns ``total`` and ``matching``."""
    return df.agg(F.count(F.lit(1)).alias("total"), F.count_if(predicate).alias("matching"))

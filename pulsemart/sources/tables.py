"""Writing warehouse tables: rebuilds, clustered facts, and publishing.

Tables are Parquet folders. A rebuilt table is written to a new folder and
read back, which also cuts the lineage of the plan that produced it, so later
stages (and recomputation after a lost executor) start from stored files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsemart.operators.incremental import read_table_if_exists
from pulsemart.sources.slices import relation


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                sort_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new table at ``path`` and return it read back.

    ``sort_by`` sorts globally before writing (range partitioning), so Parquet
    min/max statistics let later scans skip row groups.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def layer_schema(layer: str | None, default: str = "warehouse") -> str:
    """Folder (schema) name of a layer: the trimmed layer name, or the default when none is given."""
    name = (layer or "").strip()
    return name or default


def materialize_table(df: DataFrame, root: str, layer: str | None, name: str, run_id: str,
                      sort_by: Sequence[str] = ()) -> DataFrame:
    """Rebuild table ``name`` of a layer as a new folder ``<root>/<layer>/<name>/run=<run_id>``."""
    return materialize(df, f"{root}/{layer_schema(layer)}/{name}/run={run_id}", sort_by=sort_by)


def write_clustered(df: DataFrame, path: str, by: str = "event_date",
                    order: Sequence[str] = ()) -> DataFrame:
    """Write a fact partitioned by ``by`` (one folder per value) and read it back.

    Rows are rebalanced on ``by``: adaptive execution gives each folder few,
    large files and splits a day that is too big for one task into several,
    so a busy day never becomes one straggler. Rows are sorted within tasks
    so range scans on ``order`` skip row groups, and queries filtering on
    ``by`` prune whole folders.
    """
    out = df.hint("rebalance", by)
    if order:
        out = out.sortWithinPartitions(by, *order)
    out.write.mode("errorifexists").partitionBy(by).parquet(path)
    return df.sparkSession.read.parquet(path)


# --- publishing --------------------------------------------------------------------------------------
#
# A published table is a query over files that never change. One line of the publication log
# (``<root>/_published``) holds the queries of all tables, so tables that belong together become visible
# together, and a build that fails before that line leaves every table at its old version.

PUBLICATION_SCHEMA = "version bigint, tables map<string,string>"


def _latest(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    log = read_table_if_exists(spark, f"{root}/_published", StructType.fromDDL(PUBLICATION_SCHEMA))
    latest = None if log is None else log.orderBy(F.desc("version")).first()
    return (0, {}) if latest is None else (latest["version"], latest["tables"])


def publish(spark: SparkSession, root: str, tables: dict[str, str]) -> int:
    """Publish ``tables`` (name to SQL query) in one step; other tables stay as they were. Returns the new version."""
    version, before = _latest(spark, root)
    entry = spark.createDataFrame([(version + 1, {**before, **tables})], PUBLICATION_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{root}/_published")
    return version + 1


def stored_at(path: str) -> str:
    """The query to publish for a table that was written to ``path``."""
    return f"SELECT * FROM {relation(path)}"


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The published version of ``name``, or None."""
    query = _latest(spark, root)[1].get(name)
    return None if query is None else spark.sql(query)


def name_published(spark: SparkSession, root: str) -> list[str]:
    """Let every published table answer to its name in SQL, if that has the form ``schema.table``; return these names.

    With a metastore the names last; otherwise each session calls this once. Nothing is built or copied.
    """
    named = {name: query for name, query in _latest(spark, root)[1].items() if "." in name}
    for schema in {name.partition(".")[0] for name in named}:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    for name, query in named.items():
        schema, _, table = name.partition(".")
        spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{table}` AS {query}")
    return sorted(named)

"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` in the shared folder and read again: it outlives lost
    executors and isn't computed twice."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """``node`` and ``label`` for every end of ``links`` (a, b); label is the smallest node
    of the component. Working tables go to folders under ``path``.

    Each step gives a node the smallest label around it, then that label's own label,
    so chains shorten quickly.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct(), f"{path}/ends")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label"))
    labels, step = stored(labels, f"{path}/0"), 0
    while True:
        step += 1
        around = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                  .agg(F.min("label").alias("near")))
        closer = labels.join(around, "node").select("node", F.col("label").alias("before"), F.least("label", "near").alias("label"))
        jump = labels.toDF("label", "further")
        moved = closer.join(jump, "label", "left").select(
            "node", "before", F.least("label", F.coalesce("further", "label")).alias("label"))
        moved = stored(moved, f"{path}/{step}")
        labels = moved.select("node", "label")
        if moved.where("label <> before").isEmpty():
            return labels

"""Change logs derived from nightly copies of an operational table.

Where log replication is not available, consecutive full copies of a table
give its inserts, updates and deletes: a full outer join of each copy with the
one before it on the key. All pairs of copies are diffed in one job, keyed by
(key, later copy), so the work is one shuffle however many copies there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsemart.operators.incremental import append_incremental, read_table_if_exists, typed_literal

#: Attribute columns of the operational users table, in order.
USER_ATTRIBUTES = ["first_name", "last_name", "date_of_birth", "sex", "height", "weight",
                   "blood_type", "race", "origin_country_code", "origin_country_name", "address",
                   "address_country_code", "address_country_name", "last_update"]


def snapshot_changes(snapshots: DataFrame, key: str = "user_id", at: str = "snapshot_at",
                     attributes: Sequence[str] = USER_ATTRIBUTES) -> DataFrame:
    """Inserts, updates and deletes between each copy and the one before it.

    Returns ``key, changed_at, op`` and the attributes of the later copy
    (NULL for deletes). An update is any attribute that differs, NULL equal
    to NULL and text compared exactly; unchanged keys give no row, and all
    keys of the first copy are inserts, so that the log holds every key ever seen.
    """
    instants = snapshots.select(at).distinct()
    order = Window.orderBy(at)
    pairs = instants.select(F.col(at).alias("_later"), F.lag(at).over(order).alias("_earlier"))
    # ``pairs`` has one row per copy (a few per day); joining it is a lookup.
    later = (snapshots.join(F.broadcast(pairs), F.col(at) == F.col("_later"))
             .select(F.col(key).alias("_k"), F.col("_later").alias("_pair"),
                     *[F.col(c).alias(f"n_{c}") for c in attributes]))
    earlier = (snapshots.join(F.broadcast(pairs), F.col(at) == F.col("_earlier"))
               .select(F.col(key).alias("_ko"), F.col("_later").alias("_pair_o"),
                       *[F.col(c).alias(f"o_{c}") for c in attributes]))
    both = later.join(earlier, (F.col("_k") == F.col("_ko")) & (F.col("_pair") == F.col("_pair_o")),
                      "full_outer")
    changed = F.lit(False)
    for c in attributes:
        changed = changed | ~F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}"))
    op = (F.when(F.col("_ko").isNull(), "insert").when(F.col("_k").isNull(), "delete")
          .when(changed, "update"))
    return (both.withColumn("op", op).where(F.col("op").isNotNull())
            .select(F.coalesce("_k", "_ko").alias(key),
                    F.coalesce("_pair", "_pair_o").cast("timestamp_ntz").alias("changed_at"), "op",
                    *[F.when(F.col("op") != "delete", F.col(f"n_{c}")).alias(c) for c in attributes]))


def append_change_log(spark: SparkSession, changes: DataFrame, target: str,
                      cursor: str = "changed_at") -> DataFrame:
    """Append changes newer than the log's latest change time; return the log.

    Every change stays its own row (the log is never collapsed by key), and
    diffing the same pair of copies again appends nothing.
    """
    append_incremental(spark, changes, target, cursor)
    return read_table_if_exists(spark, target, changes.schema)


def differences_from_copies(changes: DataFrame, copies: DataFrame, attributes: Sequence[str] = USER_ATTRIBUTES) -> DataFrame:
    """Users on whose state the change log and a copy of the table disagree, for every copy.

    The log's state is a user's latest change up to the copy; a delete means absent. Each change is filed under
    the first copy that can show it, the latest one of a copy stands for it and for all copies until the user's next
    change, and log and copies then meet on equal keys. Returns snapshot_at, user_id, problem (only_in_log,
    only_in_copy or different) and, for the last, differing_columns.
    """
    instants = sorted(row[0] for row in copies.select("snapshot_at").distinct().collect())  # one for each night
    times = F.array(*(typed_literal(at, "timestamp_ntz") for at in instants)).cast("array<timestamp_ntz>")
    order = F.struct("_cdc_updated_at", "_cdc_position", "_extracted_at", "_raw_id")
    first = F.size(F.filter(times, lambda at: at < F.col("_cdc_updated_at")))
    state = F.struct(F.col("_cdc_deleted_at").isNotNull().alias("deleted"), *attributes)
    latest = (changes.select("user_id", first.alias("copy"), order.alias("order"), state.alias("state")).where(F.col("copy") < len(instants))
              .groupBy("user_id", "copy").agg(F.max_by("state", "order").alias("state")))
    until = F.lead("copy", 1, len(instants)).over(Window.partitionBy("user_id").orderBy("copy"))
    replayed = (latest.withColumn("until", until).where("NOT state.deleted")
                .select("user_id", "state", F.explode(F.sequence(F.col("copy"), F.col("until") - 1)).alias("copy")))
    copied = copies.select("user_id", (F.array_position(times, F.col("snapshot_at").cast("timestamp_ntz")) - 1).cast("int").alias("copy"),
                           F.struct(*attributes).alias("copied"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"state.{name}").eqNullSafe(F.col(f"copied.{name}")), name) for name in attributes)))
    problem = (F.when(F.col("copied").isNull(), "only_in_log").when(F.col("state").isNull(), "only_in_copy")
               .when(F.size(differing) > 0, "different"))
    return (replayed.join(copied, ["user_id", "copy"], "full").withColumn("problem", problem).where("problem IS NOT NULL")
            .select(F.get(times, F.col("copy")).alias("snapshot_at"), "user_id", "problem",
                    F.when(F.col("problem") == "different", differing).alias("differing_columns")))

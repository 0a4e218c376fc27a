"""Temporal operators: type 2 versions from change logs and as-of joins.

A change log holds one row per insert, update and delete of a key. ``scd2``
turns it into validity intervals; ``point_in_time_join`` attaches to each
event the version of its key that was valid at the event's time.

Both are expressed with windows partitioned by the business key and equi-joins
on it, so Spark shuffles once per side by key. The as-of join keeps the
interval test as a residual join condition (hash or sort-merge join, never a
nested loop) and can spread a hot key over several tasks with a
deterministic salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE_POLICIES = ("all_versions", "preceding_version")
BOUNDS = ("closed", "half_open")


def _tiebreak(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """A deterministic order among rows that tie on the main ordering."""
    return F.xxhash64(*[F.col(c) for c in df.columns if c not in exclude])


def split_tombstones(changes: DataFrame, start_col: str = "last_update",
                     deleted_col: str = "deleted_at") -> tuple[DataFrame, DataFrame]:
    """(versions, deletes) of a change log; a row may be neither if both times are NULL."""
    return (changes.where(F.col(start_col).isNotNull()), changes.where(F.col(deleted_col).isNotNull()))


def next_version_start(key: str | Sequence[str], order: str, tiebreak: Sequence[Column] = ()) -> Column:
    """The following change time of the same key, NULL for the latest."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last(), *tiebreak)
    return F.lead(order).over(w)


def scd2(changes: DataFrame, key: str, start_col: str = "last_update",
         deleted_col: str = "deleted_at", delete_policy: str = "all_versions",
         order_cols: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """Validity intervals from a change log; adds ``start_date`` and ``end_date``.

    Live rows (``start_col`` set) become versions; tombstones
    (``deleted_col`` set) end them. Every live row is a version, even one that
    changes nothing.

    ``delete_policy``:

    * ``"all_versions"``: a delete closes every version of its key. Each
      version is joined to every tombstone of its key (one output row per
      pair, or one row if the key has none) and the delete time wins over the
      next version's start. Updated-then-deleted keys get overlapping
      versions, and a re-insert after a delete ends at that delete.
    * ``"preceding_version"``: a delete closes only the version current at
      that moment. Live rows and tombstones are ordered together by their
      change time, and each live row ends at the next row's time, so versions
      never overlap and a re-insert starts a new open version.

    Rows that tie on the change time keep a deterministic order (``order_cols``
    then a hash of the row), so a recomputed task gives the same answer.
    """
    if delete_policy not in DELETE_POLICIES:
        raise ValueError(f"delete_policy must be one of {DELETE_POLICIES}")
    tie = [F.col(c) for c in order_cols if c in changes.columns] + [_tiebreak(changes)]

    if delete_policy == "preceding_version":
        t = F.coalesce(F.col(deleted_col), F.col(start_col))
        w = Window.partitionBy(key).orderBy(t.asc_nulls_last(), F.col(deleted_col).isNotNull(), *tie)
        return (changes
                .withColumn("end_date", F.lead(t).over(w))
                .where(F.col(start_col).isNotNull())
                .withColumn("start_date", F.col(start_col)))

    live, tombstones = split_tombstones(changes, start_col, deleted_col)
    live = live.withColumn("_next_start", next_version_start(key, start_col, tie))
    deletes = tombstones.select(F.col(key), F.col(deleted_col).alias("_delete_at"))
    return (live.join(deletes, on=key, how="left")
            .withColumn("start_date", F.col(start_col))
            .withColumn("end_date", F.coalesce(F.col("_delete_at"), F.col("_next_start")))
            .drop("_next_start", "_delete_at"))


def covers(time: Column, start: Column, end: Column, bounds: str = "closed") -> Column:
    """True when ``time`` lies in the version interval ``[start, end]``.

    ``bounds="closed"`` includes both ends, so an event at a change instant
    matches both versions; ``"half_open"`` excludes the end.
    """
    if bounds not in BOUNDS:
        raise ValueError(f"bounds must be one of {BOUNDS}")
    upper = time <= end if bounds == "closed" else time < end
    return (start <= time) & upper


def point_in_time_join(events: DataFrame, versions: DataFrame, *, event_key: str,
                       version_key: str, time_col: str, start_col: str, end_col: str,
                       bounds: str = "closed", how: str = "inner",
                       salt_buckets: int = 1, broadcast_versions: bool = False) -> DataFrame:
    """Attach to each event every version of its key valid at its time.

    ``versions`` must already carry a closed ``end_col`` (see
    ``close_open_end``); its columns are added to the output. ``how`` is
    ``"inner"`` (unmatched events vanish), ``"left"`` (kept with NULL
    version columns), or ``"left_semi"`` / ``"left_anti"`` (events with / without
    a valid version, event columns only).

    ``salt_buckets > 1`` splits every key over that many join tasks: each
    event gets a salt from a hash of its own columns (deterministic, so a
    retried task sees the same split) and each version is repeated once per
    salt. A key holding a large share of the events then no longer lands in
    one task; the version side grows by the salt factor only.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("how must be 'inner', 'left', 'left_semi' or 'left_anti'")
    cond = covers(events[time_col], versions[start_col], versions[end_col], bounds)
    if salt_buckets > 1:
        events = events.withColumn(
            "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in events.columns]), F.lit(salt_buckets)).cast("int"))
        versions = versions.withColumn("_vsalt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        cond = (events[event_key] == versions[version_key]) & (events["_salt"] == versions["_vsalt"]) & \
            covers(events[time_col], versions[start_col], versions[end_col], bounds)
    else:
        cond = (events[event_key] == versions[version_key]) & cond
    right = F.broadcast(versions) if broadcast_versions else versions
    out = events.join(right, on=cond, how=how)
    if salt_buckets > 1:
        out = out.drop("_salt", "_vsalt") if how not in ("left_semi", "left_anti") else out.drop("_salt")
    return out


def valid_at(versions: DataFrame, at: str, start_col: str = "start_date",
             end_col: str = "end_date") -> DataFrame:
    """Versions valid at one instant: ``start <= at`` and (open or ``at < end``)."""
    t = F.lit(at).cast("timestamp_ntz")
    return versions.where((F.col(start_col) <= t) & (F.col(end_col).isNull() | (t < F.col(end_col))))

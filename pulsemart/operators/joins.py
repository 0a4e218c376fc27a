"""Join helpers: broadcast only what is proven small, and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Check that ``df`` has at most ``max_rows`` rows before broadcasting it.

    The check reads at most ``max_rows + 1`` rows. Returns the frame and
    whether it may be broadcast; beyond the bound the caller's join falls back
    to Spark's own choice (a shuffled join, or a broadcast chosen by adaptive
    execution from runtime sizes).
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return df, small


def lookup_join(df: DataFrame, lookup: DataFrame, on, how: str = "inner",
                max_rows: int = 1_000_000) -> DataFrame:
    """Equi-join to a reference list, broadcast when its size check passes."""
    lookup, small = broadcast_if_small(lookup, max_rows)
    return df.join(F.broadcast(lookup) if small else lookup, on=on, how=how)


def salted_join(big: DataFrame, small: DataFrame, on: str, how: str = "inner",
                buckets: int = 8, salt_by: list[str] | None = None) -> DataFrame:
    """Equi-join that spreads every key of ``big`` over ``buckets`` tasks.

    Each row of ``big`` gets a salt from a hash of ``salt_by`` (default all
    of its columns; deterministic, so a retried task sees the same split);
    each row of ``small`` is repeated once per salt. A key holding a large
    share of ``big`` then no longer lands in a single task. Hash only columns
    the query needs anyway, so the salt does not keep unused columns alive.
    """
    if buckets <= 1:
        return big.join(small, on, how)
    salt_cols = salt_by or big.columns
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]),
                                            F.lit(buckets)).cast("int"))
    spread = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted.join(spread, [on, "_salt"], how).drop("_salt")

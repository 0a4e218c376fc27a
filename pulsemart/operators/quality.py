"""Data-quality checks as DataFrame operators, and a fused report.

A check describes what a violation is. Three forms:

* a **row check** is a predicate marking violating rows; all row checks of a
  table are counted with ``count_if`` in a single aggregate over one scan;
* a **frame check** returns its violations as a DataFrame (duplicates,
  orphans, order breaks, calendar gaps) and is counted on its own;
* a **schema check** compares column names and reads no rows.

A predicate that evaluates to NULL is not a violation. ``quality_report``
returns one row per check with its failure count, so only counts reach the
driver.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.functions.columns import parse_integer, shift_years
from pulsemart.operators.calendar import date_spine


@dataclass(frozen=True)
class Check:
    """One declared assertion on a table."""

    name: str
    #: Aggregate expression giving the failure count (row checks, row counts).
    aggregate: Callable[[], Column] | None = None
    #: Violations as a DataFrame, counted by rows.
    violations: Callable[[DataFrame], DataFrame] | None = None
    #: Failure count from the column names alone.
    schema: Callable[[Sequence[str]], int] | None = None
    #: When set, failures are the sum of this column of ``violations`` instead of its rows.
    weight: str | None = None
    #: Value check: (value per row, NULL to skip; count above which a value fails).
    #: Failures are the distinct values held by more rows than that count.
    values: tuple[Callable[[], Column], int] | None = None


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fails(pred: Callable[[], Column]) -> Callable[[], Column]:
    return lambda: F.count_if(F.coalesce(pred(), F.lit(False)))


# --- row checks ---------------------------------------------------------------------------------

def row_check(name: str, violation: Callable[[], Column]) -> Check:
    """A check failing on every row where ``violation()`` is true."""
    return Check(name, aggregate=_fails(violation))


def not_null(col: str, name: str | None = None) -> Check:
    return row_check(name or f"{col}_not_null", lambda: F.col(col).isNull())


def between(value: Callable[[], Column] | str, lo, hi, name: str, strict: bool = False,
            where: Callable[[], Column] | None = None) -> Check:
    """Value outside ``[lo, hi]`` (or ``(lo, hi)`` when strict); NULL passes."""
    def violation() -> Column:
        v = _c(value) if isinstance(value, str) else value()
        inside = (v > lo) & (v < hi) if strict else (v >= lo) & (v <= hi)
        bad = v.isNotNull() & ~inside
        return bad & where() if where is not None else bad
    return row_check(name, violation)


def integer_text_between(col: str, lo: int, hi: int, name: str) -> Check:
    """Integer value of a text column outside ``[lo, hi]``; non-integers pass."""
    return between(lambda: parse_integer(col), lo, hi, name)


def number_text_between(col: str, lo: float, hi: float, name: str) -> Check:
    """Numeric value of a text column outside ``[lo, hi]``; non-numbers pass."""
    return between(lambda: F.col(col).try_cast("double"), lo, hi, name)


def matches_regex(text: Callable[[], Column], pattern: str, name: str) -> Check:
    """Text lacking an (unanchored) match of ``pattern``; NULL passes."""
    return row_check(name, lambda: ~text().rlike(pattern))


def matches_like(col: str, pattern: str, name: str) -> Check:
    """Text not matching a SQL LIKE pattern over its whole length; NULL passes."""
    return row_check(name, lambda: ~F.col(col).rlike(like_regex(pattern)))


def like_regex(pattern: str) -> str:
    """A regular expression for the texts that a LIKE pattern matches.

    Its wildcards try the shortest text first. LIKE's own try the longest, which takes several times as
    long on a pattern with many of them.
    """
    wild = {"%": ".*?", "_": "."}
    parts = re.findall(r"\\.|[^\\]", pattern, re.DOTALL)
    return r"(?s)\A" + "".join(wild.get(part) or re.escape(part[-1]) for part in parts) + r"\z"


def length_equals(col: str, n: int, name: str) -> Check:
    return row_check(name, lambda: F.length(col) != n)


def pair_greater(a: str, b: str, name: str, or_equal: bool = False) -> Check:
    """Column ``a`` not above ``b`` (rows with a NULL side pass)."""
    return row_check(name, lambda: ~(F.col(a) >= F.col(b) if or_equal else F.col(a) > F.col(b)))


def no_ingest_errors(col: str = "_ingest_meta", name: str = "no_ingest_errors") -> Check:
    """Envelope set and not exactly an empty error list."""
    def violation() -> Column:
        m = F.col(col)
        clean = m["errors"].isNotNull() & (F.size(m["errors"]) == 0)
        return m.isNotNull() & ~clean
    return row_check(name, violation)


def date_offset(col: str, base: str, name: str, days: int = 0, years: int = 0) -> Check:
    """Date column not equal to its base date shifted by the offset."""
    return row_check(name, lambda: F.col(col) != expected_offset(F.col(base), days, years))


def expected_offset(base: Column, days: int = 0, years: int = 0) -> Column:
    """A date shifted by days or whole years (29 February becomes 28 February)."""
    d = base.cast("date")
    if years:
        d = shift_years(d, years)
    return F.date_add(d, days) if days else d


def row_count(n: int, name: str = "row_count") -> Check:
    """1 when the table does not have exactly ``n`` rows."""
    return Check(name, aggregate=lambda: (F.count(F.lit(1)) != n).cast("long"))


# --- frame checks ---------------------------------------------------------------------------------

def duplicate_values(df: DataFrame, key: Column) -> DataFrame:
    """Distinct non-NULL values held by two or more rows, with their count."""
    return (df.select(key.alias("value")).where(F.col("value").isNotNull())
            .groupBy("value").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))


def joined_text(*cols: str) -> Column:
    """Parts joined by ``-`` as text, NULL parts skipped."""
    return F.concat_ws("-", *[F.col(c).cast("string") for c in cols])


def unique(*cols: str, name: str | None = None) -> Check:
    """Values (or joined texts of several columns) held by two or more rows."""
    key = (lambda: F.col(cols[0])) if len(cols) == 1 else (lambda: joined_text(*cols))
    return Check(name or f"{'_'.join(cols)}_unique", values=(key, 1))


def unaccepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with row counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows")))


def accepted_values(col: str, values: Sequence, name: str | None = None) -> Check:
    """Distinct non-NULL values outside the accepted list."""
    accepted = list(values)
    return Check(name or f"{col}_accepted",
                 values=(lambda: F.when(~F.col(col).isin(accepted), F.col(col)), 0))


def orphans(df: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL ``col`` has no row in ``parent`` with that ``field``."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return (df.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_parent_key"), "left_anti"))


def orphan_counts(df: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL values of ``col`` missing from ``parent.field``, with their row counts.

    Rows are counted per value before the join (a partial aggregation), so a
    value held by a large share of rows costs one row per task in the join.
    """
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return counts.join(keys, F.col("value") == F.col("_parent_key"), "left_anti")


def relationship(col: str, parent: DataFrame, field: str, name: str | None = None) -> Check:
    return Check(name or f"{col}_exists", violations=lambda df: orphan_counts(df, col, parent, field),
                 weight="rows")


def not_increasing(df: DataFrame, col: str, group: Sequence[str],
                   where: Column | None = None) -> DataFrame:
    """Rows whose value is not strictly above the previous one in its group's order."""
    src = df.where(where) if where is not None else df
    w = Window.partitionBy(*group).orderBy(col)
    return (src.withColumn("_prev", F.lag(col).over(w))
            .where(F.col("_prev").isNotNull() & (F.col(col) <= F.col("_prev"))).drop("_prev"))


def increasing(col: str, group: Sequence[str], name: str | None = None,
               non_null_only: bool = False) -> Check:
    return Check(name or f"{col}_increasing",
                 violations=lambda df: not_increasing(
                     df, col, group, F.col(col).isNotNull() if non_null_only else None))


def scd_breaks(df: DataFrame, key: str, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Versions whose end differs from the start of the key's next version.

    A NULL end on a non-final version is not caught, as in a plain ``<>``.
    """
    w = Window.partitionBy(key).orderBy(start)
    return (df.withColumn("next_start_date", F.lead(start).over(w))
            .where(F.col(end).isNotNull() & F.col("next_start_date").isNotNull()
                   & (F.col(end) != F.col("next_start_date"))))


def scd_continuity(key: str, start: str = "start_date", end: str = "end_date",
                   name: str = "scd_continuity") -> Check:
    return Check(name, violations=lambda df: scd_breaks(df, key, start, end))


def missing_days(df: DataFrame, col: str, start: str, end_inclusive: str) -> DataFrame:
    """Days of ``[start, end_inclusive]`` with no row whose ``col`` equals them."""
    last = (dt.date.fromisoformat(end_inclusive) + dt.timedelta(days=1)).isoformat()
    spine = date_spine(df.sparkSession, start, last, "missing_day")
    present = df.select(F.col(col).cast("date").alias("_d")).distinct()
    return spine.join(present, F.col("missing_day") == F.col("_d"), "left_anti")


def date_coverage(col: str, start: str, end_inclusive: str, name: str = "date_coverage") -> Check:
    return Check(name, violations=lambda df: missing_days(df, col, start, end_inclusive))


def mapping_mismatches(df: DataFrame, code: str, name_col: str, lookup: DataFrame,
                       lookup_code: str = "alpha2", lookup_name: str = "name") -> DataFrame:
    """Rows whose name differs from the lookup's name for their (known) code."""
    ref = lookup.select(F.col(lookup_code).alias("_code"), F.col(lookup_name).alias("correct_name"))
    return (df.join(F.broadcast(ref), F.col(code) == F.col("_code"), "inner")
            .where(F.col(name_col).isNotNull() & (F.col(name_col) != F.col("correct_name"))))


def lookup_mapping(code: str, name_col: str, lookup: DataFrame, name: str) -> Check:
    return Check(name, violations=lambda df: mapping_mismatches(df, code, name_col, lookup))


# --- schema checks --------------------------------------------------------------------------------

def column_problems(actual: Sequence[str], declared: Sequence[str],
                    exact: bool = True) -> list[tuple[str, str]]:
    """(lower-case name, 'missing' | 'extra') pairs, ignoring case and order."""
    have = {c.lower() for c in actual}
    want = {c.lower() for c in declared}
    out = [(c, "missing") for c in sorted(want - have)]
    if exact:
        out += [(c, "extra") for c in sorted(have - want)]
    return out


def columns_match(declared: Sequence[str], name: str = "columns_match") -> Check:
    return Check(name, schema=lambda cols: int(bool(column_problems(cols, declared))))


def columns_contain(required: Sequence[str], name: str = "columns_contain") -> Check:
    return Check(name, schema=lambda cols: int(bool(column_problems(cols, required, exact=False))))


# --- reports ----------------------------------------------------------------------------------------

def quality_report(df: DataFrame, checks: Sequence[Check], table: str | None = None) -> DataFrame:
    """One row per check: ``check_name`` and ``failures`` (plus ``table_name`` if given).

    Row checks are fused into one aggregate over a single scan; each frame
    check is one more aggregation; schema checks read nothing.
    """
    spark = df.sparkSession
    parts: list[DataFrame] = []
    fused = [c for c in checks if c.aggregate is not None]
    if fused:
        aggs = [c.aggregate().cast("long").alias(f"_q{i}") for i, c in enumerate(fused)]
        pairs = [F.struct(F.lit(c.name).alias("check_name"), F.col(f"_q{i}").alias("failures"))
                 for i, c in enumerate(fused)]
        parts.append(df.agg(*aggs).select(F.explode(F.array(*pairs)).alias("_r")).select("_r.*"))
    valued = [c for c in checks if c.values is not None]
    if valued:
        parts.append(_value_checks(df, valued))
    for c in checks:
        if c.violations is not None:
            total = F.count(F.lit(1)) if c.weight is None else F.coalesce(F.sum(c.weight), F.lit(0))
            parts.append(c.violations(df).agg(total.cast("long").alias("failures"))
                         .select(F.lit(c.name).alias("check_name"), "failures"))
    static = [(c.name, int(c.schema(df.columns))) for c in checks if c.schema is not None]
    if static:
        parts.append(spark.createDataFrame(static, "check_name string, failures bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if table is not None:
        out = out.select(F.lit(table).alias("table_name"), "check_name", "failures")
    return out


def _value_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """All value checks of a table in one shuffle.

    Every row emits one (check, value) pair per check, pairs are counted with
    a partial aggregation, and each check counts its failing values.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("_i"), c.values[0]().cast("string").alias("_v"))
                      for i, c in enumerate(checks)])
    counted = (df.select(F.explode(pairs).alias("_p")).select("_p._i", "_p._v")
               .where(F.col("_v").isNotNull())
               .groupBy("_i", "_v").agg(F.count(F.lit(1)).alias("_n")))
    totals = counted.agg(*[F.count_if((F.col("_i") == i) & (F.col("_n") > c.values[1])).alias(f"_c{i}")
                           for i, c in enumerate(checks)])
    rows = [F.struct(F.lit(c.name).alias("check_name"), F.col(f"_c{i}").cast("long").alias("failures"))
            for i, c in enumerate(checks)]
    return totals.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def freshness(df: DataFrame, time_col: str, now: str, max_lag_seconds: int) -> DataFrame:
    """One row: newest value, whole seconds from it to ``now``, and whether that is too long."""
    now_ts = F.lit(now).cast("timestamp_ntz")
    newest = F.max(time_col)
    lag = F.timestamp_diff("SECOND", newest, now_ts)
    return df.agg(newest.alias("newest"), lag.cast("bigint").alias("lag_seconds"),
                  F.coalesce(lag > max_lag_seconds, F.lit(True)).alias("stale"))


def row_reconciliation(raw: DataFrame, staged: DataFrame,
                       excluded: Column) -> DataFrame:
    """One row (expected, actual) when raw minus excluded rows differs from staged rows."""
    expected = F.count(F.lit(1)) - F.count_if(F.coalesce(excluded, F.lit(False)))
    exp = raw.agg(expected.alias("expected"), F.lit(None).cast("long").alias("actual"))
    act = staged.agg(F.lit(None).cast("long").alias("expected"), F.count(F.lit(1)).alias("actual"))
    return (exp.unionByName(act).agg(F.max("expected").alias("expected"), F.max("actual").alias("actual"))
            .where(F.col("expected") != F.col("actual")))

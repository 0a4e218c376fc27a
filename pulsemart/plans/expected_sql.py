"""Expected results of the warehouse queries as SQL, for checking them on another engine.

Each ``sql/<query>.sql`` file states one query's result in plain SQL (DuckDB
dialect) over the raw tables registered as views under their own names. The
shared layers (staged tables, dimensions, fact, star view) live in
``sql/warehouse_layers.sql`` and are prepended as common table expressions;
a query file that starts with a comma adds common table expressions of its own,
and one that starts with ``WITH`` stands alone.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("pulsemart.plans") / "sql"


def available() -> list[str]:
    """Names of the queries that have expected-result SQL."""
    return sorted(p.name[:-4] for p in _SQL.iterdir()
                  if p.name.endswith(".sql") and p.name != "warehouse_layers.sql")


def expected_sql(name: str) -> str:
    """Self-contained SQL for query ``name``."""
    layers = (_SQL / "warehouse_layers.sql").read_text()
    body = (_SQL / f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("WITH "):
        return body
    return f"WITH {layers}\n{body}"

"""Helpers that spell out reference SQL for the queries, for checking them.

The text targets DuckDB with every input table registered as a view under its
own name.  `dedup` writes the least-row-per-key rule as a window: one row per
key, the least by the listed columns ascending with NULL last.
"""

from __future__ import annotations

from crashlens.schema import ALL_TABLES


def dedup(table: str, where: str | None = None, keys: tuple[str, ...] | None = None,
          order: list[str] | None = None) -> str:
    t = ALL_TABLES[table]
    keys = keys or t.key
    order = order or [c for c in t.names if c not in keys]
    filt = f" WHERE {where}" if where else ""
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} "
        f"ORDER BY {', '.join(c + ' ASC NULLS LAST' for c in order)}) AS _rn FROM {table}{filt}) "
        f"WHERE _rn = 1)"
    )


def top(measure: str, label: str) -> str:
    """Tie-free rank: measure descending, then label ascending, NULL last in both."""
    return f"CAST(row_number() OVER (ORDER BY {measure} DESC NULLS LAST, {label} ASC NULLS LAST) AS INTEGER)"

"""Plain DuckDB SQL stating what some queries return, used to test the Spark plans.

Each ``<query>.sql`` file holds one statement over the landing and catalogue tables, registered
as views under their own names. Files that start with a ``Continues`` comment extend a shared
prelude with their final select: the record prelude in ``landing_records.sql``, or that followed
by the compact verdicts in ``compact_verdicts.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDES = {
    "-- Continues the record prelude": ["landing_records"],
    "-- Continues the compact verdict prelude": ["landing_records", "compact_verdicts"],
}
_PARTS = {part for parts in _PRELUDES.values() for part in parts}


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _PARTS)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    for marker, parts in _PRELUDES.items():
        if body.startswith(marker):
            return "".join((_HERE / f"{part}.sql").read_text() for part in parts) + body
    return body

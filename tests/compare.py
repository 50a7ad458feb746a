"""Compare a Spark result with the rows of a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from pyspark.sql import DataFrame

from pixledger.sources.tables import SCHEMAS

def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def differences(df: DataFrame, sql: str, tables_dir: str, limit: int = 5) -> list[str]:
    """Human-readable differences between the Spark result and the statement's rows."""
    cols, expected = duckdb_rows(sql, tables_dir)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} vs sql {cols}")
    got = normalised(tuple(r) for r in df.collect())
    want = normalised(expected)
    if got != want:
        gs, ws = set(got), set(want)
        problems.append(f"rows differ: spark {len(got)} vs sql {len(want)}")
        for row in sorted(gs - ws, key=_key)[:limit]:
            problems.append(f"  only spark: {row}")
        for row in sorted(ws - gs, key=_key)[:limit]:
            problems.append(f"  only sql:   {row}")
    return problems

"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

from ledgersync.schemas import TABLES


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", str(Decimal(v).normalize()))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("s", v)


def rows_of(values) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=repr)


def diff(spark_rows, duck_rows, limit: int = 5) -> str | None:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark {len(a)} rows, reference {len(b)} rows\n only spark: {only_a}\n only reference: {only_b}"

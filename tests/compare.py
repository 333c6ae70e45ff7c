"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, decimal.Decimal):
        return _norm_value(float(v), digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm_value(v.item(), digits)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm_value(v, digits) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, con, sql: str, ordered: bool = False, digits: int = 6) -> None:
    cols, expected = duck_rows(con, sql)
    actual = spark_rows(df)
    assert [c.upper() for c in df.columns] == [c.upper() for c in cols], (df.columns, cols)
    if ordered:
        norm_a = [tuple(_norm_value(v, digits) for v in r) for r in actual]
        norm_e = [tuple(_norm_value(v, digits) for v in r) for r in expected]
        assert norm_a == norm_e
        return
    a, e = normalise(actual, digits), normalise(expected, digits)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"

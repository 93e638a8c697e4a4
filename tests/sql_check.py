"""Compare a Spark result with the DuckDB SQL that states it."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from tests.conftest import TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.read_parquet(path).create_view(name)
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.000000001")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql):
    columns = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description]
    assert df.columns == columns, (df.columns, columns)
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]

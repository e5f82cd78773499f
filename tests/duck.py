"""Run reference SQL over a folder of tables with DuckDB and compare rows."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    return v


def run_sql(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same_rows(df, folder, sql):
    rows = df.collect()
    cols, expected = run_sql(folder, sql)
    assert df.columns == cols
    got = Counter(tuple(norm(r[c]) for c in df.columns) for r in rows)
    want = Counter(tuple(norm(x) for x in r) for r in expected)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])

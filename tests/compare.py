"""Order-insensitive comparison of a Spark result with a DuckDB query."""

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (2, f"{f:.6g}" if abs(f) < 1e15 else f"{f:.9e}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (4, tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return (5, bytes(v).hex())
    return (6, str(v))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, base_dir: str, sql: str, ordered: bool = False):
    cols, expected = duck(base_dir, sql)
    got = rows_of(df)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    a = [tuple(_norm(v) for v in r) for r in got]
    b = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        a, b = sorted(a), sorted(b)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"\nspark:  {x}\nduckdb: {y}"

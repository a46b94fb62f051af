"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((0, 0, "") if v is None else
                 ((1, round(float(v), 6), "") if isinstance(v, (int, float)) and not isinstance(v, bool)
                  else (2, 0, str(v))) for v in row)


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9):
    cols, expected = rows_of_duck(con, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    assert len(got) == len(expected), (len(got), len(expected))
    got_s = sorted(got, key=_sort_key)
    exp_s = sorted(expected, key=_sort_key)
    for g, e in zip(got_s, exp_s):
        assert len(g) == len(e)
        assert all(_close(x, y, rel) for x, y in zip(g, e)), (g, e)

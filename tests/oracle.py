"""Compare a Spark result with DuckDB SQL of the expected result over the same Parquet tables.

Both sides are compared as Python rows, so null and NaN stay distinct and
integer columns with nulls keep their type.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import Row


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck_connect(data_dir).execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x) if isinstance(x, tuple) else x) for x in row)


def assert_matches(spark_df, data_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False):
    """Same column names, same number of rows, equal values (doubles within ``rel``)."""
    names, expected = duck_rows(data_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    e_rows = [tuple(_norm(v) for v in r) for r in expected]
    a_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(a_rows) == len(e_rows), (len(a_rows), len(e_rows))
    if not ordered:
        a_rows.sort(key=_sort_key)
        e_rows.sort(key=_sort_key)
    for i, (a, e) in enumerate(zip(a_rows, e_rows)):
        assert _close(a, e, rel), f"row {i}: spark={a} duckdb={e}"

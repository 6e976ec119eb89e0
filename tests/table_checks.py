"""Folders of test tables, and comparison of Spark results with DuckDB SQL."""

import datetime as dt
import decimal
import math
import os

import duckdb

from loanbook.sources.tables import SCHEMAS, table_path

DATA = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(DATA, sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", None)
        return ("n", v)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if v is None:
        return ("z", None)
    if hasattr(v, "tolist"):
        return ("l", repr(v.tolist()))
    return ("s", v)


def _same(a, b, rel=1e-9, abs_tol=1e-6):
    if a[0] == "n" and b[0] == "n" and a[1] is not None and b[1] is not None:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "z" and b[0] == "n" and b[1] is None:
        return True
    if b[0] == "z" and a[0] == "n" and a[1] is None:
        return True
    return a == b


def rows_of(records):
    return sorted(
        (tuple(_norm(v) for v in r) for r in records),
        key=lambda t: tuple((k, "" if x is None else str(x)) for k, x in t),
    )


def assert_same_rows(spark_df, con, sql, columns=None):
    """The Spark result equals the SQL result as a multiset of rows."""
    cols = columns or spark_df.columns
    got = rows_of([tuple(r[c] for c in cols) for r in spark_df.collect()])
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == list(cols), f"columns differ: {names} vs {cols}"
    want = rows_of(res.fetchall())
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), f"first difference: spark {g} vs sql {w}"

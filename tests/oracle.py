"""Compare Spark results with DuckDB statements over the same Parquet tables."""

import datetime
from collections import Counter
import math
import os

import duckdb

TABLES = ["pos_lines", "landing_files", "shops", "products", "receipt_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in duck(data_dir).sql(sql).fetchall()]


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)


def assert_matches(df, data_dir: str, sql: str, ordered: bool = False, float_tol: float | None = None):
    got = rows_of(df)
    want = duck_rows(data_dir, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if float_tol is not None:
        g = sorted(got, key=_key)
        w = sorted(want, key=_key)
        for x, y in zip(g, w):
            for u, v in zip(x, y):
                if isinstance(u, float) or isinstance(v, float):
                    assert (u is None and v is None) or abs(u - v) <= float_tol * max(1.0, abs(v)), (x, y)
                else:
                    assert u == v, (x, y)
        return
    if ordered:
        assert got == want
    else:
        g, w = Counter(got), Counter(want)
        if g != w:
            missing = list((w - g).elements())[:5]
            extra = list((g - w).elements())[:5]
            raise AssertionError(f"missing {missing} extra {extra}")

"""Order-insensitive comparison of a Spark result with a DuckDB query.

Floating-point values are compared with a relative tolerance: two engines sum
in different orders and use different variance algorithms.
"""

from __future__ import annotations

import datetime
import math

from pyspark.sql import DataFrame

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = "nan" if math.isnan(x) else f"{x:.6g}"
        out.append((x is None, str(type(x)), str(x)))
    return tuple(out)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isnan(a) or math.isnan(float(b)):
            return math.isnan(a) and math.isnan(float(b))
        return math.isclose(a, float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_sort_key)


def first_difference(got: list[tuple], expected: list[tuple]):
    """None when the row lists match, else a (got, expected) pair to report."""
    if len(got) != len(expected):
        return (len(got), len(expected))
    for g, e in zip(got, expected):
        if not _same(g, e):
            return (g, e)
    return None


def assert_matches(df: DataFrame, con, sql: str) -> None:
    names, expected = duck_rows(con, sql)
    assert df.columns == names, (df.columns, names)
    diff = first_difference(rows_of(df), expected)
    assert diff is None, diff

"""Comparing result sets as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    if value is pd.NaT:
        return None
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def spark_rows(df, columns):
    return rows_of(tuple(r[c] for c in columns) for r in df.collect())


def duckdb_rows(con, sql, columns):
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    missing = set(columns) - set(names)
    assert not missing, f"oracle lacks columns {missing}"
    index = [names.index(c) for c in columns]
    return rows_of(tuple(rec[i] for i in index) for rec in cursor.fetchall())


def assert_same_rows(got: Counter, want: Counter):
    only_got = got - want
    only_want = want - got
    assert not only_got and not only_want, (
        f"{sum(only_got.values())} rows only in the job, e.g. {list(only_got)[:3]}; "
        f"{sum(only_want.values())} rows only in the oracle, e.g. {list(only_want)[:3]}"
    )

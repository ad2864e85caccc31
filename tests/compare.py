"""Compare a Spark result with an expected result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")  # digits, not places: sums in another order differ in the last digits of any size
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.0001"))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, bool):
        return bool(v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(left: list[tuple], right: list[tuple], label: str = "") -> None:
    ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    if ls != rs:
        lset, rset = set(ls), set(rs)
        only_l = [r for r in ls if r not in rset][:5]
        only_r = [r for r in rs if r not in lset][:5]
        raise AssertionError(f"{label}: {len(ls)} vs {len(rs)} rows; only spark: {only_l}; "
                             f"only expected: {only_r}")

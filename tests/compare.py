"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import Row


def norm(v, digits: int = 9):
    if isinstance(v, Row):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows) -> Counter:
    return Counter(norm(tuple(r)) for r in rows)


def assert_same(spark_df, duck_con, sql: str, digits: int = 9) -> None:
    got = multiset(spark_df.collect())
    want = multiset(duck_con.execute(sql).fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")

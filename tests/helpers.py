"""Result comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, ordered_prefix: int | None = None):
    """Multiset equality; optionally also check that the first ``ordered_prefix``
    columns appear in the same order (the sort key)."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    ca, ce = Counter(actual), Counter(expected)
    if ca != ce:
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        raise AssertionError(f"rows differ; missing {missing}; unexpected {extra}")
    if ordered_prefix:
        ka = [r[:ordered_prefix] for r in actual]
        ke = [r[:ordered_prefix] for r in expected]
        assert ka == ke, "order differs"


def assert_sorted_by(rows, key, reverse=False):
    """Rows are in ``key`` order (NULL handling left to ``key``)."""
    keys = [key(r) for r in rows]
    assert keys == sorted(keys, reverse=reverse), "rows not in the stated order"

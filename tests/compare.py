"""Order-insensitive comparison of result rows from two engines."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(got, want, context: str = "") -> None:
    a, b = as_multiset(got), as_multiset(want)
    if a != b:
        only_got = list((a - b).items())[:5]
        only_want = list((b - a).items())[:5]
        raise AssertionError(f"{context}: rows differ; only in job: {only_got}; only in SQL: {only_want}")

"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value.normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    got, want = rows_of(spark_rows), rows_of(duck_rows)
    if got == want:
        return
    extra = list((got - want).elements())[:5]
    missing = list((want - got).elements())[:5]
    raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected;\n"
                         f"unexpected {extra}\nmissing {missing}")

"""Comparing result sets as multisets, with a tolerance for floating point."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def dict_rows(dicts, columns):
    return [tuple(_norm(d[c]) for c in columns) for d in dicts]


def assert_same_rows(actual, expected, what=""):
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = [str(x)[:600] for x in list((e - a).elements())[:3]]
        extra = [str(x)[:600] for x in list((a - e).elements())[:3]]
        raise AssertionError(f"{what}: {len(actual)} rows vs {len(expected)} expected\nmissing {missing}\nextra {extra}")

"""Small helpers for building inputs and comparing results in tests."""

from __future__ import annotations

import datetime as dt
import math

RAW_SCHEMA = "shard string, rec_key bigint, value string, corpus string, delivered_at timestamp"
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def raw_records(spark, values, corpus="eng", shard="eng-1gram-000001"):
    """Raw record rows for the given values, one per value, in order."""
    rows = [(shard, i, v, corpus, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return round(v, 5)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def as_rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def close(a, b, tol):
    return math.isclose(a, b, rel_tol=0, abs_tol=tol)

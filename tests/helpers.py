"""Comparison helpers shared by the tests."""

import math
import os

import pytest


def normalise(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if hasattr(value, "asDict"):
        return tuple((k, normalise(v)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, normalise(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_multiset(rows):
    return sorted((normalise(tuple(r)) for r in rows), key=repr)


def rows_of(df):
    return as_multiset(df.collect())


def sql_rows(con, sql):
    result = con.execute(sql)
    return [d[0] for d in result.description], as_multiset(result.fetchall())


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    """A table folder under TEST_DATA_DIR: sf0.001, sf0.01, sf0.1 or odd."""
    path = os.path.join(data_dir(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables in {path}")
    return path

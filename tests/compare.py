"""Comparison helpers: reference SQL over DuckDB views, and row comparison with tolerance."""

import datetime as dt
import math
import os

import duckdb

def table_root(name: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


TABLES = ["app_events", "late_app_events", "score_requests", "signal_tiers", "vocabulary"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def plain(v):
    """A value as both sides give it: instants in UTC, lists as tuples, no undefined numbers."""
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    return v


def split_floats(row):
    """The row without its floats, and these in order; NULLs keep their place."""
    floats = []

    def rest(v):
        if isinstance(v, float):
            floats.append(v)
            return "float"
        return tuple(rest(x) for x in v) if isinstance(v, tuple) else v

    return repr(rest(plain(row))), floats


def assert_same_rows(spark_rows, duck_rows, rel_tol: float = 1e-8):
    """Rows match by everything but their floats, and then one by one within the tolerance.

    Rows alike in all else are paired in the order of their floats.
    """
    a, b = (sorted(split_floats(tuple(r)) for r in rows) for rows in (spark_rows, duck_rows))
    assert len(a) == len(b), f"{len(a)} and {len(b)} rows"
    for (left, xs), (right, ys) in zip(a, b):
        same = left == right and all(math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-12) for x, y in zip(xs, ys))
        assert same, f"only spark: {left} {xs}; only reference: {right} {ys}"

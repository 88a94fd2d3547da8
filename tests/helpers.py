"""Test helpers: table folders, DuckDB runs of the reference SQL, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["doc_lines", "doc_manifest", "stored_counts", "doc_topics", "vocab_lists", "prefix_requests"]


def data_dir(name: str) -> str:
    """A folder of test tables, e.g. 'sf0.01' or 'odd', under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits):
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items())) if not all(
            isinstance(k, str) and k in ("term", "cnt", "doc") for k in v) else tuple(
            (k, _norm(x, digits)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def normalise(rows, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, tables_dir: str, sql: str, digits: int = 9) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    left, right = normalise(s_rows, digits), normalise(d_rows, digits)
    assert len(left) == len(right), (len(left), len(right))
    if left != right:
        diff = [(a, b) for a, b in zip(left, right) if a != b][:3]
        raise AssertionError(f"rows differ, first: {diff}")

"""The test tables, a SQL oracle over them, and row comparison.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import decimal
import math
import os

import duckdb

from martstar.sources.tables import RAW_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_set(name: str) -> str:
    return os.path.join(data_root(), name)


def oracle(folder: str, sql: str, tables=RAW_TABLES):
    """Run ``sql`` in DuckDB over the Parquet tables of ``folder``; rows as tuples."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v.quantize(decimal.Decimal("0.01")) else v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, expected_cols, expected_rows, ordered: bool = False, rel: float = 1e-9):
    """Compare a Spark result with oracle rows: columns, count and values."""
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == list(expected_cols), (spark_df.columns, expected_cols)
    assert len(got) == len(expected_rows), (len(got), len(expected_rows))
    g = [tuple(_norm(v) for v in r) for r in got]
    e = [tuple(_norm(v) for v in r) for r in expected_rows]
    if not ordered:
        g = sorted(g, key=_key)
        e = sorted(e, key=_key)
    for a, b in zip(g, e):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)

"""Compare a Spark result with DuckDB over the same Parquet tables."""

import datetime
import decimal
import math
import os

import duckdb

from hexagone.sources.tables import OTHER_TABLES, SOURCE_TABLES


def duckdb_rows(source_dir, sql):
    con = duckdb.connect()
    for name in SOURCE_TABLES + OTHER_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def as_bag(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=_key)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return float(a) == float(b)
    return a == b


def assert_same(spark_df, source_dir, sql, ordered=False):
    cols, expected = duckdb_rows(source_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        g = [tuple(normalize(v) for v in r) for r in got]
        e = [tuple(normalize(v) for v in r) for r in expected]
    else:
        g, e = as_bag(got), as_bag(expected)
    assert len(g) == len(e), f"{len(g)} rows from Spark, {len(e)} from DuckDB"
    for rg, re_ in zip(g, e):
        assert all(close(x, y) for x, y in zip(rg, re_)), f"\nspark : {rg}\nduckdb: {re_}"

"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def canonical(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, data_dir: str, sql: str):
    cols, expected = duck(data_dir, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    g, e = canonical(got), canonical(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    bad = [(a, b) for a, b in zip(g, e) if a != b]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"

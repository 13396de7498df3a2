"""Run reference SQL in DuckDB over a delivery folder and compare with Spark."""

from __future__ import annotations

import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False) -> list[tuple]:
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = normalise(spark_rows(spark_df))
    want = normalise(expected)
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
    return got

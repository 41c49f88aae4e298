"""Compare a Spark result with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

from locuslake.schema import TABLE_SCHEMAS


def duckdb_rows(tables_dir: str, sql: str, extra: dict | None = None):
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, df in (extra or {}).items():
        con.register(name, df)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat()
    return v


def as_multiset(rows, digits: int = 11) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 11, extra: dict | None = None):
    cols, expected = duckdb_rows(tables_dir, sql, extra)
    assert set(cols) <= set(spark_df.columns), f"columns differ: spark {spark_df.columns} sql {cols}"
    got_rows = [tuple(r) for r in spark_df.select(*cols).collect()]
    got, exp = as_multiset(got_rows, digits), as_multiset(expected, digits)
    if got != exp:
        extra_rows = list((got - exp).elements())[:5]
        missing_rows = list((exp - got).elements())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(exp.values())} expected\n"
            f"unexpected: {extra_rows}\nmissing: {missing_rows}"
        )
    return sum(got.values())

"""Compare a Spark result with expected-result SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["ngram_records", "yearly_bigrams", "stopword_lines", "stage_lines", "documents"]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return value
        return round(value, digits) + 0.0
    return value


def same_rows(spark_rows: list, oracle_rows: list[tuple], digits: int = 6) -> tuple[bool, str]:
    """Multiset equality with floats rounded to ``digits`` decimals."""
    left = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    right = Counter(tuple(_norm(v, digits) for v in r) for r in oracle_rows)
    if left == right:
        return True, ""
    only_left = list((left - right).items())[:5]
    only_right = list((right - left).items())[:5]
    return False, f"spark-only {sum((left - right).values())}: {only_left}\noracle-only {sum((right - left).values())}: {only_right}"


def compare(df, sql: str, folder: str, digits: int = 6) -> tuple[bool, str]:
    cols, oracle = duckdb_rows(sql, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    return same_rows([tuple(r) for r in df.collect()], oracle, digits)

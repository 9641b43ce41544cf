"""Comparison of Spark results with DuckDB results of the same SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("inst_info", "sig_info", "sig_info_v1", "expression_l3", "expression_l5", "gene_info", "pert_info", "drug_info")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    """A hashable, float-tolerant form of a value (NaN equals NaN)."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 4)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def rows_of_spark(df) -> Counter:
    return Counter(norm(tuple(r)) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(norm(tuple(r)) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {only_a}\nsql-only {only_b}"

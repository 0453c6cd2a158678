"""Helpers that compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("studies", "sites", "subjects", "visits", "lab_results", "protocol_deviations")
OPEN_COLUMNS = ("ingested_at_utc",)


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def sql_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def compare(df, con, sql, ignore=OPEN_COLUMNS):
    """Return a description of the differences (empty when the results agree)."""
    columns = [c for c in df.columns if c not in ignore]
    names = con.sql(sql).columns
    problems = []
    missing = [c for c in columns if c not in names]
    extra = [c for c in names if c not in columns and c not in ignore]
    if missing or extra:
        return [f"columns differ: spark-only {missing}, sql-only {extra}"]
    a = Counter(spark_rows(df, columns))
    b = Counter(sql_rows(con, sql, columns))
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        problems.append(
            f"rows differ: spark {sum(a.values())} vs sql {sum(b.values())}; "
            f"spark-only {only_a}; sql-only {only_b}"
        )
    return problems

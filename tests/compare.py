"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

import datetime
import posixpath

import duckdb
from pyspark.sql import Row

TABLES = ["friend_lines", "profile_lines", "pair_requests", "target_lists"]


def normalize(value):
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df):
    return sorted((normalize(r) for r in df.collect()), key=repr)


def rows_of_duckdb(sql, tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{posixpath.join(tables_dir, t + '.parquet')}')")
    return sorted((normalize(r) for r in con.execute(sql).fetchall()), key=repr)

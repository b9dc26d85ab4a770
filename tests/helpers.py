"""Shared test helpers: small hand-built tables, DuckDB views, row normalisation."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb

from lendlake.sources.tables import SCHEMAS


def write_tables(spark, folder: str, **rows) -> str:
    """Write every library table under `folder`, with the given rows (dicts) and the rest empty."""
    for name, ddl in SCHEMAS.items():
        data = rows.get(name, [])
        df = spark.createDataFrame([tuple(r.get(f) for f in _fields(spark, ddl)) for r in data], ddl)
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def _fields(spark, ddl: str) -> list[str]:
    return [f.name for f in spark.createDataFrame([], ddl).schema.fields]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of `folder` as a view under its name."""
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        v = list(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((norm(tuple(r)) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=_key)

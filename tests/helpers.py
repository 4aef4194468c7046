"""Shared helpers: DuckDB cross-check runs and order-insensitive comparison."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

SOURCE_TABLES = (
    "df_aluno_24",
    "df_aluno_25",
    "df_municipio_24",
    "df_municipio_25",
    "df_estado_24",
    "df_estado_25",
    "df_item_24",
    "df_item_25",
    "eventos_streaming_origem",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


def sql_rows(con, sql, columns):
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)


def assert_same(df, con, sql, drop=()):
    cols = [c for c in df.columns if c not in drop]
    got, want = rows_of(df, cols), sql_rows(con, sql, cols)
    if got != want:
        got_set, want_set = set(got), set(want)
        extra = [r for r in got if r not in want_set][:3]
        missing = [r for r in want if r not in got_set][:3]
        raise AssertionError(f"{len(got)} rows, expected {len(want)}; only in result: {extra}; only expected: {missing}")

"""Run a job and its expected DuckDB query over one folder and compare the rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

INPUT_TABLES = ("fe_log_lines", "booking_blobs", "hotel_properties", "travel_offices")


def duck(folder: str):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def rows_of_sql(con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def rows_of_df(df, cols):
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())

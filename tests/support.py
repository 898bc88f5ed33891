"""Helpers for comparing DataFrames with reference rows or reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["election_years", "regions", "parties", "summaries", "links", "result_pages", "results"]


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, name + '.parquet')}')")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 9)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return norm(v.tolist())
    return v


def rows_of_pandas(pdf: pd.DataFrame, ordered: bool = False):
    rows = [tuple(norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]
    return rows if ordered else sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def rows_of(df, ordered: bool = False):
    return rows_of_pandas(df.toPandas(), ordered)


def sql_rows(con, sql: str, ordered: bool = False):
    pdf = con.execute(sql).fetchdf()
    return list(pdf.columns), rows_of_pandas(pdf, ordered)


def multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))

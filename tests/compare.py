"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["ballot_sheets", "station_feed", "census_sheets", "labour_cube", "crime_facts",
          "candidate_parties", "party_blocs"]


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def assert_same_rows(columns_a, rows_a, columns_b, rows_b, tol: float = 1e-6):
    assert list(columns_a) == list(columns_b), (columns_a, columns_b)
    a = sorted((tuple(_norm(v) for v in r) for r in rows_a), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in rows_b), key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} rows"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (ra, rb)
            else:
                assert x == y, (ra, rb)

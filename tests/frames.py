"""Compare Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from ledgerspark.schemas import FEEDS
from ledgerspark.sources.feeds import feed_path


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((c is None, "" if c is None else (round(c, 4) if isinstance(c, float) else str(c))) for c in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_cell(v) for v in r) for r in rows), key=_key)


def duckdb_rows(feeds_dir: str, sql: str, fact: str | None = None) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a statement over the raw feeds and, if given, the Parquet folder ``fact``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{feed_path(feeds_dir, feed)}')")
    if fact:
        con.execute(f"CREATE VIEW fact AS SELECT * FROM read_parquet('{fact}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def assert_same_bag(actual, expected, rel: float = 1e-9) -> None:
    a, e = normalize(actual), normalize(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"{ra} != {re_}"
            else:
                assert x == y, f"{ra} != {re_}"

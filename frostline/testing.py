"""Comparison helpers: a Spark result against a SQL statement of the expected rows, run by DuckDB.

Used by the test suite; kept in the package so any user of a job can check a
change against its statement the same way.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pandas as pd

# Tables such a statement may read, registered as DuckDB views.
TABLE_NAMES = [
    "inventory_consolidated", "document_hdr", "document_dtl", "inventory_transaction", "customerinfo",
    "facilityinfo", "cfg_customer_settings", "location_staging", "location_master", "program_events",
    "landing_files", "flash_files", "documents",
]


def duckdb_views(base_dir: str):
    """A DuckDB connection with every available table of ``base_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), digits)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def rows_of_duckdb(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in res.fetchall()]


def compare_rows(left, right, digits: int = 6):
    """Return a list of differences between two bags of rows (empty when equal)."""
    a = sorted((tuple(_norm(v, digits) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in right), key=_key)
    if a == b:
        return []
    diffs = [f"row counts {len(a)} vs {len(b)}"] if len(a) != len(b) else []
    sa, sb = set(a), set(b)
    diffs += [f"only left: {r}" for r in list(sa - sb)[:5]]
    diffs += [f"only right: {r}" for r in list(sb - sa)[:5]]
    return diffs or ["same rows, different multiplicities"]


def check_against_sql(df, con, sql, columns=None, digits: int = 6):
    cols = columns or df.columns
    return compare_rows(rows_of_spark(df, cols), rows_of_duckdb(con, sql, cols), digits)

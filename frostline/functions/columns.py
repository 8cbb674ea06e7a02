"""Small column helpers used across the KPI and table jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer code written for a missing customer and for site-total rows.
NO_CUSTOMER = "-"


def nz(col: str | Column) -> Column:
    """Null counts as zero (keeps the column's type)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0))


def event_date(col: str = "actual_rcpt_ship_date") -> Column:
    """Calendar day of a zone-less event timestamp."""
    return F.to_date(F.col(col))


def customer_or_dash(col: str = "customer_id") -> Column:
    return F.coalesce(F.col(col), F.lit(NO_CUSTOMER))


def whole_number(col: Column) -> Column:
    """Round a decimal half away from zero to a bigint."""
    return F.round(col, 0).cast("bigint")


def dec(col: Column, precision: int = 28, scale: int = 4) -> Column:
    return col.cast(f"decimal({precision},{scale})")

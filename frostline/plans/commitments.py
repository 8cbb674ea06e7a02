"""Fixed commitment workbooks: route them by name and append the newest one to the commitments table.

Workbooks are rows of (path, modification_time, content).  Routing is a
column computed from the name; the newest workbook is a ``max`` over
(modification_time, path); its first sheet is read in Python (one workbook per
task row) and everything after that — header mapping, typing, audit stamps —
is Spark.  The table stays wide, one column per month.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions import workbooks
from frostline.operators.frames import conform_schema, stamp_audit
from frostline.sources.tables import Tables

# Workbook header (matched lower-cased) and the commitments table column it fills.
COLUMN_MAPPING = [
    ("reference-tab name", "REFERENCE_TAB_NAME"),
    ("bob naming convention reference", "BOB_NAMING_CONVENTION_REFERENCE"),
    ("contract", "CONTRACT"),
    ("customer", "CUSTOMER"),
    ("hierarchy", "HIERARCHY"),
    ("parenth1", "PARENTH1"),
    ("site", "SITE"),
    ("commitment type", "COMMITMENT_TYPE"),
    ("contract start", "CONTRACT_START"),
    ("contract end", "CONTRACT_END"),
    ("summary year", "SUMMARY_YEAR"),
    ("1", "COL_1"),
    ("jan 2022", "JAN_2022"), ("feb 2022", "FEB_2022"), ("mar 2022", "MAR_2022"), ("apr 2022", "APR_2022"),
    ("may 2022", "MAY_2022"), ("jun 2022", "JUN_2022"), ("jul 2022", "JUL_2022"), ("aug 2022", "AUG_2022"),
    ("sep 2022", "SEP_2022"), ("oct 2022", "OCT_2022"), ("nov 2022", "NOV_2022"), ("dec 2022", "DEC_2022"),
    ("average 2022", "AVERAGE_2022"),
    ("jan 2023", "JAN_2023"), ("feb 2023", "FEB_2023"), ("mar 2023", "MAR_2023"), ("apr 2023", "APR_2023"),
    ("may 2023", "MAY_2023"), ("jun 2023", "JUN_2023"), ("jul 2023", "JUL_2023"), ("aug 2023", "AUG_2023"),
    ("sep 2023", "SEP_2023"), ("oct 2023", "OCT_2023"), ("nov 2023", "NOV_2023"), ("dec 2023", "DEC_2023"),
    ("average 2023", "AVERAGE_2023"),
]
TEXT_COLUMNS = ["REFERENCE_TAB_NAME", "BOB_NAMING_CONVENTION_REFERENCE", "CONTRACT", "CUSTOMER", "HIERARCHY",
                "PARENTH1", "SITE", "COMMITMENT_TYPE", "SUMMARY_YEAR"]
TIME_COLUMNS = ["CONTRACT_START", "CONTRACT_END"]
# Rows above the header line in the workbooks.
HEADER_SKIP_ROWS = 4
ROUTED_ROOT = "fixed_commitments/Raw_files/"
SKIP_MARKERS = ["loaded/", "Raw_files/"]
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Audit stamp of the job over stored tables, so that reruns agree; appends are stamped with the current time.
AS_OF = dt.datetime(2026, 12, 2)


def table_schema() -> str:
    types = []
    for _, col in COLUMN_MAPPING:
        t = "string" if col in TEXT_COLUMNS else "timestamp_ntz" if col in TIME_COLUMNS else "double"
        types.append(f"{col} {t}")
    return ", ".join(types)


def _route() -> tuple[Column, Column]:
    """(status, target) of a workbook from its ``path``."""
    name = F.element_at(F.split("path", "/"), -1)
    parts = F.split(name, "-")
    skip = F.lit(False)
    for marker in SKIP_MARKERS:
        skip = skip | F.col("path").contains(marker)
    well = name.endswith(".xlsx") & name.contains(".") & (F.size(parts) == 3)
    month_year = F.trim(F.regexp_replace(F.get(parts, 0), r"\s+", " "))
    year = F.regexp_extract(month_year, r"^(.*) [^ ]*$", 1)
    month = F.regexp_extract(month_year, r" ([^ ]*)$", 1)
    description = F.replace(F.trim(F.regexp_replace(F.get(parts, 2), r"\.[^.]*$", "")), F.lit(" "), F.lit("_"))
    target = F.concat_ws("/", F.lit(ROUTED_ROOT.rstrip("/")), year, month, F.get(parts, 1), description, name)
    status = (F.when(skip, F.lit("already_routed")).when(~well | (year == ""), F.lit("bad_name"))
              .otherwise(F.lit("routed")))
    return status, F.when(status == "routed", target)


def route_workbooks(files: DataFrame) -> DataFrame:
    """Routed folder of each workbook named '<year> <month>-<day>-<description>.xlsx'.

    The target is ``fixed_commitments/Raw_files/<year>/<month>/<day>/<description>/<name>``
    with whitespace collapsed and spaces in the description turned into '_'.
    Files already under a routed or loaded folder, and names of another shape,
    are left where they are.
    """
    status, target = _route()
    return files.select("path", status.alias("status"), target.alias("target"))


def latest_workbook(files: DataFrame) -> DataFrame:
    """The most recently modified workbook (ties by the greatest path).

    The single winning path is broadcast (one row) and matched against the
    files, so workbook contents are never shuffled.
    """
    best = files.agg(F.max(F.struct("modification_time", "path")).alias("b")).select(
        F.col("b.path").alias("_best"))
    return files.join(F.broadcast(best), F.col("path") == F.col("_best")).drop("_best")


def _sheet_rows(skip: int):
    def run(batches):
        for pdf in batches:
            out = {"path": [], "row_no": [], "headers": [], "cells": []}
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = workbooks.first_sheet_rows(bytes(content))
                if len(rows) <= skip:
                    continue
                header = [("" if h is None else str(h)).strip() for h in rows[skip]]
                for i, row in enumerate(rows[skip + 1:], start=1):
                    if all(v is None or v == "" for v in row):
                        continue
                    out["path"].append(path)
                    out["row_no"].append(i)
                    out["headers"].append(header)
                    out["cells"].append([None if v is None else str(v) for v in row] + [None] * (len(header) -
                                                                                            len(row)))
            yield pd.DataFrame(out)
    return run


def workbook_cells(files: DataFrame, skip_rows: int = HEADER_SKIP_ROWS) -> DataFrame:
    """One row per data line of each workbook's first sheet: header names and cell texts."""
    return files.select("path", "content").mapInPandas(
        _sheet_rows(skip_rows), "path string, row_no bigint, headers array<string>, cells array<string>")


def _pick(header: str) -> Column:
    lowered = F.transform("headers", lambda h: F.lower(h))
    pos = F.array_position(lowered, F.lit(header))
    return F.when(pos > 0, F.element_at("cells", pos.cast("int")))


def commitment_rows(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejects) with the 38 table columns, headers matched case-insensitively."""
    wide = cells.select(*[_pick(h).alias(c) for h, c in COLUMN_MAPPING])
    return conform_schema(wide, table_schema(), {c: TIMESTAMP_FORMAT for c in TIME_COLUMNS})


def loadable_workbooks(files: DataFrame) -> DataFrame:
    """Workbooks that are or would be in the routed area; badly named ones are never loaded."""
    status, _ = _route()
    return files.where(status.isin("routed", "already_routed"))


def load_newest_commitments(files: DataFrame, as_of) -> DataFrame:
    """Rows of the newest loadable workbook, typed, with both audit stamps ``as_of``, ready to append."""
    rows, _ = commitment_rows(workbook_cells(latest_workbook(loadable_workbooks(files))))
    return stamp_audit(rows, as_of, created="AU_CREATED_DATE", updated="AU_UPDATED_DATE")


def append_commitments(files: DataFrame, table_path: str, as_of=None) -> None:
    clock = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    load_newest_commitments(files, clock).write.mode("append").parquet(table_path)


# ----------------------------------------------------------------------------
# Jobs over a folder of tables.

def route_workbooks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_workbooks(Tables(spark, base_dir).commitment_files)


def commitments_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows that the newest workbook adds to the commitments table."""
    return load_newest_commitments(Tables(spark, base_dir).commitment_files, AS_OF)

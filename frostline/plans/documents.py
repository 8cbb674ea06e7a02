"""Data-quality jobs over order/receipt headers, their lines and stock movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions.columns import nz
from frostline.sources.tables import SITE, Tables

ORDER = "ORDER"


def header_line_reconcile(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    """Header and line row counts per (site, document id) seen on either side.

    Both sides are reduced to counts per key before they meet, and they meet
    through a union and one aggregate instead of a full outer join.
    """
    heads = hdr.select(*SITE, F.col("internal_id").alias("document_id"),
                       F.lit(1).alias("h"), F.lit(0).alias("l"))
    lines = dtl.select(*SITE, F.col("hdr_internal_id").alias("document_id"),
                       F.lit(0).alias("h"), F.lit(1).alias("l"))
    return heads.unionByName(lines).groupBy(*SITE, "document_id").agg(
        F.sum("h").cast("bigint").alias("n_header_rows"), F.sum("l").cast("bigint").alias("n_line_rows"))


def _header_match(dtl: DataFrame, hdr: DataFrame, how: str) -> DataFrame:
    heads = hdr.select(*SITE, F.col("internal_id").alias("hdr_internal_id"), "document_type")
    return dtl.join(heads, [*SITE, "hdr_internal_id", "document_type"], how)


def lines_without_header(dtl: DataFrame, hdr: DataFrame) -> DataFrame:
    """Line rows whose (site, document, type) header never arrived; repeats kept."""
    return _header_match(dtl, hdr, "left_anti").select(*SITE, "hdr_internal_id", "internal_id", "document_type")


def orders_with_cuts(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    """Order header rows with at least one cut line (each header row once)."""
    cut = dtl.where(F.col("cut_units") > 0).select(
        *SITE, F.col("hdr_internal_id").alias("internal_id"), "document_type")
    return (hdr.where(F.col("document_type") == ORDER)
            .join(cut, [*SITE, "internal_id", "document_type"], "left_semi")
            .select(*SITE, "internal_id", "status", "day_of_ship_rcv"))


def line_cut_average(dtl: DataFrame) -> DataFrame:
    """Every ORDER line row with the mean cut (null as 0) over all rows of its (site, line)."""
    line = Window.partitionBy(*SITE, "internal_id")
    return dtl.where(F.col("document_type") == ORDER).select(
        *SITE, "hdr_internal_id", "internal_id", "cut_units",
        F.avg(nz("cut_units")).over(line).cast("decimal(38,6)").alias("line_avg_cut"))


HEADER_COLUMNS = ["source_system_code", "facility_id", "internal_id", "document_type", "status", "day_of_ship_rcv",
                  "create_date", "actual_rcpt_ship_date", "customer_id"]


def distinct_document_headers(hdr: DataFrame) -> DataFrame:
    """One row per distinct header content with the number of copies received."""
    return hdr.groupBy(*HEADER_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def adjustment_units_by_document(tx: DataFrame) -> DataFrame:
    """Per adjustment document: sorted non-null units, their sum and the row count."""
    return tx.groupBy(*SITE, "hdr_internal_id").agg(
        F.sort_array(F.collect_list("units")).alias("units_list"),
        F.sum(nz("units")).cast("decimal(28,4)").alias("total_units"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# ----------------------------------------------------------------------------
# Jobs over a folder of tables.

def header_line_reconcile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return header_line_reconcile(t.document_hdr, t.document_dtl)


def lines_without_header_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return lines_without_header(t.document_dtl, t.document_hdr)


def orders_with_cuts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return orders_with_cuts(t.document_hdr, t.document_dtl)


def line_cut_average_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_cut_average(Tables(spark, base_dir).document_dtl)


def distinct_document_headers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_document_headers(Tables(spark, base_dir).document_hdr)


def adjustment_units_by_document_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjustment_units_by_document(Tables(spark, base_dir).inventory_transaction)


# ----------------------------------------------------------------------------
# What the jobs return, stated in SQL (DuckDB dialect, tables as views under their names).

HEADER_LINE_RECONCILE_SQL = """
WITH h AS (SELECT source_system_code, facility_id, internal_id AS document_id, COUNT(*) AS n
           FROM document_hdr GROUP BY ALL),
l AS (SELECT source_system_code, facility_id, hdr_internal_id AS document_id, COUNT(*) AS n
      FROM document_dtl GROUP BY ALL)
SELECT COALESCE(h.source_system_code, l.source_system_code) AS source_system_code,
       COALESCE(h.facility_id, l.facility_id) AS facility_id,
       COALESCE(h.document_id, l.document_id) AS document_id,
       COALESCE(h.n, 0) AS n_header_rows, COALESCE(l.n, 0) AS n_line_rows
FROM h FULL OUTER JOIN l
  ON h.source_system_code = l.source_system_code AND h.facility_id = l.facility_id
 AND h.document_id = l.document_id
"""

LINES_WITHOUT_HEADER_SQL = """
SELECT d.source_system_code, d.facility_id, d.hdr_internal_id, d.internal_id, d.document_type
FROM document_dtl d
WHERE NOT EXISTS (SELECT 1 FROM document_hdr h
                  WHERE h.source_system_code = d.source_system_code AND h.facility_id = d.facility_id
                    AND h.internal_id = d.hdr_internal_id AND h.document_type = d.document_type)
"""

ORDERS_WITH_CUTS_SQL = """
SELECT h.source_system_code, h.facility_id, h.internal_id, h.status, h.day_of_ship_rcv
FROM document_hdr h
WHERE h.document_type = 'ORDER'
  AND EXISTS (SELECT 1 FROM document_dtl d
              WHERE d.source_system_code = h.source_system_code AND d.facility_id = h.facility_id
                AND d.hdr_internal_id = h.internal_id AND d.document_type = h.document_type
                AND d.cut_units > 0)
"""

LINE_CUT_AVERAGE_SQL = """
SELECT source_system_code, facility_id, hdr_internal_id, internal_id, cut_units,
       CAST(AVG(COALESCE(cut_units, 0)) OVER (PARTITION BY source_system_code, facility_id, internal_id)
            AS DECIMAL(38, 6)) AS line_avg_cut
FROM document_dtl WHERE document_type = 'ORDER'
"""

DISTINCT_DOCUMENT_HEADERS_SQL = """
SELECT source_system_code, facility_id, internal_id, document_type, status, day_of_ship_rcv, create_date,
       actual_rcpt_ship_date, customer_id, COUNT(*) AS n_copies
FROM document_hdr GROUP BY ALL
"""

ADJUSTMENT_UNITS_BY_DOCUMENT_SQL = """
SELECT source_system_code, facility_id, hdr_internal_id,
       COALESCE(list_sort(list(units) FILTER (WHERE units IS NOT NULL)), []) AS units_list,
       SUM(COALESCE(units, 0)) AS total_units, COUNT(*) AS n_rows
FROM inventory_transaction GROUP BY ALL
"""

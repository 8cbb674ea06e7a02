"""Profiles, rankings and coverage checks over the inventory facts, plus a text word count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions.columns import event_date, nz
from frostline.operators.joins import bounded_broadcast, dimension
from frostline.sources.tables import SITE, Tables


def inventory_measure_profile(ic: DataFrame) -> DataFrame:
    """Row count and the distribution of units per ref_type."""
    units = F.col("units").cast("double")
    return ic.groupBy("ref_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("units").alias("n_units"),
        F.avg(units).alias("mean_units"),
        F.stddev_samp(units).alias("stddev_units"),
        F.min(units).alias("min_units"),
        F.max(units).alias("max_units"),
    )


def fact_extremes(ic: DataFrame) -> DataFrame:
    """One-row whole-table extremes: rows, event and load date range, least and greatest item."""
    return ic.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("actual_rcpt_ship_date").alias("min_actual"),
        F.max("actual_rcpt_ship_date").alias("max_actual"),
        F.min("report_date").alias("min_report_date"),
        F.max("report_date").alias("max_report_date"),
        F.min("item_id").alias("min_item"),
        F.max("item_id").alias("max_item"),
    )


def item_stock_rank(ic: DataFrame) -> DataFrame:
    """Items ranked by stored units within each event day and site."""
    stock = (
        ic.where((F.col("ref_type") == "STORAGE") & F.col("actual_rcpt_ship_date").isNotNull()
                 & F.col("item_id").isNotNull())
        .groupBy(event_date().alias("report_date"), *SITE, "item_id")
        .agg(F.sum(nz("units")).cast("decimal(28,4)").alias("units"))
    )
    by_units = Window.partitionBy("report_date", *SITE).orderBy(F.col("units").desc())
    by_position = Window.partitionBy("report_date", *SITE).orderBy(F.col("units").desc(), F.col("item_id").asc())
    return stock.select(
        "report_date", *SITE, "item_id", "units",
        F.rank().over(by_units).alias("rnk"),
        F.dense_rank().over(by_units).alias("dense_rnk"),
        F.row_number().over(by_position).alias("pos"),
    )


def top_customers_outbound(ic: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers shipping the most units per site (ties by customer id).

    The per-site limit lets Spark keep only the top rows of each partition
    before the window shuffle (window group limit).
    """
    shipped = (ic.where((F.col("ref_type") == "ORDER") & F.col("customer_id").isNotNull())
               .groupBy(*SITE, "customer_id").agg(F.sum(nz("units")).cast("decimal(28,4)").alias("out_units")))
    order = Window.partitionBy(*SITE).orderBy(F.col("out_units").desc(), F.col("customer_id").asc())
    return (shipped.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= n)
            .select(*SITE, "pos", "customer_id", "out_units"))


def late_fact_report(ic: DataFrame, lookback_days: int = 1) -> DataFrame:
    """Per load day and site: facts, facts loaded more than ``lookback_days`` after the event, worst lag."""
    lag = F.datediff(F.col("report_date"), event_date())
    return (ic.where(F.col("actual_rcpt_ship_date").isNotNull())
            .select("report_date", *SITE, lag.alias("lag_days"))
            .groupBy("report_date", *SITE)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("lag_days") > lookback_days, 1)).alias("n_late"),
                 F.max("lag_days").cast("int").alias("max_lag_days")))


def site_customer_lookup_gaps(ic: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers present in the facts but absent from the customer dimension, per site.

    Facts are reduced to one row per (site, customer) first, so the anti join
    only sees distinct customers.
    """
    seen = (ic.where(F.col("customer_id").isNotNull())
            .groupBy(*SITE, "customer_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min(event_date()).alias("first_date"),
                 F.max(event_date()).alias("last_date")))
    known = bounded_broadcast(dimension(customers, [*SITE, "customer_id"], []))
    return seen.join(known, [*SITE, "customer_id"], "left_anti")


def word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each word: lines split at CR/LF, words at every single space.

    Case and punctuation are kept, and the empty word between two adjacent
    spaces counts.  Counting is partially aggregated per task before the shuffle,
    so very common words do not pile up in one task.
    """
    lines = docs.where(F.col(text_col).isNotNull()).select(
        F.explode(F.split(F.col(text_col), r"\r\n|\n|\r", -1)).alias("line"))
    words = lines.select(F.explode(F.split(F.col("line"), " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


# ----------------------------------------------------------------------------
# Jobs over a folder of tables.

def inventory_measure_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory_measure_profile(Tables(spark, base_dir).inventory_consolidated)


def fact_extremes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fact_extremes(Tables(spark, base_dir).inventory_consolidated)


def item_stock_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_stock_rank(Tables(spark, base_dir).inventory_consolidated)


def top_customers_outbound_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customers_outbound(Tables(spark, base_dir).inventory_consolidated)


def late_fact_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_fact_report(Tables(spark, base_dir).inventory_consolidated)


def site_customer_lookup_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return site_customer_lookup_gaps(t.inventory_consolidated, t.customerinfo)


def word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count(Tables(spark, base_dir).documents)


# ----------------------------------------------------------------------------
# What the jobs return, stated in SQL (DuckDB dialect, tables as views under their names).

INVENTORY_MEASURE_PROFILE_SQL = """
SELECT ref_type, COUNT(*) AS n_rows, COUNT(units) AS n_units, AVG(CAST(units AS DOUBLE)) AS mean_units,
       STDDEV_SAMP(CAST(units AS DOUBLE)) AS stddev_units, MIN(CAST(units AS DOUBLE)) AS min_units,
       MAX(CAST(units AS DOUBLE)) AS max_units
FROM inventory_consolidated GROUP BY ref_type
"""

FACT_EXTREMES_SQL = """
SELECT COUNT(*) AS n_rows, MIN(actual_rcpt_ship_date) AS min_actual, MAX(actual_rcpt_ship_date) AS max_actual,
       MIN(report_date) AS min_report_date, MAX(report_date) AS max_report_date,
       MIN(item_id) AS min_item, MAX(item_id) AS max_item
FROM inventory_consolidated
"""

ITEM_STOCK_RANK_SQL = """
WITH s AS (
    SELECT CAST(actual_rcpt_ship_date AS DATE) AS report_date, source_system_code, facility_id, item_id,
           SUM(COALESCE(units, 0)) AS units
    FROM inventory_consolidated
    WHERE ref_type = 'STORAGE' AND actual_rcpt_ship_date IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL)
SELECT *, CAST(RANK() OVER w AS INTEGER) AS rnk, CAST(DENSE_RANK() OVER w AS INTEGER) AS dense_rnk,
       CAST(ROW_NUMBER() OVER (PARTITION BY report_date, source_system_code, facility_id
                               ORDER BY units DESC, item_id ASC) AS INTEGER) AS pos
FROM s
WINDOW w AS (PARTITION BY report_date, source_system_code, facility_id ORDER BY units DESC)
"""

TOP_CUSTOMERS_OUTBOUND_SQL = """
WITH s AS (
    SELECT source_system_code, facility_id, customer_id, SUM(COALESCE(units, 0)) AS out_units
    FROM inventory_consolidated WHERE ref_type = 'ORDER' AND customer_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY source_system_code, facility_id
                                   ORDER BY out_units DESC, customer_id ASC) AS pos FROM s)
SELECT source_system_code, facility_id, CAST(pos AS INTEGER) AS pos, customer_id, out_units FROM r WHERE pos <= 5
"""

LATE_FACT_REPORT_SQL = """
SELECT report_date, source_system_code, facility_id, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE report_date - CAST(actual_rcpt_ship_date AS DATE) > 1) AS n_late,
       CAST(MAX(report_date - CAST(actual_rcpt_ship_date AS DATE)) AS INTEGER) AS max_lag_days
FROM inventory_consolidated WHERE actual_rcpt_ship_date IS NOT NULL GROUP BY ALL
"""

SITE_CUSTOMER_LOOKUP_GAPS_SQL = """
SELECT i.source_system_code, i.facility_id, i.customer_id, COUNT(*) AS n_rows,
       MIN(CAST(i.actual_rcpt_ship_date AS DATE)) AS first_date,
       MAX(CAST(i.actual_rcpt_ship_date AS DATE)) AS last_date
FROM inventory_consolidated i
WHERE i.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customerinfo c WHERE c.source_system_code = i.source_system_code
                  AND c.facility_id = i.facility_id AND c.customer_id = i.customer_id)
GROUP BY ALL
"""

WORD_COUNT_SQL = """
WITH l AS (SELECT unnest(string_split_regex(text, '\\r\\n|\\n|\\r')) AS line FROM documents WHERE text IS NOT NULL)
SELECT word, COUNT(*) AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM l) GROUP BY word
"""

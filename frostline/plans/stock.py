"""Stock over time: distinct items over any span of days, and counts checked against movements."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions.columns import dec, nz
from frostline.operators.tables import Change, TableGroup
from frostline.plans import kpi
from frostline.session import work_dir
from frostline.sources.tables import SITE, Tables

DAILY_ITEMS_SCHEMA = "report_date date, source_system_code string, facility_id string, item_id string"
ROLLING_DAYS = 30


def load_daily_items(tables: TableGroup, ic: DataFrame, start_date=None, end_date=None) -> None:
    """Replace the daily summary of stored items for the days of [start_date, end_date].

    The summary has each item once per site and day (null where a row has none), so spans of days are
    answered exactly from it; facts that arrive for a day change that day's part alone.
    """
    facts = kpi.kpi_facts(kpi.happened_in(ic, "actual_rcpt_ship_date", start_date, end_date), [kpi.STORAGE])
    items = facts.select("report_date", *SITE, "item_id").distinct()
    tables.commit(Change("daily_items", items, "report_date", True, start_date, end_date))


def rolling_item_counts(daily_items: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Distinct items of each site over the last ``days`` calendar days, for every day from its first to its last.

    An item counts from a day on which it is stored until ``days`` later, or until it is next stored and
    counts anew.  Only these beginnings and ends are added up, so a row isn't copied to each day that it counts for.
    """
    seen = Window.partitionBy(*SITE, "item_id").orderBy("report_date")
    until = F.least(F.date_add("report_date", days), F.lead("report_date").over(seen))
    spans = daily_items.where("item_id is not null").select(*SITE, "report_date", until.alias("until"))
    changes = spans.select(*SITE, F.inline(F.array(
        *[F.struct(F.col(day).alias("report_date"), F.lit(n).alias("change")) for day, n in (("report_date", 1), ("until", -1))])))
    changes = changes.groupBy("report_date", *SITE).agg(F.sum("change").alias("change"))
    calendar = daily_items.groupBy(*SITE).agg(F.explode(F.sequence(F.min("report_date"), F.max("report_date"))).alias("report_date"))
    so_far = Window.partitionBy(*SITE).orderBy("report_date")  # a row for each day of a site
    return calendar.join(changes, ["report_date", *SITE], "left").select(
        "report_date", *SITE, F.sum(F.coalesce("change", F.lit(0))).over(so_far).alias("item_count"))


MOVEMENTS = {"in_units": kpi.RECEIPT, "out_units": kpi.ORDER, "adjusted_units_plus": kpi.ADJ_IN, "adjusted_units_minus": kpi.ADJ_OUT}


def stock_roll_forward(ic: DataFrame) -> DataFrame:
    """Each stock count of a site and customer beside what the count before and the movements since lead to expect.

    Facts are first added up by day; only these sums are put in order per customer.
    """
    units = lambda kind: F.coalesce(F.sum(F.when(F.col("ref_type") == kind, nz("units"))), F.lit(0))
    key = [*SITE, "customer_id"]
    daily = kpi.kpi_facts(ic, [kpi.STORAGE, *MOVEMENTS.values()]).groupBy(*key, F.col("report_date").alias("count_day")).agg(
        F.count_if(F.col("ref_type") == kpi.STORAGE).alias("n_counted"), units(kpi.STORAGE).alias("closing_units"),
        *[units(kind).alias(name) for name, kind in MOVEMENTS.items()])
    in_order = Window.partitionBy(*key).orderBy("count_day")
    totals = daily.select(*key, "count_day", "n_counted", "closing_units", *[F.sum(m).over(in_order).alias(m) for m in MOVEMENTS])
    counts = totals.where("n_counted > 0")
    since = {m: F.col(m) - F.lag(m).over(in_order) for m in MOVEMENTS}
    rows = counts.select(*key, "count_day", F.lag("closing_units").over(in_order).alias("opening_units"),
                         *[column.alias(m) for m, column in since.items()], "closing_units")
    expected = (F.col("opening_units") + F.col("in_units") - F.col("out_units") + F.abs("adjusted_units_plus")
                - F.abs("adjusted_units_minus"))
    rows = rows.withColumn("variance_units", F.col("closing_units") - expected)
    return rows.select(*key, "count_day", *[dec(F.col(c)).alias(c) for c in ("opening_units", *MOVEMENTS, "closing_units", "variance_units")])


# ----------------------------------------------------------------------------
# Jobs over a folder of tables.

def item_count_rolling_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the daily summary of all facts and answer the last 30 days of every day from it."""
    tables = TableGroup(spark, f"{work_dir(spark)}/daily-items-{uuid.uuid4().hex}")
    load_daily_items(tables, Tables(spark, base_dir).inventory_consolidated)
    return rolling_item_counts(tables.read("daily_items", DAILY_ITEMS_SCHEMA))


def stock_roll_forward_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock_roll_forward(Tables(spark, base_dir).inventory_consolidated)


# ----------------------------------------------------------------------------
# What the jobs return, stated in SQL (DuckDB dialect, tables as views under their names).

_COUNTED_SQL = """
WITH f AS (SELECT source_system_code, facility_id, COALESCE(customer_id, '-') AS customer_id, ref_type, item_id,
                  CAST(actual_rcpt_ship_date AS DATE) AS day, COALESCE(units, 0) AS units
           FROM inventory_consolidated WHERE kpi_exclude_flag IS NULL AND actual_rcpt_ship_date IS NOT NULL)"""

ITEM_COUNT_ROLLING_SQL = _COUNTED_SQL + """,
s AS (SELECT DISTINCT source_system_code, facility_id, day, item_id FROM f WHERE ref_type = 'STORAGE'),
e AS (SELECT source_system_code, facility_id, MIN(day) AS a, MAX(day) AS b FROM s GROUP BY ALL),
c AS (SELECT source_system_code, facility_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM e)
SELECT c.day AS report_date, c.source_system_code, c.facility_id, COUNT(DISTINCT s.item_id) AS item_count
FROM c LEFT JOIN s ON s.source_system_code = c.source_system_code AND s.facility_id = c.facility_id
  AND s.day BETWEEN c.day - 29 AND c.day
GROUP BY ALL
"""

STOCK_ROLL_FORWARD_SQL = _COUNTED_SQL + """,
c AS (SELECT source_system_code, facility_id, customer_id, day, SUM(units) AS closing FROM f WHERE ref_type = 'STORAGE' GROUP BY ALL),
p AS (SELECT *, LAG(day) OVER w AS last_day, LAG(closing) OVER w AS opening FROM c
      WINDOW w AS (PARTITION BY source_system_code, facility_id, customer_id ORDER BY day)),
m AS (SELECT p.source_system_code, p.facility_id, p.customer_id, p.day, p.last_day, p.opening, p.closing,
             COALESCE(SUM(f.units) FILTER (f.ref_type = 'RECEIPT'), 0) AS r, COALESCE(SUM(f.units) FILTER (f.ref_type = 'ORDER'), 0) AS o,
             COALESCE(SUM(f.units) FILTER (f.ref_type = 'ADJUSTMENT IN'), 0) AS a,
             COALESCE(SUM(f.units) FILTER (f.ref_type = 'ADJUSTMENT OUT'), 0) AS b
      FROM p LEFT JOIN f ON f.source_system_code = p.source_system_code AND f.facility_id = p.facility_id
        AND f.customer_id = p.customer_id AND f.day > p.last_day AND f.day <= p.day
      GROUP BY ALL)
SELECT source_system_code, facility_id, customer_id, day AS count_day, opening AS opening_units,
       CASE WHEN last_day IS NOT NULL THEN r END AS in_units, CASE WHEN last_day IS NOT NULL THEN o END AS out_units,
       CASE WHEN last_day IS NOT NULL THEN a END AS adjusted_units_plus,
       CASE WHEN last_day IS NOT NULL THEN b END AS adjusted_units_minus, closing AS closing_units,
       closing - (opening + r - o + ABS(a) - ABS(b)) AS variance_units
FROM m
"""

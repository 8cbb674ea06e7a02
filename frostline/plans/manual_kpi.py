"""Manually submitted KPIs: reload report dates from the newest hand-submitted file per site.

Sites send MANUAL_KPI XML files; a later file for the same report date and
site supersedes earlier ones as a whole (every customer row of the newest
file is kept, none of the older files).  A load replaces the report dates and
sites that it brings and leaves all others untouched, so a rerun changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.operators.tables import Change, TableGroup
from frostline.plans import kpi, landing
from frostline.session import work_dir
from frostline.sources.tables import SITE, Tables

# The KPI report's name of each submitted measure, with its tag in the file and its type.
MEASURES = {
    "current_units": ("current_units", "decimal(18,4)"), "current_pallets": ("current_pallets", "bigint"),
    "current_pallet_occupancy": ("current_pallet_occupancy_total", "decimal(18,4)"), "item_count": ("item_count", "bigint"),
    "current_net_weight": ("current_net_weight", "decimal(18,4)"),
    "in_units": ("inbound_units", "decimal(18,4)"), "in_pallets": ("inbound_pallets", "bigint"),
    "in_total_receipts": ("inbound_total_documents", "bigint"), "in_net_weight": ("inbound_net_weight", "decimal(18,4)"),
    "out_units": ("outbound_units", "decimal(18,4)"), "out_pallets": ("outbound_pallets", "bigint"),
    "out_total_orders": ("outbound_total_documents", "bigint"), "out_net_weight": ("outbound_net_weight", "decimal(18,4)"),
    "out_cut_units": ("outbound_cut_units", "decimal(18,4)"),
    "total_adjusted_units_plus": ("adjustment_total_adjusted_units_plus", "decimal(18,4)"),
    "total_adjusted_units_minus": ("adjustment_total_adjusted_units_minus", "decimal(18,4)"),
}
DETAILS = ["customer_id", "sap_customer_id", "uoms_weight_uom", *[tag for tag, _ in MEASURES.values()]]
SUBMISSION_SCHEMA = ("struct<report_date:variant,source_system_code:variant,facility_id:variant,pallet_capacity:variant,"
                     f"customer_details:array<struct<{','.join(f'{c}:variant' for c in DETAILS)}>>>")
KPI_COLUMNS = ["report_date", *SITE, "customer_id", "sap_customer_id", "current_pallet_capacity", *MEASURES, "weight_uom"]
# What a load needs to know of each row: who sent it when, and in which file.
MANUAL_COLUMNS = [*KPI_COLUMNS, "sender", "sent", "source_file"]
# Measures that stand beside the computed ones, with the types of their sums.
COMPARED = {"current_units": "decimal(28,4)", "current_pallets": "bigint", "item_count": "bigint",
            "in_units": "decimal(28,4)", "in_pallets": "bigint", "out_units": "decimal(28,4)", "out_pallets": "bigint",
            "out_total_orders": "bigint"}


def manual_kpi_rows(parsed: DataFrame) -> DataFrame:
    """Typed customer rows of every parsed manual KPI file, with the file and the time it was sent.

    The sending site and the time are parts of the file's name; a file without them counts for
    the site of its folder, from its arrival.
    """
    leaf = landing.leaf_text
    in_name = lambda group: F.nullif(F.regexp_extract("path", r"([^/_]*_[^/_]*)_([0-9]{14})_[0-9]+\.xml", group), F.lit(""))
    details = landing.typed_records(parsed, "MANUAL_KPI", SUBMISSION_SCHEMA).select(
        "path", F.coalesce(in_name(2), F.date_format("modification_time", "yyyyMMddHHmmss")).alias("sent"), "r",
        F.coalesce(in_name(1), F.concat_ws("_", *[F.get(F.split("path", "/"), i) for i in (1, 2)])).alias("sender"),
        F.explode_outer("r.customer_details").alias("d"))
    return details.select(
        F.try_to_date(leaf("r.report_date"), "yyyyMMdd").alias("report_date"), *[leaf(f"r.{c}").alias(c) for c in SITE],
        leaf("d.customer_id").alias("customer_id"), leaf("d.sap_customer_id").alias("sap_customer_id"),
        leaf("r.pallet_capacity").try_cast("bigint").alias("current_pallet_capacity"),
        *[leaf(f"d.{tag}").try_cast(kind).alias(name) for name, (tag, kind) in MEASURES.items()],
        leaf("d.uoms_weight_uom").alias("weight_uom"), "sender", "sent", F.col("path").alias("source_file"))


def newest_file_rows(rows: DataFrame) -> DataFrame:
    """Rows of the file sent last (then by name) per report date and sending site.

    A rank over (report date, sender) keeps every row of the winning file in one
    pass; a site-day holds only the few files submitted for it.
    """
    name = F.substring_index("source_file", "/", -1)
    newest_first = Window.partitionBy("report_date", "sender").orderBy(F.desc("sent"), name.desc(), F.desc("source_file"))
    return (rows.withColumn("_rank", F.dense_rank().over(newest_first)).where(F.col("_rank") == 1)
            .select(*MANUAL_COLUMNS))


def reload_manual_kpis(tables: TableGroup, files: DataFrame, report_dates: list | None = None) -> DataFrame:
    """Load submitted files (of some report dates, or of every date in them) and return the manual KPI table.

    Only days from the first to the last date in the files are read and written again.  There, a file replaces the rows of its
    own site if it was sent later; other sites stay, and an older file that arrives late changes nothing.
    """
    fresh = manual_kpi_rows(landing.parse_landing(files)).where("report_date is not null")
    if report_dates is not None:
        fresh = fresh.where(F.col("report_date").isin([F.lit(d).cast("date") for d in report_dates]))
    fresh = newest_file_rows(fresh).persist(StorageLevel.DISK_ONLY)
    span = fresh.agg(F.min("report_date"), F.max("report_date")).first()
    if span[0] is not None:
        held = tables.read("manual_kpis", fresh.schema, *span)
        held = held.join(fresh.select("source_file").distinct(), "source_file", "left_anti").select(*MANUAL_COLUMNS)
        tables.commit(Change("manual_kpis", newest_file_rows(held.unionByName(fresh)), "report_date", True, *span))
    schema = fresh.schema
    fresh.unpersist()
    return tables.read("manual_kpis", schema)


def kpis_of_both_sources(report: DataFrame, manual: DataFrame) -> DataFrame:
    """Computed and submitted measures side by side per day, site and customer found on either side.

    ``report`` is the KPI report, ``manual`` the manual KPI table; a customer without an id is '-'
    there.  Neither side fills in for the other.
    """
    key = ["report_date", *SITE, "customer_id"]
    computed = report.where("not is_total").select(
        *key, F.lit(True).alias("in_sys"), *[F.col(c).cast(t).alias(f"sys_{c}") for c, t in COMPARED.items()])
    submitted = (manual.withColumn("customer_id", F.coalesce("customer_id", F.lit("-"))).groupBy(*key)
                 .agg(F.lit(True).alias("in_man"), *[F.sum(c).cast(t).alias(f"man_{c}") for c, t in COMPARED.items()]))
    no = F.lit(False)
    return computed.join(submitted, key, "full").select(
        *key, F.coalesce("in_sys", no).alias("in_sys"), F.coalesce("in_man", no).alias("in_man"),
        *[f"{side}_{c}" for side in ("sys", "man") for c in COMPARED])


def kpi_manual_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every report date of the submitted KPI files into a fresh table."""
    tables = TableGroup(spark, f"{work_dir(spark)}/manual-kpi-{uuid.uuid4().hex}")
    return reload_manual_kpis(tables, Tables(spark, base_dir).manual_kpi_files).select(*KPI_COLUMNS)


def kpi_all_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The KPI report beside the manually submitted KPIs."""
    return kpis_of_both_sources(kpi.kpi_report_job(spark, base_dir), kpi_manual_job(spark, base_dir))

"""Inventory facts from parsed landing files: the step between the XML ingest and the customer KPIs.

Documents carry inventory under their lines, adjustments under In and Out, and snapshots as
one list.  Each element becomes one fact; elements and files that a site sent again stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.plans import landing
from frostline.session import work_dir
from frostline.sources.tables import SITE, Tables

FACT_SCHEMA = ("path string, source_system_code string, facility_id string, ref_type string, hdr_internal_id bigint, "
               "customer_id string, item_id string, whse_lot_number string, units decimal(18,4), "
               "net_weight decimal(18,4), report_date date")
FACT_COLUMNS = ["path", *SITE, "report_date", "ref_type", "hdr_internal_id", "customer_id", "item_id", "whse_lot_number",
                "units", "net_weight"]
VARIANTS = "array<variant>"


def _part(value: Column | str, path: str, kind: str = "variant") -> Column:
    return F.try_variant_get(value, f"$.{path}", kind)


def _text(value: Column | str, path: str) -> Column:
    """Text of a leaf element; one with attributes is an object that holds it beside them."""
    return F.coalesce(_part(_part(value, path), "text", "string"),
                      F.when(~F.schema_of_variant(_part(value, path)).startswith("OBJECT"), _part(value, path, "string")))


def inventory_facts(parsed: DataFrame) -> DataFrame:
    """One row per Inventory element of the parsed documents, adjustments and snapshots.

    The item is the element's own, else its line's.  Files are read once: a record is a document
    or an inventory element, and the elements under Out come from the rest of an adjustment.
    """
    none = F.array().cast(VARIANTS)
    sent = parsed.where((F.col("status") == landing.PARSED) & F.col("file_type").isin("DOCUMENT", "ADJUSTMENT", "SNAPSHOT"))
    sides = sent.select("path", *SITE, F.to_date("modification_time").alias("report_date"), "file_type",
                        F.try_parse_json("header_json").alias("header"),
                        F.coalesce(F.transform("records", F.try_parse_json), none).alias("records"))
    out = F.coalesce(_part("header", "inventory_adjustment.out.inventory", VARIANTS), none)
    tagged = lambda values, is_out: F.transform(values, lambda r: F.struct(r.alias("record"), F.lit(is_out).alias("is_out")))
    records = sides.select("path", *SITE, "report_date", "file_type",
                           _text("header", "inventory_adjustment.adjustment_id").alias("adjustment_id"),
                           F.inline(F.concat(tagged(F.col("records"), False), tagged(out, True))))

    def of_line(line: Column) -> Column:
        return F.transform(F.coalesce(_part(line, "line_dtls.inventory", VARIANTS), none),
                           lambda i: F.struct(i.alias("element"), _text(line, "item_id").alias("line_item_id")))

    is_document = F.col("file_type") == "DOCUMENT"
    in_lines = F.flatten(F.transform(_part("record", "document_lines.document_line", VARIANTS), of_line))
    itself = F.array(F.struct(F.col("record").alias("element"), F.lit(None).cast("string").alias("line_item_id")))
    elements = records.select("*", F.inline(F.when(is_document, in_lines).otherwise(itself)))
    ref_type = (F.when(is_document, _text("record", "document_type"))
                .when(F.col("file_type") == "SNAPSHOT", "STORAGE")
                .when(F.col("is_out"), "ADJUSTMENT OUT").otherwise("ADJUSTMENT IN"))
    header_id = F.when(is_document, _text("record", "internal_id")).otherwise(F.col("adjustment_id"))
    # the parser gives a line without details one element without any field
    return elements.where(F.schema_of_variant("element") != "OBJECT<>").select(
        "path", *SITE, "report_date", ref_type.alias("ref_type"), header_id.try_cast("bigint").alias("hdr_internal_id"),
        F.when(is_document, _text("record", "customer_id")).alias("customer_id"),
        F.coalesce(_text("element", "item_id"), "line_item_id").alias("item_id"),
        _text("element", "whse_lot_number").alias("whse_lot_number"),
        *[_text("element", c).try_cast("decimal(18,4)").alias(c) for c in ("units", "net_weight")])


def load_inventory_facts(files: DataFrame, table: str) -> DataFrame:
    """Append the facts of files that the table doesn't hold yet, partitioned by report_date, and return the table."""
    spark = files.sparkSession
    spark.createDataFrame([], FACT_SCHEMA).write.mode("append").parquet(table)  # the folder exists from the first load on
    held = spark.read.schema(FACT_SCHEMA).parquet(table)
    new = files.join(held.select("path").distinct(), "path", "left_anti")
    (inventory_facts(landing.parse_landing(new)).hint("rebalance", "report_date")
     .write.mode("append").partitionBy("report_date").parquet(table))
    return spark.read.schema(FACT_SCHEMA).parquet(table).select(*FACT_COLUMNS)


def inventory_from_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory facts of all landing files, read back from the table that they are loaded into."""
    return load_inventory_facts(Tables(spark, base_dir).landing_files, f"{work_dir(spark)}/inventory-facts-{uuid.uuid4().hex}")

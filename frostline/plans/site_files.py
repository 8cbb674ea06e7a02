"""Tables and KPIs from the XML files that sites send again as things change.

Documents and appointments are sent whenever they change, in no certain order.  The version in the newest
file counts, and within a file the last one.  Loads add their versions to a log in buckets of
ids, which readers merge, so a file that is read late or twice changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.columns import NO_CUSTOMER
from frostline.operators.tables import Change, TableGroup, VersionedTable
from frostline.plans import landing, location
from frostline.session import work_dir
from frostline.sources.tables import SITE, Tables

BUCKETS, MOST_FOLDERS = 16, 16
LINE_FIELDS = {"line_id": ("internal_id", "bigint"), "item_id": ("item_id", "string"), "units": ("units", "decimal(18,4)"),
               "cut_units": ("cut_units", "decimal(18,4)"), "cut_reason_code": ("cut_reason_code", "string")}
DOCUMENT_FIELDS = {"internal_id": "bigint", "document_type": "string", "status": "string", "customer_id": "string",
                   "create_date": "timestamp_ntz", "actual_rcpt_ship_date": "timestamp_ntz"}
DOCUMENT_KEY = [*SITE, "internal_id", "document_type"]
APPOINTMENT_FIELDS = {"appointment_id": "string", "direction": "string", "load_type": "string", "customer_id": "string",
                      "scheduled": "timestamp_ntz", "check_in": "timestamp_ntz", "check_out": "timestamp_ntz"}
LOAD_TYPES = {"live": "LIVE", "drop": "DROP", "rail": "RAIL", "floor_loaded": "FLOOR"}
OUTCOME_SCHEMA = "path string, file_type string, status string, error string, n_envelopes bigint"


def leaf(name: str, kind: str = "string") -> Column:
    """A leaf element's value; null if it is empty or isn't of its type."""
    text = F.nullif(landing.leaf_text(name), F.lit(""))
    if kind == "timestamp_ntz":
        text = F.when(text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$"), text)
    return text if kind == "string" else text.try_cast(kind)


def _variants(names) -> str:
    return ",".join(f"{n}:variant" for n in names)


def sent_records(parsed: DataFrame, file_type: str, schema: str) -> DataFrame:
    """r: each record of the parsed files of a type, with its site and ``version``, which orders the times it was sent."""
    records = parsed.where((F.col("status") == landing.PARSED) & (F.col("file_type") == file_type)).select(
        *SITE, "path", "modification_time", F.posexplode("records").alias("place", "record"))
    return records.select(*SITE, F.struct("modification_time", "path", "place").alias("version"),
                          F.from_json("record", schema).alias("r"))


def newest_versions(rows: DataFrame, key: list[str]) -> DataFrame:
    """Of the rows with equal ``key`` the one with the greatest ``version``."""
    others = [c for c in rows.columns if c not in key]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), "version").alias("r"))
    return newest.select(*[c if c in key else F.col(f"r.{c}").alias(c) for c in rows.columns])


def document_versions(parsed: DataFrame) -> DataFrame:
    """Every sent version of each document with its lines; documents without an id are left out."""
    line = ",".join(f"{tag}:variant" for tag, _ in LINE_FIELDS.values())
    rows = sent_records(parsed, "DOCUMENT", f"struct<{_variants(DOCUMENT_FIELDS)},document_lines:struct<"
                                            f"document_line:array<struct<{line}>>>>")
    # a document without lines comes with one that has no values
    lines = F.transform(F.coalesce("r.document_lines.document_line", F.array(F.lit(None))), lambda x: F.struct(
        *[_line_leaf(x[tag], kind).alias(name) for name, (tag, kind) in LINE_FIELDS.items()]))
    typed = rows.select(*SITE, *[leaf(f"r.{c}", kind).alias(c) for c, kind in DOCUMENT_FIELDS.items()], "version",
                        lines.alias("lines"))
    bucket = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(BUCKETS)).cast("int").alias("bucket")
    return typed.where("internal_id is not null").select("*", bucket)


def _line_leaf(value: Column, kind: str) -> Column:
    text = F.nullif(F.when(F.schema_of_variant(value).startswith("OBJECT"), F.try_variant_get(value, "$.text", "string"))
                    .otherwise(F.try_variant_get(value, "$", "string")), F.lit(""))
    return text if kind == "string" else text.try_cast(kind)


def load_documents(files: DataFrame, root: str) -> None:
    """Add the document versions of ``files`` to the tables under ``root``, and the outcome of every file.

    Both change in one commit.  Files are parsed once; files that don't parse are set aside with their error.
    """
    tables = TableGroup(files.sparkSession, root)
    parsed = landing.parse_landing(files).persist(StorageLevel.DISK_ONLY)
    versions = document_versions(parsed)
    tables.commit(Change("documents", newest_versions(versions, DOCUMENT_KEY), "bucket"),
                  Change("file_outcomes", landing.file_outcomes(parsed)))
    parsed.unpersist()
    tables.compact("documents", versions.schema, lambda log: newest_versions(log, DOCUMENT_KEY), "bucket", MOST_FOLDERS)


def current_documents(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of each loaded document, with its lines as a list."""
    fields = ", ".join([*[f"{c} string" for c in SITE], *[f"{c} {kind}" for c, kind in DOCUMENT_FIELDS.items()]])
    lines = ",".join(f"{name}:{kind}" for name, (_, kind) in LINE_FIELDS.items())
    log = TableGroup(spark, root).read("documents", f"{fields}, version struct<modification_time:timestamp_ntz,path:string,"
                                                    f"place:int>, lines array<struct<{lines}>>, bucket int")
    return newest_versions(log, DOCUMENT_KEY).drop("version", "bucket")


def document_headers(documents: DataFrame) -> DataFrame:
    return documents.drop("lines")


def document_lines(documents: DataFrame) -> DataFrame:
    """One row per line with its document's fields; a document without lines has one row with null line fields."""
    return documents.select("*", F.inline_outer("lines")).drop("lines")


def order_kpis(documents: DataFrame) -> DataFrame:
    """Orders, cut units and mean lead time in days per shipping day, site and customer.

    An order counts once however many lines it has, and its lines are added up inside its row.
    The lead time is in whole hours, of dispatched orders only.
    """
    shipped, created = F.col("actual_rcpt_ship_date"), F.col("create_date")
    cut = F.aggregate("lines", F.lit(0).cast("decimal(28,4)"), lambda total, line: (
        total + F.when(line["cut_units"] > 0, line["cut_units"]).otherwise(0)).cast("decimal(28,4)"))
    lead = F.when(F.col("status") == "DISPATCHED", F.timestamp_diff("HOUR", created, shipped) / F.lit(24.0))
    orders = documents.where((F.col("document_type") == "ORDER") & shipped.isNotNull())
    return orders.groupBy(shipped.cast("date").alias("report_date"), *SITE,
                          F.coalesce("customer_id", F.lit(NO_CUSTOMER)).alias("customer_id")).agg(
        F.count("*").alias("n_orders"), F.sum(cut).cast("decimal(28,4)").alias("out_cut_units"),
        F.avg(lead).alias("avg_lead_time"))


def appointment_kpis(parsed: DataFrame) -> DataFrame:
    """Dock appointments per day, site and customer: loads by type, no-shows, late arrivals and minutes at the dock."""
    rows = sent_records(parsed, "APPOINTMENT", f"struct<{_variants(APPOINTMENT_FIELDS)}>")
    typed = rows.select(*SITE, *[leaf(f"r.{c}", kind).alias(c) for c, kind in APPOINTMENT_FIELDS.items()], "version")
    current = newest_versions(typed.where("appointment_id is not null"), [*SITE, "appointment_id"])
    minutes = F.timestamp_diff("SECOND", F.col("check_in"), F.col("check_out")) / F.lit(60.0)
    measures = {"loads_total": F.lit(True), **{f"loads_{name}": F.col("load_type") == kind for name, kind in LOAD_TYPES.items()},
                "no_show_appointments": F.col("check_in").isNull(), "late_appointments": F.col("check_in") > F.col("scheduled")}
    sides = {"in": F.col("direction") == "INBOUND", "out": F.col("direction") == "OUTBOUND"}
    return (current.where(F.col("scheduled").isNotNull() & F.col("direction").isin("INBOUND", "OUTBOUND"))
            .groupBy(F.to_date("scheduled").alias("report_date"), *SITE,
                     F.coalesce("customer_id", F.lit(NO_CUSTOMER)).alias("customer_id"))
            .agg(*[column for side, of_side in sides.items() for column in (
                *[F.count_if(of_side & applies).alias(f"{side}_{name}") for name, applies in measures.items()],
                F.coalesce(F.sum(F.when(of_side, minutes)), F.lit(0.0)).alias(f"{side}_total_turn_time"))]))


# ----------------------------------------------------------------------------
# Location snapshots.

LOCATION_KINDS = {c: "double" for c in ("temperature", "eng_capacity", "rack_height", "fragm_pct", "rack_max_weight")} | {
    c: "bigint" for c in ("total_pp", "used_pp", "available_pp", "locked_pp", "max_prod", "max_lot")} | {
    "create_date": "timestamp_ntz"}
# Tag of each unit of measure and what it is when a file doesn't say.
UOMS = {"weight_uom": ("weight_uom", "LB"), "linear_uom": ("dimension_uom", "IN"), "temperature_uom": ("temperature_uom", "F")}
LOCATION_FIELDS = [c for c in location.LOCATION_COLUMNS if c not in (*SITE, *UOMS)] + ["create_date"]


def _locations(parsed: DataFrame) -> DataFrame:
    uom = lambda tag, default: F.coalesce(F.nullif(F.get_json_object("header_json", f"$.location_master.uoms.{tag}"), F.lit("")),
                                          F.lit(default))
    rows = parsed.where((F.col("status") == landing.PARSED) & (F.col("file_type") == "LOCATION_MASTER"))
    return rows.select("path", F.col("name").alias("filename"), F.date_format("modification_time", "yyyyMMddHHmmss").alias("parsing_date"),
                       *SITE, *[uom(*of).alias(name) for name, of in UOMS.items()], F.explode("records").alias("record")).withColumn(
        "r", F.from_json("record", f"struct<{_variants(LOCATION_FIELDS)}>"))


def location_staging(parsed: DataFrame) -> DataFrame:
    """A typed row for each location of the parsed snapshot files, as the location refresh takes them."""
    return _locations(parsed).select("filename", "parsing_date", *SITE, *UOMS,
                                     *[leaf(f"r.{c}", LOCATION_KINDS.get(c, "string")).alias(c) for c in LOCATION_FIELDS])


def location_value_rejects(parsed: DataFrame) -> DataFrame:
    """path, location_id, field, value: what sites sent in a location's field that isn't of its type."""
    sent = F.array(*[F.struct(F.lit(c).alias("field"), landing.leaf_text(f"r.{c}").alias("value"), leaf(f"r.{c}", kind).isNull().alias("bad"))
                     for c, kind in LOCATION_KINDS.items()])
    rows = _locations(parsed).select("path", leaf("r.location_id").alias("location_id"), F.inline(sent))
    return rows.where("bad and value <> ''").drop("bad")


# ----------------------------------------------------------------------------
# Jobs over a folder of tables.

def _loaded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    root = f"{work_dir(spark)}/site-documents-{uuid.uuid4().hex}"
    load_documents(landing.of_type(Tables(spark, base_dir).site_files, "DOCUMENT"), root)
    return current_documents(spark, root)


def document_tables_from_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all document files and return the current lines with their headers."""
    return document_lines(_loaded_documents(spark, base_dir))


def order_kpis_from_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order KPIs from the received document files alone."""
    return order_kpis(_loaded_documents(spark, base_dir))


def kpi_appointments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appointment KPIs from the received appointment files."""
    return appointment_kpis(landing.parse_landing(landing.of_type(Tables(spark, base_dir).site_files, "APPOINTMENT")))


def location_refresh_from_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the received location files and refresh a copy of the location master with them."""
    t = Tables(spark, base_dir)
    root = f"{work_dir(spark)}/location-files-{uuid.uuid4().hex}"
    parsed = landing.parse_landing(landing.of_type(t.site_files, "LOCATION_MASTER"))
    VersionedTable(spark, f"{root}/staging").write(location_staging(parsed))
    VersionedTable(spark, f"{root}/master").write(t.location_master)
    return location.run_master_refresh(spark, f"{root}/staging", f"{root}/master")

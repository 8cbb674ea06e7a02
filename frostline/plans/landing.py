"""Landing XML files: routing metadata, batch selection, feed health and the silver ingest.

The landing area is read as a DataFrame of files (``path, modification_time,
length, content``: the shape of Spark's ``binaryFile`` source).  Path parsing,
classification, batch selection and health checks are plain column
expressions and aggregates.  Only charset detection and XML parsing run in
Python, one file per row inside Arrow-batched ``mapInPandas`` tasks; chunking
oversize documents, building envelopes and flattening records are Spark again.
Source files are never moved or deleted: every file's route is a column.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions import xml_docs
from frostline.session import work_dir
from frostline.sources.tables import Tables

# Raw folder names (case-sensitive) and the document type each one carries.
FILE_TYPE_ALIASES = {
    "DOCUMENT": "DOCUMENT", "DOCUMENTS": "DOCUMENT", "TRANSACTION": "DOCUMENT", "TRANSACTIONS": "DOCUMENT",
    "APPOINTMENT": "APPOINTMENT", "APPOINTMENTS": "APPOINTMENT",
    "ADJUSTMENT": "ADJUSTMENT", "ADJUSTMENTS": "ADJUSTMENT", "INVENTORY_ADJUSTMENT": "ADJUSTMENT",
    "MANUAL_KPI": "MANUAL_KPI", "MANUALKPI": "MANUAL_KPI",
    "TRADING_PARTNER": "TRADING_PARTNERS", "TRADING_PARTNERS": "TRADING_PARTNERS",
    "GLOBAL_CONSIGNEE": "TRADING_PARTNERS", "GLOBAL_CONSIGNEES": "TRADING_PARTNERS",
    "CONSIGNEE": "TRADING_PARTNERS", "CONSIGNEES": "TRADING_PARTNERS",
    "CUSTOMER": "TRADING_PARTNERS", "CUSTOMERS": "TRADING_PARTNERS",
    "CARRIER": "TRADING_PARTNERS", "VENDOR": "TRADING_PARTNERS",
    "SNAPSHOT": "SNAPSHOT", "SNAPSHOTS": "SNAPSHOT",
    "ITEMINFO": "ITEMINFO",
    "LOCATION_MASTER": "LOCATION_MASTER", "LOCATIONMASTER": "LOCATION_MASTER",
    "LOCATIONINFO": "LOCATION_MASTER", "LOCATION_INFO": "LOCATION_MASTER",
    "APAPPOINTMENT": "APAPPOINTMENT",
}
UNKNOWN = "UNKNOWN"
# Document types the daily feed must deliver.
EXPECTED_TYPES = ["DOCUMENT", "APPOINTMENT", "ADJUSTMENT", "MANUAL_KPI", "TRADING_PARTNERS", "SNAPSHOT", "ITEMINFO",
                  "LOCATION_MASTER"]
# File outcomes.
PARSED, UNKNOWN_FILETYPE, PARSING_ERROR = "Parsed", "Unknown_filetype", "Parsing_error"
# Documents whose JSON text reaches this many bytes are split into chunks.
OVERSIZE_BYTES = 1024 * 1024
# Clock zone of the parsing date stamped on envelopes.
PARSING_ZONE = "America/New_York"
# Default batch limits: ordinary files and snapshot files per run.
BATCH_FILES, BATCH_SNAPSHOTS = 10_000, 5


def file_type_of(raw: Column) -> Column:
    aliases = F.create_map(*[F.lit(x) for kv in FILE_TYPE_ALIASES.items() for x in kv])
    return F.coalesce(F.try_element_at(aliases, raw), F.lit(UNKNOWN))


def manifest_columns() -> list[Column]:
    """System, facility, raw type, document type, base name and gzip flag, all from ``path``."""
    seg = F.split(F.col("path"), "/")
    raw = F.get(seg, 5)
    return [
        F.get(seg, 1).alias("source_system_code"),
        F.get(seg, 2).alias("facility_id"),
        raw.alias("raw_type"),
        file_type_of(raw).alias("file_type"),
        F.substring_index(F.element_at(seg, -1), ".", 1).alias("name"),
        F.col("path").contains(".gz").alias("is_gzip"),
    ]


def landing_manifest(files: DataFrame) -> DataFrame:
    """Per file: system, facility, raw type and document type from the path, base name, gzip flag."""
    return files.select("path", *manifest_columns())


def of_type(files: DataFrame, file_type: str) -> DataFrame:
    """The files of one type; the contents of others aren't read further."""
    return files.where(file_type_of(F.get(F.split("path", "/"), 5)) == file_type)


def select_file_batch(files: DataFrame, n: int = BATCH_FILES, k: int = BATCH_SNAPSHOTS) -> DataFrame:
    """The next run's batch: the oldest ``n`` ordinary files and the oldest ``k`` snapshot files.

    Each part is a top-k by (modification_time, path); Spark keeps a bounded
    heap per task, so the whole listing is never sorted or collected.
    """
    flagged = files.select("path", "modification_time",
                           F.upper(F.col("path")).contains("SNAPSHOT").alias("is_snapshot"))
    order = [F.col("modification_time"), F.col("path")]
    plain = flagged.where(~F.col("is_snapshot")).orderBy(*order).limit(n)
    snaps = flagged.where(F.col("is_snapshot")).orderBy(*order).limit(k)
    return plain.unionByName(snaps)


def feed_health(files: DataFrame) -> DataFrame:
    """Per calendar day between the first and last file: expected-type files, missing types, status."""
    typed = files.select("path", F.to_date("modification_time").alias("day"), *manifest_columns())
    expected = typed.where(F.col("file_type").isin(EXPECTED_TYPES))
    per_day = expected.groupBy("day").agg(F.count(F.lit(1)).alias("n_files"),
                                          F.count_distinct("file_type").alias("n_types"))
    span = files.agg(F.min(F.to_date("modification_time")).alias("lo"),
                     F.max(F.to_date("modification_time")).alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    out = days.join(per_day, "day", "left").select(
        "day", F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        (F.lit(len(EXPECTED_TYPES)) - F.coalesce("n_types", F.lit(0))).cast("bigint").alias("n_missing"))
    status = (F.when(F.col("n_missing") == 0, F.lit("SUCCESS"))
              .when(F.col("n_files") > 0, F.lit("CHECK")).otherwise(F.lit("FAIL")))
    return out.withColumn("status", status)


# ----------------------------------------------------------------------------
# Charset detection and parsing (Python per file).

ENCODING_SCHEMA = "path string, encoding string, n_chars bigint"


def _encodings(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                data = xml_docs.unpack(content, ".gz" in path)
            except (OSError, EOFError):
                data = content
            if not data:
                continue
            name, text = xml_docs.detect_encoding(data)
            out.append((path, name, len(text)))
        yield pd.DataFrame(out, columns=["path", "encoding", "n_chars"])


def file_encoding_detect(files: DataFrame) -> DataFrame:
    """Text encoding and decoded length of every non-empty landing file."""
    return files.select("path", "content").mapInPandas(_encodings, ENCODING_SCHEMA)


_PASS_THROUGH = ["path", "modification_time", "source_system_code", "facility_id", "raw_type", "file_type", "name",
                 "is_gzip"]
PARSE_SCHEMA = ("path string, modification_time timestamp_ntz, source_system_code string, facility_id string, "
                "raw_type string, file_type string, name string, is_gzip boolean, status string, error string, "
                "header_json string, records array<string>, piece_names array<string>, pieces array<string>")


def _parse_one(content, file_type, is_gzip):
    if file_type == UNKNOWN:
        return UNKNOWN_FILETYPE, "unknown file type", None, None, None, None
    try:
        data = xml_docs.unpack(content, is_gzip)
        if not data:
            raise ValueError("empty file")
        _, text = xml_docs.detect_encoding(data)
        tree = xml_docs.xml_to_tree(text, file_type)
        header, records = xml_docs.split_records(tree, file_type)
        body = xml_docs.compact(tree)
        if not records or len(body.encode("utf-8")) < OVERSIZE_BYTES:
            return PARSED, None, header, records, None, None
        names, pieces, *_ = zip(*xml_docs.resplit(body, file_type, OVERSIZE_BYTES))
        return PARSED, None, header, records, list(names), list(pieces)
    except Exception as exc:  # every failure becomes the file's recorded outcome
        return PARSING_ERROR, f"{type(exc).__name__}: {exc}", None, None, None, None


def _parse(batches):
    for pdf in batches:
        results = [_parse_one(c, t, g) for c, t, g in zip(pdf["content"], pdf["file_type"], pdf["is_gzip"])]
        out = pdf[_PASS_THROUGH].copy()
        for i, col in enumerate(["status", "error", "header_json", "records", "piece_names", "pieces"]):
            out[col] = [r[i] for r in results]
        yield out


def parse_landing(files: DataFrame) -> DataFrame:
    """Per file: metadata, outcome and, when parsed, the normalised tree as header + record texts.

    A document of ``OVERSIZE_BYTES`` or more also comes in pieces below that size, cut along its documents, then
    the lines of a lone document, then the inventory rows of a lone line.

    A narrow, join-free projection: file contents are never shuffled, and the
    same plan runs on a static table or on a stream of arriving files.
    """
    meta = files.select("path", F.col("modification_time").cast("timestamp_ntz").alias("modification_time"),
                        *manifest_columns(), "content")
    return meta.mapInPandas(_parse, PARSE_SCHEMA)


def _parsing_date(path: Column, clock: Column) -> Column:
    local = F.from_utc_timestamp(clock.cast("timestamp"), PARSING_ZONE)
    return F.when(path.contains("LOCATION"), F.date_format(local, "yyyyMMddHHmmss")).otherwise(
        F.date_format(local, "yyyyMMdd"))


def _n_envelopes() -> Column:
    """Envelopes of a file: its pieces if it is oversize, one if not, none if it isn't parsed."""
    return (F.when(F.col("status") != PARSED, F.lit(0))
            .when(F.col("pieces").isNull(), F.lit(1)).otherwise(F.size("pieces")))


def _envelope_columns(chunk: Column) -> list[Column]:
    """Envelope fields of chunk number ``chunk`` (1-based) of a parsed file row."""
    split = F.col("pieces").isNotNull()
    whole = F.when(F.col("records").isNull(), F.col("header_json")).otherwise(
        F.replace(F.col("header_json"), F.lit(xml_docs.RECORDS_TOKEN),
                  F.concat(F.lit("["), F.array_join("records", ","), F.lit("]"))))
    xml_data = F.when(split, F.get("pieces", chunk - 1)).otherwise(whole)
    return [
        F.col("facility_id"), F.col("source_system_code"), F.col("name").alias("filename"),
        F.when(split, F.concat_ws("_", "name", F.get("piece_names", chunk - 1))).alias("filename_chunk"),
        F.when(F.col("file_type") == "DOCUMENT", F.lit("0")).alias("process_status"),
        _parsing_date(F.col("path"), F.col("modification_time")).alias("parsing_date"),
        xml_data.alias("xml_data"),
        split.alias("oversize"),
    ]


ENVELOPE_COLUMNS = ["facility_id", "source_system_code", "filename", "filename_chunk", "process_status",
                    "parsing_date", "xml_data", "oversize"]


def envelopes(parsed: DataFrame) -> DataFrame:
    """One envelope per parsed document, or per piece when the document is oversize.

    Each piece repeats the rest of the document around its slice of a list, so the pieces
    concatenate back exactly, and none is ever dropped.  ``filename_chunk`` numbers them by level:
    ``name_2_1_`` is the first part of the second piece.
    """
    chunked = parsed.where(F.col("status") == PARSED).select(
        "*", F.explode(F.sequence(F.lit(1), _n_envelopes())).alias("_chunk"))
    return chunked.select("path", "file_type", "modification_time", *_envelope_columns(F.col("_chunk")))


def xml_to_silver(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcomes, envelopes): one outcome per file and the envelopes of parsed files."""
    parsed = parse_landing(files)
    return file_outcomes(parsed), envelopes(parsed)


def file_outcomes(parsed: DataFrame) -> DataFrame:
    """One outcome per file, with the number of envelopes a parsed file yields."""
    return parsed.select("path", "file_type", "status", "error", _n_envelopes().cast("bigint").alias("n_envelopes"))


SILVER_OUTCOME, SILVER_ENVELOPE = "outcome", "envelope"
SILVER_SCHEMA_COLUMNS = ["record", "path", "file_type", "status", "error", "n_envelopes", *ENVELOPE_COLUMNS]


def silver_records(parsed: DataFrame) -> DataFrame:
    """Outcomes and envelopes of parsed files as one set of rows, told apart by ``record``.

    Row 0 of each file is its outcome and rows 1..n its envelopes, made by one
    ``explode``: the Python parse runs once per file and everything can go to
    one exactly-once sink (the streaming file sink or a table write).
    """
    staged = parsed.select("*", _n_envelopes().alias("_n"))
    rows = staged.select("*", F.explode(F.sequence(F.lit(0), F.col("_n"))).alias("_i"))
    is_outcome = F.col("_i") == 0
    env = _envelope_columns(F.col("_i"))
    return rows.select(
        F.when(is_outcome, F.lit(SILVER_OUTCOME)).otherwise(F.lit(SILVER_ENVELOPE)).alias("record"),
        "path", "file_type", "modification_time",
        F.when(is_outcome, F.col("status")).alias("status"),
        F.when(is_outcome, F.col("error")).alias("error"),
        F.when(is_outcome, F.col("_n").cast("bigint")).alias("n_envelopes"),
        *[F.when(~is_outcome, c).alias(name) for c, name in zip(env, ENVELOPE_COLUMNS)],
    )


def envelope_sizes(env: DataFrame, limit: int = OVERSIZE_BYTES) -> DataFrame:
    """Size of each envelope and how many times its document was cut to get it.

    ``oversize`` marks what can't be cut below ``limit``: such a piece is kept whole.
    """
    number = F.coalesce(F.expr("substring(filename_chunk, length(filename) + 2)"), F.lit(""))
    size = F.octet_length("xml_data").cast("bigint")
    return env.select("file_type", "filename", "filename_chunk", "parsing_date",
                      (F.regexp_count(number, F.lit("_")) + 1).alias("level"), size.alias("n_bytes"),
                      (size >= limit).alias("oversize"))


def outcome_counts(files: DataFrame) -> DataFrame:
    """Files and bytes per day, site, document type and ingest outcome; each file counts once."""
    facts = files.select("path", F.to_date(F.col("modification_time").cast("timestamp_ntz")).alias("day"), "length",
                         *manifest_columns())
    outcomes = xml_to_silver(files)[0].select("path", "status")
    return (facts.join(outcomes, "path")
            .groupBy("day", "source_system_code", "facility_id", "file_type", "status")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("n_bytes")))


def silver_layout(records: DataFrame) -> DataFrame:
    """Silver rows with the yyyy/MM/dd folder columns of the file's parsing day (New York)."""
    day = F.date_format(F.from_utc_timestamp(F.col("modification_time").cast("timestamp"), PARSING_ZONE),
                        "yyyyMMdd")
    return records.select("*", F.substring(day, 1, 4).alias("yyyy"), F.substring(day, 5, 2).alias("MM"),
                          F.substring(day, 7, 2).alias("dd")).drop("modification_time")


SILVER_PARTITIONS = ["record", "file_type", "yyyy", "MM", "dd"]


def write_silver(parsed: DataFrame, root: str) -> None:
    """Write outcomes and envelopes of parsed files in one job: gzip JSON lines under
    ``record=<outcome|envelope>/file_type=<type>/yyyy/MM/dd``.

    One write means the Python parse runs once; outcomes are counted from it
    from the stored rows.
    """
    (silver_layout(silver_records(parsed)).hint("rebalance", *SILVER_PARTITIONS)
     .write.mode("append").option("compression", "gzip")
     .option("ignoreNullFields", "false").partitionBy(*SILVER_PARTITIONS).json(root))


def run_xml_ingest(files: DataFrame, root: str) -> None:
    """The XML ingest of a batch of landing files: outcomes and envelopes written in one job.

    Source files are never moved or deleted.
    """
    write_silver(parse_landing(files), root)


def stored_envelopes(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/record={SILVER_ENVELOPE}"
    return spark.read.option("basePath", path).json(path)


def stored_outcomes(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/record={SILVER_OUTCOME}"
    return spark.read.option("basePath", path).json(path).select("path", "file_type", "status", "error",
                                                                  "n_envelopes")


# ----------------------------------------------------------------------------
# Flattened records of parsed files.

DOCUMENT_SCHEMA = (
    "struct<internal_id:variant,document_type:variant,status:variant,customer_id:variant,"
    "document_lines:struct<document_line:array<struct<line_no:variant,item_id:variant,units:variant,"
    "line_dtls:struct<inventory:array<struct<lpn:variant,whse_lot_number:variant,units:variant,net_weight:variant>>>"
    ">>>>")
KPI_SCHEMA = (
    "struct<report_date:variant,source_system_code:variant,facility_id:variant,pallet_capacity:variant,"
    "customer_details:array<struct<customer_id:variant,sap_customer_id:variant,current_units:variant,"
    "current_pallets:variant,inbound_units:variant,outbound_units:variant,adjustment_units:variant>>>")


def leaf_text(name: str) -> Column:
    """Text of a leaf element; one with attributes is an object that holds it beside them."""
    value = F.col(name)
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), F.try_variant_get(value, "$.text", "string")).otherwise(
        F.try_variant_get(value, "$", "string"))


def typed_records(parsed: DataFrame, file_type: str, schema: str) -> DataFrame:
    """path, modification_time, r: each record of the parsed files of a type, read with ``schema``."""
    return (parsed.where((F.col("status") == PARSED) & (F.col("file_type") == file_type))
            .select("path", "modification_time", F.explode("records").alias("r"))
            .select("path", "modification_time", F.from_json("r", schema).alias("r")))


def document_lines_flat(parsed: DataFrame) -> DataFrame:
    """One row per inventory detail of each parsed DOCUMENT file, with its line and document fields."""
    docs = typed_records(parsed, "DOCUMENT", DOCUMENT_SCHEMA)
    lines = docs.select("path", "r", F.explode_outer("r.document_lines.document_line").alias("l"))
    inv = lines.select("path", "r", "l", F.explode_outer("l.line_dtls.inventory").alias("i"))
    return inv.select(
        "path", leaf_text("r.internal_id").alias("internal_id"), leaf_text("r.document_type").alias("document_type"),
        leaf_text("r.status").alias("status"), leaf_text("r.customer_id").alias("customer_id"),
        leaf_text("l.line_no").alias("line_no"), leaf_text("l.item_id").alias("item_id"),
        leaf_text("l.units").alias("line_units"), leaf_text("i.lpn").alias("lpn"),
        leaf_text("i.whse_lot_number").alias("whse_lot_number"), leaf_text("i.units").alias("units"),
        leaf_text("i.net_weight").alias("net_weight"))


def manual_kpi_flat(parsed: DataFrame) -> DataFrame:
    """One row per customer detail of each parsed MANUAL_KPI file, with the KPI header fields."""
    kpis = typed_records(parsed, "MANUAL_KPI", KPI_SCHEMA)
    det = kpis.select("path", "r", F.explode_outer("r.customer_details").alias("d"))
    return det.select(
        "path", *[leaf_text(f"r.{c}").alias(c) for c in ("report_date", "source_system_code", "facility_id",
                                                         "pallet_capacity")],
        *[leaf_text(f"d.{c}").alias(c) for c in ("customer_id", "sap_customer_id", "current_units",
                                              "current_pallets", "inbound_units", "outbound_units",
                                              "adjustment_units")])


# ----------------------------------------------------------------------------
# Jobs over a folder of tables.

def landing_file_metadata_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing_manifest(Tables(spark, base_dir).landing_files)


def select_file_batch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return select_file_batch(Tables(spark, base_dir).landing_files)


def feed_health_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_health(Tables(spark, base_dir).landing_files)


def file_encoding_detect_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return file_encoding_detect(Tables(spark, base_dir).landing_files)


def xml_to_silver_job(spark: SparkSession, base_dir: str) -> DataFrame:
    outcomes, _ = xml_to_silver(Tables(spark, base_dir).landing_files)
    return outcomes


def outcome_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcome_counts(Tables(spark, base_dir).landing_files)


def chunk_nested_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelopes of the landing files and of the very large documents, with their sizes and levels."""
    tables = Tables(spark, base_dir)
    files = tables.landing_files.unionByName(tables.large_documents)
    return envelope_sizes(envelopes(parse_landing(files)))


def document_lines_flat_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return document_lines_flat(parse_landing(Tables(spark, base_dir).landing_files))


def manual_kpi_flat_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return manual_kpi_flat(parse_landing(Tables(spark, base_dir).landing_files))


# ----------------------------------------------------------------------------
# What the jobs return, stated in SQL (DuckDB dialect, tables as views under their names).

def _alias_case(col: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in FILE_TYPE_ALIASES.items())
    return f"CASE {col} {whens} ELSE 'UNKNOWN' END"


LANDING_FILE_METADATA_SQL = f"""
WITH s AS (SELECT path, string_split(path, '/') AS seg FROM landing_files)
SELECT path,
       CASE WHEN len(seg) > 1 THEN seg[2] END AS source_system_code,
       CASE WHEN len(seg) > 2 THEN seg[3] END AS facility_id,
       CASE WHEN len(seg) > 5 THEN seg[6] END AS raw_type,
       {_alias_case("CASE WHEN len(seg) > 5 THEN seg[6] END")} AS file_type,
       split_part(seg[len(seg)], '.', 1) AS name,
       contains(path, '.gz') AS is_gzip
FROM s
"""

SELECT_FILE_BATCH_SQL = """
WITH f AS (SELECT path, modification_time, contains(upper(path), 'SNAPSHOT') AS is_snapshot FROM landing_files),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY is_snapshot ORDER BY modification_time, path) AS rn FROM f)
SELECT path, modification_time, is_snapshot FROM r
WHERE (NOT is_snapshot AND rn <= 10000) OR (is_snapshot AND rn <= 5)
"""

FEED_HEALTH_SQL = f"""
WITH m AS (SELECT CAST(modification_time AS DATE) AS day,
                  {_alias_case("CASE WHEN len(string_split(path, '/')) > 5 THEN string_split(path, '/')[6] END")}
                  AS file_type
           FROM landing_files),
e AS (SELECT day, COUNT(*) AS n_files, COUNT(DISTINCT file_type) AS n_types FROM m
      WHERE file_type IN ({", ".join(f"'{t}'" for t in EXPECTED_TYPES)}) GROUP BY day),
d AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM m)
SELECT d.day, COALESCE(e.n_files, 0) AS n_files, {len(EXPECTED_TYPES)} - COALESCE(e.n_types, 0) AS n_missing,
       CASE WHEN {len(EXPECTED_TYPES)} - COALESCE(e.n_types, 0) = 0 THEN 'SUCCESS'
            WHEN COALESCE(e.n_files, 0) > 0 THEN 'CHECK' ELSE 'FAIL' END AS status
FROM d LEFT JOIN e USING (day)
"""

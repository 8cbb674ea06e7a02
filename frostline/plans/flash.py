"""European flash reports: route incoming CSV files and stack them into one typed table.

Files arrive as rows of (path, modification_time, length, content) and are
parsed entirely with Spark SQL: the Latin-1 bytes are decoded, split into
lines and each line is read with ``from_csv``.  Columns bind by header name
(case-insensitive) per file, because files list their columns in different
orders; binding by position would silently swap values.  Lines or files that
fail their types go to a side output with a reason instead of being dropped
or written half-typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.sources.tables import Tables

# Output columns in order, with their types.
FLASH_COLUMNS = [
    ("report_date", "date"), ("facility_id", "string"), ("customer_id", "string"), ("sap_customer_id", "string"),
    ("item_code", "string"), ("document_no", "string"), ("receipt_date", "timestamp_ntz"), ("lpn", "string"),
    ("pallet_type", "string"), ("current_pallets", "double"), ("current_cases", "double"),
    ("current_gross_weight", "double"), ("inbound_pallets", "bigint"), ("inbound_cases", "double"),
    ("inbound_gross_weight", "double"), ("outbound_pallets", "bigint"), ("outbound_cases", "double"),
    ("outbound_gross_weight", "double"), ("current_gross_weight_uom", "string"), ("uom", "string"),
    ("room", "string"), ("wms_address", "string"), ("temp", "string"),
]
# Metrics that read 0 when a file leaves them empty.
METRICS = ["current_pallets", "current_cases", "current_gross_weight", "inbound_pallets", "inbound_cases",
           "inbound_gross_weight", "outbound_pallets", "outbound_cases", "outbound_gross_weight"]
# Kinds of flash file, told apart by a marker in the file name.
KINDS = {"INV": "_INV_", "IN": "_IN_", "OUT": "_OUT_"}
# Inventory files name the gross weight unit this way.
INV_RENAMES = {"current_gross_weight_uom": "uoms_weight_uom"}
REPORT_DATE_FORMAT = "yyyyMMdd"
RECEIPT_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# A CSV field: quoted (a doubled quote stands for one; commas and line breaks may be inside) or plain.  Only a
# quote at its start makes a field quoted, so an inch mark inside a text is an ordinary character.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
CSV_FIELD = rf'(?:{QUOTED_FIELD}[^,\r\n]*+|[^,\r\n]*+)'
LINE_BREAK = r"(?:\r\n|\n|\r)"
# Rows per written JSON file.
ROWS_PER_FILE = 100_000
# Where incoming and routed flash files live.
FLASH_ROOT = "Flash_EU/"
ROUTED_MARKERS = ["Raw_files/", "Processed_files/"]


def _name() -> Column:
    return F.element_at(F.split(F.col("path"), "/"), -1)


def flash_kind(col: Column) -> Column:
    kind = F.lit(None).cast("string")
    for k, marker in reversed(list(KINDS.items())):
        kind = F.when(col.contains(marker), F.lit(k)).otherwise(kind)
    return kind


def route_flash_files(files: DataFrame) -> DataFrame:
    """Routed folder of each flash file, computed from its name; files themselves stay put.

    ``<date>_<tag>_<kind>_<site>.csv`` goes to ``Raw_files/<site>/yyyy/MM/dd/<kind>/``,
    or to ``Raw_files/Dynamics/yyyy/MM/dd/`` when the name mentions Dynamics.
    """
    name = _name()
    parts = F.split(name, "_")
    routed_already = F.lit(False)
    for marker in ROUTED_MARKERS:
        routed_already = routed_already | F.col("path").contains(marker)
    well_named = name.endswith(".csv") & (F.size(parts) == 4)
    status = (F.when(routed_already, F.lit("already_routed"))
              .when(~well_named, F.lit("bad_name")).otherwise(F.lit("routed")))
    date = F.get(parts, 0)
    ymd = F.concat_ws("/", F.substring(date, 1, 4), F.substring(date, 5, 2), F.substring(date, 7, 2))
    site = F.regexp_replace(F.get(parts, 3), r"\.csv$", "")
    target = F.when(name.contains("Dynamics"), F.concat(F.lit(FLASH_ROOT + "Raw_files/Dynamics/"), ymd, F.lit("/"),
                                                          name)) \
        .otherwise(F.concat(F.lit(FLASH_ROOT + "Raw_files/"), site, F.lit("/"), ymd, F.lit("/"), F.get(parts, 2),
                            F.lit("/"), name))
    return files.select("path", status.alias("status"), F.when(status == "routed", target).alias("target"))


def flash_candidates(files: DataFrame) -> DataFrame:
    """CSV flash files with their kind (INV, IN or OUT)."""
    name = _name()
    return (files.where(F.col("path").endswith(".csv"))
            .withColumn("kind", flash_kind(name)).where(F.col("kind").isNotNull()))


def latest_flash_file(files: DataFrame) -> DataFrame:
    """Most recently modified file of each kind (ties by the greatest path)."""
    c = files.where(F.col("path").endswith(".csv")).withColumn("kind", flash_kind(F.col("path")))
    best = c.where(F.col("kind").isNotNull()).groupBy("kind").agg(
        F.max(F.struct("modification_time", "path")).alias("b"))
    return best.select("kind", "b.path", "b.modification_time")


def csv_records(text: Column) -> Column:
    """The lines of a CSV text; line breaks inside quoted fields don't end one."""
    return F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(f"{LINE_BREAK}({CSV_FIELD}(?:,{CSV_FIELD})*+)"), F.lit(1))


def csv_fields(record: Column) -> Column:
    """The values of a CSV line, however many it has."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({CSV_FIELD})"), F.lit(1))
    inside = lambda f: F.replace(F.regexp_replace(f, r'^"|"(?=[^"]*$)', ""), F.lit('""'), F.lit('"'))
    return F.transform(raw, lambda f: F.when(f.startswith('"'), inside(f)).otherwise(f))


def open_quote(text: Column) -> Column:
    """Whether a field opens a quote that never closes, as in a file that was cut short."""
    fields = F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(f"(?:{LINE_BREAK}|,)({CSV_FIELD})"), F.lit(1))
    return F.exists(fields, lambda f: f.startswith('"') & ~f.rlike(f"^{QUOTED_FIELD}"))


def _typed(raw: Column, sql_type: str) -> Column:
    if sql_type == "date":
        return F.try_to_date(raw, REPORT_DATE_FORMAT)
    if sql_type == "timestamp_ntz":
        # straight to a time without a zone: the session's zone may lack some of its hours
        return F.when(raw.rlike(RECEIPT_DATE_PATTERN), raw.try_cast("timestamp_ntz"))
    if sql_type == "double":
        return F.regexp_replace(raw, ",", ".").try_cast("double")
    if sql_type == "bigint":
        return raw.try_cast("bigint")
    return raw


def parse_flash_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of all flash CSV files.

    ``rows`` holds one typed row per accepted data line.  ``rejects`` holds
    (path, line_no, reason): whole files that cannot be read (empty, or a
    quote left open) with line_no null, and lines whose values fail their type.
    """
    cands = flash_candidates(files).select(
        "path", "kind", F.decode(F.col("content"), "ISO-8859-1").alias("text"))
    file_reason = (F.when(F.length("text") == 0, F.lit("empty file"))
                   .when(open_quote(F.col("text")), F.lit("unterminated quote")))
    checked = cands.withColumn("file_reason", file_reason)
    bad_files = checked.where(F.col("file_reason").isNotNull()).select(
        "path", F.lit(None).cast("int").alias("line_no"), F.col("file_reason").alias("reason"))
    records = checked.where(F.col("file_reason").isNull()).withColumn("records", csv_records(F.col("text")))
    header = F.transform(csv_fields(F.get("records", 0)), lambda h: F.lower(h))
    data = (records.select("path", "kind", header.alias("header"), F.posexplode("records").alias("line_no", "line"))
            .where((F.col("line_no") > 0) & (F.length("line") > 0)).withColumn("v", csv_fields(F.col("line"))))

    def raw_value(name: str) -> Column:
        lookup = F.when(F.col("kind") == "INV", F.lit(INV_RENAMES.get(name, name))).otherwise(F.lit(name))
        pos = F.array_position(F.col("header"), lookup)
        value = F.when(pos > 0, F.get("v", (pos - 1).cast("int")))
        return F.when(value != "", value)

    raw = data.select("path", "line_no", *[raw_value(n).alias(f"{n}_raw") for n, _ in FLASH_COLUMNS])
    typed = raw.select("*", *[_typed(F.col(f"{n}_raw"), t).alias(n) for n, t in FLASH_COLUMNS])
    failures = F.filter(
        F.array(*[F.when(F.col(f"{n}_raw").isNotNull() & F.col(n).isNull(), F.lit(n)) for n, _ in FLASH_COLUMNS]),
        lambda x: x.isNotNull())
    typed = typed.withColumn("_failed", failures)
    rows = typed.where(F.size("_failed") == 0).select(
        *[(F.coalesce(F.col(n), F.lit(0).cast(t)) if n in METRICS else F.col(n)).alias(n) for n, t in FLASH_COLUMNS])
    bad_lines = typed.where(F.size("_failed") > 0).select(
        "path", F.col("line_no").cast("int"), F.concat(F.lit("bad value in "), F.array_join("_failed", ", "))
        .alias("reason"))
    return rows, bad_files.unionByName(bad_lines)


def flash_report(files: DataFrame) -> DataFrame:
    return parse_flash_files(files)[0]


def write_flash(rows: DataFrame, rejects: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Gzip JSON lines under yyyy/MM/dd of the report date, at most ``rows_per_file`` rows a file;
    rejected lines and files with their reason beside them."""
    (rows.withColumn("yyyy", F.date_format("report_date", "yyyy"))
     .withColumn("MM", F.date_format("report_date", "MM")).withColumn("dd", F.date_format("report_date", "dd"))
     .hint("rebalance", "yyyy", "MM", "dd")
     .write.mode("append").option("compression", "gzip").option("maxRecordsPerFile", rows_per_file)
     .option("ignoreNullFields", "false").partitionBy("yyyy", "MM", "dd").json(f"{root}/report"))
    rejects.write.mode("append").json(f"{root}/rejects")


def run_flash_load(files: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """The flash load: stack every flash CSV of ``files`` and write report rows and rejects."""
    rows, rejects = parse_flash_files(files)
    write_flash(rows, rejects, root, rows_per_file)


def flash_site_daily(rows: DataFrame) -> DataFrame:
    """Per report day and facility: rows and the sum of each flash metric."""
    types = dict(FLASH_COLUMNS)
    return rows.groupBy("report_date", "facility_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(m).cast(types[m]).alias(m) for m in METRICS])


# ----------------------------------------------------------------------------
# Jobs over a folder of tables.

def route_flash_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_flash_files(Tables(spark, base_dir).flash_files)


def latest_flash_file_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_flash_file(Tables(spark, base_dir).flash_files)


def flash_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return flash_report(Tables(spark, base_dir).flash_files)


def flash_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flash lines and files set aside, with the reason (the side output of the flash load)."""
    return parse_flash_files(Tables(spark, base_dir).flash_files)[1]


def flash_site_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return flash_site_daily(flash_report(Tables(spark, base_dir).flash_files))


# ----------------------------------------------------------------------------
# What the jobs return, stated in SQL (DuckDB dialect, tables as views under their names).

ROUTE_FLASH_FILES_SQL = """
WITH f AS (SELECT path, string_split(path, '/')[-1] AS name FROM flash_files),
s AS (SELECT path, name, string_split(name, '_') AS parts,
             CASE WHEN contains(path, 'Raw_files/') OR contains(path, 'Processed_files/') THEN 'already_routed'
                  WHEN NOT (ends_with(name, '.csv') AND len(string_split(name, '_')) = 4) THEN 'bad_name'
                  ELSE 'routed' END AS status
      FROM f)
SELECT path, status,
       CASE WHEN status <> 'routed' THEN NULL
            WHEN contains(name, 'Dynamics') THEN 'Flash_EU/Raw_files/Dynamics/' || substr(parts[1], 1, 4) || '/'
                 || substr(parts[1], 5, 2) || '/' || substr(parts[1], 7, 2) || '/' || name
            ELSE 'Flash_EU/Raw_files/' || regexp_replace(parts[4], '\\.csv$', '') || '/' || substr(parts[1], 1, 4)
                 || '/' || substr(parts[1], 5, 2) || '/' || substr(parts[1], 7, 2) || '/' || parts[3] || '/' || name
       END AS target
FROM s
"""

LATEST_FLASH_FILE_SQL = """
WITH c AS (SELECT path, modification_time,
                  CASE WHEN contains(path, '_INV_') THEN 'INV' WHEN contains(path, '_IN_') THEN 'IN'
                       WHEN contains(path, '_OUT_') THEN 'OUT' END AS kind
           FROM flash_files WHERE ends_with(path, '.csv')),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY kind ORDER BY modification_time DESC, path DESC) AS rn
      FROM c WHERE kind IS NOT NULL)
SELECT kind, path, modification_time FROM r WHERE rn = 1
"""

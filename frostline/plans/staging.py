"""Load envelope files into append-only staging tables and keep a ledger of loads.

Envelopes are the gzip JSON lines written by the XML ingest under
``<type>/yyyy/MM/dd``.  One job loads every document type: it reads the
envelope folders of the look-back window with a declared schema (partition
pruning keeps older folders unread), skips files already present in staging,
appends the rest partitioned by load day, type and folder day, and appends one
ledger row per type.  A load reads only its own part of staging to count its
files, and only the window's folders to see what is there.  Each staging row carries its source file, so the staging table
itself is the record of what was loaded: a rerun, or a run after a crash
between the two writes, loads nothing twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators.tables import VersionedTable
from frostline.plans import landing
from frostline.session import work_dir
from frostline.sources.tables import Tables

ENVELOPE_SCHEMA = ("facility_id string, source_system_code string, filename string, filename_chunk string, "
                   "process_status string, parsing_date string, xml_data string, file_type string, "
                   "yyyy string, MM string, dd string")
STAGING_SCHEMA = ("source_file string, facility_id string, source_system_code string, filename string, "
                  "filename_chunk string, process_status string, parsing_date string, xml_data string, load_id string, "
                  "load_date date, file_type string, folder_day date")
LEDGER_SCHEMA = ("load_date date, table_name string, exec_start timestamp_ntz, exec_end timestamp_ntz, "
                 "files_processed bigint")
# Document types with a staging table.
DOCUMENT_TYPES = sorted(set(landing.FILE_TYPE_ALIASES.values()))
# Staging tables are named after the document type they hold.
TABLE_PREFIX = "staging_"


def read_envelopes(spark: SparkSession, silver_root: str) -> DataFrame:
    """Envelope rows with their source file and the day of their folder."""
    path = f"{silver_root}/record={landing.SILVER_ENVELOPE}"
    env = spark.read.schema(ENVELOPE_SCHEMA).option("basePath", path).option("mode", "FAILFAST").json(path)
    return env.select("*", F.col("_metadata.file_path").alias("source_file"),
                      F.to_date(F.concat("yyyy", "MM", "dd"), "yyyyMMdd").alias("folder_day"))


def pending_envelopes(envelopes: DataFrame, staged: DataFrame | None, load_date=None,
                      lookback_days: int | None = 1) -> DataFrame:
    """Envelope rows of files inside the window and not yet in staging.

    The window is [load_date - lookback_days, load_date]; ``lookback_days=None``
    takes every folder.  Files already loaded are removed with an anti join on
    the source file; a file's rows in staging carry the day of its folder, so the
    window limits both sides.
    """
    window = F.lit(True)
    if lookback_days is not None and load_date is not None:
        d = F.lit(load_date).cast("date")
        window = F.col("folder_day").between(F.date_sub(d, lookback_days), d)
    rows = envelopes.where(window)
    if staged is not None:
        rows = rows.join(staged.where(window).select("source_file").distinct(), "source_file", "left_anti")
    return rows


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """All staged rows; none where nothing was loaded yet."""
    if not _exists(spark, path):
        return spark.createDataFrame([], STAGING_SCHEMA)
    return spark.read.schema(STAGING_SCHEMA).parquet(path)


def load_staging(spark: SparkSession, silver_root: str, staging_root: str, ledger_root: str, load_date=None,
                 lookback_days: int | None = 1, clock=None) -> DataFrame:
    """Append pending envelopes to staging and one ledger row per type; returns the ledger."""
    now = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    start = now()
    load_day = load_date or start.date()
    rows = pending_envelopes(read_envelopes(spark, silver_root), read_staging(spark, staging_root), load_day, lookback_days)
    load_id = uuid.uuid4().hex
    rows = rows.drop("yyyy", "MM", "dd").withColumns({"load_date": F.lit(load_day).cast("date"), "load_id": F.lit(load_id)})
    rows.write.mode("append").partitionBy("load_date", "file_type", "folder_day").parquet(staging_root)
    end = now()
    loaded = read_staging(spark, staging_root).where((F.col("load_date") == F.lit(load_day)) & (F.col("load_id") == load_id))
    counts = loaded.groupBy("file_type").agg(F.count_distinct("source_file").alias("files_processed"))
    types = spark.createDataFrame([(t,) for t in DOCUMENT_TYPES], "file_type string")
    ledger_rows = types.join(counts, "file_type", "left").fillna(0, ["files_processed"]).select(
        F.lit(load_day).cast("date").alias("load_date"),
        F.concat(F.lit(TABLE_PREFIX), F.lower("file_type")).alias("table_name"),
        F.lit(start).cast("timestamp_ntz").alias("exec_start"), F.lit(end).cast("timestamp_ntz").alias("exec_end"),
        "files_processed")
    ledger = VersionedTable(spark, ledger_root)
    previous = ledger.read(LEDGER_SCHEMA)
    fresh = ledger_rows.join(previous.select("load_date", "table_name", "exec_start"),
                             ["load_date", "table_name", "exec_start"], "left_anti")
    ledger.write(previous.unionByName(fresh))
    return ledger.read()


def newest_loads(ledger: DataFrame) -> DataFrame:
    """Newest load date per staging table."""
    return ledger.groupBy("table_name").agg(F.max("load_date").alias("last_loaded_date"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# ----------------------------------------------------------------------------
# Jobs over a folder of tables.

def _silver(spark: SparkSession, base_dir: str, root: str) -> None:
    landing.write_silver(landing.parse_landing(Tables(spark, base_dir).landing_files), root)


def staging_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the landing table, load every envelope into staging, return the staged rows."""
    root = f"{work_dir(spark)}/staging-{uuid.uuid4().hex}"
    _silver(spark, base_dir, f"{root}/silver")
    load_staging(spark, f"{root}/silver", f"{root}/staging", f"{root}/ledger", load_date=dt.date(2026, 12, 2),
                 lookback_days=None)
    return read_staging(spark, f"{root}/staging").drop("xml_data", "load_id")


def load_ledger_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two loads of the same envelopes: the second finds nothing new; the ledger with newest dates."""
    root = f"{work_dir(spark)}/ledger-{uuid.uuid4().hex}"
    _silver(spark, base_dir, f"{root}/silver")
    for day in (dt.date(2026, 12, 1), dt.date(2026, 12, 2)):
        ledger = load_staging(spark, f"{root}/silver", f"{root}/staging", f"{root}/ledger", load_date=day,
                              lookback_days=None)
    return ledger.join(newest_loads(ledger), "table_name")

"""Continuous XML ingest: landing files are taken once each, in bounded batches.

Files arrive as rows.  A queue folder holds them in Parquet pieces of at most ``max_files`` files, and each
micro-batch takes one piece; a folder of plain files can be streamed as well.  The checkpoint
records what was taken, and the file sink commits outcomes and envelopes of a batch
atomically in its own log, so a replayed batch never writes twice.  With
``available_now`` the job processes what has arrived and stops, which is the
scheduled (run-once) mode; otherwise it keeps polling.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.plans import landing
from frostline.session import work_dir
from frostline.sources.tables import Tables

DEFAULT_MAX_FILES = 10_000
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
QUEUE_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"
# Columns of the ingest output (the file sink's log names the committed files).
SILVER_READ_SCHEMA = ("path string, status string, error string, n_envelopes bigint, facility_id string, "
                      "source_system_code string, filename string, filename_chunk string, process_status string, "
                      "parsing_date string, xml_data string, oversize boolean, record string, file_type string, "
                      "yyyy string, MM string, dd string")


def queue_files(files: DataFrame, queue: str, max_files: int = DEFAULT_MAX_FILES) -> None:
    """Add landing files (path, modification_time, length, content) to the queue folder.

    Files whose path is queued already are left out, so a repeated call adds nothing.
    Executors write the pieces; no content passes through the driver.
    """
    rows = files.select("path", F.col("modification_time").cast("timestamp_ntz").alias("modification_time"), "length",
                        "content")
    if _exists(files.sparkSession, queue):
        rows = rows.join(files.sparkSession.read.schema(QUEUE_SCHEMA).parquet(queue).select("path"), "path", "left_anti")
    rows.write.mode("append").option("maxRecordsPerFile", max_files).parquet(queue)


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def queued_files(spark: SparkSession, queue: str) -> DataFrame:
    """Stream of the queue's files, one piece in each micro-batch.

    A piece is often a single row group, which one task reads; its files are then dealt out to all cores for parsing.
    """
    files = spark.readStream.schema(QUEUE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(queue)
    return files.repartition(spark.sparkContext.defaultParallelism)


def folder_files(spark: SparkSession, root: str, max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Stream of the plain files under ``root``, with paths relative to it.

    Spark plans no read for a file of zero bytes, so empty files don't appear here; queue them to get their outcome.
    """
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", max_files).load(root))
    anchor = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    relative = F.element_at(F.split(F.col("path"), re.escape(anchor), 2), -1)
    return files.select(relative.alias("path"), F.col("modificationTime").alias("modification_time"),
                        "length", "content")


def start_ingest(files: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Start the ingest of a stream of files; outcomes and envelopes land under ``out`` partitioned by record kind and type."""
    rows = landing.silver_layout(landing.silver_records(landing.parse_landing(files)))
    writer = (rows.writeStream.format("json").option("compression", "gzip").option("ignoreNullFields", "false")
              .option("checkpointLocation", checkpoint).partitionBy(*landing.SILVER_PARTITIONS)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out)


def read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Committed file outcomes written by the ingest."""
    return (spark.read.schema(SILVER_READ_SCHEMA).json(out).where(F.col("record") == landing.SILVER_OUTCOME)
            .select("path", "file_type", "status", "error", "n_envelopes"))


def read_envelopes(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.schema(SILVER_READ_SCHEMA).json(out).where(F.col("record") == landing.SILVER_ENVELOPE)
            .select("path", "file_type", *landing.ENVELOPE_COLUMNS))


def stream_file_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue the landing table's files, ingest them as a stream, and return the outcome of each file."""
    root = f"{work_dir(spark)}/landing-stream-{uuid.uuid4().hex}"
    queue_files(Tables(spark, base_dir).landing_files, f"{root}/queue")
    start_ingest(queued_files(spark, f"{root}/queue"), f"{root}/silver", f"{root}/checkpoint").awaitTermination()
    return read_outcomes(spark, f"{root}/silver").select("path", "file_type", "status")

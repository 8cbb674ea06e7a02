"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock, ANSI arithmetic, adaptive execution.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # whole files travel to the Python parsers one Arrow batch at a time: keep batches small
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "frostline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Target bytes per shuffle partition and per scan split on a cluster.
PARTITION_BYTES = 256 * 1024 * 1024
# Upper bound on initial shuffle partitions.
MAX_SHUFFLE_PARTITIONS = 50_000


def scale_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings sized for a cluster run over ``input_bytes`` of Parquet with ``total_cores`` task slots.

    Jobs partially aggregate before they shuffle, so shuffles carry far less
    than the input: shuffle partitions start at about one per GiB of input, at
    least three waves of tasks and at most ``MAX_SHUFFLE_PARTITIONS`` (map x
    reduce blocks grow with the square), and AQE coalesces small ones and
    splits skewed ones (above 1 GiB) at run time.  Scan splits are 256 MiB.
    """
    shuffle = min(max(3 * total_cores, input_bytes // (4 * PARTITION_BYTES)), MAX_SHUFFLE_PARTITIONS)
    return {
        "spark.sql.shuffle.partitions": str(int(shuffle)),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * PARTITION_BYTES),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(64 * 1024 * 1024),
    }


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job-owned tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting (tests, notebooks) gets a fresh folder of its
    own; on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    current = tempfile.mkdtemp(prefix="frostline-")
    sc.setCheckpointDir(current)
    return sc.getCheckpointDir().rstrip("/")

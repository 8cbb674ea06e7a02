"""Staging loads: every envelope lands once, reruns add nothing, the ledger counts files."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from frostline.plans import landing, staging


def test_staging_loads_each_envelope_once(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="staging-test-")
    files = spark.read.parquet(f"{sf_dir}/landing_files.parquet")
    landing.write_silver(landing.parse_landing(files), f"{root}/silver")
    expected = landing.xml_to_silver(files)[1].count()
    stored = landing.stored_outcomes(spark, f"{root}/silver")
    assert stored.count() == files.count()
    assert stored.agg(F.sum("n_envelopes")).first()[0] == expected
    for day in (dt.date(2026, 12, 1), dt.date(2026, 12, 2)):
        ledger = staging.load_staging(spark, f"{root}/silver", f"{root}/st", f"{root}/led", load_date=day,
                                      lookback_days=None)
    staged = spark.read.parquet(f"{root}/st")
    assert staged.count() == expected
    first = ledger.where(F.col("load_date") == dt.date(2026, 12, 1)).agg(F.sum("files_processed")).first()[0]
    second = ledger.where(F.col("load_date") == dt.date(2026, 12, 2)).agg(F.sum("files_processed")).first()[0]
    assert first == staged.select("source_file").distinct().count()
    assert second == 0


def test_lookback_window_limits_folders(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="staging-window-")
    landing.write_silver(landing.parse_landing(spark.read.parquet(f"{sf_dir}/landing_files.parquet")),
                         f"{root}/silver")
    envs = staging.read_envelopes(spark, f"{root}/silver")
    day = envs.agg(F.max("folder_day")).first()[0]
    pending = staging.pending_envelopes(envs, None, day, 1)
    assert pending.where(F.col("folder_day") < day - dt.timedelta(days=1)).count() == 0
    assert pending.count() == envs.where(F.col("folder_day") >= day - dt.timedelta(days=1)).count()


def test_a_load_reads_its_own_part_of_staging(spark, small_dir, capsys):
    root = tempfile.mkdtemp(prefix="staging-parts-")
    landing.write_silver(landing.parse_landing(spark.read.parquet(f"{small_dir}/landing_files.parquet")),
                         f"{root}/silver")
    envs = staging.read_envelopes(spark, f"{root}/silver")
    day = envs.agg(F.max("folder_day")).first()[0]
    in_window = envs.where(F.col("folder_day") >= day - dt.timedelta(days=1))
    before = staging.load_staging(spark, f"{root}/silver", f"{root}/st", f"{root}/led", day - dt.timedelta(days=900))
    assert before.agg(F.sum("files_processed")).first()[0] == 0 and staging.read_staging(spark, f"{root}/st").count() == 0
    for _ in range(2):
        staging.load_staging(spark, f"{root}/silver", f"{root}/st", f"{root}/led", day)
    staged = staging.read_staging(spark, f"{root}/st")
    assert staged.count() == in_window.count() > 0
    capsys.readouterr()
    staging.pending_envelopes(envs, staged, day, 1).explain("formatted")
    filters = [x for x in capsys.readouterr().out.splitlines() if x.startswith("PartitionFilters")]
    assert filters and all("folder_day" in x or "yyyy" in x for x in filters)


def test_second_load_of_a_day_records_no_files(spark, small_dir):
    root = tempfile.mkdtemp(prefix="staging-twice-")
    landing.write_silver(landing.parse_landing(spark.read.parquet(f"{small_dir}/landing_files.parquet")),
                         f"{root}/silver")
    for hour in (1, 2):
        ledger = staging.load_staging(spark, f"{root}/silver", f"{root}/st", f"{root}/led", load_date=dt.date(2026, 12, 1),
                                      lookback_days=None, clock=lambda: dt.datetime(2026, 12, 1, hour))
    counts = {r.exec_start.hour: r.n for r in ledger.groupBy("exec_start").agg(F.sum("files_processed").alias("n")).collect()}
    assert counts[1] > 0 and counts[2] == 0

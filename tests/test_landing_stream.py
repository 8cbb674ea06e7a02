from pyspark.sql import functions as F

from frostline.plans import landing
from frostline.sources.tables import Tables
from frostline.streaming import landing as streams


def _run(files, tmp_path):
    query = streams.start_ingest(files, f"{tmp_path}/silver", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    return [p for p in query.recentProgress if p["numInputRows"]]


def test_queued_files_are_taken_once_in_bounded_batches(spark, small_dir, tmp_path):
    files = Tables(spark, small_dir).landing_files
    queue = f"{tmp_path}/queue"
    half = files.where("length % 2 = 0")
    streams.queue_files(half, queue, max_files=7)
    assert all(p["numInputRows"] <= 7 for p in _run(streams.queued_files(spark, queue), tmp_path))
    streams.queue_files(files, queue, max_files=7)  # holds the first half again
    assert _run(streams.queued_files(spark, queue), tmp_path)
    assert not _run(streams.queued_files(spark, queue), tmp_path)

    found = sorted(map(tuple, streams.read_outcomes(spark, f"{tmp_path}/silver").collect()))
    outcomes, envelopes = landing.xml_to_silver(files)
    assert found == sorted(map(tuple, outcomes.select("path", "file_type", "status", "error", "n_envelopes").collect()))
    assert streams.read_envelopes(spark, f"{tmp_path}/silver").count() == envelopes.count()


def test_files_of_one_piece_are_dealt_out_to_all_cores(spark, small_dir, tmp_path):
    streams.queue_files(Tables(spark, small_dir).landing_files.coalesce(1), f"{tmp_path}/queue")
    tasks = streams.queued_files(spark, f"{tmp_path}/queue").select("path", F.spark_partition_id().alias("task"))
    tasks.writeStream.format("memory").queryName("dealt").trigger(availableNow=True).start().awaitTermination()
    assert spark.table("dealt").select("task").distinct().count() == spark.sparkContext.defaultParallelism


def test_plain_files_of_a_folder(spark, tmp_path):
    # a small file made up for the test
    folder = tmp_path / "landing/Processed/WMS/01/2026-November/03/DOCUMENT"
    folder.mkdir(parents=True)
    (folder / "a.xml").write_text("<Documents><Document_List/></Documents>")
    _run(streams.folder_files(spark, f"{tmp_path}/landing"), tmp_path)
    (row,) = streams.read_outcomes(spark, f"{tmp_path}/silver").collect()
    assert (row.path, row.status) == ("Processed/WMS/01/2026-November/03/DOCUMENT/a.xml", "Parsed")

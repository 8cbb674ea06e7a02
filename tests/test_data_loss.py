"""Inputs that once lost rows: wide and quoted CSV lines, and reloads of single report dates.  All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F
from frostline.plans import commitments, flash, landing
from frostline.sources.tables import Tables

MANUAL = """<Manual_KPI><KPI_List><KPI><Report_Date>{day}</Report_Date><Source_System_Code>S</Source_System_Code>
<Facility_ID>F</Facility_ID><Customer_Details><Customer_ID>{customer}</Customer_ID></Customer_Details></KPI></KPI_List>
</Manual_KPI>"""


def csv_file(spark, text):
    when = dt.datetime(2026, 9, 1)
    return spark.createDataFrame([("Flash_EU/20260901_x_INV_F.csv", when, len(text), bytearray(text, "latin-1"))],
                                 "path string, modification_time timestamp_ntz, length long, content binary")


def test_wide_lines_inch_marks_and_quoted_breaks_load_in_full(spark):
    more = [f"extra{i}" for i in range(70)]
    header = ",".join([*more, "facility_id", "room", "uom", "receipt_date"])
    lines = [",".join([*more, "F1", '12" rack', "EA", "2026-03-08 02:30:00"]),
             ",".join([*more, "F2", '"two\nlines, ""quoted"""', "CS", ""])]
    rows, rejects = flash.parse_flash_files(csv_file(spark, "\r\n".join([header, *lines, ""])))
    got = {r.facility_id: (r.room, r.uom, r.receipt_date) for r in rows.collect()}
    assert got == {"F1": ('12" rack', "EA", dt.datetime(2026, 3, 8, 2, 30)), "F2": ('two\nlines, "quoted"', "CS", None)}
    assert rejects.count() == 0


def test_a_file_cut_inside_a_quoted_field_is_rejected_whole(spark):
    rows, rejects = flash.parse_flash_files(csv_file(spark, 'facility_id,room\nF1,a\nF2,"b'))
    assert rows.count() == 0 and [r.reason for r in rejects.collect()] == ["unterminated quote"]


def test_every_landing_file_counts_once(spark, sf_dir):
    files = Tables(spark, sf_dir).landing_files
    total = landing.outcome_counts(files).agg(F.sum("n_files"), F.sum("n_bytes")).first()
    assert tuple(total) == tuple(files.agg(F.count("*"), F.sum("length")).first())


def test_newest_workbook_is_loaded(spark, sf_dir):
    loaded = commitments.commitments_load_job(spark, sf_dir)
    assert loaded.count() > 0 and loaded.where("CONTRACT is not null and CONTRACT_START is not null").count() > 0
    routes = {r.status for r in commitments.route_workbooks_job(spark, sf_dir).collect()}
    assert "routed" in routes

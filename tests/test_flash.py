"""Flash CSV jobs: routing against SQL, parsing against a pandas reading of each file."""

import csv
import datetime as dt
import io
import os

import pyarrow.parquet as pq
import pytest

from frostline.plans import flash as FL
from frostline.sources.tables import table_path
from frostline.testing import check_against_sql, compare_rows, duckdb_views


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def flash_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("job,sql", [(FL.route_flash_files_job, FL.ROUTE_FLASH_FILES_SQL),
                                     (FL.latest_flash_file_job, FL.LATEST_FLASH_FILE_SQL)])
def test_routing_matches_sql(spark, flash_dir, job, sql):
    assert check_against_sql(job(spark, flash_dir), duckdb_views(flash_dir), sql) == []


def _typed(name, kind, value):
    t = dict(FL.FLASH_COLUMNS)[name]
    if value is None:
        return True, (0 if name in FL.METRICS else None)
    try:
        if t == "date":
            return True, dt.datetime.strptime(value, "%Y%m%d").date()
        if t == "timestamp_ntz":
            return True, dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        if t == "double":
            return True, float(value.replace(",", "."))
        if t == "bigint":
            return True, int(value)
    except ValueError:
        return False, None
    return True, value


def python_flash(raw_files):
    rows = []
    for f in raw_files:
        name = f["path"].split("/")[-1]
        if not f["path"].endswith(".csv"):
            continue
        kind = next((k for k, m in FL.KINDS.items() if m in name), None)
        if kind is None:
            continue
        text = f["content"].decode("latin-1")
        if not text or text.count('"') % 2:
            continue
        lines = [ln for ln in csv.reader(io.StringIO(text.replace("\r\n", "\n").replace("\r", "\n")))]
        header = [h.lower() for h in lines[0]]
        for values in lines[1:]:
            if not values or values == [""] * len(values) and len(values) <= 1:
                continue
            out, ok = [], True
            for col, _ in FL.FLASH_COLUMNS:
                src = FL.INV_RENAMES.get(col, col) if kind == "INV" else col
                v = values[header.index(src)] if src in header and header.index(src) < len(values) else None
                v = v if v != "" else None
                good, typed = _typed(col, kind, v)
                ok = ok and good
                out.append(typed)
            if ok:
                rows.append(tuple(out))
    return rows


def test_flash_report_matches_python_reading(spark, flash_dir):
    raw = pq.read_table(table_path(flash_dir, "flash_files")).to_pylist()
    got = [tuple(r) for r in FL.flash_report_job(spark, flash_dir).collect()]
    assert compare_rows(got, python_flash(raw)) == []


def test_flash_site_daily_sums_report(spark, flash_dir):
    report = FL.flash_report_job(spark, flash_dir)
    daily = FL.flash_site_daily(report).collect()
    assert sum(r.n_rows for r in daily) == report.count()


def test_flash_load_writes_dated_gzip_files(spark, flash_dir):
    import glob
    import gzip
    import tempfile

    root = tempfile.mkdtemp(prefix="flash-load-")
    files = spark.read.parquet(table_path(flash_dir, "flash_files"))
    FL.run_flash_load(files, root, rows_per_file=50)
    parts = glob.glob(f"{root}/report/yyyy=*/MM=*/dd=*/*.json.gz")
    assert parts
    counts = [sum(1 for _ in gzip.open(p)) for p in parts]
    assert max(counts) <= 50
    assert sum(counts) == FL.flash_report(files).count()
    rejects = spark.read.json(f"{root}/rejects")
    assert rejects.where("reason is null").count() == 0


def test_flash_rejects_complement_report(spark, flash_dir):
    raw = pq.read_table(table_path(flash_dir, "flash_files")).to_pylist()
    rejects = FL.flash_rejects_job(spark, flash_dir).collect()
    bad_files = {r.path for r in rejects if r.line_no is None}
    bad_lines = [r for r in rejects if r.line_no is not None]
    data_lines = 0
    for f in raw:
        name = f["path"].split("/")[-1]
        if not f["path"].endswith(".csv") or not any(m in name for m in FL.KINDS.values()):
            continue
        text = f["content"].decode("latin-1")
        if f["path"] in bad_files:
            assert not text or text.count('"') % 2
            continue
        data_lines += sum(1 for ln in text.replace("\r\n", "\n").replace("\r", "\n").split("\n")[1:] if ln)
    assert len(bad_lines) + FL.flash_report_job(spark, flash_dir).count() == data_lines
    assert all(r.reason for r in rejects)

"""Landing-file jobs: path metadata against SQL; parsing and flattening against a direct reading."""

import datetime as dt
import gzip
import json
import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from frostline.functions import xml_docs
from frostline.plans import landing as L
from frostline.sources.tables import Tables, table_path
from frostline.testing import check_against_sql, duckdb_views

SQL_CASES = [
    (L.landing_file_metadata_job, L.LANDING_FILE_METADATA_SQL),
    (L.select_file_batch_job, L.SELECT_FILE_BATCH_SQL),
    (L.feed_health_job, L.FEED_HEALTH_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def land_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def raw_files(land_dir):
    return pq.read_table(table_path(land_dir, "landing_files")).to_pylist()


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_path_jobs_match_sql(spark, land_dir, job, sql):
    assert check_against_sql(job(spark, land_dir), duckdb_views(land_dir), sql) == []


def _decode(data):
    if data[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return data.decode("utf-16")
    head = data[:200].decode("latin-1")
    if head.startswith("<?xml") and "encoding=" in head.split("?>")[0]:
        enc = head.split("encoding=")[1][1:].split(head.split("encoding=")[1][0])[0]
        try:
            return data.decode(enc)
        except (LookupError, UnicodeDecodeError):
            pass
    for enc in ("utf-8", "cp1252", "latin-1"):
        try:
            return data.decode(enc)
        except UnicodeDecodeError:
            continue


def _direct_status(row, file_type):
    if file_type == "UNKNOWN":
        return "Unknown_filetype"
    try:
        data = gzip.decompress(row["content"]) if ".gz" in row["path"] else row["content"]
        text = _decode(data)
        if "?>" in text[:200] and text.lstrip("﻿").startswith("<?xml"):
            text = text.split("?>", 1)[1]
        ET.fromstring(text)
        return "Parsed"
    except Exception:
        return "Parsing_error"


def test_xml_outcomes(spark, land_dir, raw_files):
    meta = {r.path: r.file_type for r in L.landing_file_metadata_job(spark, land_dir).collect()}
    got = {r.path: (r.status, r.error, r.n_envelopes) for r in L.xml_to_silver_job(spark, land_dir).collect()}
    assert set(got) == {r["path"] for r in raw_files}
    for r in raw_files:
        status, error, n = got[r["path"]]
        assert status == _direct_status(r, meta[r["path"]]), r["path"]
        assert (error is None) == (status == "Parsed")
        assert (n >= 1) == (status == "Parsed")


def _local(tag):
    return tag.split("}")[-1].split(":")[-1].lower()


def _kids(el, name):
    return [c for c in el if _local(c.tag) == name]


def _leaf(el, name):
    found = _kids(el, name)
    if not found:
        return None
    c = found[0]
    nil = any(_local(k) == "nil" and v == "true" for k, v in c.attrib.items())
    return None if nil or not (c.text or "").strip() else c.text.strip()


def test_document_lines_flat(spark, land_dir, raw_files):
    outcomes = {r.path: r for r in L.xml_to_silver_job(spark, land_dir).collect()}
    want = []
    for r in raw_files:
        o = outcomes[r["path"]]
        if o.file_type != "DOCUMENT" or o.status != "Parsed":
            continue
        data = gzip.decompress(r["content"]) if ".gz" in r["path"] else r["content"]
        text = _decode(data)
        if text.lstrip("﻿").startswith("<?xml"):
            text = text.split("?>", 1)[1]
        root = ET.fromstring(text)
        for doc in _kids(root, "document"):
            head = [_leaf(doc, k) for k in ("internal_id", "document_type", "status", "customer_id")]
            lines = [ln for dl in _kids(doc, "document_lines") for ln in _kids(dl, "document_line")]
            if not lines:
                want.append((r["path"], *head) + (None,) * 7)
            for ln in lines:
                lpart = [_leaf(ln, k) for k in ("line_no", "item_id", "units")]
                invs = [i for d in _kids(ln, "line_dtls") for i in _kids(d, "inventory")]
                if not invs:
                    want.append((r["path"], *head, *lpart) + (None,) * 4)
                for inv in invs:
                    want.append((r["path"], *head, *lpart,
                                 *[_leaf(inv, k) for k in ("lpn", "whse_lot_number", "units", "net_weight")]))
    got = [tuple(x) for x in L.document_lines_flat_job(spark, land_dir).collect()]
    key = lambda t: tuple("" if v is None else v for v in t)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_encoding_detect(spark, land_dir, raw_files):
    got = {r.path: (r.encoding, r.n_chars) for r in L.file_encoding_detect_job(spark, land_dir).collect()}
    for r in raw_files:
        try:
            data = gzip.decompress(r["content"]) if ".gz" in r["path"] else r["content"]
        except (OSError, EOFError):
            data = r["content"]
        if not data:
            assert r["path"] not in got
            continue
        assert got[r["path"]][1] == len(_decode(data))


def test_oversize_documents_split_and_reassemble(spark):
    # made-up order documents, enough of them to pass the size limit
    docs = "".join(
        f"<Document><Internal_ID>{i}</Internal_ID><Status>OPEN</Status><Note>{'x' * 400}</Note></Document>"
        for i in range(4000))
    content = f'<?xml version="1.0" encoding="UTF-8"?><Document_List>{docs}</Document_List>'.encode()
    rows = [("Processed/WMS/0001/2026-October/1/DOCUMENTS/big_0001.xml", dt.datetime(2026, 10, 1, 12), len(content),
             bytearray(content))]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")
    outcomes, env = L.xml_to_silver(files)
    assert outcomes.first().n_envelopes > 1
    chunks = env.orderBy("filename_chunk").collect()
    assert all(len(c.xml_data.encode()) < L.OVERSIZE_BYTES for c in chunks)
    ids = [d["internal_id"] for c in sorted(chunks, key=lambda c: int(c.filename_chunk.split("_")[-2]))
           for d in json.loads(c.xml_data)["document_list"]["document"]]
    assert ids == [str(i) for i in range(4000)]
    assert {c.process_status for c in chunks} == {"0"}


def test_lone_oversize_document_splits_by_lines_then_inventory(spark):
    # one made-up order with many lines, each line with a few inventory rows, well over the limit
    lines = "".join(
        f"<Document_Line><Line_No>{n}</Line_No><Line_Dtls>"
        + "".join(f"<Inventory><LPN>{n}-{k}</LPN><Note>{'y' * 300}</Note></Inventory>" for k in range(3))
        + "</Line_Dtls></Document_Line>" for n in range(1500))
    content = (f"<Document_List><Document><Internal_ID>1</Internal_ID><Document_Lines>{lines}</Document_Lines>"
               f"</Document></Document_List>").encode()
    rows = [("Processed/WMS/0001/2026-October/1/DOCUMENT/lone_0001.xml", dt.datetime(2026, 10, 1), len(content),
             bytearray(content))]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")
    _, env = L.xml_to_silver(files)
    pieces = env.collect()
    assert len(pieces) > 1
    assert not any(s.oversize or s.n_bytes >= L.OVERSIZE_BYTES for s in L.envelope_sizes(env).collect())
    lpns = [i["lpn"] for p in sorted(pieces, key=lambda p: [int(x) for x in p.filename_chunk.split("_")[2:-1]])
            for d in json.loads(p.xml_data)["document_list"]["document"]
            for ln in d["document_lines"]["document_line"] for i in ln["line_dtls"]["inventory"]]
    assert lpns == [f"{n}-{k}" for n in range(1500) for k in range(3)]


def test_large_documents_come_in_pieces_that_hold_every_inventory_row(spark, land_dir):
    parsed = L.parse_landing(Tables(spark, land_dir).large_documents).cache()
    env = L.envelopes(parsed)
    assert not L.envelope_sizes(env).where("oversize").count()
    number = lambda r: [int(x) for x in (r.filename_chunk or "")[len(r.filename) + 1:].split("_") if x]
    rows = lambda documents: [i for d in documents for ln in d["document_lines"]["document_line"] or []
                              for i in ln["line_dtls"]["inventory"] or []]
    for whole in parsed.collect():
        pieces = sorted(env.where(env.path == whole.path).collect(), key=number)
        found = [d for p in pieces for d in json.loads(p.xml_data)["document_list"]["document"]]
        assert rows(found) == rows(map(json.loads, whole.records))


def test_encoding_of_damaged_files():
    """Texts damaged on purpose."""
    cut = "<a>é</a>".encode("utf-16")[:-1]
    assert xml_docs.detect_encoding(cut) == ("UTF-16", "<a>é</a�")
    declared = b'<?xml version="1.0" encoding="utf-8"?><a>\xe9</a>'
    assert xml_docs.detect_encoding(declared) == ("UTF-8", declared.decode("cp1252"))


def test_leaf_attributes_are_ignored_when_flattening(spark):
    xml = ('<Document_List><Document><Internal_Id>{7}</Internal_Id><Status code="x"/><Document_Lines><Document_Line>'
           '<Line_No>1</Line_No><Line_Dtls><Inventory><LPN>p</LPN><Net_Weight uom="LB">5</Net_Weight></Inventory>'
           '</Line_Dtls></Document_Line></Document_Lines></Document></Document_List>')
    header, records = xml_docs.split_records(xml_docs.xml_to_tree(xml, "DOCUMENT"), "DOCUMENT")
    parsed = spark.createDataFrame([("f.xml", None, "DOCUMENT", L.PARSED, records)],
                                   "path string, modification_time timestamp_ntz, file_type string, status string, "
                                   "records array<string>")
    row = L.document_lines_flat(parsed).first()
    assert (row.internal_id, row.status, row.line_no, row.lpn, row.net_weight) == ("{7}", None, "1", "p", "5")

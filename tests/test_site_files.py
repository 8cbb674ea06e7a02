"""Tables from the files that sites send, against a plain reading of the same XML."""

import collections
import datetime as dt
import gzip
import xml.etree.ElementTree as ET
from decimal import Decimal, InvalidOperation

import pytest
from frostline.plans import landing, site_files
from frostline.sources.tables import Tables

NIL = "{http://www.w3.org/2001/XMLSchema-instance}nil"


def lowered(element):
    """Tag and child elements by lower-cased tag; a nil or empty leaf is None."""
    children = collections.defaultdict(list)
    for child in element:
        children[child.tag.lower()].append(lowered(child))
    text = None if element.get(NIL) == "true" or not (element.text or "").strip() else element.text
    return {"text": text, "children": children}


def value(node, tag, kind=str):
    found = node["children"].get(tag)
    text = found[0]["text"] if found else None
    try:
        return None if text is None else kind(text)
    except (ValueError, InvalidOperation):
        return None


def time(text):
    return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf_dir):
    return sf_dir.replace("sf0.01", request.param)


def trees(spark, folder, file_type):
    """(site, version, root) of each file that parses."""
    files = landing.of_type(Tables(spark, folder).site_files, file_type)
    for r in sorted(files.collect(), key=lambda r: (r.modification_time, r.path)):
        try:
            content = bytes(r.content)
            root = ET.fromstring(gzip.decompress(content) if ".gz" in r.path else content)
        except (ET.ParseError, OSError, EOFError):
            continue
        yield tuple(r.path.split("/")[1:3]), lowered(root)


def plain_documents(spark, folder):
    current = {}
    for site, root in trees(spark, folder, "DOCUMENT"):
        for doc in root["children"]["document"]:
            key = (*site, value(doc, "internal_id", int), value(doc, "document_type"))
            if key[2] is not None:
                current.pop(key, None)
                current[key] = doc
    return current


def lines_of(doc):
    return [line for lines in doc["children"]["document_lines"] for line in lines["children"]["document_line"]]


def test_current_documents(spark, folder):
    want = collections.Counter()
    for key, doc in plain_documents(spark, folder).items():
        head = (*key, value(doc, "status"), value(doc, "customer_id"), value(doc, "create_date", time),
                value(doc, "actual_rcpt_ship_date", time))
        for line in lines_of(doc) or [{"children": {}}]:
            want[(*head, value(line, "internal_id", int), value(line, "item_id"), value(line, "units", Decimal),
                  value(line, "cut_units", Decimal), value(line, "cut_reason_code"))] += 1
    assert collections.Counter(map(tuple, site_files.document_tables_from_files_job(spark, folder).collect())) == want


def test_order_kpis(spark, folder):
    days = collections.defaultdict(lambda: [0, Decimal(0), []])
    for key, doc in plain_documents(spark, folder).items():
        shipped, created = value(doc, "actual_rcpt_ship_date", time), value(doc, "create_date", time)
        if key[3] == "ORDER" and shipped:
            row = days[(shipped.date(), *key[:2], value(doc, "customer_id") or "-")]
            row[0] += 1
            row[1] += sum(max(value(line, "cut_units", Decimal) or 0, 0) for line in lines_of(doc))
            if value(doc, "status") == "DISPATCHED" and created:
                row[2].append(int((shipped - created).total_seconds() / 3600) / 24)
    got = {tuple(r[:4]): r[4:] for r in site_files.order_kpis_from_files_job(spark, folder).collect()}
    assert got.keys() == days.keys()
    for key, (n, cut, leads) in days.items():
        assert got[key][:2] == (n, cut)
        assert got[key][2] == (pytest.approx(sum(leads) / len(leads)) if leads else None)


def test_appointments(spark, folder):
    current = {}
    for site, root in trees(spark, folder, "APPOINTMENT"):
        for a in root["children"]["appointment"]:
            current[(*site, value(a, "appointment_id"))] = a
    days = collections.defaultdict(collections.Counter)
    for key, a in current.items():
        scheduled, check_in, check_out = (value(a, c, time) for c in ("scheduled", "check_in", "check_out"))
        side = {"INBOUND": "in", "OUTBOUND": "out"}.get(value(a, "direction"))
        if key[2] is None or scheduled is None or side is None:
            continue
        row = days[(scheduled.date(), *key[:2], value(a, "customer_id") or "-")]
        row[f"{side}_loads_total"] += 1
        kind = {"LIVE": "live", "DROP": "drop", "RAIL": "rail", "FLOOR": "floor_loaded"}.get(value(a, "load_type"))
        row[f"{side}_loads_{kind}"] += kind is not None
        row[f"{side}_no_show_appointments"] += check_in is None
        row[f"{side}_late_appointments"] += check_in is not None and check_in > scheduled
        if check_in and check_out:
            row[f"{side}_total_turn_time"] += (check_out - check_in).total_seconds() / 60
    got = site_files.kpi_appointments_job(spark, folder)
    rows = {tuple(r[:4]): r for r in got.collect()}
    assert rows.keys() == days.keys()
    for key, want in days.items():
        assert {c: rows[key][c] for c in got.columns[4:]} == {c: want[c] for c in got.columns[4:]}

"""Read the first worksheet of an xlsx workbook with the standard library.

An xlsx file is a zip of XML parts; this reader resolves shared and inline
strings, keeps numbers as their text and turns cells of date-formatted
columns into ISO timestamps.  It runs inside ``mapInPandas``, one workbook per
row, so Spark reads many workbooks in parallel.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import xml.etree.ElementTree as ET
import zipfile

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL = re.compile(r"([A-Z]+)(\d+)")
# Day zero of spreadsheet serial dates.
EXCEL_EPOCH = dt.datetime(1899, 12, 30)
# Built-in number formats that show dates.
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")) for f in root.iterfind("m:numFmts/m:numFmt", _NS)
              if any(k in (f.get("formatCode") or "").lower() for k in ("yy", "dd", "mm"))}
    xfs = root.find("m:cellXfs", _NS)
    out = set()
    for i, xf in enumerate(xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or fid in custom:
            out.add(i)
    return out


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Rows of the first worksheet as lists of cell texts (gaps are None)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    book = ET.fromstring(z.read("xl/workbook.xml"))
    first = book.find("m:sheets/m:sheet", _NS)
    rel_id = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iterfind("p:Relationship", _NS) if r.get("Id") == rel_id)
    sheet_path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
    dates = _date_styles(z)
    rows: dict[int, dict[int, str | None]] = {}
    for c in ET.fromstring(z.read(sheet_path)).iter(f"{{{_NS['m']}}}c"):
        m = _CELL.match(c.get("r", ""))
        if not m:
            continue
        kind, v = c.get("t"), c.find("m:v", _NS)
        if kind == "s":
            value = shared[int(v.text)] if v is not None else None
        elif kind == "inlineStr":
            value = _text(c)
        elif kind == "b":
            value = "true" if v is not None and v.text == "1" else "false"
        else:
            value = v.text if v is not None else None
            if value is not None and kind is None and int(c.get("s", "0")) in dates:
                value = (EXCEL_EPOCH + dt.timedelta(days=float(value))).isoformat(sep=" ")
        rows.setdefault(int(m.group(2)) - 1, {})[_col_index(m.group(1))] = value
    if not rows:
        return []
    width = max(max(r) for r in rows.values()) + 1
    return [[rows.get(i, {}).get(j) for j in range(width)] for i in range(max(rows) + 1)]

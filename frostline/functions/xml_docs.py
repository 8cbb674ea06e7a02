"""Per-file helpers for landing XML: charset detection and XML to a normalised tree.

These run inside Arrow-batched ``mapInPandas`` tasks, one landing file per
row; everything around them (routing, chunking, flattening, counting) is
Spark.  Only the standard library is used.
"""

from __future__ import annotations

import copy
import gzip
import json
import re
import xml.etree.ElementTree as ET

# Child tags that are always lists, per document type (lower-case tag names).
LIST_KEYS = {
    "DOCUMENT": {"document", "document_line", "inventory", "document_note", "pallet"},
    "APPOINTMENT": {"appointment", "note"},
    "ADJUSTMENT": {"inventory"},
    "MANUAL_KPI": {"kpi", "customer_details", "pallet_occupancy_details"},
    "TRADING_PARTNERS": {"trading_partner"},
    "SNAPSHOT": {"inventory"},
    "ITEMINFO": {"iteminfo"},
    "LOCATION_MASTER": {"location_info"},
}
# Path from the root element to the record list of each type; APAPPOINTMENT has none.
RECORD_PATHS = {
    "DOCUMENT": ["document_list", "document"],
    "APPOINTMENT": ["appointment_list", "appointment"],
    "ADJUSTMENT": ["inventory_adjustment", "in", "inventory"],
    "MANUAL_KPI": ["manual_kpi", "kpi_list", "kpi"],
    "TRADING_PARTNERS": ["trading_partner_list", "trading_partner"],
    "SNAPSHOT": ["snapshot", "inventory_list", "inventory"],
    "ITEMINFO": ["iteminfo_list", "iteminfo"],
    "LOCATION_MASTER": ["location_master", "location_info"],
}
# Units assumed for a location master file that does not state them.
LOCATION_UOM_DEFAULTS = {
    "date_timezone": "America/New_York",
    "weight_uom": "LB",
    "dimension_uom": "IN",
    "volume_uom": "IN3",
    "temperature_uom": "F",
}
# Marker left in a header where the record list was taken out, and its JSON text.
RECORDS_MARK = "\u0000records\u0000"
RECORDS_TOKEN = '"\\u0000records\\u0000"'

_UTF16_BOMS = (b"\xff\xfe", b"\xfe\xff")
_DECLARED = re.compile(rb"^(?:\xef\xbb\xbf)?<\?xml[^>]*?encoding\s*=\s*[\"']([A-Za-z0-9._:-]+)[\"']")
_DECLARATION_TEXT = re.compile("^\ufeff?\\s*<\\?xml[^>]*\\?>")


def unpack(content: bytes, is_gzip: bool) -> bytes:
    return gzip.decompress(content) if is_gzip else content


def detect_encoding(data: bytes) -> tuple[str, str]:
    """(encoding name, decoded text).

    A UTF-16 byte-order mark wins, then the encoding an XML declaration names
    at the start, then UTF-8, windows-1252 and Latin-1 (which accepts any byte).
    Text that is not valid in its declared encoding keeps that name and is decoded
    by the first of the others that fits; broken UTF-16 characters are replaced.
    """
    if data[:2] in _UTF16_BOMS:
        return "UTF-16", data.decode("utf-16", errors="replace")
    declared = None
    m = _DECLARED.match(data)
    if m:
        declared = m.group(1).decode("ascii").upper()
        try:
            return declared, data.decode(declared)
        except (LookupError, UnicodeDecodeError):
            pass
    for name, codec in (("UTF-8", "utf-8"), ("WINDOWS-1252", "cp1252")):
        try:
            return declared or name, data.decode(codec)
        except UnicodeDecodeError:
            continue
    return declared or "LATIN-1", data.decode("latin-1")


def _local(tag: str) -> str:
    """Tag or attribute name without namespace or prefix, lower-cased."""
    if tag.startswith("{"):
        tag = tag.split("}", 1)[1]
    return tag.split(":")[-1].lower()


NO_DETAILS = {"inventory": [{}]}
# Children by document type and element.  Where a document leaves one out, it reads as one empty entry (or
# the default unit), so that flattening keeps the row above it.
EXPECTED_CHILDREN = {
    "DOCUMENT": {
        "document": {"document_notes": {"document_note": [{}]},
                     "document_lines": {"document_line": [{"line_dtls": NO_DETAILS}]}},
        "document_line": {"line_dtls": NO_DETAILS},
    },
    "APPOINTMENT": {"appointment": {"appointment_notes": {"note": [{}]}}},
    "MANUAL_KPI": {"customer_details": {"current": {"pallet_occupancy_details": [{}]}},
                   "current": {"pallet_occupancy_details": [{}]}},
    "LOCATION_MASTER": {"location_master": {"uoms": LOCATION_UOM_DEFAULTS}, "uoms": LOCATION_UOM_DEFAULTS},
}


def _is_nil(el: ET.Element) -> bool:
    return any(_local(k) == "nil" and v.strip().lower() == "true" for k, v in el.attrib.items())


def xml_to_tree(text: str, file_type: str) -> dict:
    """Normalised tree: lower-case keys, no prefixes, nil and empty leaves null, lists where configured."""
    body = _DECLARATION_TEXT.sub("", text, count=1)
    root = ET.fromstring(body)
    lists, expected = LIST_KEYS.get(file_type, set()), EXPECTED_CHILDREN.get(file_type, {})
    return {_local(root.tag): _element(root, lists, expected)}


def _completed(tag: str, node: dict, expected: dict[str, dict]) -> dict:
    """``node`` with the children that its kind of element always has downstream."""
    for key, default in expected.get(tag, {}).items():
        if key not in node or (node[key] is None and isinstance(default, (dict, list))):
            node[key] = copy.deepcopy(default)
    return node


def _element(el: ET.Element, lists: set[str], expected: dict[str, dict]):
    if _is_nil(el):
        return None
    attrs = {_local(k): v for k, v in el.attrib.items() if _local(k) != "nil"}
    children = list(el)
    if not children:
        text = el.text if (el.text or "").strip() else ""  # white space around a value stays
        if attrs:
            if text:
                attrs["text"] = text
            return _completed(_local(el.tag), attrs, expected)
        return text or None
    node: dict = dict(attrs)
    grouped: dict[str, list] = {}
    for child in children:
        grouped.setdefault(_local(child.tag), []).append(_element(child, lists, expected))
    for key, values in grouped.items():
        node[key] = values if (len(values) > 1 or key in lists) else values[0]
    return _completed(_local(el.tag), node, expected)


def split_records(tree: dict, file_type: str) -> tuple[str, list[str] | None]:
    """(header JSON, record JSON texts) for chunking.

    The header is the tree with its record list replaced by ``RECORDS_MARK``;
    putting ``[r1,r2,...]`` in place of the quoted mark gives the tree back.
    Types without a record list, or trees missing it, give (tree JSON, None).
    """
    path = RECORD_PATHS.get(file_type)
    parent = tree
    for key in (path or [])[:-1]:
        parent = parent.get(key) if isinstance(parent, dict) else None
    last = path[-1] if path else None
    if not path or not isinstance(parent, dict) or not isinstance(parent.get(last), list):
        return compact(tree), None
    records = parent[last]
    parent[last] = RECORDS_MARK
    header = compact(tree)
    parent[last] = records
    return header, [compact(r) for r in records]


def compact(value) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


# Nested lists a chunk can be re-split along, outermost first, per document type.
NESTED_PATHS = {
    "DOCUMENT": [["document_list", "document"], ["document_lines", "document_line"], ["line_dtls", "inventory"]],
}
# Size aimed at when re-splitting a chunk that is still oversize.
RESPLIT_TARGET_BYTES = 400 * 1024
MAX_SPLIT_LEVEL = 5


def _get(node, path):
    for key in path:
        if isinstance(key, int):
            node = node[key] if isinstance(node, list) and len(node) > key else None
        else:
            node = node.get(key) if isinstance(node, dict) else None
    return node


def _set(node, path, value):
    for key in path[:-1]:
        node = node[key]
    node[path[-1]] = value


def _groups(items: list, target: int) -> list[list]:
    """Runs of ``items`` of at most ``target`` bytes (a larger item alone), at least two runs."""
    groups, room = [], -1
    for item in items:
        size = len(compact(item).encode("utf-8"))
        if size > room:
            groups.append([])
            room = target
        groups[-1].append(item)
        room -= size
    return groups if len(groups) > 1 else [items[:len(items) // 2], items[len(items) // 2:]]


def _split_once(tree: dict, file_type: str, target: int) -> list[dict] | None:
    """Pieces of ``tree``, each with one group of the outermost list that has more than one item; ``tree`` loses that list.

    Lists with a single item are descended into (a lone document splits by its
    lines, a lone line by its inventory rows).  None when nothing can be split.
    """
    chain = NESTED_PATHS.get(file_type) or ([RECORD_PATHS[file_type]] if file_type in RECORD_PATHS else [])
    holder_path: list = []
    for rel in chain:
        full = holder_path + rel
        items = _get(tree, full)
        if not isinstance(items, list) or not items:
            return None
        if len(items) > 1:
            _set(tree, full, [])
            rest = compact(tree)  # what every piece repeats
            pieces = []
            for group in _groups(items, target):
                piece = json.loads(rest)
                _set(piece, full, group)
                pieces.append(piece)
            return pieces
        holder_path = full + [0]
    return None


def resplit(xml_data: str, file_type: str, limit: int, target: int = RESPLIT_TARGET_BYTES,
            max_level: int = MAX_SPLIT_LEVEL) -> list[tuple[str, str, int, bool]]:
    """Re-split an oversize envelope body until every piece is under ``limit``, at most ``max_level`` deep.

    Returns (suffix, body, level, oversize) pieces in order; a piece that cannot
    be split further, or is still too large at the last level, is kept whole
    and flagged, never dropped.
    """
    out: list[tuple[str, str, int, bool]] = []

    def walk(body: str, suffix: str, level: int) -> None:
        size = len(body.encode("utf-8"))
        if size < limit or level > max_level:
            out.append((suffix, body, level, size >= limit))
            return
        parts = _split_once(json.loads(body), file_type, target)
        if parts is None:
            out.append((suffix, body, level, True))
            return
        for i, part in enumerate(parts, 1):
            walk(compact(part), f"{suffix}{i}_", level + 1)

    walk(xml_data, "", 1)
    return out

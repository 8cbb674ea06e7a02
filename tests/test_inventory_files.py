import datetime as dt
from decimal import Decimal

import pytest

from frostline.plans import inventory_files as I
from frostline.plans import landing
from frostline.sources.tables import Tables

# Small files made up for the test.
DOCUMENT = """<Document_List xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance">
<Document><INTERNAL_ID>7</INTERNAL_ID><Document_Type>ORDER</Document_Type><Customer_ID>c1</Customer_ID><Document_Lines>
<Document_Line><Item_ID>a</Item_ID><Line_Dtls><Inventory><Units>2</Units><Net_Weight uom="LB">1.5</Net_Weight></Inventory>
<Inventory><Item_ID>b</Item_ID><Whse_Lot_Number>l1</Whse_Lot_Number><Units xsi:nil="true"/></Inventory></Line_Dtls></Document_Line>
<Document_Line><Item_ID>c</Item_ID></Document_Line></Document_Lines></Document>
<Document><Internal_ID>8</Internal_ID></Document></Document_List>"""
ADJUSTMENT = """<Inventory_Adjustment><Adjustment_ID>9</Adjustment_ID><In><Inventory><Units>1</Units></Inventory></In>
<Out><Inventory><Units>-3</Units></Inventory><Inventory><Units>-3</Units></Inventory></Out></Inventory_Adjustment>"""
ONLY_OUT = "<Inventory_Adjustment><Adjustment_ID>10</Adjustment_ID><Out><Inventory/></Out></Inventory_Adjustment>"
SNAPSHOT = "<Snapshot><Inventory_List><Inventory><Item_ID>s</Item_ID></Inventory></Inventory_List></Snapshot>"
DAY = dt.date(2026, 10, 1)


@pytest.fixture
def files(spark):
    sent = [("DOCUMENTS", DOCUMENT), ("ADJUSTMENT", ADJUSTMENT), ("ADJUSTMENTS", ONLY_OUT), ("SNAPSHOT", SNAPSHOT),
            ("CARRIER", "<Trading_Partner_List/>"), ("DOCUMENT", DOCUMENT[:300])]
    rows = [(f"Processed/W/01/2026-October/1/{kind}/f.xml", dt.datetime(2026, 10, 1, 23, 30), len(x), bytearray(x.encode()))
            for kind, x in sent]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def test_every_element_is_one_fact(files, tmp_path):
    want = [("ORDER", 7, "c1", "a", None, Decimal("2"), Decimal("1.5")), ("ORDER", 7, "c1", "b", "l1", None, None),
            ("ADJUSTMENT IN", 9, None, None, None, Decimal(1), None), ("ADJUSTMENT OUT", 9, None, None, None, Decimal(-3), None),
            ("ADJUSTMENT OUT", 9, None, None, None, Decimal(-3), None), ("ADJUSTMENT OUT", 10, None, None, None, None, None),
            ("STORAGE", None, None, "s", None, None, None)]
    some = files.where("path like '%ADJUST%'")
    assert I.load_inventory_facts(some, f"{tmp_path}/facts").count() == 4
    I.load_inventory_facts(files, f"{tmp_path}/facts")
    rows = I.load_inventory_facts(files, f"{tmp_path}/facts").collect()  # again: adds nothing
    assert sorted((tuple(r)[4:] for r in rows), key=str) == sorted(want, key=str)
    assert {tuple(r)[1:4] for r in rows} == {("W", "01", DAY)}


def test_documents_agree_with_their_flat_lines(spark, sf_dir):
    parsed = landing.parse_landing(Tables(spark, sf_dir).landing_files)
    facts = I.inventory_facts(parsed).where("ref_type in ('ORDER', 'RECEIPT')")
    assert 0 < facts.count() == landing.document_lines_flat(parsed).where("lpn is not null").count()

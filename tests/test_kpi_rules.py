"""KPI rules on a few made-up rows each, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from frostline.plans import kpi

DAY, NEXT_DAY = dt.date(2026, 3, 5), dt.date(2026, 3, 6)
NOON = dt.datetime(2026, 3, 5, 12)
SITE = {"source_system_code": "PWR", "facility_id": "F1"}


@pytest.fixture(scope="module")
def table(spark, small_dir):
    """Builds rows of a table from the columns that matter; the others are null."""

    def build(name, *rows):
        schema = spark.read.parquet(f"{small_dir}/{name}.parquet").schema
        given = [{**SITE, **r} for r in rows]
        assert all(set(r) <= set(schema.names) for r in given)
        kinds = {f.name: f.dataType for f in schema}
        text = spark.createDataFrame([tuple(None if r.get(c) is None else str(r[c]) for c in schema.names) for r in given],
                                     ", ".join(f"`{c}` string" for c in schema.names))
        return text.select(*[F.col(c).cast(kinds[c]).alias(c) for c in schema.names])

    return build


def fact(kind, customer="C1", **more):
    return {"ref_type": kind, "customer_id": customer, "actual_rcpt_ship_date": NOON, **more}


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_units_of_both_adjustment_kinds_count(table):
    key = {"hdr_internal_id": 7, "whse_lot_number": "L1"}
    ic = table("inventory_consolidated", fact("ADJUSTMENT IN", **key), fact("ADJUSTMENT OUT", **key), fact("ADJUSTMENT OUT", **key))
    moved = {"customer_id": "C1", "transaction_date": dt.datetime(2026, 3, 6, 1), **key}
    tx = table("inventory_transaction", {"ref_type": "ADJUSTMENT IN", "units": 5, **moved},
               {"ref_type": "ADJUSTMENT OUT", "units": 3, **moved}, {"ref_type": "ADJUSTMENT_OUT", "units": 100, **moved},
               {"ref_type": "ADJUSTMENT IN", "units": 50, **moved, "whse_lot_number": "L2"})
    # two facts match each outgoing movement, which still counts once, on the day of the movement
    assert rows(kpi.kpi_adjustments(tx, ic), "report_date", "customer_id", "is_total", "total_adjusted_units_plus",
                "total_adjusted_units_minus", "total_adjustments") == [
        (NEXT_DAY, "-", True, 5, 3, 8), (NEXT_DAY, "C1", False, 5, 3, 8)]


@pytest.mark.parametrize("listed, shown", [(["C1"], ["C1"]), (["C1", None], ["C1"]), (["C1", "-"], ["-", "C1"])])
def test_totals_cover_customers_that_are_not_listed(table, listed, shown):
    ic = table("inventory_consolidated", fact("STORAGE", units=10, item_id="A"), fact("STORAGE", None, units=4, item_id="A"),
               fact("STORAGE", "C9", units=1, item_id="B"), fact("STORAGE", units=900, kpi_exclude_flag="Y"))
    customers = table("customerinfo", *[{"customer_id": c, "sap_customer_id": None} for c in listed])
    facilities = table("facilityinfo", {"pallet_capacity": 70})
    got = kpi.kpi_daily(ic, customers, facilities)
    units = {"C1": 10, "-": 4}
    want = [(False, c, "-", units[c], 1, 70) for c in shown] + [(True, "-", "-", 15, 2, 70)]
    assert rows(got, "is_total", "customer_id", "sap_customer_id", "current_units", "item_count", "pallet_capacity") == want


def test_lead_time_is_the_mean_over_orders(table):
    order = {"document_type": "ORDER", "status": "DISPATCHED", "actual_rcpt_ship_date": NOON}
    hdr = table("document_hdr", {**order, "internal_id": 1, "create_date": dt.datetime(2026, 3, 4, 6)},  # 30 hours
                {**order, "internal_id": 2, "create_date": dt.datetime(2026, 3, 4, 6)},
                {**order, "internal_id": 3, "create_date": dt.datetime(2026, 3, 5, 6, 30)},  # 5 whole hours
                {**order, "internal_id": 4, "create_date": dt.datetime(2026, 1, 1), "status": "OPEN"})
    ic = table("inventory_consolidated", *[fact("ORDER", hdr_internal_id=i) for i in (1, 2, 2, 3, 4)])
    (got,) = rows(kpi.kpi_lead_time(hdr, ic), "report_date", "customer_id", "avg_lead_time", "n_orders")
    assert got == (DAY, "C1", pytest.approx((30 + 30 + 5) / 24 / 3), 3)


def test_cut_lines_of_two_sites_with_one_id(table):
    line = {"document_type": "ORDER", "hdr_internal_id": 1, "internal_id": 11, "customer_id": "C1", "cut_reason_code": "R1"}
    other = {"facility_id": "F2"}
    dtl = table("document_dtl", {**line, "cut_units": 4}, {**line, "cut_units": 8}, {**line, **other, "cut_units": 100})
    hdr = table("document_hdr", {"document_type": "ORDER", "internal_id": 1}, {"document_type": "ORDER", "internal_id": 1, **other})
    ic = table("inventory_consolidated", fact("ORDER", hdr_internal_id=1), fact("ORDER", hdr_internal_id=1, **other))
    # copies of a line count with their mean
    assert rows(kpi.kpi_out_cuts(dtl, hdr, ic), "facility_id", "out_cut_units") == [("F1", 6), ("F2", 100)]


@pytest.mark.parametrize("setting, counts", [
    ({}, True), ({"facility_id": "%", "customer_id": "/"}, True), ({"customer_id": "%"}, False), ({"misc2": None}, False),
    ({"misc2": 2}, False), ({"misc1": "true"}, False), ({"facility_id": "F2"}, False), ({"value": "R2"}, False)])
def test_configured_cut_reasons(table, setting, counts):
    setting = {"key_nm": "AMC_CUT_CODES", "misc1": "TRUE", "misc2": 1, "customer_id": "C1", "value": "R1", **setting}
    dtl = table("document_dtl", {"document_type": "ORDER", "hdr_internal_id": 1, "internal_id": 11, "customer_id": "C1",
                                 "cut_reason_code": "R1", "cut_units": 4})
    hdr = table("document_hdr", {"document_type": "ORDER", "internal_id": 1})
    ic = table("inventory_consolidated", fact("ORDER", hdr_internal_id=1))
    # the setting stands twice and the line still counts once
    got = kpi.kpi_amc_out_cuts(dtl, hdr, ic, table("cfg_customer_settings", setting, setting))
    assert rows(got, "customer_id", "amc_out_cut_units") == ([("-", 4), ("C1", 4)] if counts else [])


def test_pallets_and_lpns_keep_their_columns(table):
    ic = table("inventory_consolidated",
               fact("ORDER", units=20, lpn_count_calc=9, receipt_pallet_count_calc=3, legacy_billing_case_pick_calc=5),
               fact("ORDER", units=7, lpn_count_calc=1, mixed_pallet_count_calc=2))
    assert rows(kpi.kpi_outbound(ic), "out_total_lpns", "out_casepick_pallets", "out_palpick_pallets", "out_palpick_unit_qty") == [
        (10, 3, 2, 22)]


def test_stock_counts_items_and_lots_once(table):
    ic = table("inventory_consolidated", *[fact("STORAGE", item_id=i, whse_lot_number=lot, units="1.5", receipt_pallet_count_calc="0.25")
                                           for i, lot in [("A", "1"), ("A", "2"), ("B", "2"), (None, "2"), ("B", None), ("B", None)]])
    assert rows(kpi.kpi_inventory(ic), "item_count", "whse_lot_count", "current_units", "current_pallets") == [(2, 2, Decimal(9), 2)]


def test_stock_values_are_counted_in_even_parts_without_measures(table):
    # made-up rows; partitions that adaptive execution joins by compressed size would fill a task's memory
    stock = kpi.kpi_inventory(table("inventory_consolidated", *[
        fact("STORAGE", item_id=f"I{i}", whse_lot_number=f"L{i}", units=1) for i in range(50)]))
    assert rows(stock, "item_count", "whse_lot_count", "current_units") == [(50, 50, Decimal(50))]
    plan = stock._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
    summed = [line for line in plan.splitlines() if "Aggregate(" in line and "sum(" in line]
    assert summed and not any("item_id" in line.split("functions=")[0] for line in summed)

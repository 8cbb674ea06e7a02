"""Manual KPI reloads keep only the newest file per report date and site, and are rerunnable."""

import datetime as dt
import tempfile
from decimal import Decimal
from frostline.plans import landing, manual_kpi


def _file(customers, capacity):
    # made-up manual KPI submission for the test
    details = "".join(f"<Customer_Details><Customer_ID>{c}</Customer_ID><Current_Units>{u}</Current_Units>"
                      f"</Customer_Details>" for c, u in customers)
    return (f"<?xml version='1.0' encoding='UTF-8'?><Manual_KPI><KPI_List><KPI><Report_Date>20261120</Report_Date>"
            f"<Source_System_Code>PWR</Source_System_Code><Facility_ID>0000</Facility_ID>"
            f"<Pallet_Capacity>{capacity}</Pallet_Capacity>{details}</KPI></KPI_List></Manual_KPI>").encode()


def test_the_time_in_the_name_decides_and_not_the_arrival(spark):
    folder = "Processed/PWR/0000/2026-November/20/MANUAL_KPI/PWR_0000_"
    rows = [(f"{folder}20261120090000_1.xml", dt.datetime(2026, 11, 20, 9), bytearray(_file([("C1", 1)], 1))),
            (f"{folder}20261120080000_2.xml", dt.datetime(2026, 11, 20, 12), bytearray(_file([("C1", 2)], 2)))]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, content binary")
    (row,) = manual_kpi.newest_file_rows(manual_kpi.manual_kpi_rows(landing.parse_landing(files))).collect()
    assert row.current_units == 1


def test_sources_side_by_side(spark):
    day = dt.date(2026, 11, 20)
    names = list(manual_kpi.COMPARED)
    kinds = ", ".join(f"{c} {t.replace('28', '18')}" for c, t in manual_kpi.COMPARED.items())
    key = "report_date date, source_system_code string, facility_id string, customer_id string"
    row = lambda customer, units, *more: (day, "W", "1", customer, *more, Decimal(units), *[None] * (len(names) - 1))
    report = spark.createDataFrame([row("a", 5, False), row("b", 6, False), row("-", 11, True)], f"{key}, is_total boolean, {kinds}")
    manual = spark.createDataFrame([row("b", 1), row("b", 2), row(None, 3), row("B", 4)], f"{key}, {kinds}")
    got = {r.customer_id: (r.in_sys, r.in_man, r.sys_current_units, r.man_current_units)
           for r in manual_kpi.kpis_of_both_sources(report, manual).collect()}
    assert got == {"a": (True, False, 5, None), "b": (True, True, 6, 3), "-": (False, True, None, 3), "B": (False, True, None, 4)}

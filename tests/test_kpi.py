"""KPI jobs against SQL statements of their results, on the regular and on the dirty tables."""

import pytest
from pyspark.sql import functions as F

from frostline.plans import kpi
from frostline.sources.tables import Tables
from frostline.testing import check_against_sql

CASES = [
    (kpi.kpi_inventory_job, kpi.INVENTORY_KPIS_SQL),
    (kpi.kpi_outbound_job, kpi.OUTBOUND_KPIS_SQL),
    (kpi.kpi_inbound_job, kpi.INBOUND_KPIS_SQL),
    (kpi.kpi_daily_job, kpi.DAILY_KPIS_SQL),
    (kpi.kpi_pallet_occupancy_job, kpi.PALLET_OCCUPANCY_SQL),
    (kpi.kpi_occupancy_vs_capacity_job, kpi.OCCUPANCY_VS_CAPACITY_SQL),
    (kpi.kpi_out_cuts_job, kpi.OUT_CUTS_SQL),
    (kpi.kpi_amc_out_cuts_job, kpi.AMC_OUT_CUTS_SQL),
    (kpi.kpi_lead_time_job, kpi.LEAD_TIME_SQL),
    (kpi.kpi_adjustments_job, kpi.ADJUSTMENTS_SQL),
    (kpi.kpi_amc_adjustments_job, kpi.AMC_ADJUSTMENTS_SQL),
    (kpi.kpi_report_job, kpi.KPI_REPORT_SQL),
    (kpi.kpi_work_list_job, kpi.WORK_LIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_kpi_matches_sql(spark, sf_dir, duck, job, sql):
    df = job(spark, sf_dir)
    assert check_against_sql(df, duck, sql) == []


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_kpi_matches_sql_on_dirty_rows(spark, odd_dir, duck_odd, job, sql):
    df = job(spark, odd_dir)
    assert check_against_sql(df, duck_odd, sql) == []


def test_duplicate_source_key_fails(spark):
    import datetime as dt

    import pytest
    from pyspark.errors import PySparkException

    from frostline.operators.mutations import merge_upsert

    target = spark.createDataFrame([(1, "a", None, None)], "k int, v string, create_date timestamp_ntz, "
                                                           "last_update_date timestamp_ntz")
    source = spark.createDataFrame([(2, "b"), (2, "c")], "k int, v string")
    with pytest.raises(PySparkException):
        merge_upsert(target, source, ["k"], dt.datetime(2026, 1, 1)).collect()


def test_upsert_keeps_creation_and_writes_nulls(spark):
    import datetime as dt

    from frostline.operators.mutations import merge_upsert

    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    target = spark.createDataFrame([(1, "a", t0, t0), (None, "n", t0, t0), (3, "keep", t0, t0)],
                                   "k int, v string, create_date timestamp_ntz, last_update_date timestamp_ntz")
    source = spark.createDataFrame([(1, None), (None, "n2"), (4, "new")], "k int, v string")
    rows = {r.k: r for r in merge_upsert(target, source, ["k"], t1).collect()}
    assert rows[1].v is None and rows[1].create_date == t0 and rows[1].last_update_date == t1
    assert rows[None].v == "n2" and rows[None].create_date == t0
    assert rows[3].v == "keep" and rows[3].last_update_date == t0
    assert rows[4].create_date == t1 and rows[4].last_update_date == t1


def test_item_count_approx_within_tolerance(spark, sf_dir):
    from pyspark.sql import functions as F

    ic = spark.read.parquet(f"{sf_dir}/inventory_consolidated.parquet")
    approx = kpi.kpi_item_count_approx(ic)
    exact = kpi.kpi_facts(ic, ["STORAGE"]).groupBy(*kpi.DAY_SITE).agg(F.count_distinct("item_id").alias("exact"))
    rows = approx.join(exact, kpi.DAY_SITE, "full").collect()
    assert rows and all(r.approx_item_count is not None and r.exact is not None for r in rows)
    for r in rows:
        if r.exact <= 100:
            assert r.approx_item_count == r.exact
        else:
            assert abs(r.approx_item_count - r.exact) <= 0.05 * r.exact


def test_item_sketch_exact_for_small_made_up_groups(spark):
    import datetime as dt

    # made-up storage rows: 100 distinct items, each twice, plus null items
    rows = [("S", "F1", f"I{i:03d}", "STORAGE", dt.datetime(2026, 10, 1, 8)) for i in range(100)] * 2
    rows += [("S", "F1", None, "STORAGE", dt.datetime(2026, 10, 1, 9))]
    ic = spark.createDataFrame(rows, "source_system_code string, facility_id string, item_id string, "
                                     "ref_type string, actual_rcpt_ship_date timestamp_ntz").withColumn(
        "kpi_exclude_flag", F.lit(None).cast("string")).withColumn("customer_id", F.lit(None).cast("string"))
    assert [r.approx_item_count for r in kpi.kpi_item_count_approx(ic).collect()] == [100]


def test_report_of_one_day_reads_the_facts_of_that_day(spark, small_dir, capsys):
    t = Tables(spark, small_dir)
    tables = [t.inventory_consolidated, t.customerinfo, t.facilityinfo, t.document_hdr, t.document_dtl,
              t.inventory_transaction, t.cfg_customer_settings]
    every_day = kpi.kpi_report(*tables).collect()
    days = [r.report_date for r in every_day if r.total_adjustments is not None and r.out_units]
    day = max(days, key=days.count)
    report = kpi.kpi_report(*tables, day, day)
    assert sorted(map(str, report.collect())) == sorted(str(r) for r in every_day if r.report_date == day)
    report.explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters")]
    for time in ("actual_rcpt_ship_date", "transaction_date"):
        assert any(f"GreaterThanOrEqual({time}," in line and f"LessThan({time}," in line for line in pushed)

"""Daily customer KPIs of a cold-storage warehouse.

Grain is (report_date, site, customer) where a site is (source_system_code,
facility_id) and report_date is the calendar day of the event
(``actual_rcpt_ship_date``), not the load day.  All sites run in one plan.

Scale notes
-----------
* Every job filters and projects first, so only the needed columns of the
  needed ``ref_type`` rows leave the Parquet scan.
* Exact distinct counts (items, orders, receipts) are computed in two phases:
  a first aggregate to the (group, ref_type, distinct key) grain, which is
  partially aggregated on the map side, then a count per group.  This avoids
  Spark's ``Expand`` of every raw row per distinct aggregate and spreads a hot
  customer over many shuffle keys.
* Customer rows and site totals come out of one grouping-sets aggregate over
  the reduced first phase, so the fact table is scanned once.
* Dimension tables are broadcast only after a row-count check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions.columns import NO_CUSTOMER, customer_or_dash, dec, event_date, nz, whole_number
from frostline.operators.joins import bounded_broadcast, config_codes, dimension, keep_configured
from frostline.sources.tables import SITE, Tables

DAY_SITE = ["report_date", *SITE]
KEY = [*DAY_SITE, "customer_id"]
TOTAL_KEY = [*KEY, "is_total"]

# Inventory fact kinds the base KPIs read.
STORAGE, ORDER, RECEIPT = "STORAGE", "ORDER", "RECEIPT"
ADJ_IN, ADJ_OUT = "ADJUSTMENT IN", "ADJUSTMENT OUT"
# Source systems whose receipt occupancy is measured in LPNs.
LPN_OCCUPANCY_SYSTEMS = ["PWR", "P2", "PAU"]
# Storage type codes and their labels on the occupancy report.
STORAGE_LABELS = {"C": "COOLER", "F": "FREEZER", "D": "DRY"}
# Configuration keys naming AMC cut and adjustment reason codes.
AMC_CUT_KEY = "AMC_CUT_CODES"
AMC_ADJUSTMENT_KEY = "AMC_ADJUSTMENT_CODES"


def _pallets() -> Column:
    return nz("receipt_pallet_count_calc") + nz("mixed_pallet_count_calc")


def kpi_facts(ic: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Counted inventory facts with the event day as ``report_date``.

    Keeps rows with no exclude flag and a known event time; a missing customer
    becomes '-'.
    """
    rows = ic.where(F.col("kpi_exclude_flag").isNull() & F.col("actual_rcpt_ship_date").isNotNull())
    if types:
        rows = rows.where(F.col("ref_type").isin(types))
    return rows.withColumn("report_date", event_date()).withColumn("customer_id", customer_or_dash())


def _sum(col: str | Column) -> Column:
    return F.sum(nz(col))


def _distinct_values(facts: DataFrame, *columns: str) -> DataFrame:
    """KEY, counted, value: one row for each distinct value, not null, of each of ``columns`` in a group.

    Nearly every stock row has a value of its own, so the rows of a task are what fills its memory.  They are
    dealt out by number: adaptive execution would join partitions by their compressed size, which says little.
    """
    value = F.explode(F.array(*[F.struct(F.lit(c).alias("counted"), F.col(c).alias("value")) for c in columns]))
    partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (facts.select(*KEY, value.alias("of")).select(*KEY, "of.*").where("value is not null")
            .repartition(partitions, *KEY, "counted", "value").distinct())


def kpi_inventory(ic: DataFrame) -> DataFrame:
    """Stock on hand per day, site and customer from STORAGE rows.

    The values to count are made distinct without the measures, which are summed per group at once.
    """
    facts = kpi_facts(ic, [STORAGE])
    values = _distinct_values(facts, "item_id", "whse_lot_number").select(*KEY, "counted")
    measures = ["units", "net_weight", "gross_weight", "volume"]
    pallets = facts.select(*KEY, *measures, _pallets().alias("pallets"), (
        nz("receipt_occupancy_count_calc") + nz("mixed_occupancy_count_calc")).alias("pallet_occupancy"))
    return pallets.unionByName(values, allowMissingColumns=True).groupBy(*KEY).agg(
        *[dec(_sum(c)).alias(f"current_{c}") for c in measures],
        whole_number(F.sum("pallets")).alias("current_pallets"),
        dec(F.sum("pallet_occupancy")).alias("current_pallet_occupancy"),
        F.count_if(F.col("counted") == "item_id").alias("item_count"),
        F.count_if(F.col("counted") == "whse_lot_number").alias("whse_lot_count"),
    )


def kpi_outbound(ic: DataFrame) -> DataFrame:
    """Shipment measures per day, site and customer from ORDER rows.

    Case-pick rows carry a non-zero legacy billing case-pick figure; the
    pallet-pick figures are what remains.
    """
    facts = kpi_facts(ic, [ORDER])
    case_pick = F.col("legacy_billing_case_pick_calc")
    is_case = case_pick.isNotNull() & (case_pick != 0)
    zero = dec(F.lit(0))
    out = facts.groupBy(*KEY).agg(
        dec(_sum("units")).alias("out_units"),
        dec(F.sum(F.when(F.col("mixed_pallet_count_calc").isNotNull(), nz("units")).otherwise(0))).alias(
            "out_unit_pick_units"),
        dec(_sum("legacy_receipt_case_pick_calc")).alias("out_receipt_case_pick_calc"),
        dec(_sum("legacy_billing_case_pick_calc")).alias("out_billing_case_pick_calc"),
        dec(_sum("net_weight")).alias("out_net_weight"),
        dec(_sum("gross_weight")).alias("out_gross_weight"),
        dec(_sum("catch_weight")).alias("out_catch_weight"),
        dec(_sum("volume")).alias("out_volume"),
        F.count_distinct("hdr_internal_id").alias("out_total_orders"),
        F.sum(_pallets()).alias("_p"),
        F.sum(F.when(is_case, _pallets()).otherwise(0)).alias("_case_p"),
        dec(F.sum(nz("units") - nz("legacy_billing_case_pick_calc"))).alias("out_palpick_unit_qty"),
        dec(_sum("lpn_count_calc")).alias("out_total_lpns"),
    )
    return out.select(
        *KEY, "out_units", "out_unit_pick_units", "out_receipt_case_pick_calc", "out_billing_case_pick_calc",
        "out_net_weight", "out_gross_weight", "out_catch_weight", "out_volume", "out_total_orders",
        whole_number(F.col("_p")).alias("out_pallets"),
        F.col("out_billing_case_pick_calc").alias("out_casepick_unit_qty"),
        zero.alias("out_casepick_catch_qty"), zero.alias("out_casepick_gross_weight"),
        dec(F.col("_case_p")).alias("out_casepick_pallets"),
        "out_palpick_unit_qty",
        zero.alias("out_palpick_catch_qty"), zero.alias("out_palpick_gross_weight"),
        dec(F.col("_p") - F.col("_case_p")).alias("out_palpick_pallets"),
        "out_total_lpns",
    )


def kpi_inbound(ic: DataFrame) -> DataFrame:
    """Receiving measures per day, site and customer from RECEIPT rows."""
    facts = kpi_facts(ic, [RECEIPT])
    return facts.groupBy(*KEY).agg(
        dec(_sum("units")).alias("in_units"),
        dec(_sum("net_weight")).alias("in_net_weight"),
        dec(_sum("gross_weight")).alias("in_gross_weight"),
        dec(_sum("catch_weight")).alias("in_catch_weight"),
        dec(_sum("volume")).alias("in_volume"),
        F.count_distinct("hdr_internal_id").alias("in_total_receipts"),
        whole_number(F.sum(_pallets())).alias("in_pallets"),
    )


# ----------------------------------------------------------------------------
# Flagship: all base measures with site totals, customer ids and capacity.

_DAILY_SUMS = {
    STORAGE: ["units", "net_weight", "volume"],
    ORDER: ["units", "net_weight"],
    RECEIPT: ["units", "net_weight"],
}
_DAILY_PREFIX = {STORAGE: "current", ORDER: "out", RECEIPT: "in"}
_DAILY_DISTINCT = {STORAGE: "item_count", ORDER: "out_total_orders", RECEIPT: "in_total_receipts"}


def _daily_reduce(facts: DataFrame) -> DataFrame:
    """First phase: one row per (day, site, customer, ref_type, distinct key).

    The distinct key is the item for STORAGE rows and the document for ORDER
    and RECEIPT rows, so the second phase counts distinct values by counting
    rows.  Measures are summed here, on the map side, before any shuffle.
    """
    dkey = F.when(F.col("ref_type") == STORAGE, F.col("item_id")).otherwise(
        F.col("hdr_internal_id").cast("string"))
    return facts.groupBy(*KEY, "ref_type", dkey.alias("dkey")).agg(
        _sum("units").alias("units"),
        _sum("net_weight").alias("net_weight"),
        _sum("volume").alias("volume"),
        F.sum(_pallets()).alias("pallets"),
    )


def _daily_measures(reduced: DataFrame) -> DataFrame:
    """Second phase: measures per customer and per site in one grouping-sets aggregate.

    ``reduced`` has one row per (day, site, customer, ref_type, dkey).  Sums add
    up across customers, so both levels share them.  A distinct item or document
    can appear under several customers of a site, so the site level counts only
    the row flagged as its representative (lowest customer), found with a window
    over the already reduced rows.
    """
    first = Window.partitionBy(*DAY_SITE, "ref_type", "dkey").orderBy("customer_id")
    flagged = reduced.withColumn("_rep", F.row_number().over(first) == 1)
    rt = F.col("ref_type")
    aggs = []
    for kind, cols in _DAILY_SUMS.items():
        prefix = _DAILY_PREFIX[kind]
        for c in cols:
            aggs.append(dec(F.sum(F.when(rt == kind, F.col(c)).otherwise(0))).alias(f"{prefix}_{c}"))
        aggs.append(whole_number(F.sum(F.when(rt == kind, F.col("pallets")).otherwise(0))).alias(
            f"{prefix}_pallets"))
        aggs.append(F.count(F.when(rt == kind, F.col("dkey"))).alias(f"_n_{kind}"))
        aggs.append(F.count(F.when((rt == kind) & F.col("_rep"), F.col("dkey"))).alias(f"_site_n_{kind}"))
    grouped = flagged.groupingSets([KEY, DAY_SITE], *DAY_SITE, "customer_id").agg(
        *aggs, F.grouping("customer_id").cast("boolean").alias("is_total"))
    counts = {name: F.when(F.col("is_total"), F.col(f"_site_n_{kind}")).otherwise(F.col(f"_n_{kind}")).alias(name)
              for kind, name in _DAILY_DISTINCT.items()}
    out = grouped.withColumns({name: col for name, col in counts.items()}).withColumn(
        "customer_id", F.when(F.col("is_total"), F.lit(NO_CUSTOMER)).otherwise(F.col("customer_id")))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


DAILY_COLUMNS = [
    *TOTAL_KEY, "sap_customer_id", "pallet_capacity",
    "current_units", "current_net_weight", "current_volume", "current_pallets", "item_count",
    "out_units", "out_net_weight", "out_pallets", "out_total_orders",
    "in_units", "in_net_weight", "in_pallets", "in_total_receipts",
]


def customer_lookup(customers: DataFrame) -> DataFrame:
    """(site, customer) -> SAP customer id, one row per key."""
    return dimension(customers, [*SITE, "customer_id"], ["sap_customer_id"])


def facility_capacity(facilities: DataFrame) -> DataFrame:
    """site -> pallet capacity, one row per site."""
    return dimension(facilities, SITE, ["pallet_capacity"])


def attach_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep customer rows whose (site, customer) is known and add ``sap_customer_id``.

    Site-total rows are always kept and get '-'.  A missing SAP id is '-'.
    One left join and a filter, so the rows are produced once, not split in two.
    """
    lookup = bounded_broadcast(customer_lookup(customers).withColumn("_known", F.lit(True)))
    joined = rows.join(lookup, [*SITE, "customer_id"], "left")
    return (joined.where(F.col("is_total") | F.col("_known").isNotNull())
            .withColumn("sap_customer_id", F.when(F.col("is_total"), F.lit(NO_CUSTOMER))
                        .otherwise(F.coalesce("sap_customer_id", F.lit(NO_CUSTOMER))))
            .drop("_known"))


def attach_capacity(rows: DataFrame, facilities: DataFrame) -> DataFrame:
    return rows.join(bounded_broadcast(facility_capacity(facilities)), SITE, "left")


def kpi_daily(ic: DataFrame, customers: DataFrame, facilities: DataFrame) -> DataFrame:
    """Inventory, outbound and inbound measures per day, site and customer, plus site totals.

    Customer rows survive only when the customer dimension lists the site and
    customer; the site total (``is_total``, customer '-') covers all rows of the
    site-day and is always kept.
    """
    facts = kpi_facts(ic, [STORAGE, ORDER, RECEIPT])
    rows = attach_customers(_daily_measures(_daily_reduce(facts)), customers)
    return attach_capacity(rows, facilities).select(*DAILY_COLUMNS)


# ----------------------------------------------------------------------------
# Occupancy for billing.

def storage_label(col: str = "storage_type") -> Column:
    c = F.col(col)
    label = F.when(c.isNull(), F.lit("N/A"))
    for code, name in STORAGE_LABELS.items():
        label = label.when(c == code, F.lit(name))
    return label.otherwise(F.upper(c))


def kpi_pallet_occupancy(ic: DataFrame) -> DataFrame:
    """Pallet occupancy per site, storage type, customer and day (yyyyMMdd number).

    The exclude flag is ignored here; a missing customer stays null.
    """
    rows = ic.where((F.col("ref_type") == STORAGE) & F.col("actual_rcpt_ship_date").isNotNull())
    receipt_occ = F.when(F.col("source_system_code").isin(LPN_OCCUPANCY_SYSTEMS), nz("lpn_count_calc")).otherwise(
        nz("receipt_occupancy_count_calc") + nz("mixed_occupancy_count_calc"))
    return (
        rows.select(
            *SITE,
            storage_label().alias("storage_type"),
            "customer_id",
            F.date_format(event_date(), "yyyyMMdd").cast("int").alias("report_date"),
            nz("billing_occupancy_count_calc").alias("billing"),
            receipt_occ.alias("receipt"),
            nz("lpn_count_calc").alias("lpn"),
        )
        .groupBy(*SITE, "storage_type", "customer_id", "report_date")
        .agg(
            dec(F.sum("billing")).alias("customer_occupancy_total"),
            dec(F.sum("receipt")).alias("receipt_occupancy_total"),
            dec(F.sum("lpn")).alias("lpn_occupancy_total"),
        )
    )


def kpi_occupancy_vs_capacity(occupancy: DataFrame, facilities: DataFrame) -> DataFrame:
    """Occupied pallets per site-day against the facility's pallet capacity."""
    per_day = occupancy.groupBy(*SITE, "report_date").agg(dec(F.sum("customer_occupancy_total")).alias("occupied"))
    cap = F.col("pallet_capacity")
    return (
        attach_capacity(per_day, facilities)
        .select(
            F.to_date(F.col("report_date").cast("string"), "yyyyMMdd").alias("report_date"),
            *SITE, "occupied", "pallet_capacity",
            F.when(cap.isNull() | (cap == 0), F.lit(None).cast("double"))
            .otherwise(F.col("occupied").cast("double") / cap.cast("double")).alias("occupancy_ratio"),
        )
    )


# ----------------------------------------------------------------------------
# Metric families: cuts, lead time, adjustments and their AMC variants.

def _order_keys(ic: DataFrame) -> DataFrame:
    """Distinct (site, order, event day, customer) of ORDER facts, any exclude flag."""
    return (
        ic.where((F.col("ref_type") == ORDER) & F.col("actual_rcpt_ship_date").isNotNull())
        .select(*SITE, "hdr_internal_id", event_date().alias("report_date"), customer_or_dash().alias("customer_id"))
        .distinct()
    )


def cut_line_rows(dtl: DataFrame, hdr: DataFrame) -> DataFrame:
    """Cut line rows (cut_units > 0) of ORDER documents, each with its header multiplicity.

    Headers are counted per (site, id, type) instead of joined row by row, so a
    resent header weighs its lines without multiplying rows in the shuffle.
    """
    headers = (hdr.where(F.col("document_type") == ORDER)
               .groupBy(*SITE, F.col("internal_id").alias("hdr_internal_id"), "document_type")
               .agg(F.count(F.lit(1)).alias("n_hdr")))
    lines = dtl.where((F.col("cut_units") > 0) & (F.col("document_type") == ORDER)).select(
        *SITE, "hdr_internal_id", "document_type", F.col("internal_id").alias("line_id"),
        "customer_id", "cut_reason_code", "cut_units")
    return lines.join(headers, [*SITE, "hdr_internal_id", "document_type"], "inner")


def _cuts_per_group(rows: DataFrame, order_keys: DataFrame, measure: str) -> DataFrame:
    """Sum of distinct lines' mean cut per (day, site, customer) of the lines' orders."""
    line_cut = rows.groupBy(*SITE, "line_id").agg(
        (F.sum(F.col("cut_units") * F.col("n_hdr")) / F.sum("n_hdr")).cast("decimal(38,6)").alias("line_cut"))
    line_orders = rows.select(*SITE, "line_id", "hdr_internal_id").distinct()
    line_groups = line_orders.join(order_keys, [*SITE, "hdr_internal_id"]).select(
        *KEY, "line_id").distinct()
    return (line_groups.join(line_cut, [*SITE, "line_id"])
            .groupBy(*KEY).agg(F.sum("line_cut").cast("decimal(38,6)").alias(measure)))


def kpi_out_cuts(dtl: DataFrame, hdr: DataFrame, ic: DataFrame) -> DataFrame:
    """Units cut from orders per day, site and customer (no site total)."""
    return _cuts_per_group(cut_line_rows(dtl, hdr), _order_keys(ic), "out_cut_units")


def with_site_totals(rows: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Add one total row per (day, site) summing the customer rows.

    ``measures`` maps each measure column to its SQL type.  One grouping-sets
    aggregate over the already aggregated customer rows yields both levels, so
    the customer rows are computed once and feed a single branch.
    """
    grouped = rows.groupingSets([KEY, DAY_SITE], *DAY_SITE, "customer_id").agg(
        *[F.sum(m).cast(t).alias(m) for m, t in measures.items()],
        F.grouping("customer_id").cast("boolean").alias("is_total"))
    return grouped.select(
        *DAY_SITE, F.when(F.col("is_total"), F.lit(NO_CUSTOMER)).otherwise(F.col("customer_id")).alias("customer_id"),
        "is_total", *measures)


def kpi_amc_out_cuts(dtl: DataFrame, hdr: DataFrame, ic: DataFrame, cfg: DataFrame,
                     cut_rows: DataFrame | None = None, order_keys: DataFrame | None = None) -> DataFrame:
    """Cuts whose reason is an AMC cut code for the line's site and customer, with site totals."""
    rows = cut_rows if cut_rows is not None else cut_line_rows(dtl, hdr)
    keys = order_keys if order_keys is not None else _order_keys(ic)
    rows = keep_configured(rows, config_codes(cfg, AMC_CUT_KEY), "cut_reason_code")
    return with_site_totals(_cuts_per_group(rows, keys, "amc_out_cut_units"),
                            {"amc_out_cut_units": "decimal(38,6)"})


def order_lead_times(hdr: DataFrame) -> DataFrame:
    """Lead time in days of each dispatched order: whole hours from creation to shipment / 24.

    Hours are truncated toward zero, so a shipment before creation is negative.
    Copies of a header give one order.
    """
    hours = F.expr("timestampdiff(HOUR, create_date, actual_rcpt_ship_date)")
    return (
        hdr.where((F.col("document_type") == ORDER) & (F.col("status") == "DISPATCHED")
                  & F.col("create_date").isNotNull() & F.col("actual_rcpt_ship_date").isNotNull())
        .select(*SITE, F.col("internal_id").alias("hdr_internal_id"), (hours / F.lit(24.0)).alias("lead"))
        .distinct()
        .groupBy(*SITE, "hdr_internal_id").agg(F.avg("lead").alias("lead"))
    )


def kpi_lead_time(hdr: DataFrame, ic: DataFrame, order_keys: DataFrame | None = None) -> DataFrame:
    """Mean order lead time per day, site and customer of the order's facts (no site total)."""
    keys = order_keys if order_keys is not None else _order_keys(ic)
    return (
        order_lead_times(hdr).join(keys, [*SITE, "hdr_internal_id"])
        .groupBy(*KEY).agg(F.avg("lead").alias("avg_lead_time"), F.count(F.lit(1)).alias("n_orders"))
    )


def adjustment_transactions(tx: DataFrame, ic: DataFrame) -> DataFrame:
    """Adjustment movements backed by at least one dated inventory fact.

    The fact must share site, document, ref_type, lot and customer; nulls never
    match and each movement counts once (semi join).
    """
    keys = [*SITE, "hdr_internal_id", "ref_type", "whse_lot_number", "customer_id"]
    moves = tx.where(F.col("ref_type").isin(ADJ_IN, ADJ_OUT))
    facts = ic.where(F.col("ref_type").isin(ADJ_IN, ADJ_OUT) & F.col("actual_rcpt_ship_date").isNotNull()).select(
        *keys)
    return moves.join(facts, keys, "left_semi")


def _adjustments_per_customer(moves: DataFrame, plus: str, minus: str, total: str) -> DataFrame:
    rt = F.col("ref_type")
    per = moves.groupBy(F.to_date("transaction_date").alias("report_date"), *SITE, "customer_id").agg(
        dec(F.sum(F.when(rt == ADJ_IN, nz("units")).otherwise(0))).alias(plus),
        dec(F.sum(F.when(rt == ADJ_OUT, nz("units")).otherwise(0))).alias(minus),
    )
    return per.withColumn(total, dec(F.abs(F.col(plus)) + F.abs(F.col(minus))))


def kpi_adjustments(tx: DataFrame, ic: DataFrame, moves: DataFrame | None = None) -> DataFrame:
    """Adjustment units in and out per transaction day, site and customer, with site totals."""
    names = ("total_adjusted_units_plus", "total_adjusted_units_minus", "total_adjustments")
    moves = moves if moves is not None else adjustment_transactions(tx, ic)
    per = _adjustments_per_customer(moves, *names)
    return with_site_totals(per, {n: "decimal(28,4)" for n in names})


def kpi_amc_adjustments(tx: DataFrame, ic: DataFrame, cfg: DataFrame, moves: DataFrame | None = None) -> DataFrame:
    """Adjustments whose reason is an AMC adjustment code, with site totals."""
    names = ("amc_adjusted_units_plus", "amc_adjusted_units_minus", "total_amc_adjustments")
    moves = moves if moves is not None else adjustment_transactions(tx, ic)
    moves = keep_configured(moves, config_codes(cfg, AMC_ADJUSTMENT_KEY), "reason_code")
    return with_site_totals(_adjustments_per_customer(moves, *names), {n: "decimal(28,4)" for n in names})


# ----------------------------------------------------------------------------
# The combined report.

REPORT_FAMILY_COLUMNS = {
    "out_cuts": ["out_cut_units"],
    "lead_time": ["avg_lead_time"],
    "adjustments": ["total_adjusted_units_plus", "total_adjusted_units_minus", "total_adjustments"],
    "amc_out_cuts": ["amc_out_cut_units"],
    "amc_adjustments": ["total_amc_adjustments"],
}
REPORT_DAILY_COLUMNS = [
    "pallet_capacity", "current_units", "current_pallets", "item_count", "out_units", "out_pallets",
    "out_total_orders", "in_units", "in_pallets", "in_total_receipts",
]
REPORT_COLUMNS = [*TOTAL_KEY, "sap_customer_id", *REPORT_DAILY_COLUMNS,
                  *[c for cols in REPORT_FAMILY_COLUMNS.values() for c in cols]]


def in_range(df: DataFrame, start_date=None, end_date=None, col: str = "report_date") -> DataFrame:
    """Rows with ``col`` inside the inclusive [start_date, end_date] range (open ends allowed)."""
    if start_date is not None:
        df = df.where(F.col(col) >= F.lit(start_date).cast("date"))
    if end_date is not None:
        df = df.where(F.col(col) <= F.lit(end_date).cast("date"))
    return df


def happened_in(df: DataFrame, col: str, start_date=None, end_date=None) -> DataFrame:
    """Rows whose time ``col`` lies on a day of the inclusive range, as bare comparisons that reach the scan."""
    if start_date is not None:
        df = df.where(F.col(col) >= F.lit(start_date).cast("date").cast("timestamp_ntz"))
    if end_date is not None:
        df = df.where(F.col(col) < F.date_add(F.lit(end_date).cast("date"), 1).cast("timestamp_ntz"))
    return df


def kpi_families(ic, hdr, dtl, tx, cfg, start_date=None, end_date=None) -> dict[str, DataFrame]:
    """Each metric family keyed by (day, site, customer, is_total), for the days of the range.

    Orders are dated by their facts and adjustments by their movements; the facts that back a
    movement may have another date.
    """
    def no_total(df: DataFrame) -> DataFrame:
        return df.withColumn("is_total", F.lit(False))

    # shared intermediates are built once, so each is one subplan the families reuse
    order_keys = _order_keys(happened_in(ic, "actual_rcpt_ship_date", start_date, end_date))
    cut_rows = cut_line_rows(dtl, hdr)
    moves = adjustment_transactions(happened_in(tx, "transaction_date", start_date, end_date), ic)
    return {
        "out_cuts": no_total(_cuts_per_group(cut_rows, order_keys, "out_cut_units")),
        "lead_time": no_total(kpi_lead_time(hdr, ic, order_keys)),
        "adjustments": kpi_adjustments(tx, ic, moves),
        "amc_out_cuts": kpi_amc_out_cuts(dtl, hdr, ic, cfg, cut_rows, order_keys),
        "amc_adjustments": kpi_amc_adjustments(tx, ic, cfg, moves),
    }


def kpi_report(ic, customers, facilities, hdr, dtl, tx, cfg, start_date=None, end_date=None) -> DataFrame:
    """Base KPIs merged with every metric family on (day, site, customer, is_total).

    The families are stacked into one wide union and collapsed with one
    aggregate on the key (each column is owned by exactly one input), which is
    one shuffle instead of a chain of full outer joins.
    """
    daily = kpi_daily(happened_in(ic, "actual_rcpt_ship_date", start_date, end_date), customers, facilities)
    lookup = bounded_broadcast(customer_lookup(customers))
    known = lookup.select(*SITE, "customer_id", F.lit(True).alias("_known"))
    parts = [daily.select(*TOTAL_KEY, *REPORT_DAILY_COLUMNS)]
    for name, family in kpi_families(ic, hdr, dtl, tx, cfg, start_date, end_date).items():
        # one flagged left join keeps totals and known customers without splitting the rows in two
        rows = (family.join(known, [*SITE, "customer_id"], "left")
                .where(F.col("is_total") | F.col("_known").isNotNull()))
        parts.append(rows.select(*TOTAL_KEY, *REPORT_FAMILY_COLUMNS[name]))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    value_cols = [*REPORT_DAILY_COLUMNS, *[c for cols in REPORT_FAMILY_COLUMNS.values() for c in cols]]
    merged = stacked.groupBy(*TOTAL_KEY).agg(*[F.max(c).alias(c) for c in value_cols])
    with_sap = merged.join(lookup, [*SITE, "customer_id"], "left").withColumn(
        "sap_customer_id",
        F.when(F.col("is_total"), F.lit(NO_CUSTOMER)).otherwise(F.coalesce("sap_customer_id", F.lit(NO_CUSTOMER))))
    return with_sap.select(*REPORT_COLUMNS)


# ----------------------------------------------------------------------------
# Planning helpers.

def kpi_work_list(ic: DataFrame) -> DataFrame:
    """Sites with facts loaded per load day (the ``report_date`` column), with row counts."""
    return ic.groupBy(*DAY_SITE).agg(F.count(F.lit(1)).alias("n_rows"))


# Sketch size for approximate distinct items: 2^14 buckets, about 0.8% relative error.
ITEM_SKETCH_LG_K = 14


def item_count_sketches(ic: DataFrame, lg_k: int = ITEM_SKETCH_LG_K) -> DataFrame:
    """Mergeable HLL sketch of distinct items per storage day and site.

    Sketches can be stored and unioned later (``hll_union_agg``) for ranges of
    days without rereading facts; small groups are held exactly in coupon mode.
    """
    rows = kpi_facts(ic, [STORAGE])
    return rows.groupBy(*DAY_SITE).agg(F.hll_sketch_agg("item_id", lg_k).alias("item_sketch"))


def kpi_item_count_approx(ic: DataFrame) -> DataFrame:
    return item_count_sketches(ic).select(
        *DAY_SITE, F.hll_sketch_estimate("item_sketch").alias("approx_item_count"))


# ----------------------------------------------------------------------------
# Jobs over a folder of tables.

def kpi_inventory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_inventory(Tables(spark, base_dir).inventory_consolidated)


def kpi_outbound_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_outbound(Tables(spark, base_dir).inventory_consolidated)


def kpi_inbound_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_inbound(Tables(spark, base_dir).inventory_consolidated)


def kpi_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return kpi_daily(t.inventory_consolidated, t.customerinfo, t.facilityinfo)


def kpi_pallet_occupancy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_pallet_occupancy(Tables(spark, base_dir).inventory_consolidated)


def kpi_occupancy_vs_capacity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return kpi_occupancy_vs_capacity(kpi_pallet_occupancy(t.inventory_consolidated), t.facilityinfo)


def kpi_out_cuts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return kpi_out_cuts(t.document_dtl, t.document_hdr, t.inventory_consolidated)


def kpi_amc_out_cuts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return kpi_amc_out_cuts(t.document_dtl, t.document_hdr, t.inventory_consolidated, t.cfg_customer_settings)


def kpi_lead_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return kpi_lead_time(t.document_hdr, t.inventory_consolidated)


def kpi_adjustments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return kpi_adjustments(t.inventory_transaction, t.inventory_consolidated)


def kpi_amc_adjustments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return kpi_amc_adjustments(t.inventory_transaction, t.inventory_consolidated, t.cfg_customer_settings)


def kpi_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return kpi_report(t.inventory_consolidated, t.customerinfo, t.facilityinfo, t.document_hdr, t.document_dtl,
                      t.inventory_transaction, t.cfg_customer_settings)


def kpi_work_list_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_work_list(Tables(spark, base_dir).inventory_consolidated)


def kpi_item_count_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_item_count_approx(Tables(spark, base_dir).inventory_consolidated)


# ----------------------------------------------------------------------------
# What the jobs above return, stated in SQL (DuckDB dialect, tables as views under their
# names); the tests compare each job with its statement.

_FACTS_FROM_SQL = """
    SELECT CAST(actual_rcpt_ship_date AS DATE) AS report_date, source_system_code, facility_id,
           COALESCE(customer_id, '-') AS customer_id, *
           EXCLUDE (report_date, source_system_code, facility_id, customer_id)
    FROM {facts}
    WHERE kpi_exclude_flag IS NULL AND actual_rcpt_ship_date IS NOT NULL"""
_FACTS_SQL = _FACTS_FROM_SQL.format(facts="inventory_consolidated")

INVENTORY_KPIS_SQL = f"""
WITH f AS ({_FACTS_SQL} AND ref_type = 'STORAGE')
SELECT report_date, source_system_code, facility_id, customer_id,
       SUM(COALESCE(units, 0)) AS current_units,
       SUM(COALESCE(net_weight, 0)) AS current_net_weight,
       SUM(COALESCE(gross_weight, 0)) AS current_gross_weight,
       SUM(COALESCE(volume, 0)) AS current_volume,
       CAST(ROUND(SUM(COALESCE(receipt_pallet_count_calc, 0) + COALESCE(mixed_pallet_count_calc, 0))) AS BIGINT)
           AS current_pallets,
       SUM(COALESCE(receipt_occupancy_count_calc, 0) + COALESCE(mixed_occupancy_count_calc, 0))
           AS current_pallet_occupancy,
       COUNT(DISTINCT item_id) AS item_count,
       COUNT(DISTINCT whse_lot_number) AS whse_lot_count
FROM f GROUP BY ALL
"""

OUTBOUND_KPIS_SQL = f"""
WITH f AS (SELECT *, COALESCE(receipt_pallet_count_calc, 0) + COALESCE(mixed_pallet_count_calc, 0) AS p
           FROM ({_FACTS_SQL} AND ref_type = 'ORDER')),
g AS (
SELECT report_date, source_system_code, facility_id, customer_id,
       SUM(COALESCE(units, 0)) AS out_units,
       SUM(CASE WHEN mixed_pallet_count_calc IS NOT NULL THEN COALESCE(units, 0) ELSE 0 END) AS out_unit_pick_units,
       SUM(COALESCE(legacy_receipt_case_pick_calc, 0)) AS out_receipt_case_pick_calc,
       SUM(COALESCE(legacy_billing_case_pick_calc, 0)) AS out_billing_case_pick_calc,
       SUM(COALESCE(net_weight, 0)) AS out_net_weight,
       SUM(COALESCE(gross_weight, 0)) AS out_gross_weight,
       SUM(COALESCE(catch_weight, 0)) AS out_catch_weight,
       SUM(COALESCE(volume, 0)) AS out_volume,
       COUNT(DISTINCT hdr_internal_id) AS out_total_orders,
       SUM(p) AS sp,
       SUM(CASE WHEN legacy_billing_case_pick_calc IS NOT NULL AND legacy_billing_case_pick_calc <> 0
                THEN p ELSE 0 END) AS cp,
       SUM(COALESCE(units, 0) - COALESCE(legacy_billing_case_pick_calc, 0)) AS out_palpick_unit_qty,
       SUM(COALESCE(lpn_count_calc, 0)) AS out_total_lpns
FROM f GROUP BY ALL)
SELECT report_date, source_system_code, facility_id, customer_id, out_units, out_unit_pick_units,
       out_receipt_case_pick_calc, out_billing_case_pick_calc, out_net_weight, out_gross_weight, out_catch_weight,
       out_volume, out_total_orders, CAST(ROUND(sp) AS BIGINT) AS out_pallets,
       out_billing_case_pick_calc AS out_casepick_unit_qty, 0 AS out_casepick_catch_qty,
       0 AS out_casepick_gross_weight, cp AS out_casepick_pallets, out_palpick_unit_qty,
       0 AS out_palpick_catch_qty, 0 AS out_palpick_gross_weight, sp - cp AS out_palpick_pallets, out_total_lpns
FROM g
"""

INBOUND_KPIS_SQL = f"""
WITH f AS ({_FACTS_SQL} AND ref_type = 'RECEIPT')
SELECT report_date, source_system_code, facility_id, customer_id,
       SUM(COALESCE(units, 0)) AS in_units,
       SUM(COALESCE(net_weight, 0)) AS in_net_weight,
       SUM(COALESCE(gross_weight, 0)) AS in_gross_weight,
       SUM(COALESCE(catch_weight, 0)) AS in_catch_weight,
       SUM(COALESCE(volume, 0)) AS in_volume,
       COUNT(DISTINCT hdr_internal_id) AS in_total_receipts,
       CAST(ROUND(SUM(COALESCE(receipt_pallet_count_calc, 0) + COALESCE(mixed_pallet_count_calc, 0))) AS BIGINT)
           AS in_pallets
FROM f GROUP BY ALL
"""

DAILY_KPIS_FROM_SQL = """
WITH f AS (SELECT *, COALESCE(receipt_pallet_count_calc, 0) + COALESCE(mixed_pallet_count_calc, 0) AS p
           FROM ({facts_sql} AND ref_type IN ('STORAGE', 'ORDER', 'RECEIPT'))),
g AS (
SELECT report_date, source_system_code, facility_id,
       CASE WHEN GROUPING(customer_id) = 1 THEN '-' ELSE customer_id END AS customer_id,
       GROUPING(customer_id) = 1 AS is_total,
       SUM(CASE WHEN ref_type = 'STORAGE' THEN COALESCE(units, 0) ELSE 0 END) AS current_units,
       SUM(CASE WHEN ref_type = 'STORAGE' THEN COALESCE(net_weight, 0) ELSE 0 END) AS current_net_weight,
       SUM(CASE WHEN ref_type = 'STORAGE' THEN COALESCE(volume, 0) ELSE 0 END) AS current_volume,
       CAST(ROUND(SUM(CASE WHEN ref_type = 'STORAGE' THEN p ELSE 0 END)) AS BIGINT) AS current_pallets,
       COUNT(DISTINCT CASE WHEN ref_type = 'STORAGE' THEN item_id END) AS item_count,
       SUM(CASE WHEN ref_type = 'ORDER' THEN COALESCE(units, 0) ELSE 0 END) AS out_units,
       SUM(CASE WHEN ref_type = 'ORDER' THEN COALESCE(net_weight, 0) ELSE 0 END) AS out_net_weight,
       CAST(ROUND(SUM(CASE WHEN ref_type = 'ORDER' THEN p ELSE 0 END)) AS BIGINT) AS out_pallets,
       COUNT(DISTINCT CASE WHEN ref_type = 'ORDER' THEN hdr_internal_id END) AS out_total_orders,
       SUM(CASE WHEN ref_type = 'RECEIPT' THEN COALESCE(units, 0) ELSE 0 END) AS in_units,
       SUM(CASE WHEN ref_type = 'RECEIPT' THEN COALESCE(net_weight, 0) ELSE 0 END) AS in_net_weight,
       CAST(ROUND(SUM(CASE WHEN ref_type = 'RECEIPT' THEN p ELSE 0 END)) AS BIGINT) AS in_pallets,
       COUNT(DISTINCT CASE WHEN ref_type = 'RECEIPT' THEN hdr_internal_id END) AS in_total_receipts
FROM f
GROUP BY GROUPING SETS ((report_date, source_system_code, facility_id, customer_id),
                        (report_date, source_system_code, facility_id))),
c AS (SELECT DISTINCT source_system_code, facility_id, customer_id, sap_customer_id FROM customerinfo),
cap AS (SELECT DISTINCT source_system_code, facility_id, pallet_capacity FROM facilityinfo)
SELECT g.report_date, g.source_system_code, g.facility_id, g.customer_id, g.is_total,
       CASE WHEN g.is_total THEN '-' ELSE COALESCE(c.sap_customer_id, '-') END AS sap_customer_id,
       cap.pallet_capacity,
       current_units, current_net_weight, current_volume, current_pallets, item_count,
       out_units, out_net_weight, out_pallets, out_total_orders,
       in_units, in_net_weight, in_pallets, in_total_receipts
FROM g
LEFT JOIN c ON NOT g.is_total AND c.source_system_code = g.source_system_code
           AND c.facility_id = g.facility_id AND c.customer_id = g.customer_id
LEFT JOIN cap ON cap.source_system_code = g.source_system_code AND cap.facility_id = g.facility_id
WHERE g.is_total OR c.customer_id IS NOT NULL
"""


def daily_kpis_sql(facts: str = "inventory_consolidated") -> str:
    """SQL statement of what ``kpi_daily`` returns over the fact relation ``facts``."""
    return DAILY_KPIS_FROM_SQL.replace("{facts_sql}", _FACTS_FROM_SQL.format(facts=facts))


DAILY_KPIS_SQL = daily_kpis_sql()

PALLET_OCCUPANCY_SQL = """
SELECT source_system_code, facility_id,
       CASE WHEN storage_type IS NULL THEN 'N/A' WHEN storage_type = 'C' THEN 'COOLER'
            WHEN storage_type = 'F' THEN 'FREEZER' WHEN storage_type = 'D' THEN 'DRY'
            ELSE UPPER(storage_type) END AS storage_type,
       customer_id,
       CAST(strftime(actual_rcpt_ship_date, '%Y%m%d') AS INTEGER) AS report_date,
       SUM(COALESCE(billing_occupancy_count_calc, 0)) AS customer_occupancy_total,
       SUM(CASE WHEN source_system_code IN ('PWR', 'P2', 'PAU') THEN COALESCE(lpn_count_calc, 0)
                ELSE COALESCE(receipt_occupancy_count_calc, 0) + COALESCE(mixed_occupancy_count_calc, 0) END)
           AS receipt_occupancy_total,
       SUM(COALESCE(lpn_count_calc, 0)) AS lpn_occupancy_total
FROM inventory_consolidated
WHERE ref_type = 'STORAGE' AND actual_rcpt_ship_date IS NOT NULL
GROUP BY ALL
"""

OCCUPANCY_VS_CAPACITY_SQL = f"""
WITH o AS ({PALLET_OCCUPANCY_SQL}),
d AS (SELECT source_system_code, facility_id, report_date, SUM(customer_occupancy_total) AS occupied
      FROM o GROUP BY ALL),
cap AS (SELECT DISTINCT source_system_code, facility_id, pallet_capacity FROM facilityinfo)
SELECT strptime(CAST(d.report_date AS VARCHAR), '%Y%m%d')::DATE AS report_date, d.source_system_code,
       d.facility_id, d.occupied, cap.pallet_capacity,
       CASE WHEN cap.pallet_capacity IS NULL OR cap.pallet_capacity = 0 THEN NULL
            ELSE CAST(d.occupied AS DOUBLE) / cap.pallet_capacity END AS occupancy_ratio
FROM d LEFT JOIN cap USING (source_system_code, facility_id)
"""

_ORDER_KEYS_SQL = """
    SELECT DISTINCT source_system_code, facility_id, hdr_internal_id,
           CAST(actual_rcpt_ship_date AS DATE) AS report_date, COALESCE(customer_id, '-') AS customer_id
    FROM inventory_consolidated
    WHERE ref_type = 'ORDER' AND actual_rcpt_ship_date IS NOT NULL"""

_CUT_ROWS_SQL = """
    SELECT d.source_system_code, d.facility_id, d.hdr_internal_id, d.internal_id AS line_id, d.customer_id,
           d.cut_reason_code, d.cut_units
    FROM document_dtl d
    JOIN document_hdr h ON h.source_system_code = d.source_system_code AND h.facility_id = d.facility_id
                       AND h.internal_id = d.hdr_internal_id AND h.document_type = d.document_type
    WHERE d.cut_units > 0 AND h.document_type = 'ORDER'"""

_AMC_CODES_SQL = """
    SELECT * FROM cfg_customer_settings
    WHERE key_nm = '{key}' AND misc1 = 'TRUE' AND misc2 IS NOT NULL AND misc2 <> 2"""

_AMC_MATCH_SQL = """EXISTS (
    SELECT 1 FROM ({codes}) k
    WHERE k.source_system_code = r.source_system_code
      AND (k.facility_id = r.facility_id OR k.facility_id IN ('-', '%'))
      AND (k.customer_id = r.customer_id OR k.customer_id IN ('-', '----', '/'))
      AND k.value = r.{code})"""


def _cuts_sql(rows_sql: str, measure: str) -> str:
    return f"""
    WITH r AS ({rows_sql}),
    lc AS (SELECT source_system_code, facility_id, line_id, CAST(AVG(cut_units) AS DECIMAL(38, 6)) AS line_cut
           FROM r GROUP BY ALL),
    lg AS (SELECT DISTINCT k.report_date, r.source_system_code, r.facility_id, k.customer_id, r.line_id
           FROM r JOIN ({_ORDER_KEYS_SQL}) k
             ON k.source_system_code = r.source_system_code AND k.facility_id = r.facility_id
            AND k.hdr_internal_id = r.hdr_internal_id)
    SELECT lg.report_date, lg.source_system_code, lg.facility_id, lg.customer_id,
           CAST(SUM(lc.line_cut) AS DECIMAL(38, 6)) AS {measure}
    FROM lg JOIN lc USING (source_system_code, facility_id, line_id)
    GROUP BY ALL"""


def _with_totals_sql(rows_sql: str, measures: list[str]) -> str:
    cols = ", ".join(measures)
    sums = ", ".join(f"SUM({m}) AS {m}" for m in measures)
    return f"""
    WITH c AS ({rows_sql})
    SELECT report_date, source_system_code, facility_id, customer_id, FALSE AS is_total, {cols} FROM c
    UNION ALL
    SELECT report_date, source_system_code, facility_id, '-' AS customer_id, TRUE AS is_total, {sums}
    FROM c GROUP BY report_date, source_system_code, facility_id"""


OUT_CUTS_SQL = _cuts_sql(_CUT_ROWS_SQL, "out_cut_units")

AMC_OUT_CUTS_SQL = _with_totals_sql(
    _cuts_sql(f"SELECT * FROM ({_CUT_ROWS_SQL}) r WHERE "
              + _AMC_MATCH_SQL.format(codes=_AMC_CODES_SQL.format(key="AMC_CUT_CODES"), code="cut_reason_code"),
              "amc_out_cut_units"),
    ["amc_out_cut_units"])

LEAD_TIME_SQL = f"""
WITH o AS (
    SELECT source_system_code, facility_id, hdr_internal_id, AVG(lead) AS lead
    FROM (SELECT DISTINCT source_system_code, facility_id, internal_id AS hdr_internal_id,
                 TRUNC((epoch_us(actual_rcpt_ship_date) - epoch_us(create_date)) / 3600000000.0) / 24.0 AS lead
          FROM document_hdr
          WHERE document_type = 'ORDER' AND status = 'DISPATCHED' AND create_date IS NOT NULL
            AND actual_rcpt_ship_date IS NOT NULL)
    GROUP BY ALL)
SELECT k.report_date, k.source_system_code, k.facility_id, k.customer_id,
       AVG(o.lead) AS avg_lead_time, COUNT(*) AS n_orders
FROM o JOIN ({_ORDER_KEYS_SQL}) k USING (source_system_code, facility_id, hdr_internal_id)
GROUP BY ALL
"""

_ADJ_ROWS_SQL = """
    SELECT * FROM inventory_transaction t
    WHERE t.ref_type IN ('ADJUSTMENT IN', 'ADJUSTMENT OUT') AND EXISTS (
        SELECT 1 FROM inventory_consolidated i
        WHERE i.actual_rcpt_ship_date IS NOT NULL AND i.source_system_code = t.source_system_code
          AND i.facility_id = t.facility_id AND i.hdr_internal_id = t.hdr_internal_id
          AND i.ref_type = t.ref_type AND i.whse_lot_number = t.whse_lot_number
          AND i.customer_id = t.customer_id)"""


def _adjustments_sql(rows_sql: str, plus: str, minus: str, total: str) -> str:
    per = f"""
    SELECT CAST(transaction_date AS DATE) AS report_date, source_system_code, facility_id, customer_id,
           SUM(CASE WHEN ref_type = 'ADJUSTMENT IN' THEN COALESCE(units, 0) ELSE 0 END) AS {plus},
           SUM(CASE WHEN ref_type = 'ADJUSTMENT OUT' THEN COALESCE(units, 0) ELSE 0 END) AS {minus},
           ABS(SUM(CASE WHEN ref_type = 'ADJUSTMENT IN' THEN COALESCE(units, 0) ELSE 0 END))
           + ABS(SUM(CASE WHEN ref_type = 'ADJUSTMENT OUT' THEN COALESCE(units, 0) ELSE 0 END)) AS {total}
    FROM ({rows_sql}) r GROUP BY ALL"""
    return _with_totals_sql(per, [plus, minus, total])


ADJUSTMENTS_SQL = _adjustments_sql(
    _ADJ_ROWS_SQL, "total_adjusted_units_plus", "total_adjusted_units_minus", "total_adjustments")

AMC_ADJUSTMENTS_SQL = _adjustments_sql(
    f"SELECT * FROM ({_ADJ_ROWS_SQL}) r WHERE "
    + _AMC_MATCH_SQL.format(codes=_AMC_CODES_SQL.format(key="AMC_ADJUSTMENT_CODES"), code="reason_code"),
    "amc_adjusted_units_plus", "amc_adjusted_units_minus", "total_amc_adjustments")

KPI_REPORT_SQL = f"""
WITH daily AS ({DAILY_KPIS_SQL}),
c AS (SELECT DISTINCT source_system_code, facility_id, customer_id, sap_customer_id FROM customerinfo),
fam AS (
    SELECT report_date, source_system_code, facility_id, customer_id, FALSE AS is_total, out_cut_units,
           NULL::DOUBLE AS avg_lead_time, NULL::DECIMAL(28,4) AS total_adjusted_units_plus,
           NULL::DECIMAL(28,4) AS total_adjusted_units_minus, NULL::DECIMAL(28,4) AS total_adjustments,
           NULL::DECIMAL(38,6) AS amc_out_cut_units, NULL::DECIMAL(28,4) AS total_amc_adjustments
    FROM ({OUT_CUTS_SQL})
    UNION ALL
    SELECT report_date, source_system_code, facility_id, customer_id, FALSE, NULL, avg_lead_time,
           NULL, NULL, NULL, NULL, NULL FROM ({LEAD_TIME_SQL})
    UNION ALL
    SELECT report_date, source_system_code, facility_id, customer_id, is_total, NULL, NULL,
           total_adjusted_units_plus, total_adjusted_units_minus, total_adjustments, NULL, NULL
    FROM ({ADJUSTMENTS_SQL})
    UNION ALL
    SELECT report_date, source_system_code, facility_id, customer_id, is_total, NULL, NULL, NULL, NULL, NULL,
           amc_out_cut_units, NULL FROM ({AMC_OUT_CUTS_SQL})
    UNION ALL
    SELECT report_date, source_system_code, facility_id, customer_id, is_total, NULL, NULL, NULL, NULL, NULL,
           NULL, total_amc_adjustments FROM ({AMC_ADJUSTMENTS_SQL})),
famk AS (
    SELECT f.* FROM fam f
    WHERE f.is_total OR EXISTS (SELECT 1 FROM c WHERE c.source_system_code = f.source_system_code
                                AND c.facility_id = f.facility_id AND c.customer_id = f.customer_id)),
fagg AS (
    SELECT report_date, source_system_code, facility_id, customer_id, is_total,
           MAX(out_cut_units) AS out_cut_units, MAX(avg_lead_time) AS avg_lead_time,
           MAX(total_adjusted_units_plus) AS total_adjusted_units_plus,
           MAX(total_adjusted_units_minus) AS total_adjusted_units_minus,
           MAX(total_adjustments) AS total_adjustments, MAX(amc_out_cut_units) AS amc_out_cut_units,
           MAX(total_amc_adjustments) AS total_amc_adjustments
    FROM famk GROUP BY ALL),
keys AS (SELECT report_date, source_system_code, facility_id, customer_id, is_total FROM daily
         UNION SELECT report_date, source_system_code, facility_id, customer_id, is_total FROM fagg)
SELECT k.report_date, k.source_system_code, k.facility_id, k.customer_id, k.is_total,
       CASE WHEN k.is_total THEN '-' ELSE COALESCE(c.sap_customer_id, '-') END AS sap_customer_id,
       d.pallet_capacity, d.current_units, d.current_pallets, d.item_count, d.out_units, d.out_pallets,
       d.out_total_orders, d.in_units, d.in_pallets, d.in_total_receipts,
       f.out_cut_units, f.avg_lead_time, f.total_adjusted_units_plus, f.total_adjusted_units_minus,
       f.total_adjustments, f.amc_out_cut_units, f.total_amc_adjustments
FROM keys k
LEFT JOIN daily d USING (report_date, source_system_code, facility_id, customer_id, is_total)
LEFT JOIN fagg f USING (report_date, source_system_code, facility_id, customer_id, is_total)
LEFT JOIN c ON c.source_system_code = k.source_system_code AND c.facility_id = k.facility_id
           AND c.customer_id = k.customer_id
"""

WORK_LIST_SQL = """
SELECT report_date, source_system_code, facility_id, COUNT(*) AS n_rows
FROM inventory_consolidated GROUP BY ALL
"""

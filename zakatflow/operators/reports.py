"""Collection, settlement, donation and disbursement reports.

Every report aggregates the large tables (payments, payers, donations,
disbursements) by their own key first, with map-side partial aggregation, and
only then joins the result to the small area and recipient dimensions. A unit
holding a large share of all payments therefore costs one partial-aggregate row
per task, not a skewed join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import (
    RICE_PRICE,
    zero,
    count_when,
    money,
    settled_flag,
    settlement_label,
    sum0,
    sum_when,
    surplus,
)
from ..functions.ordering import asc, desc, ranked, running, top_n
from ..functions.text import category_key, category_order, norm_lower
from ..ledger import Ledger
from .common import not_cancelled, one_row, scalar, units_in_code_order, valued_payments


def _unit_collection(payment: DataFrame) -> DataFrame:
    return payment.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("payments"),
        sum_when(F.col("kind") == "rice", F.col("rice_kg")).alias("rice_kg"),
        sum_when(F.col("kind") == "cash", F.col("cash_due")).alias("cash_due"),
        money(F.sum("paid")).alias("paid"),
        money(F.sum("change_due")).alias("change_due"),
    )


def collection_report(L: Ledger) -> DataFrame:
    """Per unit, empty units included: payments, rice kg over rice payments, cash
    due over cash payments (0 when empty), and plain sums of paid and change
    (NULL when empty). Units sharing a code stay apart; payments of unknown
    units are left out."""
    units = units_in_code_order(L.unit.select("id", "code", "head"))
    per_unit = _unit_collection(L.payment)
    j = units.join(per_unit, units["id"] == per_unit["unit_id"], "left")
    return j.select(
        units["id"].alias("unit_id"),
        "code",
        "head",
        "sort_order",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("rice_kg", zero()).alias("rice_kg"),
        F.coalesce("cash_due", zero()).alias("cash_due"),
        money(F.col("paid")).alias("paid"),
        money(F.col("change_due")).alias("change_due"),
    )


def collection_totals(L: Ledger) -> DataFrame:
    """The collection report's unit rows plus one 'total' row that sums them
    (NULL as 0) and carries the total of all donations."""
    rep = collection_report(L)
    units = rep.select(
        F.lit("unit").alias("row_type"), "unit_id", "code", "payments", "rice_kg", "cash_due",
        "paid", "change_due", F.lit(None).cast("decimal(18,2)").alias("donations"),
    )
    spark = L.payment.sparkSession
    total = one_row(
        spark,
        row_type=F.lit("total"),
        unit_id=F.lit(None).cast("bigint"),
        code=F.lit(None).cast("string"),
        payments=scalar(rep, F.coalesce(F.sum("payments"), F.lit(0)).cast("bigint")),
        rice_kg=scalar(rep, sum0(F.col("rice_kg"))),
        cash_due=scalar(rep, sum0(F.col("cash_due"))),
        paid=scalar(rep, sum0(F.col("paid"))),
        change_due=scalar(rep, sum0(F.col("change_due"))),
        donations=scalar(L.donation, sum0(F.col("amount"))),
    )
    return units.unionByName(total)


def _payments_per_existing_unit(L: Ledger) -> DataFrame:
    per_unit = L.payment.groupBy("unit_id").agg(F.count(F.lit(1)).alias("payments"))
    return L.unit.select("id").join(per_unit, F.col("id") == F.col("unit_id"), "left").select(
        "id", F.coalesce("payments", F.lit(0)).alias("payments")
    )


def unit_collection_progress(L: Ledger) -> DataFrame:
    """Per unit: registered households, households that have paid, and the percentage
    of the first that the second makes, rounded half up; NULL without a count to compare with."""
    per = L.payment.groupBy("unit_id").agg(F.count(F.lit(1)).alias("paid"))
    register = L.household_register.groupBy("unit_id").agg(F.max("households").alias("registered"))
    u = L.unit.select(F.col("id").alias("unit_id"), "code").join(register, "unit_id", "left").join(per, "unit_id", "left")
    u = u.select("unit_id", "code", "registered", F.coalesce("paid", F.lit(0)).cast("bigint").alias("paid"))
    tenths = F.when(F.col("registered") > 0, F.expr("(2000 * paid + registered) div (2 * registered)"))
    return u.withColumn("share", (tenths.cast("decimal(17,0)") / 10).cast("decimal(18,1)"))


def unit_coverage(L: Ledger) -> DataFrame:
    """Units, units with payments, mean payments per unit (half up; 0 without
    units) and whether any payment belongs to an existing unit."""
    per = _payments_per_existing_unit(L)
    agg = per.agg(
        F.count(F.lit(1)).alias("units"),
        count_when(F.col("payments") > 0).alias("units_with_payments"),
        F.coalesce(F.sum("payments"), F.lit(0)).alias("p"),
    )
    return agg.select(
        F.col("units").cast("bigint"),
        F.col("units_with_payments").cast("bigint"),
        F.when(F.col("units") == 0, F.lit(0))
        .otherwise(F.floor((F.col("p") * 2 + F.col("units")) / (F.col("units") * 2)))
        .cast("bigint")
        .alias("mean_payments"),
        (F.col("p") > 0).alias("started"),
    )


def dashboard_kpis(L: Ledger, rice_price: int | float = RICE_PRICE) -> DataFrame:
    """Payments, their total report value, underpaid count, donations and staff."""
    v = valued_payments(L.payment, rice_price)
    spark = L.payment.sparkSession
    return one_row(
        spark,
        payments=scalar(v, F.count(F.lit(1)).cast("bigint")),
        total_value=scalar(v, sum0(F.col("value"))),
        underpaid=scalar(v, count_when(F.col("paid") < F.col("value")).cast("bigint")),
        donations=scalar(L.donation, sum0(F.col("amount"))),
        staff=scalar(L.staff, F.count(F.lit(1)).cast("bigint")),
    )


def public_kpis(L: Ledger, rice_price: int | float = RICE_PRICE) -> DataFrame:
    """Payments, total value, distinct units reached and total donations."""
    v = valued_payments(L.payment, rice_price)
    spark = L.payment.sparkSession
    reached = v.groupBy("unit_id").agg(F.lit(1).alias("x")).filter(F.col("unit_id").isNotNull())
    return one_row(
        spark,
        payments=scalar(v, F.count(F.lit(1)).cast("bigint")),
        total_value=scalar(v, sum0(F.col("value"))),
        units_reached=scalar(reached, F.count(F.lit(1)).cast("bigint")),
        donations=scalar(L.donation, sum0(F.col("amount"))),
    )


def _settlement_per_unit(payment: DataFrame, rice_price) -> DataFrame:
    v = valued_payments(payment, rice_price)
    ok = settled_flag(F.col("value"), F.col("paid"))
    return v.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("payments"),
        sum0(F.col("value")).alias("value"),
        count_when(ok).alias("settled"),
        count_when(~ok).alias("unsettled"),
    )


def unit_settlement(L: Ledger, rice_price: int | float = RICE_PRICE) -> DataFrame:
    """Per unit with its district: payments, value (0 when none), and counts of
    payments with paid ≥ value and paid < value (NULLs in neither)."""
    units = units_in_code_order(L.unit.select("id", "code", "district_id"))
    d = L.district.select(F.col("id").alias("d_id"), F.col("code").alias("district_code"))
    per = _settlement_per_unit(L.payment, rice_price)
    j = units.join(d, units["district_id"] == d["d_id"], "left").join(
        per, units["id"] == per["unit_id"], "left"
    )
    return j.select(
        units["id"].alias("unit_id"), "code", "district_id", "district_code", "sort_order",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("value", zero()).alias("value"),
        F.coalesce("settled", F.lit(0)).cast("bigint").alias("settled"),
        F.coalesce("unsettled", F.lit(0)).cast("bigint").alias("unsettled"),
    )


def _payer_counts(payer: DataFrame) -> DataFrame:
    return payer.groupBy("payment_id").agg(F.count(F.lit(1)).alias("n_payers"))


def _payments_with_payer_counts(L: Ledger) -> DataFrame:
    pc = _payer_counts(L.payer)
    return L.payment.join(pc, L.payment["id"] == pc["payment_id"], "left").drop("payment_id")


def unit_payer_summary(L: Ledger) -> DataFrame:
    """Per unit: payments, headcount, rice kg, cash paid, change and named payers;
    payers are counted per payment first, so each household counts once."""
    p = _payments_with_payer_counts(L)
    per = p.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("headcount").alias("headcount"),
        sum_when(F.col("kind") == "rice", F.col("rice_kg")).alias("rice_kg"),
        sum_when(F.col("kind") == "cash", F.col("paid")).alias("cash_paid"),
        money(F.sum("change_due")).alias("change_due"),
        F.coalesce(F.sum("n_payers"), F.lit(0)).alias("named_payers"),
    )
    units = units_in_code_order(L.unit.select("id", "code", "head"))
    j = units.join(per, units["id"] == per["unit_id"], "left")
    return j.select(
        units["id"].alias("unit_id"), "code", "head", "sort_order",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.col("headcount").cast("bigint").alias("headcount"),
        F.coalesce("rice_kg", zero()).alias("rice_kg"),
        F.coalesce("cash_paid", zero()).alias("cash_paid"),
        money(F.col("change_due")).alias("change_due"),
        F.coalesce("named_payers", F.lit(0)).cast("bigint").alias("named_payers"),
    )


def payer_totals(L: Ledger) -> DataFrame:
    """Ledger-wide payments, headcount, rice kg, cash paid, change and named
    payers (payer rows whose payment exists)."""
    p = _payments_with_payer_counts(L)
    return p.agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.coalesce(F.sum("headcount"), F.lit(0)).cast("bigint").alias("headcount"),
        sum_when(F.col("kind") == "rice", F.col("rice_kg")).alias("rice_kg"),
        sum_when(F.col("kind") == "cash", F.col("paid")).alias("cash_paid"),
        sum0(F.col("change_due")).alias("change_due"),
        F.coalesce(F.sum("n_payers"), F.lit(0)).cast("bigint").alias("named_payers"),
    )


def district_summary(L: Ledger) -> DataFrame:
    """Per district, empty ones included: its units and their payments."""
    per_unit = _payments_per_existing_unit(L)
    units = L.unit.select(F.col("id").alias("u_id"), "district_id").join(
        per_unit, F.col("u_id") == per_unit["id"], "left"
    )
    per_district = units.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("units"), F.coalesce(F.sum("payments"), F.lit(0)).alias("payments")
    )
    d = units_in_code_order(L.district.select("id", "code", "head"))
    j = d.join(per_district, d["id"] == per_district["district_id"], "left")
    return j.select(
        d["id"].alias("district_id"), "code", "head", "sort_order",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
    )


def district_detail(L: Ledger, rice_price: int | float = RICE_PRICE) -> DataFrame:
    """Per district: one row per unit in it (payments, value, settled) and a
    'total' row with their sums and the unit count."""
    per = _settlement_per_unit(L.payment, rice_price)
    d = L.district.select(F.col("id").alias("district_id"), F.col("code").alias("d_code"))
    units = L.unit.select(F.col("id").alias("u_id"), "district_id", "code").join(
        d.select("district_id"), "district_id", "inner"
    )
    rows = units.join(per, units["u_id"] == per["unit_id"], "left").select(
        "district_id",
        F.lit("unit").alias("row_type"),
        F.col("u_id").alias("unit_id"),
        "code",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("value", zero()).alias("value"),
        F.coalesce("settled", F.lit(0)).cast("bigint").alias("settled"),
        F.lit(None).cast("bigint").alias("units"),
    )
    sums = rows.groupBy("district_id").agg(
        F.sum("payments").alias("payments"),
        sum0(F.col("value")).alias("value"),
        F.sum("settled").alias("settled"),
        F.count(F.lit(1)).alias("units"),
    )
    totals = d.join(sums, "district_id", "left").select(
        "district_id",
        F.lit("total").alias("row_type"),
        F.lit(None).cast("bigint").alias("unit_id"),
        F.col("d_code").alias("code"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("value", zero()).alias("value"),
        F.coalesce("settled", F.lit(0)).cast("bigint").alias("settled"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    )
    return rows.unionByName(totals)


def unit_statement(L: Ledger, rice_price: int | float = RICE_PRICE) -> DataFrame:
    """Per unit over valued payments: payments, value and paid (NULL as 0),
    settled and unsettled labels (every payment has one) and total surplus."""
    v = valued_payments(L.payment, rice_price)
    label = settlement_label(F.col("value"), F.col("paid"))
    per = v.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("payments"),
        sum0(F.col("value")).alias("value"),
        sum0(F.col("paid")).alias("paid"),
        count_when(label == "settled").alias("settled"),
        count_when(label == "unsettled").alias("unsettled"),
        sum0(surplus(F.col("value"), F.col("paid"))).alias("surplus"),
    )
    u = L.unit.select("id", "code")
    j = u.join(per, u["id"] == per["unit_id"], "left")
    return j.select(
        u["id"].alias("unit_id"), "code",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("value", zero()).alias("value"),
        F.coalesce("paid", zero()).alias("paid"),
        F.coalesce("settled", F.lit(0)).cast("bigint").alias("settled"),
        F.coalesce("unsettled", F.lit(0)).cast("bigint").alias("unsettled"),
        F.coalesce("surplus", zero()).alias("surplus"),
    )


def hierarchy_totals(L: Ledger, rice_price: int | float = RICE_PRICE) -> DataFrame:
    """Districts; units and payments inside existing districts; value over all
    existing units."""
    spark = L.payment.sparkSession
    per = _settlement_per_unit(L.payment, rice_price)
    units = L.unit.select(F.col("id").alias("u_id"), "district_id").join(
        per, F.col("u_id") == per["unit_id"], "left"
    )
    inside = units.join(L.district.select(F.col("id").alias("district_id")), "district_id", "left_semi")
    return one_row(
        spark,
        districts=scalar(L.district, F.count(F.lit(1)).cast("bigint")),
        units_in_districts=scalar(inside, F.count(F.lit(1)).cast("bigint")),
        payments_in_districts=scalar(inside, F.coalesce(F.sum("payments"), F.lit(0)).cast("bigint")),
        value_all_units=scalar(units, sum0(F.col("value"))),
    )


def donation_stats(L: Ledger) -> DataFrame:
    """Count, total, mean (NULL when empty) and floored mean (0 when empty) of donations."""
    a = L.donation.agg(F.count(F.lit(1)).alias("count"), sum0(F.col("amount")).alias("total"))
    mean = F.when(F.col("count") > 0, F.col("total").cast("double") / F.col("count"))
    return a.select(
        F.col("count").cast("bigint"),
        "total",
        mean.alias("mean"),
        F.when(F.col("count") > 0, F.floor(F.col("total") / F.col("count"))).otherwise(F.lit(0))
        .cast("bigint").alias("floored_mean"),
    )


def _rupiah_text(total: Column) -> Column:
    return F.concat(F.lit("Rp "), F.format_number(F.round(total, 0), 0))


def headline_stats(L: Ledger) -> DataFrame:
    """Four rows: payments; rice as '37.50 kg'; cash paid and donations as 'Rp 250,000'."""
    spark = L.payment.sparkSession
    p = L.payment
    rice = scalar(p, money(F.sum(F.when(F.col("kind") == "rice", F.col("rice_kg")))))
    cash = scalar(p, money(F.sum(F.when(F.col("kind") == "cash", F.col("paid")))))
    don = scalar(L.donation, money(F.sum("amount")))
    n = scalar(p, F.count(F.lit(1)).cast("bigint"))
    none_i = F.lit(None).cast("bigint")
    rows = [
        one_row(spark, sort_order=F.lit(1), label=F.lit("payments"), count=n, text=F.lit(None).cast("string")),
        one_row(spark, sort_order=F.lit(2), label=F.lit("rice"), count=none_i,
                text=F.concat(rice.cast("string"), F.lit(" kg"))),
        one_row(spark, sort_order=F.lit(3), label=F.lit("cash_paid"), count=none_i, text=_rupiah_text(cash)),
        one_row(spark, sort_order=F.lit(4), label=F.lit("donations"), count=none_i, text=_rupiah_text(don)),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("sort_order", F.col("sort_order").cast("int"))


def stock_balance(L: Ledger) -> DataFrame:
    """Per kind: collected obligations (rice kg or cash due, never paid or
    donations), non-cancelled disbursements, and what is left."""
    spark = L.payment.sparkSession
    p, d = L.payment, L.disbursement.filter(not_cancelled())
    out = None
    for kind, col in (("rice", "rice_kg"), ("cash", "cash_due")):
        row = one_row(
            spark,
            kind=F.lit(kind),
            collected=scalar(p, sum_when(F.col("kind") == kind, F.col(col))),
            disbursed=scalar(d, sum_when(F.col("kind") == kind, F.col("amount"))),
        )
        out = row if out is None else out.unionByName(row)
    return out.withColumn("available", money(F.col("collected") - F.col("disbursed")))


def disbursement_stats(L: Ledger) -> DataFrame:
    """Count, rice and cash totals (cancelled included) and a count per status."""
    d = L.disbursement
    return d.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        sum_when(F.col("kind") == "rice", F.col("amount")).alias("rice_total"),
        sum_when(F.col("kind") == "cash", F.col("amount")).alias("cash_total"),
        *[count_when(F.col("status") == s).cast("bigint").alias(s)
          for s in ("pending", "dispatched", "received", "cancelled")],
    )


def _live_per_recipient(d: DataFrame) -> DataFrame:
    """Non-cancelled disbursement measures per recipient."""
    return d.filter(not_cancelled()).groupBy("recipient_id").agg(
        F.count(F.lit(1)).alias("count"),
        sum_when(F.col("kind") == "rice", F.col("amount")).alias("rice"),
        sum_when(F.col("kind") == "cash", F.col("amount")).alias("cash"),
        count_when(F.col("status") == "received").alias("received"),
        count_when(F.col("status") == "pending").alias("pending"),
    )


def disbursement_by_category(L: Ledger) -> DataFrame:
    """Per normalised category held by a recipient: non-cancelled count, rice,
    cash, received and pending, in the category order ('' first)."""
    per = _live_per_recipient(L.disbursement)
    r = L.recipient.select("id", category_key(F.col("category")).alias("category"))
    j = r.join(per, r["id"] == per["recipient_id"], "left")
    g = j.groupBy("category").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("count"),
        sum0(F.col("rice")).alias("rice"),
        sum0(F.col("cash")).alias("cash"),
        F.coalesce(F.sum("received"), F.lit(0)).cast("bigint").alias("received"),
        F.coalesce(F.sum("pending"), F.lit(0)).cast("bigint").alias("pending"),
    )
    return g.select("category", category_order(F.col("category")).alias("sort_order"),
                    "count", "rice", "cash", "received", "pending")


NO_UNIT_LABEL = "Tidak Ada RT"  # label of the bucket of recipients without a unit


def disbursement_by_unit(L: Ledger) -> DataFrame:
    """Per unit that has recipients (plus one bucket for recipients without a
    known unit): non-cancelled count, rice and cash."""
    per = _live_per_recipient(L.disbursement)
    u = L.unit.select(F.col("id").alias("u_id"), F.col("code").alias("u_code"))
    r = L.recipient.select(F.col("id").alias("r_id"), "unit_id").join(
        u, F.col("unit_id") == F.col("u_id"), "left"
    )
    j = r.join(per, F.col("r_id") == per["recipient_id"], "left")
    g = j.groupBy(F.col("u_id").alias("unit_id")).agg(
        F.first("u_code").alias("unit_code"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("count"),
        sum0(F.col("rice")).alias("rice"),
        sum0(F.col("cash")).alias("cash"),
    ).withColumn("unit_code", F.coalesce("unit_code", F.lit(NO_UNIT_LABEL)))
    ordered = ranked(
        g, [asc(F.col("unit_id").isNotNull()), asc("unit_code"), asc("unit_id")], rank="sort_order"
    )
    return ordered.select("unit_id", "unit_code", F.col("sort_order").cast("int"), "count", "rice", "cash")


def recipient_totals(L: Ledger) -> DataFrame:
    """Per recipient: all its disbursements, and rice and cash of the non-cancelled ones."""
    d = L.disbursement
    live = not_cancelled()
    per = d.groupBy("recipient_id").agg(
        F.count(F.lit(1)).alias("count"),
        sum_when(live & (F.col("kind") == "rice"), F.col("amount")).alias("rice"),
        sum_when(live & (F.col("kind") == "cash"), F.col("amount")).alias("cash"),
    )
    r = L.recipient.select("id")
    j = r.join(per, r["id"] == per["recipient_id"], "left")
    return j.select(
        r["id"].alias("recipient_id"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("rice", zero()).alias("rice"),
        F.coalesce("cash", zero()).alias("cash"),
    )


def recipient_category_counts(L: Ledger) -> DataFrame:
    """Recipients per normalised category, plus a NULL-category row with all of them."""
    r = L.recipient.select(category_key(F.col("category")).alias("category"))
    per = r.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    total = r.agg(F.count(F.lit(1)).cast("bigint").alias("count")).select(
        F.lit(None).cast("string").alias("category"), "count"
    )
    return per.unionByName(total)


def staff_role_counts(L: Ledger) -> DataFrame:
    """Staff in total and with role exactly admin or committee."""
    return L.staff.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        count_when(F.col("role") == "admin").cast("bigint").alias("admin"),
        count_when(F.col("role") == "committee").cast("bigint").alias("committee"),
    )


def disbursement_summary(selection: DataFrame) -> DataFrame:
    """Count (cancelled included), non-cancelled rice and cash, and distinct
    recipients of a disbursement selection."""
    live = not_cancelled()
    spark = selection.sparkSession
    recipients = selection.groupBy("recipient_id").agg(F.lit(1).alias("x")).filter(
        F.col("recipient_id").isNotNull()
    )
    return one_row(
        spark,
        count=scalar(selection, F.count(F.lit(1)).cast("bigint")),
        rice=scalar(selection, sum_when(live & (F.col("kind") == "rice"), F.col("amount"))),
        cash=scalar(selection, sum_when(live & (F.col("kind") == "cash"), F.col("amount"))),
        recipients=scalar(recipients, F.count(F.lit(1)).cast("bigint")),
    )


def monthly_disbursements(L: Ledger) -> DataFrame:
    """Per calendar month with live disbursements: count, rice and cash."""
    d = L.disbursement.filter(not_cancelled())
    return d.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        sum_when(F.col("kind") == "rice", F.col("amount")).alias("rice"),
        sum_when(F.col("kind") == "cash", F.col("amount")).alias("cash"),
    )


def disbursement_shares(L: Ledger, by: str = "status") -> DataFrame:
    """Count and percentage share (one decimal, half up) of all disbursements
    per status or per recipient category."""
    d = L.disbursement
    if by == "status":
        keyed = d.select(F.col("status").alias("value"))
    elif by == "category":
        r = L.recipient.select(F.col("id").alias("r_id"), norm_lower(F.col("category")).alias("value"))
        keyed = d.join(r, d["recipient_id"] == r["r_id"], "left").select("value")
    else:
        raise ValueError("by must be 'status' or 'category'")
    g = keyed.groupBy("value").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    total = scalar(d, F.count(F.lit(1)))
    tenths = F.floor((F.col("count") * 2000 + total) / (total * 2))
    return g.select("value", "count", (tenths / 10).cast("decimal(4,1)").alias("share"))


def recipient_latest_status(L: Ledger) -> DataFrame:
    """Per recipient: id and status of its newest disbursement (latest created_at,
    then higher id), NULL when it has none."""
    latest = L.disbursement.groupBy("recipient_id").agg(
        F.max_by(F.struct("id", "status"), F.struct("created_at", "id")).alias("l")
    )
    r = L.recipient.select("id")
    j = r.join(latest, r["id"] == latest["recipient_id"], "left")
    return j.select(
        r["id"].alias("recipient_id"), F.col("l.id").alias("latest_id"), F.col("l.status").alias("latest_status")
    )


def top_recipients(L: Ledger, n: int = 10) -> DataFrame:
    """The ``n`` recipients with most live disbursements (then cash, rice, id)."""
    per = _live_per_recipient(L.disbursement).select("recipient_id", "count", "rice", "cash")
    order = [desc("count"), desc("cash"), desc("rice"), asc("recipient_id")]
    head = top_n(per, order, n)
    r = L.recipient.select(F.col("id").alias("r_id"), "name")
    j = head.join(r, head["recipient_id"] == r["r_id"], "left")
    return j.select(F.col("rank").cast("int"), "recipient_id", "name",
                    F.col("count").cast("bigint"), "rice", "cash")


def recipient_profile(L: Ledger) -> DataFrame:
    """Per recipient: directory data, disbursement totals and newest status."""
    d = L.disbursement
    live = not_cancelled()
    per = d.groupBy("recipient_id").agg(
        F.count(F.lit(1)).alias("count"),
        sum_when(live & (F.col("kind") == "rice"), F.col("amount")).alias("rice"),
        sum_when(live & (F.col("kind") == "cash"), F.col("amount")).alias("cash"),
        F.max_by(F.struct("status", "created_at"), F.struct("created_at", "id")).alias("l"),
    )
    u = L.unit.select(F.col("id").alias("u_id"), F.col("code").alias("unit_code"))
    r = L.recipient.select("id", "name", category_key(F.col("category")).alias("category"), "unit_id")
    j = r.join(u, r["unit_id"] == u["u_id"], "left").join(per, r["id"] == per["recipient_id"], "left")
    return j.select(
        r["id"].alias("recipient_id"), "name", "category", "unit_code",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("rice", zero()).alias("rice"),
        F.coalesce("cash", zero()).alias("cash"),
        F.col("l.status").alias("latest_status"),
        F.col("l.created_at").alias("last_at"),
    )


def _z(c):
    return F.coalesce(c, F.lit(0)).cast("bigint")


def unit_scorecard(L: Ledger, rice_price: int | float = RICE_PRICE) -> DataFrame:
    """Per unit: district code, payments, headcount, named payers, value,
    settled/unsettled, surplus and cash paid; each payment once."""
    p = valued_payments(_payments_with_payer_counts(L), rice_price)
    ok = settled_flag(F.col("value"), F.col("paid"))
    per = p.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("headcount").alias("headcount"),
        F.sum("n_payers").alias("named_payers"),
        sum0(F.col("value")).alias("value"),
        count_when(ok).alias("settled"),
        count_when(~ok).alias("unsettled"),
        sum0(surplus(F.col("value"), F.col("paid"))).alias("surplus"),
        sum_when(F.col("kind") == "cash", F.col("paid")).alias("cash_paid"),
    )
    d = L.district.select(F.col("id").alias("d_id"), F.col("code").alias("district_code"))
    u = L.unit.select("id", "code", "district_id")
    j = u.join(d, u["district_id"] == d["d_id"], "left").join(per, u["id"] == per["unit_id"], "left")
    return j.select(
        u["id"].alias("unit_id"), "code", "district_code",
        _z(F.col("payments")).alias("payments"),
        _z(F.col("headcount")).alias("headcount"),
        _z(F.col("named_payers")).alias("named_payers"),
        F.coalesce("value", zero()).alias("value"),
        _z(F.col("settled")).alias("settled"),
        _z(F.col("unsettled")).alias("unsettled"),
        F.coalesce("surplus", zero()).alias("surplus"),
        F.coalesce("cash_paid", zero()).alias("cash_paid"),
    )


def value_payments(L: Ledger, rice_price: int | float = RICE_PRICE) -> DataFrame:
    """Each payment's report value, settlement label and surplus above value."""
    v = valued_payments(L.payment, rice_price)
    return v.select(
        F.col("id").alias("payment_id"), "unit_id", "kind", "value",
        settlement_label(F.col("value"), F.col("paid")).alias("settlement"),
        surplus(F.col("value"), F.col("paid")).alias("surplus"),
    )


def dashboard_units(L: Ledger, n: int = 10, rice_price: int | float = RICE_PRICE) -> DataFrame:
    """Settlement measures of the first ``n`` units by code (not by size)."""
    head = top_n(L.unit.select("id", "code"), [asc(F.lower(F.col("code"))), asc("id")], n)
    chosen = L.payment.join(head.select(F.col("id").alias("unit_id")), "unit_id", "left_semi")
    per = _settlement_per_unit(chosen, rice_price)
    j = head.join(per, head["id"] == per["unit_id"], "left")
    return j.select(
        F.col("rank").cast("int"), head["id"].alias("unit_id"), "code",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("value", zero()).alias("value"),
        F.coalesce("settled", F.lit(0)).cast("bigint").alias("settled"),
        F.coalesce("unsettled", F.lit(0)).cast("bigint").alias("unsettled"),
    )



def daily_stock_flow(L: Ledger) -> DataFrame:
    """Per kind and calendar day with any movement: obligations collected
    (rice kg or cash due of that day's payments), live disbursements handed
    out, cash donations booked, the day's net and the running stock after it.

    Movements are summed per (kind, day) first; the running stock then runs
    over at most two rows per day.
    """
    p = L.payment.filter(F.col("kind").isin("rice", "cash")).select(
        "kind", F.to_date("created_at").alias("day"),
        F.when(F.col("kind") == "rice", F.col("rice_kg")).otherwise(F.col("cash_due")).alias("collected"),
        F.lit(None).cast("decimal(18,2)").alias("disbursed"), F.lit(None).cast("decimal(18,2)").alias("donations"),
    )
    d = L.disbursement.filter(F.col("kind").isin("rice", "cash") & not_cancelled()).select(
        "kind", F.to_date("created_at").alias("day"), F.lit(None).cast("decimal(18,2)").alias("collected"),
        F.col("amount").alias("disbursed"), F.lit(None).cast("decimal(18,2)").alias("donations"),
    )
    g = L.donation.select(
        F.lit("cash").alias("kind"), F.to_date("created_at").alias("day"),
        F.lit(None).cast("decimal(18,2)").alias("collected"), F.lit(None).cast("decimal(18,2)").alias("disbursed"),
        F.col("amount").alias("donations"),
    )
    days = p.unionByName(d).unionByName(g).groupBy("kind", "day").agg(
        sum0(F.col("collected")).alias("collected"), sum0(F.col("disbursed")).alias("disbursed"),
        sum0(F.col("donations")).alias("donations"),
    ).withColumn("net", money(F.col("collected") - F.col("disbursed")))
    out = running(days, ["kind"], [asc("day")], rank=None, sums={"stock": F.col("net")})
    return out.select("kind", "day", "collected", "disbursed", "donations", "net", money(F.col("stock")).alias("stock"))


def recipient_coverage(L: Ledger) -> DataFrame:
    """Per recipient unit (NULL for none or unknown) and normalised category:
    recipients registered, recipients served by at least one disbursement
    that is not cancelled, and the share served in percent (one decimal, half
    up), to spot areas the distribution has not reached."""
    served = L.disbursement.filter(not_cancelled()).groupBy("recipient_id").agg(F.lit(True).alias("served"))
    u = L.unit.select(F.col("id").alias("u_id"))
    r = L.recipient.select("id", "unit_id", category_key(F.col("category")).alias("category"))
    r = r.join(u, r["unit_id"] == u["u_id"], "left").join(served, r["id"] == served["recipient_id"], "left")
    g = r.groupBy(F.col("u_id").alias("unit_id"), "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("recipients"),
        count_when(F.col("served")).cast("bigint").alias("served"),
    )
    tenths = F.floor((F.col("served") * 2000 + F.col("recipients")) / (F.col("recipients") * 2))
    return g.withColumn("share", (tenths / 10).cast("decimal(4,1)"))


def staff_activity(L: Ledger) -> DataFrame:
    """Per staff member: payments recorded with their headcount, rice kg and
    cash paid, and disbursements handed out (not cancelled) with rice and cash,
    so the committee sees who collected and distributed what. Staff without
    activity show zeros."""
    p = L.payment.groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("headcount").alias("headcount"),
        sum_when(F.col("kind") == "rice", F.col("rice_kg")).alias("rice_collected"),
        sum_when(F.col("kind") == "cash", F.col("paid")).alias("cash_paid"),
    )
    d = L.disbursement.filter(not_cancelled()).groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("disbursements"),
        sum_when(F.col("kind") == "rice", F.col("amount")).alias("rice_out"),
        sum_when(F.col("kind") == "cash", F.col("amount")).alias("cash_out"),
    )
    s = L.staff.select("id", "name", "role")
    j = s.join(p, s["id"] == p["staff_id"], "left").drop("staff_id").join(d, s["id"] == d["staff_id"], "left")
    return j.select(
        F.col("id").alias("staff_id"), "name", "role",
        _z(F.col("payments")).alias("payments"), _z(F.col("headcount")).alias("headcount"),
        F.coalesce("rice_collected", zero()).alias("rice_collected"), F.coalesce("cash_paid", zero()).alias("cash_paid"),
        _z(F.col("disbursements")).alias("disbursements"),
        F.coalesce("rice_out", zero()).alias("rice_out"), F.coalesce("cash_out", zero()).alias("cash_out"),
    )

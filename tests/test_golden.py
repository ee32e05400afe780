"""A small seed ledger built here (names and phones are made up for the test)
with values worked out by hand from the ledger's formulas, plus edge cases."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from zakatflow.functions.money import rupiah_digits
from zakatflow.functions.text import area_code, phone_digits, phone_valid
from zakatflow.ledger import Ledger
from zakatflow.operators import listings, reports
from zakatflow.schemas import REQUESTS, TABLES
from zakatflow.sources.export import unit_titles

T0 = dt.datetime(2024, 4, 1)


def at(i):
    return T0 + dt.timedelta(hours=i)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name] if name in TABLES else REQUESTS[name])


@pytest.fixture(scope="module")
def seed(spark):
    district = [(1, "RW 01", "Ketua Satu", None, at(1), at(1))]
    unit = [(i, 1, f"RT 0{i}", f"Ketua {i}", None, at(i), at(i)) for i in range(1, 6)]
    staff = [(1, "Admin", "080000000001", "admin", at(1), at(1))] + [
        (i, f"Panitia {i}", f"08000000000{i}", "committee", at(i), at(i)) for i in range(2, 5)
    ]
    tariff = [(1, "Beras", D("45000"), D("2.5"), None, None, at(1), at(1)),
              (2, "Uang", D("45000"), D("0"), None, None, at(2), at(2))]
    pay = [
        (1, 1, 4, "rice", D("10.0"), None, D("150000"), D("0"), 2),
        (2, 1, 3, "cash", None, D("135000"), D("150000"), D("15000"), 2),
        (3, 2, 5, "rice", D("12.5"), None, D("200000"), D("0"), 3),
        (4, 2, 2, "cash", None, D("90000"), D("100000"), D("10000"), 3),
        (5, 3, 6, "rice", D("15.0"), None, D("300000"), D("0"), 4),
    ]
    payment = [(i, u, None, h, k, None, r, c, p, ch, None, s, at(i), at(i)) for i, u, h, k, r, c, p, ch, s in pay]
    recipient = [(1, 1, "Penerima 1", "fakir", at(1), at(1)), (2, 1, "Penerima 2", "miskin", at(2), at(2)),
                 (3, 2, "Penerima 3", "fisabilillah", at(3), at(3)), (4, 3, "Penerima 4", "amil", at(4), at(4)),
                 (5, None, "Penerima 5", "fakir", at(5), at(5))]
    donation = [(1, 2, D("15000"), None, "manual", at(1), at(1)), (2, 4, D("10000"), None, "manual", at(2), at(2))]
    tables = {
        "district": district, "unit": unit, "staff": staff, "tariff": tariff, "payment": payment,
        "recipient": recipient, "donation": donation, "payer": [], "disbursement": [],
    }
    return Ledger({k: frame(spark, k, v) for k, v in tables.items()})


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_collection_report(seed):
    rep = by(reports.collection_report(seed), "code")
    assert [rep[c]["payments"] for c in ["RT 01", "RT 02", "RT 03", "RT 04", "RT 05"]] == [2, 2, 1, 0, 0]
    assert rep["RT 01"]["rice_kg"] == D("10.00") and rep["RT 01"]["cash_due"] == D("135000.00")
    assert rep["RT 02"]["paid"] == D("300000.00") and rep["RT 02"]["change_due"] == D("10000.00")
    assert rep["RT 03"]["cash_due"] == D("0.00")
    assert rep["RT 04"]["paid"] is None and rep["RT 04"]["change_due"] is None and rep["RT 04"]["rice_kg"] == 0


def test_collection_totals(seed):
    total = [r for r in reports.collection_totals(seed).collect() if r["row_type"] == "total"][0]
    assert (total["payments"], total["rice_kg"], total["cash_due"], total["paid"], total["change_due"],
            total["donations"]) == (5, D("37.50"), D("225000.00"), D("900000.00"), D("25000.00"), D("25000.00"))


def test_headline_figures(seed):
    cov = reports.unit_coverage(seed).first()
    assert (cov["units"], cov["units_with_payments"], cov["mean_payments"], cov["started"]) == (5, 3, 1, True)
    k = reports.dashboard_kpis(seed).first()
    assert (k["payments"], k["total_value"], k["underpaid"], k["donations"], k["staff"]) == (
        5, D("675000.00"), 0, D("25000.00"), 4)
    pt = reports.payer_totals(seed).first()
    assert (pt["headcount"], pt["cash_paid"], pt["named_payers"]) == (20, D("250000.00"), 0)
    ds = reports.donation_stats(seed).first()
    assert (ds["count"], ds["total"], ds["mean"]) == (2, D("25000.00"), 12500.0)
    texts = [r["text"] for r in reports.headline_stats(seed).orderBy("sort_order").collect()]
    assert texts == [None, "37.50 kg", "Rp 250,000", "Rp 25,000"]


def test_settlement_and_statement(seed):
    s = by(reports.unit_settlement(seed), "unit_id")
    assert [s[i]["value"] for i in range(1, 6)] == [D("255000.00"), D("240000.00"), D("180000.00"), 0, 0]
    st = by(reports.unit_statement(seed), "unit_id")
    assert [st[i]["surplus"] for i in (1, 2, 3)] == [D("45000.00"), D("60000.00"), D("120000.00")]
    d = reports.district_summary(seed).first()
    assert (d["units"], d["payments"]) == (5, 5)


def test_null_paid_is_in_neither_count_but_labelled_unsettled(seed):
    p = seed.payment.withColumn("paid", F.when(F.col("id") == 1, F.lit(None)).otherwise(F.col("paid")))
    L = seed.replace(payment=p)
    s = by(reports.unit_settlement(L), "unit_id")[1]
    assert (s["settled"], s["unsettled"]) == (1, 0)
    st = by(reports.unit_statement(L), "unit_id")[1]
    assert (st["settled"], st["unsettled"]) == (1, 1)


def test_stock_and_categories(seed):
    stock = by(reports.stock_balance(seed), "kind")
    assert stock["rice"]["available"] == D("37.50") and stock["cash"]["available"] == D("225000.00")
    cats = reports.disbursement_by_category(seed).orderBy("sort_order").collect()
    assert [c["category"] for c in cats] == ["fakir", "miskin", "amil", "fisabilillah"]
    assert all(c["count"] == 0 and c["rice"] == 0 for c in cats)
    units = reports.disbursement_by_unit(seed).orderBy("sort_order").collect()
    assert [u["unit_code"] for u in units] == ["Tidak Ada RT", "RT 01", "RT 02", "RT 03"]
    assert listings.donation_candidates(seed).count() == 0


def test_received_and_cancelled_disbursements(spark, seed):
    d = frame(spark, "disbursement", [(1, 1, "rice", D("5"), "received", None, 2, at(10), at(10)),
                                      (2, 1, "rice", D("2"), "cancelled", None, 2, at(11), at(11))])
    L = seed.replace(disbursement=d)
    assert reports.disbursement_stats(L).first()["rice_total"] == D("7.00")
    assert by(reports.stock_balance(L), "kind")["rice"]["available"] == D("32.50")
    t = by(reports.recipient_totals(L), "recipient_id")[1]
    assert (t["count"], t["rice"]) == (2, D("5.00"))
    assert by(reports.recipient_latest_status(L), "recipient_id")[1]["latest_status"] == "cancelled"


def test_value_rules(spark):
    df = spark.createDataFrame(
        [("Rp 150.000", "7", "800-0000-0001"), ("", "007", "+62 800 0000 0001"), ("1.000,50", "123", "123"),
         (None, "rt 7", "")],
        "paid string, code string, phone string",
    )
    got = df.select(
        rupiah_digits(F.col("paid")).alias("v"), area_code(F.col("code"), "RT").alias("c"),
        phone_digits(F.col("phone")).alias("p"),
    ).withColumn("ok", phone_valid(F.col("p"))).collect()
    assert [r["v"] for r in got] == [D("150000.00"), D("0.00"), D("100050.00"), None]
    assert [r["c"] for r in got] == ["RT 07", "RT 07", "RT 123", "rt 7"]
    assert [r["p"] for r in got] == ["080000000001", "6280000000001", "0123", ""]
    assert [r["ok"] for r in got][:3] == [True, True, False]


def test_export_labels_are_unique(spark):
    u = frame(spark, "unit", [(1, 1, "RT 1/2", "A", None, at(1), at(1)), (2, 1, "RT 1:2", "B", None, at(2), at(2)),
                              (3, 1, "RT 1_2(1)", "C", None, at(3), at(3)), (4, 1, "7", "D", None, at(4), at(4))])
    labels = {r["id"]: (r["label"], r["title"]) for r in unit_titles(u).collect()}
    assert labels[1] == ("RT 1_2", "RT 1/2")
    assert labels[4] == ("RT 7", "RT 7")
    assert len({v[0] for v in labels.values()}) == 4

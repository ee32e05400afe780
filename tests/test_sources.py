"""Loading under source names, proof-file scans, commits and pick lists."""

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from zakatflow.operators.intake import payment_intake
from zakatflow.operators.listings import list_dimension
from zakatflow.sources.commit import commit_ledger, unapplied
from zakatflow.sources.source_names import load_source_ledger
from zakatflow.sources.tables import load_ledger, read_table


def test_source_names_are_renamed_and_recoded(spark):
    root = tempfile.mkdtemp(prefix="zakatflow-src-")
    # Rows made up for the test, in the source application's column names and enum values.
    spark.createDataFrame(
        [(1, 1, "Keluarga A", 3, "uang", None, None, "135000", "150000", "15000", None, 2),
         (2, 1, None, 2, "beras", 1, "5.00", None, "100000", "0", "-", 2)],
        "id long, rt_id long, nama string, jumlah_jiwa long, jenis_zakat string, master_zakat_id long, "
        "jumlah_beras_kg string, jumlah_uang string, jumlah_bayar string, kembalian string, catatan string, user_id long",
    ).write.option("header", "true").csv(os.path.join(root, "muzakki.csv"))
    spark.createDataFrame(
        [(1, 1, "15000", "Kembalian zakat fitrah"), (2, 1, "5000", "Kembalian dari zakat fitrah")],
        "id long, muzakki_id long, jumlah string, keterangan string",
    ).write.option("header", "true").csv(os.path.join(root, "infak.csv"))
    spark.createDataFrame(
        [(1, 4, "beras", "2.50", "disalurkan", None, 1)],
        "id long, mustahik_id long, jenis_zakat string, jumlah string, status string, bukti_foto string, user_id long",
    ).write.option("header", "true").csv(os.path.join(root, "distribusi_zakat.csv"))
    L = load_source_ledger(spark, root, fmt="csv", tables=["payment", "donation", "disbursement"])
    p = {r["id"]: r for r in L.payment.collect()}
    assert p[1]["kind"] == "cash" and p[2]["kind"] == "rice" and p[2]["rice_kg"] == Decimal("5.00")
    assert p[1]["unit_id"] == 1 and p[1]["headcount"] == 3
    assert [r["origin"] for r in L.donation.orderBy("id").collect()] == ["auto", "manual"]
    d = L.disbursement.first()
    assert (d["status"], d["kind"], d["amount"]) == ("dispatched", "rice", Decimal("2.50"))


def test_commit_then_skip_applied(spark, sf001):
    L = load_ledger(spark, sf001, ["payment_submission", "tariff", "unit", "staff", "payment", "payer", "donation"])
    res = payment_intake(L, L.payment_submission)
    out = os.path.join(tempfile.mkdtemp(prefix="zakatflow-commit-"), "c1")
    commit_ledger(out, res.ledger, ["payment", "payer", "donation"], res.outcomes, res.quarantine)
    again = unapplied(spark, L.payment_submission.filter(F.col("id").isNull()), [out])
    assert again.count() == 0
    assert spark.read.parquet(os.path.join(out, "payment.parquet")).count() == res.ledger.payment.count()


def test_pick_lists(spark, sf001):
    L = load_ledger(spark, sf001, ["district", "staff", "unit", "tariff", "recipient"])
    staff = list_dimension(L, "staff").orderBy("rank").collect()
    assert [r["rank"] for r in staff] == list(range(1, len(staff) + 1))
    assert staff[0]["created_at"] >= staff[-1]["created_at"]
    assert list_dimension(L, "district").count() == L.district.count()


def test_wrong_column_type_fails_at_load(spark):
    import pytest

    from zakatflow.sources.tables import SchemaMismatch, read_table

    root = tempfile.mkdtemp(prefix="zakatflow-bad-")
    spark.createDataFrame([(1, "x", "RT 01", "Ketua", None)], "id long, district_id string, code string, head string, note string") \
        .write.parquet(os.path.join(root, "unit.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "unit")


def test_both_folder_layouts_load_through_a_uri(spark, sf001, tmp_path):
    read_table(spark, sf001, "tariff").write.parquet(str(tmp_path / "tariff"))
    assert read_table(spark, f"file://{tmp_path}", "tariff").count() == read_table(spark, f"file://{sf001}", "tariff").count()

"""Laws the jobs keep: reruns change nothing, every request gets one outcome,
parts add up to wholes, and results do not depend on partitioning."""

import os
import tempfile

from pyspark.sql import functions as F

from zakatflow.operators import donations, intake, maintenance, reports
from zakatflow.sources.export import unit_export, write_unit_export
from zakatflow.sources.tables import load_ledger, write_tables

ALL = ["district", "unit", "staff", "tariff", "payment", "payer", "donation", "recipient", "disbursement",
       "payment_submission", "disbursement_request", "donation_request"]


def ledger(spark, root):
    return load_ledger(spark, root, ALL)


def test_reconcile_then_rerun_gives_no_rows(spark, odd):
    L = ledger(spark, odd)
    plan, after = donations.reconcile_auto_donations(L)
    assert plan.count() > 0
    again, _ = donations.reconcile_auto_donations(after)
    assert again.count() == 0


def test_donate_change_is_idempotent_and_never_removes(spark, odd):
    L = ledger(spark, odd)
    plan, after = donations.donate_change(L)
    again, _ = donations.donate_change(after)
    assert again.count() == 0
    assert after.donation.count() >= L.donation.count()


def test_backfill_twice_adds_nothing(spark, sf001):
    L = ledger(spark, sf001)
    out, after = maintenance.backfill_tariffs(L)
    assert out.filter(F.col("tariff_id").isNull()).count() == 0
    again, after2 = maintenance.backfill_tariffs(after)
    assert again.count() == 0 and after2.tariff.count() == after.tariff.count()


def test_unit_rows_add_up_to_the_total_row(spark, odd):
    rows = reports.collection_totals(ledger(spark, odd))
    units = rows.filter("row_type = 'unit'").agg(F.sum("payments"), F.sum("rice_kg"), F.sum("cash_due")).first()
    total = rows.filter("row_type = 'total'").first()
    assert (units[0] or 0, units[1] or 0, units[2] or 0) == (total["payments"], total["rice_kg"], total["cash_due"])


def test_result_does_not_depend_on_partition_count(spark, odd):
    L = ledger(spark, odd)
    before = sorted(map(tuple, reports.unit_payer_summary(L).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(map(tuple, reports.unit_payer_summary(ledger(spark, odd)).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_write_and_read_back(spark, sf001):
    L = ledger(spark, sf001)
    out = tempfile.mkdtemp(prefix="zakatflow-out-")
    write_tables(L, out, ["unit", "payment"])
    back = load_ledger(spark, out, ["unit", "payment"])
    assert back.payment.count() == L.payment.count()
    assert sorted(map(tuple, reports.collection_report(back).collect())) == sorted(
        map(tuple, reports.collection_report(L).collect()))


def test_unit_export_writes_one_folder_per_label(spark, sf001):
    L = ledger(spark, sf001)
    manifest, rows = unit_export(L)
    out = os.path.join(tempfile.mkdtemp(prefix="zakatflow-export-"), "export")
    write_unit_export(manifest, rows, out)
    written = spark.read.option("header", "true").option("multiLine", "true").csv(f"{out}/units")
    per_label = {r["label"]: r["n"] for r in written.groupBy("label").agg(F.count("*").alias("n")).collect()}
    for m in manifest.collect():
        expected = m["rows"] + 1 if m["rows"] else 0
        assert per_label.get(m["label"], 0) == expected
    totals = written.filter(F.col("payer_names") == "TOTAL").count()
    assert totals == manifest.filter("rows > 0").count()


def test_deletes_equal_one_at_a_time(spark, odd):
    from zakatflow.operators.maintenance import delete_rows

    L = ledger(spark, odd)
    # Made-up request batch: a payment, then its unit, then staff and a tariff.
    p = L.payment.orderBy("id").first()
    rows = [(1, None, "payment", p["id"], 999), (2, None, "unit", p["unit_id"], 999),
            (3, None, "staff", p["staff_id"], p["staff_id"]), (4, None, "payment", p["id"], 999)]
    req = spark.createDataFrame(rows, "seq bigint, requested_at timestamp_ntz, table_name string, id bigint, staff_id bigint")
    out = {r["seq"]: r["outcome"] for r in delete_rows(L, req)[0].collect()}
    others = L.payment.filter((F.col("unit_id") == p["unit_id"]) & (F.col("id") != p["id"])).count()
    assert out[1] == "deleted"
    assert out[2] == ("deleted" if others == 0 else "blocked")
    assert out[3] == "self_delete" and out[4] == "not_found"
    _, after = delete_rows(L, req)
    assert after.payment.filter(F.col("id") == p["id"]).count() == 0
    assert after.payer.filter(F.col("payment_id") == p["id"]).count() == 0


def test_new_payer_ids_continue_across_batches(spark, sf001):
    """Two batches in seq order number payers like one, once the second is told where the first ended."""
    L = ledger(spark, sf001)
    subs = L.payment_submission
    middle = subs.agg(F.percentile_approx("seq", 0.5)).first()[0]
    numbered = lambda result: result.new_payers.select("id", "payment_id", "name")
    whole = sorted(map(tuple, numbered(intake.payment_intake(L, subs)).collect()))
    first = list(map(tuple, numbered(intake.payment_intake(L, subs.filter(F.col("seq") <= middle))).collect()))
    last = max(i for i, _, _ in first)
    second = list(map(tuple, numbered(intake.payment_intake(L, subs.filter(F.col("seq") > middle), last)).collect()))
    assert sorted(first + second) == whole
    ids = [i for i, _, _ in whole]
    assert ids == list(range(ids[0], ids[0] + len(ids)))

"""Batches of request logs: combined disbursement changes against a loop, ids of
added rows, and ledger versions after stopped and racing runs. Requests are made up
for the tests where they aren't read from the tables."""

import os
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from zakatflow.operators import request_logs as R
from zakatflow.plans import maintenance
from zakatflow.plans.changes import apply_request_logs, donate_change, payment_intake
from zakatflow.schemas import ALL_SCHEMAS, LEDGER_TABLES
from zakatflow.sources import versions
from zakatflow.sources.tables import load_ledger

from .conftest import data_root


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def one_at_a_time(stored, requests):
    """Outcomes and remaining rows when every request is handled on its own."""
    rows, outcomes = {i: dict(r) for i, r in stored.items()}, {}
    for q in sorted(requests, key=lambda q: q["seq"]):
        row = rows.get(q["id"])
        if q["action"] == "delete":
            outcomes[q["seq"]] = "not_found" if row is None else "deleted" if row["status"] in ("pending", "cancelled") else "not_deletable"
            if outcomes[q["seq"]] == "deleted":
                del rows[q["id"]]
        elif row is None:
            outcomes[q["seq"]] = "unknown_disbursement"
        elif q["status"] == "done":
            outcomes[q["seq"]] = "bad_status"
        else:
            outcomes[q["seq"]] = "accepted"
            row["status"] = q["status"] or "pending"
            if q["action"] == "edit":
                row.update(amount=Decimal(q["amount"]), kind=q["kind"], proof_path=q["proof_path"] or row["proof_path"])
    return outcomes, rows


def test_requests_never_mean_rows_that_the_batch_adds(spark, small):
    L = load_ledger(spark, small)
    added = L.unit.agg(F.max("id")).first()[0] + 1
    blank = {name: spark.createDataFrame([], ALL_SCHEMAS[name]) for name in R.LOGS}

    def rows(log, *filled):
        names = [f.name for f in ALL_SCHEMAS[log].fields]
        return spark.createDataFrame([tuple({**dict.fromkeys(names), **q}[n] for n in names) for q in filled], ALL_SCHEMAS[log])

    unit, staff = L.unit.filter("id > 1").first()["id"], L.staff.first()["id"]
    form = {"tariff_id": 1, "headcount": 1, "paid": "45000", "staff_id": staff, "payers": [("Somebody", None, None)]}
    saves = {"seq": 1, "action": "save", "table_name": "unit", "staff_id": staff, "code": "RT 98/99", "head": "A head", "district_id": 1}
    logs = {
        **blank, "dimension_request": rows("dimension_request", saves, {"seq": 2, "action": "delete", "table_name": "unit", "id": added, "staff_id": staff}),
        "payment_submission": rows("payment_submission", {"seq": 1, "unit_id": added, **form}, {"seq": 2, "unit_id": unit, **form}),
    }
    found = R.apply_logs(L, logs)
    assert sorted(map(tuple, found.outcomes.collect())) == [
        ("dimension_request", 1, "inserted"), ("dimension_request", 2, "not_found"),
        ("payment_submission", 1, "unknown_unit"), ("payment_submission", 2, "accepted")]
    assert found.ledger.unit.filter(F.col("id") == added).count() == 1
    refused = R.rejected(found.outcomes, "payment_submission", logs["payment_submission"]).collect()
    assert [(r["seq"], r["unit_id"], r["reason"]) for r in refused] == [(1, added, "unknown_unit")]


def test_a_version_holds_every_request_once(spark, small, tmp_path):
    store = str(tmp_path / "store")
    # What an attempt left behind that never got as far as its manifest.
    spark.range(5).write.parquet(f"{store}/data/000000000001-stopped/payment")
    totals = {r["table_name"]: r for r in apply_request_logs(spark, small, store).collect()}
    assert list(totals) == LEDGER_TABLES
    (held,) = versions.manifests(spark, store)
    after, number = versions.open_ledger(spark, store, small)
    assert number == 1 and all(after[t].count() == totals[t]["rows_after"] for t in LEDGER_TABLES)
    for table in LEDGER_TABLES:
        assert after[table].select("id").distinct().count() == totals[table]["rows_after"]
    applied = Counter(r["log"] for r in versions.open_table(spark, held, "applied").collect())
    for log in R.LOGS:
        seqs = spark.read.parquet(f"{small}/{log}.parquet").select("seq").distinct().count()
        assert applied[log] == seqs
        assert versions.not_applied(spark, store, log, spark.read.parquet(f"{small}/{log}.parquet")).count() == 0
    # Started again, the batch changes nothing.
    again = apply_request_logs(spark, small, store).collect()
    assert all(r["rows_before"] == r["rows_after"] == totals[r["table_name"]]["rows_after"] for r in again)
    assert {r["table_name"]: r["money_after"] for r in again} == {t: r["money_after"] for t, r in totals.items()}
    with pytest.raises(versions.VersionConflict):
        versions.publish(spark, store, 2, {"unit": after.unit})
    assert len(versions.manifests(spark, store)) == 2


def test_single_jobs_commit_to_a_store(spark, small, tmp_path):
    store = str(tmp_path / "store")
    told, done = payment_intake(spark, small), payment_intake(spark, small, store)
    assert sorted(map(str, told.collect())) == sorted(map(str, done.collect()))
    accepted = done.filter("outcome = 'accepted'").count()
    after, _ = versions.open_ledger(spark, store, small)
    assert after.payment.count() == load_ledger(spark, small).payment.count() + accepted > accepted
    # Handed in again, the log holds nothing new, and no table is written again.
    assert payment_intake(spark, small, store).count() == 0
    assert versions.open_ledger(spark, store, small)[0].payment.count() == after.payment.count()
    donate_change(spark, small, store)
    assert versions.open_ledger(spark, store, small)[0].payment.filter("change_due > 0").count() == 0
    first, _, last = versions.manifests(spark, store)
    assert first["tables"]["unit"] == last["tables"]["unit"] and first["tables"]["payment"] != last["tables"]["payment"]
    audit = versions.open_table(spark, last, "payment_audit")
    assert audit.count() == audit.select("id").distinct().count() == accepted


def test_logged_forms_and_export(spark, small, tmp_path):
    log = spark.read.parquet(f"{small}/dimension_request.parquet")
    for job, action in ((maintenance.upsert_dimension, "save"), (maintenance.delete_rows, "delete")):
        assert sorted(r["seq"] for r in job(spark, small).collect()) == sorted(r["seq"] for r in log.filter(F.col("action") == action).select("seq").distinct().collect())
    out = str(tmp_path / "export")
    manifest = {r["label"]: r["rows"] for r in maintenance.unit_export(spark, small, out).collect()}
    # Names may hold line breaks, which the export keeps inside quotes.
    written = spark.read.options(header="true", multiLine="true", escape='"').csv(f"{out}/units").groupBy("label").count().collect()
    assert {r["label"]: r["count"] - 1 for r in written} == {label: n for label, n in manifest.items() if n}
    assert spark.read.option("header", "true").csv(f"{out}/manifest").count() == len(manifest)

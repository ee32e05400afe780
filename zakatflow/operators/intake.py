"""Payment intake and amendment: validate submissions, price them from the
tariff, book payments, payers, automatic change donations and audit rows.

A batch of submissions is handled as one set-based plan and gives the same
result as handling the requests one at a time in ``seq`` order: copies of a
``seq`` count once, ids are ``largest stored id + seq`` (so they do not depend
on how the batch is split), payers are numbered on without gaps, and repeated edits of one payment chain in ``seq``
order through a position join rather than a sequential loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import money, rupiah_digits
from ..functions.ordering import asc, running
from ..functions.text import is_blank, trim_ws
from ..ledger import Ledger
from ..session import stored
from .common import dedupe_requests, scalar

NOTE_MAX = 255
NAME_MAX = 100
FORM_MAX_PAYERS = 5
AUTO_NOTE = "Kembalian zakat fitrah"  # note of a donation booked automatically from change

INTAKE_COLUMNS = [
    "seq", "outcome", "reason", "warnings", "kind", "rice_kg", "cash_due", "paid", "change_due",
    "payer_count", "donation_amount",
]


def _exists(table: DataFrame, alias: str) -> DataFrame:
    return table.select(F.col("id").alias(alias), F.lit(True).alias(f"{alias}_ok"))


def validate_submissions(L: Ledger, subs: DataFrame) -> DataFrame:
    """Submissions with ``paid_value`` (digits of the typed text), the tariff's
    price and kg, and ``reason``: the first failing rule, NULL when valid."""
    s = subs.withColumnRenamed("paid", "paid_text").withColumn("paid_value", rupiah_digits(F.col("paid_text")))
    t = L.tariff.select(F.col("id").alias("t_id"), F.col("price").alias("t_price"), F.col("kg").alias("t_kg"))
    s = s.join(t, s["tariff_id"] == t["t_id"], "left")
    s = s.join(_exists(L.unit, "u"), s["unit_id"] == F.col("u"), "left")
    s = s.join(_exists(L.staff, "st"), s["staff_id"] == F.col("st"), "left")
    payers = F.col("payers")
    blank_name = F.exists(payers, lambda p: is_blank(p["name"]))
    long_name = F.exists(payers, lambda p: F.length(trim_ws(p["name"])) > NAME_MAX)
    reason = (
        F.when(
            F.col("unit_id").isNull() | F.col("tariff_id").isNull() | F.col("headcount").isNull()
            | F.col("staff_id").isNull() | F.col("paid_value").isNull(),
            "missing_field",
        )
        .when(payers.isNull() | (F.size(payers) == 0), "no_payer")
        .when(blank_name, "blank_payer_name")
        .when((F.col("headcount") <= 0) | (F.col("paid_value") <= 0), "not_positive")
        .when(F.col("t_id").isNull(), "unknown_tariff")
        .when(F.col("u_ok").isNull(), "unknown_unit")
        .when(F.col("st_ok").isNull(), "unknown_staff")
        .when((F.coalesce(F.length("note"), F.lit(0)) > NOTE_MAX) | long_name, "too_long")
    )
    return s.withColumn("reason", reason)


def price(valid: Column) -> dict[str, Column]:
    """Pricing columns of a validated submission, NULL where ``valid`` is false."""
    kind = F.when(F.col("t_kg") > 0, F.lit("rice")).otherwise(F.lit("cash"))
    due = F.col("headcount") * F.col("t_price")
    change = F.greatest(F.col("paid_value") - due, F.lit(0))
    return {
        "kind": F.when(valid, kind),
        "rice_kg": money(F.when(valid & (kind == "rice"), F.col("headcount") * F.col("t_kg"))),
        "cash_due": money(F.when(valid & (kind == "cash"), due)),
        "paid": money(F.when(valid, F.col("paid_value"))),
        "change_due": money(F.when(valid, change)),
    }


def warnings() -> Column:
    """Form-only rules that warn without rejecting: more than five payers, and a
    headcount different from the number of payers."""
    n = F.size("payers")
    parts = F.array_compact(
        F.array(
            F.when(n > FORM_MAX_PAYERS, F.lit("over_five_payers")),
            F.when(F.col("headcount") != n, F.lit("headcount_mismatch")),
        )
    )
    return F.when(F.size(parts) > 0, F.array_join(parts, ","))


@dataclass
class IntakeResult:
    outcomes: DataFrame
    ledger: Ledger
    new_payments: DataFrame
    new_payers: DataFrame
    new_donations: DataFrame
    audit: DataFrame
    quarantine: DataFrame


def _quarantine(ev: DataFrame, submissions: DataFrame) -> DataFrame:
    cols = [F.col("paid_text").alias("paid") if c == "paid" else F.col(c) for c in submissions.columns]
    return ev.filter(F.col("outcome") == "rejected").select(*cols, "reason")


def _max_id(df: DataFrame) -> Column:
    return F.coalesce(scalar(df, F.max("id")), F.lit(0))


def _payer_rows(L: Ledger, booked: DataFrame, last_payer: int) -> DataFrame:
    """One payer per element of ``payers`` of the requests ``booked`` (seq, payment_id,
    payers), numbered after the largest stored id and ``last_payer`` in ``seq`` and array order."""
    booked = booked.withColumn("n", F.greatest(F.size("payers"), F.lit(0)).cast("bigint"))
    counted = running(booked, [], [asc("seq")], rank=None, sums={"upto": F.col("n")})
    before = F.greatest(_max_id(L.payer), F.lit(last_payer)) + F.col("upto") - F.col("n")
    return counted.select("payment_id", before.alias("before"), F.posexplode("payers").alias("pos", "p")).select(
        (F.col("before") + F.col("pos") + 1).alias("id"),
        "payment_id",
        trim_ws(F.col("p.name")).alias("name"),
        F.when(~is_blank(F.col("p.lineage")), trim_ws(F.col("p.lineage"))).alias("lineage"),
        F.when(~is_blank(F.col("p.parent_name")), trim_ws(F.col("p.parent_name"))).alias("parent_name"),
    )


def _audit_json(name: Column, headcount: Column, kind: Column, paid: Column) -> Column:
    return F.to_json(
        F.struct(name.alias("name"), headcount.alias("headcount"), kind.alias("kind"), money(paid).alias("paid")),
        {"ignoreNullFields": "false"},
    )


def evaluate_intake(L: Ledger, submissions: DataFrame) -> DataFrame:
    """Per distinct new-payment submission: outcome, reason, warnings and pricing."""
    subs = dedupe_requests(submissions.filter(F.col("id").isNull()))
    v = validate_submissions(L, subs)
    ok = F.col("reason").isNull()
    priced = price(ok)
    return v.select(
        "*",
        F.when(ok, "accepted").otherwise("rejected").alias("outcome"),
        warnings().alias("warnings"),
        *[c.alias(k) for k, c in priced.items()],
        F.when(ok, F.size("payers")).cast("int").alias("payer_count"),
    ).withColumn("donation_amount", F.when(F.col("change_due") > 0, F.col("change_due")))


def payment_intake(L: Ledger, submissions: DataFrame, last_payer: int = 0) -> IntakeResult:
    """Validate, price and book new payment submissions.

    Accepted rows become payments (id = largest payment id + seq, created_at =
    requested_at), one payer per array element with trimmed names in array
    order (numbered after the largest payer id, or after ``last_payer`` where
    batches not yet in the ledger gave out higher ones), an automatic donation when change is positive, and an INSERT audit
    row. Rejected rows go to the quarantine table with their reason.
    """
    ev = stored(evaluate_intake(L, submissions), "intake")
    outcomes = ev.select(*INTAKE_COLUMNS)
    acc = ev.filter(F.col("outcome") == "accepted")
    pay_id = _max_id(L.payment) + F.col("seq")
    new_pay = acc.select(
        pay_id.alias("id"), "unit_id", F.lit(None).cast("string").alias("name"), "headcount", "kind",
        F.col("tariff_id"), "rice_kg", "cash_due", "paid", "change_due",
        F.when(~is_blank(F.col("note")), F.col("note")).alias("note"), "staff_id",
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"),
    )
    new_payers = _payer_rows(L, acc.select("seq", pay_id.alias("payment_id"), "payers"), last_payer)
    new_don = acc.filter(F.col("donation_amount").isNotNull()).select(
        (_max_id(L.donation) + F.col("seq")).alias("id"), pay_id.alias("payment_id"),
        F.col("donation_amount").alias("amount"), F.lit(AUTO_NOTE).alias("note"), F.lit("auto").alias("origin"),
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"),
    )
    audit = acc.select(
        "seq", pay_id.alias("payment_id"), F.lit("INSERT").alias("action"),
        F.lit(None).cast("string").alias("old_data"),
        _audit_json(F.lit(None).cast("string"), F.col("headcount"), F.col("kind"), F.col("paid")).alias("new_data"),
        "staff_id", F.col("requested_at").alias("created_at"),
    )
    quarantine = _quarantine(ev, submissions)
    ledger = L.replace(
        payment=L.payment.unionByName(new_pay),
        payer=L.payer.unionByName(new_payers),
        donation=L.donation.unionByName(new_don),
    )
    return IntakeResult(outcomes, ledger, new_pay, new_payers, new_don, audit, quarantine)


AMEND_COLUMNS = [
    "seq", "payment_id", "outcome", "reason", "kind", "rice_kg", "cash_due", "paid", "change_due", "final",
    "auto_amount",
]


def manual_donations(donation: DataFrame) -> DataFrame:
    """Per payment: the sum of its manual donations."""
    return donation.filter(~F.col("origin").eqNullSafe("auto")).groupBy("payment_id").agg(
        money(F.sum("amount")).alias("manual")
    )


def evaluate_amendments(L: Ledger, submissions: DataFrame) -> DataFrame:
    """Per distinct edit submission: outcome, reason, pricing at the current
    tariff, whether it is the payment's final edit, and the automatic donation
    it implies (change less manual donations, when positive)."""
    subs = dedupe_requests(submissions.filter(F.col("id").isNotNull()))
    v = validate_submissions(L, subs)
    known = L.payment.select(
        F.col("id").alias("pid"), F.col("name").alias("stored_name"), F.col("staff_id").alias("stored_staff"),
        F.col("headcount").alias("stored_headcount"), F.col("kind").alias("stored_kind"),
        F.col("paid").alias("stored_paid"), F.col("created_at").alias("stored_created_at"),
    )
    v = v.join(known, v["id"] == known["pid"], "left")
    reason = F.when(F.col("pid").isNull(), "unknown_payment").otherwise(F.col("reason"))
    v = v.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    priced = price(ok)
    v = v.select("*", F.when(ok, "accepted").otherwise("rejected").alias("outcome"),
                 *[c.alias(k) for k, c in priced.items() if k != "paid"],
                 priced["paid"].alias("new_paid"))
    last = v.filter(ok).groupBy(F.col("id").alias("last_id")).agg(F.max("seq").alias("last_seq"))
    v = v.join(last, v["id"] == last["last_id"], "left")
    man = manual_donations(L.donation)
    v = v.join(man, v["id"] == man["payment_id"], "left").drop("payment_id")
    target = F.col("change_due") - F.coalesce(F.col("manual"), F.lit(0))
    return v.select(
        "*",
        F.when(ok, F.col("seq") == F.col("last_seq")).alias("final"),
        money(F.when(ok & (target > 0), target)).alias("auto_amount"),
    )


@dataclass
class AmendResult:
    outcomes: DataFrame
    ledger: Ledger
    audit: DataFrame
    quarantine: DataFrame


def payment_amendment(L: Ledger, submissions: DataFrame) -> AmendResult:
    """Apply payment edits: each payment takes its final accepted edit (keeping
    recorder, legacy name and created_at), its payers are replaced by that
    edit's payers, and its automatic donation is inserted, updated or deleted
    to match; manual donations stay. One UPDATE audit row per accepted edit."""
    ev = stored(evaluate_amendments(L, submissions), "amendment")
    outcomes = ev.select(
        "seq", F.col("id").alias("payment_id"), "outcome", "reason", "kind", "rice_kg", "cash_due",
        F.col("new_paid").alias("paid"), "change_due", "final", "auto_amount",
    )
    fin = ev.filter(F.col("final"))
    edited = fin.select(
        F.col("id"), "unit_id", F.col("stored_name").alias("name"), "headcount", "kind", "tariff_id", "rice_kg",
        "cash_due", F.col("new_paid").alias("paid"), "change_due",
        F.when(~is_blank(F.col("note")), F.col("note")).alias("note"),
        F.col("stored_staff").alias("staff_id"), F.col("stored_created_at").alias("created_at"),
        F.col("requested_at").alias("updated_at"),
    )
    ids = fin.select(F.col("id").alias("pid"))
    payment = L.payment.join(ids, L.payment["id"] == ids["pid"], "left_anti").unionByName(edited)
    new_payers = _payer_rows(L, fin.select("seq", F.col("id").alias("payment_id"), "payers"), 0)
    payer = L.payer.join(ids, L.payer["payment_id"] == ids["pid"], "left_anti").unionByName(new_payers)
    donation = _resync_auto(L.donation, fin.select(F.col("id").alias("payment_id"), "auto_amount", "seq",
                                                   "requested_at"))
    audit = amendment_audit(ev)
    quarantine = _quarantine(ev, submissions)
    return AmendResult(outcomes, L.replace(payment=payment, payer=payer, donation=donation), audit, quarantine)


def _resync_auto(donation: DataFrame, targets: DataFrame) -> DataFrame:
    """Donations where each payment in ``targets`` has exactly one automatic
    donation of ``auto_amount`` (none when NULL); other rows unchanged."""
    t = targets.select(F.col("payment_id").alias("t_pid"), "auto_amount", "seq", "requested_at")
    auto = F.col("origin").eqNullSafe("auto")
    kept = donation.join(t, donation["payment_id"] == t["t_pid"], "left")
    keep = kept.filter(~auto | F.col("t_pid").isNull()).select(*donation.columns)
    existing = donation.filter(auto).groupBy(F.col("payment_id").alias("e_pid")).agg(
        F.min("id").alias("e_id"), F.min("created_at").alias("e_created"), F.first("note").alias("e_note")
    )
    fresh = t.filter(F.col("auto_amount").isNotNull()).join(existing, F.col("t_pid") == F.col("e_pid"), "left")
    base = _max_id(donation)
    rows = fresh.select(
        F.coalesce(F.col("e_id"), base + F.col("seq")).alias("id"),
        F.col("t_pid").alias("payment_id"),
        F.col("auto_amount").alias("amount"),
        F.coalesce(F.col("e_note"), F.lit(AUTO_NOTE)).alias("note"),
        F.lit("auto").alias("origin"),
        F.coalesce(F.col("e_created"), F.col("requested_at")).alias("created_at"),
        F.col("requested_at").alias("updated_at"),
    )
    return keep.unionByName(rows)


def amendment_audit(ev: DataFrame) -> DataFrame:
    """UPDATE audit rows for accepted edits: the payment before (stored row or
    previous accepted edit of the same payment) and after, recorder unchanged."""
    acc = ev.filter(F.col("outcome") == "accepted").select(
        "seq", "id", "requested_at", "stored_name", "stored_staff", "stored_headcount", "stored_kind",
        "stored_paid", "headcount", "kind", F.col("new_paid"),
    )
    numbered = running(acc, ["id"], [asc("seq")], rank="__pos")
    prev = numbered.select(
        F.col("id").alias("p_id"), (F.col("__pos") + 1).alias("p_next"),
        F.col("headcount").alias("p_headcount"), F.col("kind").alias("p_kind"), F.col("new_paid").alias("p_paid"),
    )
    j = numbered.join(prev, (numbered["id"] == prev["p_id"]) & (numbered["__pos"] == prev["p_next"]), "left")
    first = F.col("p_id").isNull()
    old = _audit_json(
        F.col("stored_name"),
        F.when(first, F.col("stored_headcount")).otherwise(F.col("p_headcount")),
        F.when(first, F.col("stored_kind")).otherwise(F.col("p_kind")),
        F.when(first, F.col("stored_paid")).otherwise(F.col("p_paid")),
    )
    new = _audit_json(F.col("stored_name"), F.col("headcount"), F.col("kind"), F.col("new_paid"))
    return j.select(
        "seq", F.col("id").alias("payment_id"), F.lit("UPDATE").alias("action"),
        old.alias("old_data"), new.alias("new_data"), F.col("stored_staff").alias("staff_id"),
        F.col("requested_at").alias("created_at"),
    )


def payment_audit_log(L: Ledger, submissions: DataFrame) -> DataFrame:
    """Audit rows of a submission batch: INSERT for accepted new payments (id =
    the new payment id), UPDATE for accepted edits, none for rejects."""
    cols = ["seq", "payment_id", "action", "old_data", "new_data", "staff_id"]
    ins = payment_intake(L, submissions).audit.select(*cols)
    upd = amendment_audit(evaluate_amendments(L, submissions)).select(*cols)
    return ins.unionByName(upd)


def audit_rows(audit: DataFrame, audit_table: DataFrame | None) -> DataFrame:
    """Audit rows as stored: ids continue after the largest existing audit id."""
    base = _max_id(audit_table) if audit_table is not None else F.lit(0)
    return audit.select((base + F.col("seq")).alias("id"), *[c for c in audit.columns if c != "seq"])


def clean_submissions(submissions: DataFrame) -> DataFrame:
    """Typed, trimmed submissions, one per seq: ``paid_value`` from the digits
    of the typed text (display text only: signs and decimal commas are lost),
    blank optional text as NULL, payer names trimmed, and the payer count."""
    s = dedupe_requests(submissions)
    entries = F.transform(
        F.col("payers"),
        lambda p: F.struct(
            trim_ws(p["name"]).alias("name"),
            F.when(~is_blank(p["lineage"]), trim_ws(p["lineage"])).alias("lineage"),
            F.when(~is_blank(p["parent_name"]), trim_ws(p["parent_name"])).alias("parent_name"),
        ),
    )
    return s.select(
        "seq", "requested_at", "id", "unit_id", "tariff_id", "headcount",
        rupiah_digits(F.col("paid")).alias("paid_value"),
        F.when(~is_blank(F.col("note")), F.col("note")).alias("note"), "staff_id",
        entries.alias("payers"), F.size("payers").cast("int").alias("payer_count"),
    )

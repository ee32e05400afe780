"""Donations made from change: keeping automatic ones in line with the stored
change, donating remaining change, and the batch donate form.

Every job aggregates donations per payment before joining them to payments,
so one payment's donations never multiply its other rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import money, zero
from ..functions.text import blank_to_null
from ..ledger import Ledger
from .common import dedupe_requests, one_row, scalar
from .intake import AUTO_NOTE

MANUAL_NOTE = "Kembalian dari zakat fitrah"  # default note of a donation booked by hand from change


def _is_auto() -> Column:
    return F.col("origin").eqNullSafe("auto")


def _donation_sums(donation: DataFrame) -> DataFrame:
    return donation.groupBy("payment_id").agg(
        money(F.sum(F.when(_is_auto(), F.col("amount")))).alias("auto_sum"),
        F.count(F.when(_is_auto(), F.lit(1))).alias("auto_n"),
        money(F.sum(F.when(~_is_auto(), F.col("amount")))).alias("manual_sum"),
        F.count(F.when(F.col("origin") == "manual", F.lit(1))).alias("manual_n"),
        money(F.sum("amount")).alias("all_sum"),
        F.count(F.lit(1)).alias("all_n"),
    )


def _max_id(df: DataFrame) -> Column:
    return F.coalesce(scalar(df, F.max("id")), F.lit(0))


def reconcile_plan(L: Ledger) -> DataFrame:
    """Per payment whose automatic donations must change: action, old and new amount."""
    sums = _donation_sums(L.donation)
    p = L.payment.select("id", "change_due", "updated_at")
    j = p.join(sums, p["id"] == sums["payment_id"], "left")
    target = money(F.coalesce(F.col("change_due"), zero()) - F.coalesce(F.col("manual_sum"), zero()))
    has = F.coalesce(F.col("auto_n"), F.lit(0)) > 0
    action = (
        F.when(~has & (target > 0), "insert")
        .when(has & (target <= 0), "delete")
        .when(has & (target > 0) & ((F.col("auto_sum") != target) | (F.col("auto_n") > 1)), "update")
    )
    j = j.select(F.col("id").alias("payment_id"), action.alias("action"), F.col("auto_sum").alias("old_auto"),
                 target.alias("target"), "updated_at")
    j = j.filter(F.col("action").isNotNull())
    return j.select("payment_id", "action", "old_auto",
                    F.when(F.col("action") != "delete", F.col("target")).alias("new_auto"), "updated_at")


def reconcile_auto_donations(L: Ledger) -> tuple[DataFrame, Ledger]:
    """Bring each payment's automatic donation to its stored change less its
    manual donations: one automatic donation of that amount when positive, none
    otherwise; manual donations untouched. Returns (changes, new ledger)."""
    plan = reconcile_plan(L)
    touched = plan.select(F.col("payment_id").alias("t_pid"))
    d = L.donation
    keep = d.join(touched, (d["payment_id"] == touched["t_pid"]) & _is_auto(), "left_anti")
    existing = d.filter(_is_auto()).groupBy(F.col("payment_id").alias("e_pid")).agg(
        F.min("id").alias("e_id"), F.min("created_at").alias("e_created"), F.first("note").alias("e_note")
    )
    fresh = plan.filter(F.col("new_auto").isNotNull()).join(existing, F.col("payment_id") == F.col("e_pid"), "left")
    rows = fresh.select(
        F.coalesce(F.col("e_id"), _max_id(d) + F.col("payment_id")).alias("id"),
        "payment_id", F.col("new_auto").alias("amount"), F.coalesce("e_note", F.lit(AUTO_NOTE)).alias("note"),
        F.lit("auto").alias("origin"), F.coalesce("e_created", "updated_at").alias("created_at"),
        F.col("updated_at"),
    )
    return plan.drop("updated_at"), L.replace(donation=keep.unionByName(rows))


def donate_change_plan(L: Ledger) -> DataFrame:
    """Per payment with positive change: what its donations cover and what is
    still to book."""
    sums = _donation_sums(L.donation)
    p = L.payment.filter(F.col("change_due") > 0).select("id", "change_due", "updated_at")
    j = p.join(sums, p["id"] == sums["payment_id"], "left")
    covered = F.coalesce(F.col("all_sum"), zero())
    rest = F.col("change_due") - covered
    return j.select(
        F.col("id").alias("payment_id"), "change_due", money(covered).alias("covered"),
        money(F.when(rest > 0, rest)).alias("donation_amount"), "updated_at",
    )


def donate_change(L: Ledger) -> tuple[DataFrame, Ledger]:
    """Book each payment's change not yet covered by donations as a manual
    donation and zero the change of every payment that had some."""
    plan = donate_change_plan(L)
    booked = plan.filter(F.col("donation_amount").isNotNull()).select(
        (_max_id(L.donation) + F.col("payment_id")).alias("id"), "payment_id",
        F.col("donation_amount").alias("amount"), F.lit(MANUAL_NOTE).alias("note"), F.lit("manual").alias("origin"),
        F.col("updated_at").alias("created_at"), "updated_at",
    )
    done = plan.select(F.col("payment_id").alias("z_id"))
    p = L.payment.join(done, L.payment["id"] == done["z_id"], "left")
    payment = p.select(
        *[F.when(F.col("z_id").isNotNull(), zero()).otherwise(F.col(c)).alias(c) if c == "change_due" else F.col(c)
          for c in L.payment.columns]
    )
    return plan.drop("updated_at"), L.replace(payment=payment, donation=L.donation.unionByName(booked))


@dataclass
class BatchDonation:
    outcomes: DataFrame
    ledger: Ledger
    summary: DataFrame


def batch_change_donation(L: Ledger, requests: DataFrame) -> BatchDonation:
    """Handle the batch donate form in seq order: not_in_unit, already_donated
    (in the ledger or by an earlier request of the batch), no_change, else
    donated with the request's note or the default one."""
    r = dedupe_requests(requests)
    p = L.payment.select(F.col("id").alias("p_id"), F.col("unit_id").alias("p_unit"), "change_due")
    has_don = L.donation.select(F.col("payment_id").alias("h_pid")).distinct().withColumn("h", F.lit(True))
    j = r.join(p, (r["payment_id"] == p["p_id"]) & (r["unit_id"] == p["p_unit"]), "left")
    j = j.join(has_don, j["payment_id"] == has_don["h_pid"], "left")
    in_unit = F.col("p_id").isNotNull()
    eligible = in_unit & F.col("h").isNull() & (F.col("change_due") > 0)
    first = j.filter(eligible).groupBy(F.col("payment_id").alias("f_pid")).agg(F.min("seq").alias("f_seq"))
    j = j.join(first, j["payment_id"] == first["f_pid"], "left")
    outcome = (
        F.when(~in_unit, "not_in_unit")
        .when(F.col("h").isNotNull() | (F.col("f_seq").isNotNull() & (F.col("seq") > F.col("f_seq"))), "already_donated")
        .when(F.col("change_due").isNull() | (F.col("change_due") <= 0), "no_change")
        .otherwise("donated")
    )
    j = j.withColumn("outcome", outcome)
    donated = F.col("outcome") == "donated"
    note = F.coalesce(blank_to_null(F.col("note")), F.lit(MANUAL_NOTE))
    outcomes = j.select(
        "seq", "payment_id", "outcome", money(F.when(donated, F.col("change_due"))).alias("amount"),
        F.when(donated, note).alias("note"),
    )
    rows = j.filter(donated).select(
        (_max_id(L.donation) + F.col("seq")).alias("id"), "payment_id", money(F.col("change_due")).alias("amount"),
        note.alias("note"), F.lit("manual").alias("origin"), F.col("requested_at").alias("created_at"),
        F.col("requested_at").alias("updated_at"),
    )
    zeroed = rows.select(F.col("payment_id").alias("z_id"), F.col("updated_at").alias("z_at"))
    pay = L.payment.join(zeroed, L.payment["id"] == zeroed["z_id"], "left")
    payment = pay.select(
        *[
            F.when(F.col("z_id").isNotNull(), zero()).otherwise(F.col(c)).alias(c) if c == "change_due"
            else F.coalesce(F.col("z_at"), F.col(c)).alias(c) if c == "updated_at"
            else F.col(c)
            for c in L.payment.columns
        ]
    )
    summary = one_row(
        L.payment.sparkSession,
        donated=scalar(rows, F.count(F.lit(1)).cast("bigint")),
        total=scalar(rows, money(F.coalesce(F.sum("amount"), F.lit(0)))),
    )
    return BatchDonation(outcomes, L.replace(payment=payment, donation=L.donation.unionByName(rows)), summary)


def overbooked_donations(L: Ledger) -> DataFrame:
    """Payments whose donations exceed the change their intake produced
    (max(0, paid − headcount × tariff price)), as when change is booked twice."""
    t = L.tariff.select(F.col("id").alias("t_id"), F.col("price").alias("t_price"))
    p = L.payment.filter(F.col("paid").isNotNull()).join(t, F.col("tariff_id") == F.col("t_id"), "inner")
    p = p.select("id", money(F.greatest(F.col("paid") - F.col("headcount") * F.col("t_price"), F.lit(0))).alias("intake_change"))
    sums = _donation_sums(L.donation)
    j = p.join(sums, p["id"] == sums["payment_id"], "inner")
    j = j.filter(F.col("all_sum") > F.col("intake_change"))
    return j.select(
        F.col("id").alias("payment_id"), "intake_change", F.col("all_sum").alias("donated"),
        money(F.col("all_sum") - F.col("intake_change")).alias("excess"),
        F.col("auto_n").cast("bigint").alias("auto_count"),
        F.col("manual_n").cast("bigint").alias("manual_count"),
    )

"""Apply a batch of every request log to a ledger, step by step.

The steps run in a fixed order, each on the tables that the one before left: forms
for the small tables, new payments, payment edits, donated change, new
disbursements, changes of disbursements, and deletions. The ids that requests name
were given out before the batch, so a row that an earlier step adds is never meant
by them, even if its new id is the same number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import money
from ..ledger import Ledger
from ..schemas import LEDGER_TABLES
from ..session import stored, together
from .common import dedupe_requests, not_cancelled
from .disbursements import disbursement_changes, disbursement_intake
from .donations import batch_change_donation
from .intake import payment_amendment, payment_intake
from .maintenance import DELETABLE, UPSERT_COLUMNS, delete_rows, upsert_dimensions

LOGS = ("dimension_request", "payment_submission", "donation_request", "disbursement_request")
# An id that no row has: new ids follow the largest stored one.
NO_ROW = -(1 << 62)
# Outcomes of requests that took effect; all others are quarantined.
APPLIED = ["accepted", "inserted", "updated", "donated", "deleted"]


@dataclass
class AppliedLogs:
    ledger: Ledger
    outcomes: DataFrame  # log, seq, outcome
    audit: DataFrame  # payment inserts and updates


def _known_before(before: dict[str, int], requests: DataFrame, references: dict[str, str]) -> DataFrame:
    """``requests`` whose references to rows added since name no row at all."""
    masked = {c: F.when(F.col(c) > before[t], F.lit(NO_ROW)).otherwise(F.col(c)) for c, t in references.items()}
    return requests.withColumns(masked)


def _stored_tables(L: Ledger, names: tuple[str, ...]) -> Ledger:
    return L.replace(**dict(zip(names, together(lambda t: stored(L[t], "request_logs"), names))))


def apply_logs(L: Ledger, logs: dict[str, DataFrame]) -> AppliedLogs:
    """Apply all requests of ``logs`` (by log name) to ``L``; each ``seq`` of a log counts once."""
    logs = {name: dedupe_requests(df) for name, df in logs.items()}
    before = {t: L[t].agg(F.max("id")).first()[0] or 0 for t in LEDGER_TABLES}
    dimension, submissions = logs["dimension_request"], logs["payment_submission"]
    outcomes = []

    def done(log: str, found: DataFrame) -> None:
        outcomes.append(found.select(F.lit(log).alias("log"), "seq", "outcome"))

    found, L = upsert_dimensions(L, dimension)
    done("dimension_request", found)
    others = dimension.filter((F.col("action") == "save") & ~F.col("table_name").isin(list(UPSERT_COLUMNS)))
    done("dimension_request", others.withColumn("outcome", F.lit("unknown_table")))
    # The small tables are read by every later step.
    L = _stored_tables(L, tuple(UPSERT_COLUMNS))

    forms = _known_before(before, submissions, {"id": "payment", "unit_id": "unit", "tariff_id": "tariff", "staff_id": "staff"})
    taken = payment_intake(L, forms)
    edited = payment_amendment(taken.ledger, forms)
    for result in (taken, edited):
        done("payment_submission", result.outcomes.withColumn("outcome", F.coalesce("reason", "outcome")))
    audit = stored(taken.audit.unionByName(edited.audit), "request_logs")
    donated = batch_change_donation(edited.ledger, _known_before(before, logs["donation_request"], {"payment_id": "payment", "unit_id": "unit"}))
    done("donation_request", donated.outcomes)
    L = donated.ledger
    L = _stored_tables(L, ("payment", "payer", "donation"))

    requests = _known_before(before, logs["disbursement_request"], {"id": "disbursement", "recipient_id": "recipient"})
    admitted = disbursement_intake(L, requests)
    done("disbursement_request", admitted.outcomes)
    found, L = disbursement_changes(admitted.ledger, requests)
    done("disbursement_request", found)
    unknown = requests.filter(~F.col("action").isin("create", "edit", "status", "delete"))
    done("disbursement_request", unknown.withColumn("outcome", F.lit("unknown_action")))
    L = L.replace(disbursement=stored(L.disbursement, "request_logs"))

    largest = F.create_map(*[x for t in DELETABLE for x in (F.lit(t), F.lit(before[t]))])[F.col("table_name")]
    deletes = dimension.filter(F.col("action") == "delete").select(
        "seq", "table_name", F.when(F.col("id") > largest, F.lit(NO_ROW)).otherwise(F.col("id")).alias("id"), "staff_id")
    found, L = delete_rows(L, deletes)
    done("dimension_request", found)

    every = outcomes[0]
    for one in outcomes[1:]:
        every = every.unionByName(one)
    return AppliedLogs(L, stored(every, "request_logs"), audit)


def rejected(outcomes: DataFrame, log: str, requests: DataFrame) -> DataFrame:
    """The requests of ``log`` that had no effect, as they were handed in, with their ``reason``."""
    refused = outcomes.filter((F.col("log") == log) & ~F.col("outcome").isin(APPLIED)).select("seq", F.col("outcome").alias("reason"))
    return dedupe_requests(requests).join(refused, "seq")


def ledger_totals(before: Ledger, after: Ledger) -> DataFrame:
    """Per ledger table: rows before and after, and the money and rice it holds after (NULL for tables without any)."""
    amount = lambda kind: F.when(not_cancelled() & (F.col("kind") == kind), F.col("amount"))
    money_of = {"payment": F.col("paid"), "donation": F.col("amount"), "disbursement": amount("cash")}
    rice_of = {"payment": F.col("rice_kg"), "disbursement": amount("rice")}
    total = lambda held, t: money(F.coalesce(F.sum(held[t]), F.lit(0)) if t in held else F.lit(None))
    rows = None
    for t in LEDGER_TABLES:
        was = before[t].agg(F.count(F.lit(1)).alias("rows_before"))
        now = after[t].agg(F.count(F.lit(1)).alias("rows_after"), total(money_of, t).alias("money_after"), total(rice_of, t).alias("rice_after"))
        one = now.select(F.lit(t).alias("table_name"), was.select("rows_before").scalar().alias("rows_before"), "rows_after", "money_after", "rice_after")
        rows = one if rows is None else rows.unionByName(one)
    return rows

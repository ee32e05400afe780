"""Jobs that apply a request batch to a ledger and return the outcome per request.

Given a ``store``, a job works on the newest ledger published there (at first the
tables in ``root``), skips requests that were applied before, and publishes the
changed ledger as the next version, with the outcomes, the seq values applied and the
rejected requests. Without one it only tells what would happen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..ledger import Ledger
from ..operators import intake as I
from ..operators import request_logs as R
from ..session import fresh_folder, stored
from ..sources import versions
from ..sources.tables import load_ledger, read_table


def run_change(spark: SparkSession, root: str, store: str | None, reads: tuple[str, ...], log: str | None,
               change: Callable[[Ledger], tuple[DataFrame, Ledger, dict[str, DataFrame]]]) -> DataFrame:
    """The outcomes of ``change``, which returns them with the new ledger and further tables to keep."""
    if store is None:
        return change(load_ledger(spark, root, reads))[0]
    before, number = versions.open_ledger(spark, store, root)
    L = before
    if log:
        L = before.replace(**{log: versions.not_applied(spark, store, log, read_table(spark, root, log))})
    outcomes, after, outputs = change(L)
    outputs = dict(outputs, outcomes=(outcomes := stored(outcomes, "outcomes")))
    if log:
        outputs["applied"] = outcomes.select(F.lit(log).alias("log"), "seq").distinct()
    if "payment_audit" in outputs:
        outputs["payment_audit"] = I.audit_rows(outputs["payment_audit"], versions.latest_audit(spark, store, number))
    versions.commit(spark, store, number, before, after, outputs)
    return outcomes


_INTAKE_TABLES = ("payment_submission", "tariff", "unit", "staff", "payment", "payer", "donation")


def payment_intake(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    def change(L):
        r = I.payment_intake(L, L.payment_submission)
        return r.outcomes, r.ledger, {"payment_audit": r.audit, "rejected": r.quarantine}

    return run_change(spark, root, store, _INTAKE_TABLES, "payment_submission", change)


def payment_amendment(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    def change(L):
        r = I.payment_amendment(L, L.payment_submission)
        return r.outcomes, r.ledger, {"payment_audit": r.audit, "rejected": r.quarantine}

    return run_change(spark, root, store, _INTAKE_TABLES, "payment_submission", change)


def payment_audit_log(spark: SparkSession, root: str) -> DataFrame:
    L = load_ledger(spark, root, _INTAKE_TABLES)
    return I.payment_audit_log(L, L.payment_submission)


_ADMISSION_TABLES = ("disbursement_request", "recipient", "payment", "disbursement")


def disbursement_intake(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    from ..operators import disbursements as D

    def change(L):
        r = D.disbursement_intake(L, L.disbursement_request)
        return r.outcomes, r.ledger, {"rejected": r.quarantine}

    return run_change(spark, root, store, _ADMISSION_TABLES, "disbursement_request", change)


def stock_after_admission(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import disbursements as D

    L = load_ledger(spark, root, _ADMISSION_TABLES)
    return D.stock_after_admission(L, L.disbursement_request)


def disbursement_amendment(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    from ..operators import disbursements as D

    def change(L):
        outcomes, after, rejected = D.disbursement_amendment(L, L.disbursement_request)
        return outcomes, after, {"rejected": rejected}

    return run_change(spark, root, store, ("disbursement_request", "disbursement", "recipient"), "disbursement_request", change)


def disbursement_status_update(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    from ..operators import disbursements as D

    return run_change(spark, root, store, ("disbursement_request", "disbursement"), "disbursement_request",
                      lambda L: (*D.disbursement_status_update(L, L.disbursement_request), {}))


def disbursement_deletion(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    from ..operators import disbursements as D

    def change(L):
        outcomes, after, proofs = D.disbursement_deletion(L, L.disbursement_request)
        return outcomes, after, {"proof_files_to_remove": proofs}

    return run_change(spark, root, store, ("disbursement_request", "disbursement"), "disbursement_request", change)


def reconcile_auto_donations(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    from ..operators import donations as G

    return run_change(spark, root, store, ("payment", "donation"), None, lambda L: (*G.reconcile_auto_donations(L)[:2], {}))


def donate_change(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    from ..operators import donations as G

    return run_change(spark, root, store, ("payment", "donation"), None, lambda L: (*G.donate_change(L), {}))


def batch_change_donation(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    from ..operators import donations as G

    def change(L):
        r = G.batch_change_donation(L, L.donation_request)
        return r.outcomes, r.ledger, {"summary": r.summary}

    return run_change(spark, root, store, ("donation_request", "payment", "donation"), "donation_request", change)


def overbooked_donations(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import donations as G

    return G.overbooked_donations(load_ledger(spark, root, ("payment", "tariff", "donation")))


def clean_submissions(spark: SparkSession, root: str) -> DataFrame:
    L = load_ledger(spark, root, ("payment_submission",))
    return I.clean_submissions(L.payment_submission)


def proof_file_check(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import disbursements as D

    L = load_ledger(spark, root, ("disbursement_request",))
    return D.proof_file_check(L.disbursement_request)


def apply_request_logs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply the request logs in ``root`` to the newest ledger of ``store`` and publish the next version.

    ``store`` starts from the tables in ``root``; by default it is a new folder. Requests
    that a published version has applied are skipped, so a stopped run is simply started
    again. Next to the nine tables, a version holds the audit rows of payments, the rejected
    requests of each log with their reason, and the seq values applied. Returns rows before
    and after and the amounts held, per table.
    """
    store = store or fresh_folder(spark, "ledger_store")
    before, number = versions.open_ledger(spark, store, root)
    logs = {name: versions.not_applied(spark, store, name, read_table(spark, root, name)) for name in R.LOGS}
    result = R.apply_logs(before, logs)
    outputs = {
        "payment_audit": I.audit_rows(result.audit, versions.latest_audit(spark, store, number)),
        "applied": result.outcomes.select("log", "seq"),
        **{f"rejected_{name}": R.rejected(result.outcomes, name, df) for name, df in logs.items()},
    }
    versions.commit(spark, store, number, before, result.ledger, outputs)
    return R.ledger_totals(before, versions.open_ledger(spark, store, root)[0])

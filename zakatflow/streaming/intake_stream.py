"""Payment intake over a stream of submissions.

Copies of a ``seq`` are dropped by Spark's streaming de-duplication, whose
state lives in the checkpoint, so a redelivered or replayed request is never
booked twice. Each micro-batch runs the same validation and pricing as the
batch intake against the stored tables; new ids are ``largest stored id +
seq``, so the result does not depend on how the stream was cut into batches.
Payers are numbered on from the batches before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.intake import INTAKE_COLUMNS, audit_rows, payment_intake
from ..session import stored
from ..sources.tables import load_ledger
from ..sources.versions import publish
from .common import committed, last_committed, outputs, run_available, state_folder, stream_table

TABLES = ("tariff", "unit", "staff", "payment", "payer", "donation")


def payment_intake_stream(spark: SparkSession, root: str, source: str | None = None,
                          folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Book every new-payment submission available in ``source`` (default
    ``root``) and return the outcome of every submission handled so far."""
    source = source or root
    folder = folder or state_folder(spark, "payment_intake_stream", source)
    L = load_ledger(spark, root, TABLES)
    subs = stream_table(spark, source, "payment_submission", max_files)
    subs = subs.filter(F.col("id").isNull()).dropDuplicates(["seq"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = last_committed(spark, folder, batch_id)
        res = payment_intake(L, batch, earlier["last_payer"] if earlier else 0)
        payers = stored(res.new_payers, "payment_intake_stream")
        last = payers.agg(F.max("id")).first()[0] or (earlier["last_payer"] if earlier else 0)
        tables = {
            "outcomes": res.outcomes, "payment": res.new_payments, "payer": payers, "donation": res.new_donations,
            "payment_audit": audit_rows(res.audit, None), "quarantine": res.quarantine,
        }
        publish(spark, folder, batch_id, tables, {"last_payer": last})

    run_available(subs, folder, handle)
    schema = payment_intake(L, spark.createDataFrame([], subs.schema)).outcomes.schema
    return outputs(spark, committed(spark, folder), "outcomes", schema).select(*INTAKE_COLUMNS)

"""Display columns for report pages, built from built-in expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.display import first_capital, kilograms, label_or, long_date, padded_id, rupiah, short_date
from ..ledger import Ledger


def format_report(L: Ledger) -> DataFrame:
    """One display row per payment, donation and disbursement: padded id,
    short and long local dates, the amount as rupiah (or kilograms for rice
    handed out) and a capitalised label."""
    p = L.payment.select(
        F.lit("payment").alias("record"), "id", "created_at", F.col("paid").alias("amount"),
        F.lit("cash").alias("unit"), F.when(F.col("kind") == "rice", "Beras").otherwise("Uang").alias("label"),
    )
    d = L.donation.select(
        F.lit("donation").alias("record"), "id", "created_at", "amount", F.lit("cash").alias("unit"),
        first_capital(F.col("origin")).alias("label"),
    )
    s = L.disbursement.select(
        F.lit("disbursement").alias("record"), "id", "created_at", "amount",
        F.when(F.col("kind") == "rice", "rice").otherwise("cash").alias("unit"),
        first_capital(F.col("status")).alias("label"),
    )
    rows = p.unionByName(d).unionByName(s)
    return rows.select(
        "record", "id", padded_id(F.col("id")).alias("ref"), short_date(F.col("created_at")).alias("date"),
        long_date(F.col("created_at")).alias("date_long"),
        F.when(F.col("unit") == "rice", kilograms(F.col("amount"))).otherwise(rupiah(F.col("amount"))).alias("amount_text"),
        label_or(F.col("label")).alias("label"),
    )

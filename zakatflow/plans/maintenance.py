"""Maintenance, export and display jobs over a ledger folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import display as D
from ..operators import maintenance as M
from ..schemas import LEDGER_TABLES
from ..session import fresh_folder
from ..sources import export as E
from ..sources.tables import load_ledger
from .changes import run_change


def backfill_tariffs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return run_change(spark, root, store, ("tariff", "payment"), None, lambda L: (*M.backfill_tariffs(L), {}))


def upsert_dimension(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply the logged save requests of districts, units, recipients, tariffs and staff."""

    def change(L):
        return *M.upsert_dimensions(L, L.dimension_request), {}

    return run_change(spark, root, store, (*M.UPSERT_COLUMNS, "dimension_request"), "dimension_request", change)


def delete_rows(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply the logged delete requests of all tables, by the delete rules."""

    def change(L):
        asked = L.dimension_request.filter(F.col("action") == "delete").select("seq", "table_name", "id", "staff_id")
        outcomes, after = M.delete_rows(L, asked)
        return outcomes, after, {}

    return run_change(spark, root, store, (*LEDGER_TABLES, "dimension_request"), "dimension_request", change)


def unit_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every unit's payment list and the manifest as CSV to the new folder ``out``; returns the manifest."""
    manifest, rows = E.unit_export(load_ledger(spark, root, ("unit", "payment", "payer", "staff")))
    E.write_unit_export(manifest, rows, out or fresh_folder(spark, "unit_export"))
    return manifest


def format_report(spark: SparkSession, root: str) -> DataFrame:
    return D.format_report(load_ledger(spark, root, ("payment", "donation", "disbursement")))

"""Report jobs: each reads the ledger tables it needs from ``root`` and returns its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as R
from ..sources.tables import load_ledger


def _ledger(spark: SparkSession, root: str, *tables: str):
    return load_ledger(spark, root, tables)


def collection_report(spark: SparkSession, root: str) -> DataFrame:
    return R.collection_report(_ledger(spark, root, "unit", "payment"))


def collection_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.collection_totals(_ledger(spark, root, "unit", "payment", "donation"))


def unit_coverage(spark: SparkSession, root: str) -> DataFrame:
    return R.unit_coverage(_ledger(spark, root, "unit", "payment"))


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.dashboard_kpis(_ledger(spark, root, "payment", "donation", "staff"))


def public_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.public_kpis(_ledger(spark, root, "payment", "donation"))


def unit_settlement(spark: SparkSession, root: str) -> DataFrame:
    return R.unit_settlement(_ledger(spark, root, "unit", "district", "payment"))


def unit_payer_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.unit_payer_summary(_ledger(spark, root, "unit", "payment", "payer"))


def payer_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.payer_totals(_ledger(spark, root, "payment", "payer"))


def district_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.district_summary(_ledger(spark, root, "district", "unit", "payment"))


def district_detail(spark: SparkSession, root: str) -> DataFrame:
    return R.district_detail(_ledger(spark, root, "district", "unit", "payment"))


def unit_statement(spark: SparkSession, root: str) -> DataFrame:
    return R.unit_statement(_ledger(spark, root, "unit", "payment"))


def hierarchy_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.hierarchy_totals(_ledger(spark, root, "district", "unit", "payment"))


def donation_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.donation_stats(_ledger(spark, root, "donation"))


def headline_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.headline_stats(_ledger(spark, root, "payment", "donation"))


def stock_balance(spark: SparkSession, root: str) -> DataFrame:
    return R.stock_balance(_ledger(spark, root, "payment", "disbursement"))


def disbursement_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.disbursement_stats(_ledger(spark, root, "disbursement"))


def disbursement_by_category(spark: SparkSession, root: str) -> DataFrame:
    return R.disbursement_by_category(_ledger(spark, root, "recipient", "disbursement"))


def disbursement_by_unit(spark: SparkSession, root: str) -> DataFrame:
    return R.disbursement_by_unit(_ledger(spark, root, "recipient", "unit", "disbursement"))


def recipient_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.recipient_totals(_ledger(spark, root, "recipient", "disbursement"))


def recipient_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.recipient_category_counts(_ledger(spark, root, "recipient"))


def staff_role_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.staff_role_counts(_ledger(spark, root, "staff"))


def monthly_disbursements(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_disbursements(_ledger(spark, root, "disbursement"))


def disbursement_shares(spark: SparkSession, root: str) -> DataFrame:
    return R.disbursement_shares(_ledger(spark, root, "disbursement", "recipient"))


def recipient_latest_status(spark: SparkSession, root: str) -> DataFrame:
    return R.recipient_latest_status(_ledger(spark, root, "recipient", "disbursement"))


def top_recipients(spark: SparkSession, root: str) -> DataFrame:
    return R.top_recipients(_ledger(spark, root, "disbursement", "recipient"))


def recipient_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.recipient_profile(_ledger(spark, root, "recipient", "unit", "disbursement"))


def unit_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return R.unit_scorecard(_ledger(spark, root, "unit", "district", "payment", "payer"))


def value_payments(spark: SparkSession, root: str) -> DataFrame:
    return R.value_payments(_ledger(spark, root, "payment"))


def dashboard_units(spark: SparkSession, root: str) -> DataFrame:
    return R.dashboard_units(_ledger(spark, root, "unit", "payment"))


def daily_stock_flow(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_stock_flow(_ledger(spark, root, "payment", "disbursement", "donation"))


def recipient_coverage(spark: SparkSession, root: str) -> DataFrame:
    return R.recipient_coverage(_ledger(spark, root, "recipient", "unit", "disbursement"))


def staff_activity(spark: SparkSession, root: str) -> DataFrame:
    return R.staff_activity(_ledger(spark, root, "staff", "payment", "disbursement"))


def unit_collection_progress(spark: SparkSession, root: str) -> DataFrame:
    return R.unit_collection_progress(_ledger(spark, root, "unit", "payment", "household_register"))

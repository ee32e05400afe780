"""Listing and search jobs over a ledger folder, with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import listings as Q
from ..operators import reports as R
from ..sources.tables import load_ledger


def _ledger(spark: SparkSession, root: str, *tables: str):
    return load_ledger(spark, root, tables)


def lookup_by_key(spark: SparkSession, root: str) -> DataFrame:
    return Q.lookup_by_key(_ledger(spark, root, "donation_request", "payment"))


def filter_payments(spark: SparkSession, root: str) -> DataFrame:
    return Q.filter_payments(_ledger(spark, root, "payment", "payer"))


def selection_totals(spark: SparkSession, root: str) -> DataFrame:
    return Q.selection_totals(_ledger(spark, root, "unit", "payment", "payer"))


def filter_recipients(spark: SparkSession, root: str) -> DataFrame:
    return Q.filter_recipients(_ledger(spark, root, "recipient"))


def filter_staff(spark: SparkSession, root: str) -> DataFrame:
    return Q.filter_staff(_ledger(spark, root, "staff"))


def filter_disbursements(spark: SparkSession, root: str) -> DataFrame:
    return Q.filter_disbursements(_ledger(spark, root, "disbursement", "recipient", "staff", "unit"))


def disbursement_summary(spark: SparkSession, root: str) -> DataFrame:
    L = _ledger(spark, root, "disbursement", "recipient", "staff", "unit")
    return R.disbursement_summary(Q.disbursement_selection(L))


def payment_detail(spark: SparkSession, root: str) -> DataFrame:
    return Q.payment_detail(_ledger(spark, root, "payment", "unit", "staff", "payer"))


def payment_roster(spark: SparkSession, root: str) -> DataFrame:
    return Q.payment_roster(_ledger(spark, root, "payment", "staff", "payer", "donation"))


def donation_ledger(spark: SparkSession, root: str) -> DataFrame:
    return Q.donation_ledger(_ledger(spark, root, "donation", "payment", "payer", "unit"))


def recipient_directory(spark: SparkSession, root: str) -> DataFrame:
    return Q.recipient_directory(_ledger(spark, root, "recipient", "unit"))


def disbursement_detail(spark: SparkSession, root: str) -> DataFrame:
    return Q.disbursement_detail(_ledger(spark, root, "disbursement", "recipient", "unit", "staff"))


def recipient_history(spark: SparkSession, root: str) -> DataFrame:
    return Q.recipient_history(_ledger(spark, root, "disbursement", "recipient", "staff"))


def donation_candidates(spark: SparkSession, root: str) -> DataFrame:
    return Q.donation_candidates(_ledger(spark, root, "payment", "donation", "payer"))


def recent_payments(spark: SparkSession, root: str) -> DataFrame:
    return Q.recent_payments(_ledger(spark, root, "payment", "unit", "payer"))


def page_disbursements(spark: SparkSession, root: str) -> DataFrame:
    return Q.page_disbursements(_ledger(spark, root, "disbursement", "recipient", "staff"))


def other_disbursements(spark: SparkSession, root: str) -> DataFrame:
    return Q.other_disbursements(_ledger(spark, root, "disbursement"))


def list_units(spark: SparkSession, root: str) -> DataFrame:
    return Q.list_units(_ledger(spark, root, "unit", "district"))


def list_tariffs(spark: SparkSession, root: str) -> DataFrame:
    return Q.list_tariffs(_ledger(spark, root, "tariff"))


def payer_name_preview(spark: SparkSession, root: str) -> DataFrame:
    return Q.payer_name_preview(_ledger(spark, root, "payment", "payer"))


def list_districts(spark: SparkSession, root: str) -> DataFrame:
    return Q.list_districts(_ledger(spark, root, "district"))


def list_staff(spark: SparkSession, root: str) -> DataFrame:
    return Q.list_staff(_ledger(spark, root, "staff"))

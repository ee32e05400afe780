"""Data-quality jobs over a ledger folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality as Q
from ..schemas import LEDGER_TABLES
from ..sources.tables import load_ledger


def ledger_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    return Q.ledger_integrity_check(load_ledger(spark, root, LEDGER_TABLES, strict=True))


def key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return Q.key_conflicts(load_ledger(spark, root, ("unit", "district", "staff")))


def delete_blockers(spark: SparkSession, root: str) -> DataFrame:
    tables = ("district", "unit", "tariff", "recipient", "payment", "disbursement")
    return Q.delete_blockers(load_ledger(spark, root, tables))


def validate_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_dimensions(load_ledger(spark, root, Q.DIMENSIONS))


def normalize_area_codes(spark: SparkSession, root: str) -> DataFrame:
    return Q.normalize_area_codes(load_ledger(spark, root, ("unit", "district")))


def normalize_phones(spark: SparkSession, root: str) -> DataFrame:
    return Q.normalize_phones(load_ledger(spark, root, ("staff",)))


def duplicate_recipients(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_recipients(load_ledger(spark, root, ("recipient", "disbursement")))


def repeated_payers(spark: SparkSession, root: str) -> DataFrame:
    return Q.repeated_payers(load_ledger(spark, root, ("payer", "payment")))

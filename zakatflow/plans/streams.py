"""Streaming jobs over a ledger folder: each processes all input available now
(resuming from its checkpoint) and returns its current result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..streaming.admission_stream import disbursement_admission_stream as _admission
from ..streaming.intake_stream import payment_intake_stream as _intake
from ..streaming.live_report import live_collection_report as _live


def live_collection_report(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root)


def payment_intake_stream(spark: SparkSession, root: str) -> DataFrame:
    return _intake(spark, root)


def disbursement_admission_stream(spark: SparkSession, root: str) -> DataFrame:
    return _admission(spark, root)

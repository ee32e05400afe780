"""Building blocks shared by the report, listing and change operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import payment_value
from ..functions.ordering import asc, ranked


def scalar(df: DataFrame, expr: Column) -> Column:
    """A one-value aggregate of ``df`` as a scalar subquery column."""
    return df.select(expr).scalar()


def one_row(spark: SparkSession, **columns: Column) -> DataFrame:
    """A one-row DataFrame of scalar subqueries, e.g. ``one_row(spark, n=scalar(df, count))``."""
    return spark.range(1).select(*[c.alias(k) for k, c in columns.items()])


def payer_names(payer: DataFrame) -> DataFrame:
    """Per payment: its payer names joined by ', ' in payer id order, and how many rows.

    Names of one household are collected together; a household holds a handful
    of people, so the list per group stays small.
    """
    return payer.groupBy("payment_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("id", "name"))), lambda s: s["name"]
            ),
            ", ",
        ).alias("payer_names"),
        F.count(F.lit(1)).alias("payer_count"),
    )


def valued_payments(payment: DataFrame, rice_price: int | float) -> DataFrame:
    """Payments with their report value."""
    return payment.withColumn("value", payment_value(rice_price))


def units_in_code_order(unit: DataFrame, rank: str = "sort_order") -> DataFrame:
    """Units numbered by code compared ignoring case, then id."""
    return ranked(unit, [asc(F.lower(F.col("code"))), asc("id")], rank=rank).withColumn(
        rank, F.col(rank).cast("int")
    )


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``: delivery is at least once and copies are identical."""
    return requests.dropDuplicates(["seq"])


def not_cancelled(status: str = "status") -> Column:
    return ~F.col(status).eqNullSafe("cancelled")

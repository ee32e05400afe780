"""The per-unit collection report kept current while payments stream in.

A payment id seen again counts once, its last arrival winning, so a new
version must take back what the previous version added. Each micro-batch:

1. keeps the last arrival per payment id in the batch (``max_by`` over the
   arrival position: file time, file, row);
2. looks up the previous version of those ids. Versions are stored sorted by id, so
   the scan skips all row groups outside the batch's range of ids; new payments,
   whose ids follow those stored, cost no more than a look at file footers;
3. sums ``new − old`` per unit (map-side partial aggregation, so a busy unit
   costs one row per task) and adds it to the unit totals of the previous
   batch, a table with one row per unit;
4. commits its versions and the new totals together.

Everything runs in the JVM; a batch that is replayed after its commit is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import money, zero
from ..operators.common import units_in_code_order
from ..schemas import MONEY
from ..session import stored
from ..sources.tables import load_ledger
from ..sources.versions import publish
from .common import committed, outputs, run_available, state_folder, stream_table

MEASURES = ["rice_kg", "cash_due", "paid", "change_due"]


def _contribution(prefix: str = "") -> list:
    """A payment's share of its unit's totals."""
    p = prefix
    return [
        F.col(f"{p}unit_id").alias("unit_id"),
        F.when(F.col(f"{p}kind") == "rice", F.col(f"{p}rice_kg")).alias("rice_kg"),
        F.when(F.col(f"{p}kind") == "cash", F.col(f"{p}cash_due")).alias("cash_due"),
        F.col(f"{p}paid").alias("paid"),
        F.col(f"{p}change_due").alias("change_due"),
    ]


def _signed(df: DataFrame, sign: int) -> DataFrame:
    return df.select(
        "unit_id", F.lit(sign).alias("payments"),
        *[(F.col(m) * sign).alias(m) for m in MEASURES],
        F.when(F.col("paid").isNotNull(), F.lit(sign)).otherwise(F.lit(0)).alias("paid_n"),
        F.when(F.col("change_due").isNotNull(), F.lit(sign)).otherwise(F.lit(0)).alias("change_n"),
    )


def _sum_by_unit(df: DataFrame) -> DataFrame:
    return df.groupBy("unit_id").agg(
        F.sum("payments").cast("bigint").alias("payments"), *[money(F.sum(m)).alias(m) for m in MEASURES],
        F.sum("paid_n").cast("bigint").alias("paid_n"), F.sum("change_n").cast("bigint").alias("change_n"),
    )


def live_collection_report(spark: SparkSession, root: str, source: str | None = None,
                           folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Fold every payment available in ``source`` (default ``root``) into the
    running per-unit totals and return the collection report they give."""
    source = source or root
    folder = folder or state_folder(spark, "live_collection_report", source)
    L = load_ledger(spark, root, ("unit",))
    pay = stream_table(spark, source, "payment", max_files).select(
        "id", "unit_id", "kind", "rice_kg", "cash_due", "paid", "change_due",
        F.struct(
            F.col("_metadata.file_modification_time"), F.col("_metadata.file_path"), F.col("_metadata.row_index")
        ).alias("arrival"),
    )
    versions_schema = "id bigint, unit_id bigint, kind string, rice_kg decimal(18,2), cash_due decimal(18,2), paid decimal(18,2), change_due decimal(18,2), batch bigint"
    totals_schema = ("unit_id bigint, payments bigint, rice_kg decimal(18,2), cash_due decimal(18,2), "
                     "paid decimal(18,2), change_due decimal(18,2), paid_n bigint, change_n bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("id").agg(
            F.max_by(F.struct("unit_id", "kind", "rice_kg", "cash_due", "paid", "change_due"), "arrival").alias("v")
        ).select("id", "v.*", F.lit(batch_id).cast("bigint").alias("batch"))
        latest = stored(latest, "live_collection_report")
        deltas = _signed(latest.select(*_contribution()), 1)
        records = committed(spark, folder, batch_id)
        if records:
            history = outputs(spark, records, "versions", versions_schema).filter(F.col("id").between(*latest.agg(F.min("id"), F.max("id")).first()))
            previous = history.join(latest.select("id"), "id", "left_semi").groupBy("id").agg(
                F.max_by(F.struct("unit_id", "kind", "rice_kg", "cash_due", "paid", "change_due"), "batch").alias("v")
            ).select("v.*")
            deltas = deltas.unionByName(_signed(previous.select(*_contribution()), -1))
        d = _sum_by_unit(deltas)
        if records:
            d = _sum_by_unit(d.unionByName(outputs(spark, records[-1:], "totals", totals_schema)))
        publish(spark, folder, batch_id, {"totals": d, "versions": latest.repartitionByRange("id").sortWithinPartitions("id")})

    run_available(pay, folder, handle)
    totals = outputs(spark, committed(spark, folder)[-1:], "totals", totals_schema)
    units = units_in_code_order(L.unit.select("id", "code"))
    j = units.join(totals, units["id"] == totals["unit_id"], "left")
    return j.select(
        units["id"].alias("unit_id"), "code",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("rice_kg", zero()).alias("rice_kg"),
        F.coalesce("cash_due", zero()).alias("cash_due"),
        F.when(F.col("paid_n") > 0, F.col("paid")).cast(MONEY).alias("paid"),
        F.when(F.col("change_n") > 0, F.col("change_due")).cast(MONEY).alias("change_due"),
    )

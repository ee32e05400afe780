"""Disbursement admission over a stream of requests.

Requests are decided in ``seq`` order, whatever order they arrive in. A micro-batch
normally starts from the stock that the one before left. If it brings a ``seq`` below
one that is decided already, it takes up all decisions from that ``seq`` on, with the
stock as it was there, and decides them anew together with its own. Its commit record
says from where on its decisions count, so older ones behind that point are no longer
read. The result is that of one batch with all requests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.disbursements import DECISION_COLUMNS, decide_creates, stock_start
from ..schemas import ALL_SCHEMAS, KINDS, MONEY
from ..session import stored
from ..sources.tables import load_ledger
from ..sources.versions import publish
from .common import committed, last_committed, run_available, state_folder, stream_table

TABLES = ("recipient", "payment", "disbursement")
DECISIONS = T.StructType(
    [
        T.StructField("seq", T.LongType()), T.StructField("outcome", T.StringType()),
        T.StructField("kind", T.StringType()), T.StructField("amount", MONEY),
        T.StructField("available", MONEY), T.StructField("below_minimum", T.BooleanType()),
    ]
)


def standing(spark: SparkSession, records: list[dict], name: str, schema: T.StructType) -> DataFrame:
    """The rows of output ``name`` that no later batch has decided anew."""
    rows = spark.createDataFrame([], schema)
    end = None
    for record in reversed(records):
        if end is None or record["first"] < end:
            found = spark.read.schema(schema).parquet(record["tables"][name])
            rows = rows.unionByName(found if end is None else found.filter(F.col("seq") < end))
            end = record["first"]
    return rows


def disbursement_admission_stream(spark: SparkSession, root: str, source: str | None = None,
                                  folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Admit every create request available in ``source`` (default ``root``)
    against running stock and return the decision that stands for each."""
    source = source or root
    folder = folder or state_folder(spark, "disbursement_admission_stream", source)
    L = load_ledger(spark, root, TABLES)
    reqs = stream_table(spark, source, "disbursement_request", max_files)
    reqs = reqs.filter(F.col("action") == "create").dropDuplicates(["seq"])
    schema = ALL_SCHEMAS["disbursement_request"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = stored(batch, "disbursement_admission_stream")
        first, last = batch.agg(F.min("seq"), F.max("seq")).first()
        if first is None:
            return
        earlier = last_committed(spark, folder, batch_id)
        if earlier is None:
            start = {r["kind"]: r["start"] for r in stock_start(L).collect()}
        elif first > earlier["last"]:
            start = {k: Decimal(v) for k, v in earlier["stock"].items()}
        else:
            records = committed(spark, folder, batch_id)
            batch = batch.unionByName(standing(spark, records, "requests", schema).filter(F.col("seq") > first))
            used = standing(spark, records, "outcomes", DECISIONS).filter((F.col("seq") < first) & (F.col("outcome") == "accepted"))
            spent = {r["kind"]: r["a"] for r in used.groupBy("kind").agg(F.sum("amount").alias("a")).collect()}
            start = {r["kind"]: r["start"] - spent.get(r["kind"], 0) for r in stock_start(L).collect()}
            last = max(last, earlier["last"])
        outcomes, new, quarantine, left = decide_creates(L, batch, start, stock_left=True)
        publish(spark, folder, batch_id, {"requests": batch, "outcomes": outcomes, "disbursement": new, "quarantine": quarantine},
                {"first": first, "last": last, "stock": {k: str(left[k]) for k in KINDS}})

    run_available(reqs, folder, handle)
    return standing(spark, committed(spark, folder), "outcomes", DECISIONS).select(*DECISION_COLUMNS)

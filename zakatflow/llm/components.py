"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_folder


#: Bytes of rows that Spark hands to Python at a time; its own limit counts rows, however long they are.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Queries that run inside have this setting; the session's own holds again afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that run inside hold few long rows at a time."""
    return setting(spark, BATCH_SETTING, str(BATCH_BYTES))


#: Has Spark delete what a query shuffled as soon as the query ends.
DELETE_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so that a lost executor costs no more than a read."""
    path = fresh_folder(df.sparkSession, name)
    with small_batches(df.sparkSession), setting(df.sparkSession, DELETE_SHUFFLED, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """(node, root) for every node of the links (a, b) but the roots; a root is the smallest node of its component.

    Large-star and small-star steps in turn hang every node on the smallest
    neighbour, until all hang on the root. The number of steps grows with the
    logarithm of the longest chain. Hot nodes are pre-aggregated and joined back.
    """
    edges = store(links.where("a != b").selectExpr("greatest(a, b) node", "least(a, b) root").distinct(), name)
    mark = None
    while True:
        both = edges.union(edges.select("root", "node").toDF("node", "root"))
        least = both.groupBy("node").agg(F.min("root").alias("m")).select("node", F.least("m", "node").alias("m"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("m").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("m"))
        small = large.join(lowest, "node").where("root != m").select(F.col("root").alias("node"), F.col("m").alias("root"))
        edges = store(small.union(lowest.select("node", "m")).distinct(), name)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges
        mark = now

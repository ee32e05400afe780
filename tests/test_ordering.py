"""Skew-safe positions and running sums equal a plain window."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from zakatflow.functions.ordering import asc, desc, running, sort_columns


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        # One hot group with a third of the rows, a NULL group, and many small ones.
        g = 1 if i % 3 == 0 else (None if i % 17 == 0 else rnd.randint(2, 60))
        rows.append((i, g, rnd.randint(0, 40), Decimal(rnd.randint(-500, 5000)) / 10))
    return spark.createDataFrame(rows, "id bigint, g bigint, t int, v decimal(18,2)")


@pytest.fixture(params=[1, 8, 2000])
def partitions(request, spark):
    """Sessions with few and very many shuffle partitions, kept apart as large inputs would keep them."""
    settings = {"spark.sql.shuffle.partitions": str(request.param), "spark.sql.adaptive.coalescePartitions.enabled": str(request.param > 100).lower()}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("group", [[], ["g"]])
def test_matches_plain_window(spark, skewed, partitions, group):
    order = [desc("t"), asc("id")]
    got = running(skewed, group, order, rank="r", sums={"s": F.col("v")})
    w = Window.partitionBy(*group).orderBy(*sort_columns(order))
    want = skewed.select(
        "*", F.row_number().over(w).alias("r"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
    )
    a = sorted(tuple(r) for r in got.select("id", "r", "s").collect())
    b = sorted(tuple(r) for r in want.select("id", "r", "s").collect())
    assert a == b


def test_empty_input(spark, skewed):
    got = running(skewed.limit(0), ["g"], [asc("id")])
    assert got.count() == 0


def test_one_outlying_key_does_not_fill_a_partition(spark, skewed):
    """Partitions hold equal counts, not equal ranges of keys."""
    df = skewed.select(F.when(F.col("id") == 0, 10**15).otherwise(F.col("id")).alias("seq"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = running(df, [], [asc("seq")], rank="r").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r["seq"], r["r"]) for r in got) == [(r["seq"], i + 1) for i, r in enumerate(sorted(got))]


def test_the_plan_does_not_grow_with_partitions(spark, skewed):
    def size(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        return len(running(skewed, ["g"], [asc("id")])._jdf.queryExecution().optimizedPlan().toString())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert abs(size(500) - size(4)) < 100
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

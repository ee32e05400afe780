"""Positions and running sums in a sort order, without funnelling a group into one task.

A window partitioned by a hot key (one unit holding a third of all payments, or
no key at all) sends the whole group to one task. Here Spark's range partitioning
cuts the sort order into partitions of about equal size, so a large group spans
many of them. The sorted rows are stored once with their partition and their place
in it. Counts and sums per (group, partition) form a table of at most (groups +
partitions) rows, whose running totals are added back as offsets.

Storing the rows fixes where each of them lies: a lost executor costs a read, and
the plan stays the same size however many partitions there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

# monotonically_increasing_id() holds the partition above this bit, the place in it below.
PLACE_BITS = 33


def asc(c: Column | str) -> tuple[Column, bool]:
    """Ascending, NULLs first."""
    return (F.col(c) if isinstance(c, str) else c, False)


def desc(c: Column | str) -> tuple[Column, bool]:
    """Descending, NULLs last."""
    return (F.col(c) if isinstance(c, str) else c, True)


def sort_columns(order: list[tuple[Column, bool]]) -> list[Column]:
    """The Spark sort expressions of an order spec."""
    return [c.desc_nulls_last() if d else c.asc_nulls_first() for c, d in order]


def place(df: DataFrame, order: list[Column]) -> DataFrame:
    """The rows of ``df`` sorted by ``order`` and written to the shared checkpoint folder,
    with the partition each lies in (``__b``) and its place there (``__i``)."""
    at = F.monotonically_increasing_id()
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(placed.select("*", F.shiftright(at, PLACE_BITS).alias("__b"), at.bitwiseAND((1 << PLACE_BITS) - 1).alias("__i")), "ordered")


def running(
    df: DataFrame,
    group: list[str],
    order: list[tuple[Column, bool]],
    rank: str | None = "rank",
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Add ``rank`` (1-based position of the row within its group in ``order``)
    and, for each ``name: expr`` in ``sums``, the inclusive running sum of
    ``expr`` within the group up to and including the row.

    ``order`` is a list of :func:`asc` / :func:`desc` items and must be a total
    order within the group (end it with a unique key). NULL group values form
    their own group.
    """
    placed = place(df, [F.col(g).asc_nulls_first() for g in group] + sort_columns(order))
    return along(placed, group, rank, sums or {}).drop("__b", "__i")


def along(placed: DataFrame, group: list[str], rank: str | None, sums: dict[str, Column]) -> DataFrame:
    """The rows of :func:`place`, or some of them, with running sums per group in their
    order and, when all rows are there, their rank."""
    values = [f"__v{i}" for i in range(len(sums))]
    rows = placed.select("*", *[expr.alias(v) for v, expr in zip(values, sums.values())])
    blocks = rows.groupBy(*group, "__b").agg(
        F.count(F.lit(1)).alias("__bn"), F.min("__i").alias("__first"), *[F.sum(v).alias(f"__b{v}") for v in values]
    )
    before = Window.partitionBy(*group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.col("__b").alias("__ob"),
        *[F.col(g).alias(f"__g{j}") for j, g in enumerate(group)],
        (F.coalesce(F.sum("__bn").over(before), F.lit(0)) - F.col("__first") + 1).alias("__on"),
        *[F.sum(f"__b{v}").over(before).alias(f"__o{v}") for v in values],
    )
    if sums:
        upto = Window.partitionBy(*group, "__b").orderBy("__i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.select("*", *[F.sum(v).over(upto).alias(f"__c{v}") for v in values])
    cond = rows["__b"] == offsets["__ob"]
    for j, g in enumerate(group):
        cond = cond & rows[g].eqNullSafe(offsets[f"__g{j}"])
    out = [F.col(c) for c in placed.columns]
    if rank:
        out.append((F.col("__on") + F.col("__i")).alias(rank))
    for name, v in zip(sums, values):
        out.append(
            F.when(F.col(f"__o{v}").isNull(), F.col(f"__c{v}"))
            .otherwise(F.col(f"__o{v}") + F.coalesce(F.col(f"__c{v}"), F.lit(0)))
            .alias(name)
        )
    return rows.join(offsets, cond, "inner").select(*out)


def ranked(df: DataFrame, order: list[tuple[Column, bool]], rank: str = "rank",
           group: list[str] | None = None) -> DataFrame:
    """``rank`` numbering rows from 1 in ``order`` (within ``group`` when given)."""
    return running(df, group or [], order, rank=rank)


def top_n(df: DataFrame, order: list[tuple[Column, bool]], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n.

    Each task keeps its own best ``n`` before anything moves, so only
    ``n × tasks`` rows reach the final step.
    """
    cols = sort_columns(order)
    head = df.orderBy(*cols).limit(n)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*cols)).cast("int"))

"""Persisting the result of a change job.

Change jobs return new table DataFrames; committing writes them, plus the
outcome and quarantine tables, under a new folder. Tables are never rewritten
in place, and a folder that exists already is refused. Each commit also
records the ``seq`` values it applied, so a rerun over the same request log
can skip them (:func:`unapplied`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..ledger import Ledger


def commit(path: str, tables: dict[str, DataFrame], fmt: str = "parquet") -> None:
    """Write each frame as ``path/name.<fmt>``; fails if any target exists."""
    for name, df in tables.items():
        df.write.mode("errorifexists").format(fmt).save(os.path.join(path, f"{name}.{fmt}"))


def commit_ledger(path: str, ledger: Ledger, changed: list[str], outcomes: DataFrame,
                  quarantine: DataFrame | None = None, extra: dict[str, DataFrame] | None = None) -> None:
    """Write the changed tables of ``ledger``, the outcome per request, the
    quarantined requests and the applied ``seq`` values."""
    tables = {name: ledger[name] for name in changed}
    tables["outcomes"] = outcomes
    tables["applied"] = outcomes.select("seq").distinct()
    if quarantine is not None:
        tables["quarantine"] = quarantine
    tables.update(extra or {})
    commit(path, tables)


def unapplied(spark: SparkSession, requests: DataFrame, committed: list[str]) -> DataFrame:
    """Requests whose ``seq`` no earlier commit under ``committed`` applied."""
    out = requests
    for path in committed:
        done = spark.read.parquet(os.path.join(path, "applied.parquet"))
        out = out.join(done, "seq", "left_anti")
    return out

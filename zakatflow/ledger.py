"""The ``Ledger``: one DataFrame per table, replaced as a whole, never mutated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


class Ledger:
    """An immutable bundle of table DataFrames addressed by table name.

    ``ledger.payment`` returns the payment table. Changes build a new ledger with
    :meth:`replace`; the DataFrames themselves are lazy plans, so nothing is read
    until an action runs.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        object.__setattr__(self, "_tables", dict(tables))

    def __getattr__(self, name: str) -> DataFrame:
        tables = object.__getattribute__(self, "_tables")
        if name in tables:
            return tables[name]
        raise AttributeError(f"ledger has no table {name!r}")

    def __setattr__(self, name, value):
        raise AttributeError("Ledger is immutable; use replace()")

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    @property
    def names(self) -> list[str]:
        return list(self._tables)

    def replace(self, **tables: DataFrame) -> "Ledger":
        merged = dict(self._tables)
        merged.update(tables)
        return Ledger(merged)

    def items(self):
        return self._tables.items()

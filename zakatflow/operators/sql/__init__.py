"""DuckDB statements of what the queries return, one file per query, over views
named after the ledger tables. They state each result independently of the
Spark plans and serve as their test oracle."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name → SQL text, for every statement in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

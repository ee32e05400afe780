"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(name: str) -> Column:
    """Column ``name`` with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first longer one that no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def byte_groups(texts: list[bytes], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that hold up to ``most`` bytes together (or one longer text)."""
    begin = held = 0
    for i, text in enumerate(texts):
        if i > begin and held + len(text) > most:
            yield begin, i
            begin, held = i, 0
        held += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def in_parts(values: pa.Array, change: Callable, kind: pa.DataType, rows: int = 256) -> pa.Array:
    """``change`` of every value, held as Python objects for a few rows at a time."""
    parts = (values.slice(i, rows).to_pylist() for i in range(0, max(len(values), 1), rows))
    return pa.concat_arrays([pa.array([change(x) for x in part], kind) for part in parts])


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text of an Arrow array; null is empty."""
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return [x or b"" for x in texts.cast(kind).to_pylist()]

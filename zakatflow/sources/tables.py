"""Typed scans and writes of ledger tables.

Tables are read with their declared schema, so a column that is missing or has
another type fails at load time instead of deep inside a job. Parquet is the
default format; CSV, JSON and ORC take the same schema, and a JDBC source is
read in parallel slices of ``id``.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..ledger import Ledger
from ..schemas import ALL_SCHEMAS, LEDGER_TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it names it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store, store.makeQualified(place)


def table_path(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root``: ``root/name.parquet`` when that
    exists in the store that holds it, else the directory ``root/name``."""
    candidate = os.path.join(root, f"{name}.{fmt}")
    store, place = file_system(spark, candidate)
    return candidate if store.exists(place) else os.path.join(root, name)


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, (T.TimestampNTZType, T.TimestampType)):
        return isinstance(stored, (T.TimestampNTZType, T.TimestampType))
    return stored == declared or stored.simpleString() == declared.simpleString()


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is stored with its type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"{name}.{field.name} is missing")
        elif not _compatible(have[field.name], field.dataType):
            problems.append(
                f"{name}.{field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    strict: bool = True,
    options: dict | None = None,
) -> DataFrame:
    """Read table ``name`` with its declared schema.

    For self-describing formats (Parquet, ORC) the stored schema is checked first
    (a footer read, no data scan) when ``strict``. Columns come back in declared
    order with declared types, so later column pruning reaches the scan.
    """
    declared = ALL_SCHEMAS[name]
    path = table_path(spark, root, name, fmt)
    reader = spark.read.options(**(options or {}))
    if fmt in ("parquet", "orc"):
        df = reader.format(fmt).load(path)
        if strict:
            check_schema(name, df.schema, declared)
        return df.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]
        )
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.schema(declared).format(fmt).load(path)


def load_ledger(
    spark: SparkSession,
    root: str,
    tables: Iterable[str] | None = None,
    fmt: str = "parquet",
    strict: bool = True,
) -> Ledger:
    """Load the named tables (default: the nine stored ledger tables) into a Ledger."""
    names = list(tables) if tables is not None else list(LEDGER_TABLES)
    return Ledger({n: read_table(spark, root, n, fmt, strict) for n in names})


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    source_table: str | None = None,
    properties: dict | None = None,
    num_partitions: int = 8,
    id_bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read one ledger table over JDBC, split into ``num_partitions`` id ranges.

    ``id_bounds`` gives the (lowest, highest) id, by default asked from the database;
    the slices only balance the read and never filter rows.
    """
    declared = ALL_SCHEMAS[name]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source_table or name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if id_bounds is None:
        bounds = f"(SELECT min(id) AS low, max(id) AS high FROM {source_table or name}) bounds"
        found = spark.read.format("jdbc").option("url", url).option("dbtable", bounds).options(**(properties or {})).load().first()
        id_bounds = tuple(map(int, found)) if found and found[0] is not None else None
    if id_bounds is not None:
        reader = (
            reader.option("partitionColumn", "id")
            .option("lowerBound", str(id_bounds[0]))
            .option("upperBound", str(id_bounds[1] + 1))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def write_tables(ledger: Ledger, path: str, names: Iterable[str] | None = None, fmt: str = "parquet") -> None:
    """Write the named tables of ``ledger`` under ``path`` as ``path/name.parquet``.

    ``path`` must be a new location: a job never overwrites the tables it reads.
    """
    for name in names if names is not None else ledger.names:
        df = ledger[name]
        df.write.mode("errorifexists").format(fmt).save(os.path.join(path, f"{name}.{fmt}"))

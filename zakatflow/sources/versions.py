"""Ledger versions: a changed ledger is published as a whole, or not at all.

A store is a folder with one manifest a version. Every attempt to write a version
uses a folder of its own, and the manifest, written last and only if there is none
yet for that version, names the attempt whose tables are valid. Readers follow
manifests alone, so what a stopped run leaves behind is never read, and of two runs
that race for the same version one fails. Published files are never changed.

Each version also holds the requests that it applied, so a log may be handed in again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..ledger import Ledger
from ..schemas import ALL_SCHEMAS, LEDGER_TABLES
from ..session import together
from .tables import check_schema, file_system, load_ledger


class VersionConflict(RuntimeError):
    """Another run published this version first."""


def _manifest(store: str, number: int) -> str:
    return f"{store}/manifests/{number:012d}.json"


def numbers(spark: SparkSession, store: str) -> list[int]:
    """The numbers of all published versions, oldest first."""
    fs, folder = file_system(spark, f"{store}/manifests")
    if not fs.exists(folder):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    return sorted(int(name[:-5]) for name in names if name.endswith(".json"))


def manifests(spark: SparkSession, store: str) -> list[dict]:
    """The manifests of all published versions, oldest first."""
    return [manifest(spark, store, number) for number in numbers(spark, store)]


def manifest(spark: SparkSession, store: str, number: int) -> dict:
    return json.loads(_read(spark, _manifest(store, number)))


def _read(spark: SparkSession, path: str) -> str:
    fs, place = file_system(spark, path)
    source = fs.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def publish(spark: SparkSession, store: str, number: int, tables: dict[str, DataFrame], facts: dict | None = None,
            kept: dict[str, str] | None = None, at_once: int = 1) -> None:
    """Write ``tables`` and publish them as version ``number``. ``kept`` names the folders of
    tables that stay as an earlier version wrote them. The manifest also holds ``facts``: a
    few values that later versions start from. Up to ``at_once`` tables are written at the same
    time; tables derived from a stream with state need one after the other."""
    attempt = f"{store}/data/{number:012d}-{uuid.uuid4().hex}"
    together(lambda name: tables[name].write.mode("errorifexists").parquet(f"{attempt}/{name}"), tables, at_once)
    held = {"version": number, "tables": {**(kept or {}), **{name: f"{attempt}/{name}" for name in tables}}, **(facts or {})}
    fs, place = file_system(spark, _manifest(store, number))
    _, draft = file_system(spark, f"{attempt}/manifest.json")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps(held).encode()))
    finally:
        out.close()
    # A rename shows the manifest whole, and fails where the name is taken.
    fs.mkdirs(place.getParent())
    if fs.exists(place) or not fs.rename(draft, place):
        raise VersionConflict(f"version {number} of {store} is published already")


def open_table(spark: SparkSession, held: dict, name: str) -> DataFrame:
    """Table ``name`` of the version with the manifest ``held``."""
    return spark.read.parquet(held["tables"][name])


def open_ledger(spark: SparkSession, store: str, first: str) -> tuple[Ledger, int]:
    """The newest published ledger of ``store`` and its number; before any, the tables of the folder ``first`` and 0."""
    found = numbers(spark, store)
    if not found:
        return load_ledger(spark, first), 0
    newest = manifest(spark, store, found[-1])
    tables = {name: open_table(spark, newest, name) for name in LEDGER_TABLES}
    for name, df in tables.items():
        check_schema(name, df.schema, ALL_SCHEMAS[name])
    return Ledger(tables), found[-1]


def not_applied(spark: SparkSession, store: str, log: str, requests: DataFrame) -> DataFrame:
    """The ``requests`` of ``log`` that no published version has applied."""
    for held in manifests(spark, store):
        if "applied" not in held["tables"]:
            continue
        done = open_table(spark, held, "applied").filter(F.col("log") == log).select("seq")
        requests = requests.join(done, "seq", "left_anti")
    return requests


def commit(spark: SparkSession, store: str, number: int, before: Ledger, after: Ledger, outputs: dict[str, DataFrame]) -> None:
    """Publish ``after`` as the version behind ``number``, with ``outputs`` next to it.

    Tables that ``after`` shares with ``before`` aren't copied, except into the first
    version, which doesn't depend on the folder that it started from. Audit rows in
    ``outputs`` are added to those of earlier versions.
    """
    earlier = manifest(spark, store, number)["tables"] if number else {}
    changed = {t: after[t] for t in LEDGER_TABLES if not number or after[t] is not before[t]}
    audit = outputs.get("payment_audit")
    if audit is not None and "payment_audit" in earlier:
        outputs = {**outputs, "payment_audit": spark.read.parquet(earlier["payment_audit"]).unionByName(audit)}
    kept = {t: earlier[t] for t in (*LEDGER_TABLES, "payment_audit") if t in earlier}
    publish(spark, store, number + 1, {**changed, **outputs}, kept=kept, at_once=4)


def latest_audit(spark: SparkSession, store: str, number: int) -> DataFrame | None:
    """The audit rows up to version ``number``, None if there are none yet."""
    tables = manifest(spark, store, number)["tables"] if number else {}
    return spark.read.parquet(tables["payment_audit"]) if "payment_audit" in tables else None

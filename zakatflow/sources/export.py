"""Per-unit payment export: one CSV folder per unit label plus a manifest.

Each unit's payments are numbered newest first, cleaned for spreadsheet use,
closed with a TOTAL row, and written by the executors: rows are range
partitioned on (label, row number), so a unit holding a large share of all
payments is written by many tasks, and part files in a label folder follow
the row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import asc, desc, running
from ..functions.text import sanitize_text
from ..ledger import Ledger
from ..operators.common import payer_names
from ..session import stored

LABEL_MAX = 31
LABEL_STEM = 28
# Characters a sheet or folder label may not hold; each becomes '_'.
LABEL_FORBIDDEN = r"[\\/?*\[\]:]"

EXPORT_COLUMNS = [
    "number", "payer_names", "headcount", "kind", "rice_kg", "cash_due", "paid", "change_due", "recorder", "date",
]


def unit_titles(unit: DataFrame) -> DataFrame:
    """Units with ``title`` ('RT ' prefixed once) and a unique ``label``.

    A label is the title with forbidden characters replaced and cut to 31
    characters; a unit whose label an earlier unit (by code ignoring case,
    then id) already holds gets its first 28 characters plus '(k)'.
    """
    code = F.trim(F.col("code"))
    title = F.when(F.upper(code).startswith("RT"), code).otherwise(F.concat(F.lit("RT "), code))
    u = unit.select("id", "code", "head", title.alias("title"))
    u = u.withColumn("base", F.substring(F.regexp_replace("title", LABEL_FORBIDDEN, "_"), 1, LABEL_MAX))
    u = running(u, [], [asc(F.lower(F.col("code"))), asc("id")], rank="position")
    u = running(u, ["base"], [asc("position")], rank="repeat")

    def numbered(k: Column) -> Column:
        return F.concat(F.substring("base", 1, LABEL_STEM), F.lit("("), k.cast("string"), F.lit(")"))

    u = u.withColumn("label", F.when(F.col("repeat") == 1, F.col("base")).otherwise(numbered(F.col("repeat") - 1)))
    # A numbered label can still meet another unit's label; the later unit moves on
    # to the next number until every label is unique. Labels are finite, so this ends.
    while True:
        clash = u.groupBy("label").agg(F.min("position").alias("keep"), F.count(F.lit(1)).alias("n")).filter("n > 1")
        if clash.limit(1).count() == 0:
            break
        u = u.join(clash.select("label", "keep"), "label", "left").withColumn(
            "repeat", F.when(F.col("keep").isNotNull() & (F.col("position") > F.col("keep")), F.col("repeat") + 1)
            .otherwise(F.col("repeat"))
        ).withColumn(
            "label", F.when(F.col("keep").isNotNull() & (F.col("position") > F.col("keep")), numbered(F.col("repeat") - 1))
            .otherwise(F.col("label"))
        ).drop("keep")
    return stored(u.select("id", "code", "head", "title", "label", "position"), "unit_titles")


def _text(c: Column) -> Column:
    return sanitize_text(c)


def _num(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def export_rows(L: Ledger) -> DataFrame:
    """Each unit's payments numbered from 1, newest first (ties by higher id),
    as export columns, with label and order keys."""
    names = payer_names(L.payer)
    s = L.staff.select(F.col("id").alias("s_id"), F.col("name").alias("recorder"))
    p = L.payment.join(names, L.payment["id"] == names["payment_id"], "left").join(
        s, F.col("staff_id") == F.col("s_id"), "left"
    )
    p = running(p.select("id", "unit_id", "created_at", "payer_names", "headcount", "kind", "rice_kg", "cash_due",
                         "paid", "change_due", "recorder"),
                ["unit_id"], [desc("created_at"), desc("id")], rank="number")
    return p


def export_with_totals(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Export rows as text columns, with a TOTAL row closing every non-empty unit."""
    lab = labels.select(F.col("id").alias("unit_id"), "label")
    r = rows.join(lab, "unit_id", "inner")
    body = r.select(
        "label", F.col("number").alias("order"),
        F.col("number").cast("string").alias("number"),
        _text(F.coalesce(F.col("payer_names"), F.lit("-"))).alias("payer_names"),
        _num(F.col("headcount")).cast("string").alias("headcount"),
        F.when(F.col("kind") == "rice", "Beras").otherwise("Uang").alias("kind"),
        _num(F.col("rice_kg")).cast("string").alias("rice_kg"),
        _num(F.col("cash_due")).cast("string").alias("cash_due"),
        _num(F.col("paid")).cast("string").alias("paid"),
        _num(F.col("change_due")).cast("string").alias("change_due"),
        _text(F.coalesce(F.col("recorder"), F.lit("-"))).alias("recorder"),
        F.coalesce(F.date_format("created_at", "d/M/yyyy"), F.lit("-")).alias("date"),
    )
    totals = r.groupBy("label").agg(
        F.sum(_num(F.col("headcount"))).alias("h"), F.sum(_num(F.col("rice_kg"))).alias("rk"),
        F.sum(_num(F.col("cash_due"))).alias("cd"), F.sum(_num(F.col("paid"))).alias("pd"),
        F.sum(_num(F.col("change_due"))).alias("ch"), F.max("number").alias("last"),
    ).select(
        "label", (F.col("last") + 1).alias("order"), F.lit("").alias("number"), F.lit("TOTAL").alias("payer_names"),
        F.col("h").cast("string").alias("headcount"), F.lit("").alias("kind"),
        F.round("rk", 2).cast("decimal(20,2)").cast("string").alias("rice_kg"),
        F.round("cd", 0).cast("decimal(20,0)").cast("string").alias("cash_due"),
        F.round("pd", 0).cast("decimal(20,0)").cast("string").alias("paid"),
        F.round("ch", 0).cast("decimal(20,0)").cast("string").alias("change_due"),
        F.lit("").alias("recorder"), F.lit("").alias("date"),
    )
    return body.unionByName(totals)


def unit_export(L: Ledger) -> tuple[DataFrame, DataFrame]:
    """(manifest, export rows): manifest has one row per unit, empty units
    included, with label, title, head and payment count."""
    labels = unit_titles(L.unit)
    counts = L.payment.groupBy("unit_id").agg(F.count(F.lit(1)).alias("rows"))
    manifest = labels.join(counts, labels["id"] == counts["unit_id"], "left").select(
        F.col("id").alias("unit_id"), "label", "title", "head",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )
    return manifest, export_with_totals(export_rows(L), labels)


def write_unit_export(manifest: DataFrame, rows: DataFrame, path: str) -> None:
    """Write one CSV folder per label under ``path/units`` and the manifest
    under ``path/manifest``; ``path`` must be new."""
    (
        rows.repartitionByRange("label", "order")
        .sortWithinPartitions("label", "order")
        .drop("order")
        .write.mode("errorifexists")
        .option("header", "true")
        .partitionBy("label")
        .csv(f"{path}/units")
    )
    manifest.coalesce(1).write.mode("errorifexists").option("header", "true").csv(f"{path}/manifest")

"""Loading tables kept under the source application's own names.

The collection application this ledger serves stores Indonesian table and
column names and enum values. This reader renames and recodes them in one
``select`` per table, so downstream jobs see the ledger's schema.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..ledger import Ledger
from ..schemas import TABLES

# Ledger table → (source table, {ledger column: source column}); unlisted columns keep their names.
SOURCE_TABLES = {
    "district": ("rw", {"code": "nomor_rw", "head": "ketua_rw", "note": "keterangan"}),
    "unit": ("rt", {"district_id": "rw_id", "code": "nomor_rt", "head": "ketua_rt", "note": "keterangan"}),
    "staff": ("users", {"phone": "nomor_wa"}),
    "tariff": ("master_zakat", {"name": "nama", "price": "harga"}),
    "payment": ("muzakki", {
        "unit_id": "rt_id", "name": "nama", "headcount": "jumlah_jiwa", "kind": "jenis_zakat",
        "tariff_id": "master_zakat_id", "rice_kg": "jumlah_beras_kg", "cash_due": "jumlah_uang",
        "paid": "jumlah_bayar", "change_due": "kembalian", "note": "catatan", "staff_id": "user_id",
    }),
    "payer": ("muzakki_details", {"payment_id": "muzakki_id", "name": "nama_muzakki", "lineage": "bin_binti",
                                  "parent_name": "nama_orang_tua"}),
    "donation": ("infak", {"payment_id": "muzakki_id", "amount": "jumlah", "note": "keterangan"}),
    "recipient": ("mustahik", {"unit_id": "rt_id", "name": "nama", "category": "kategori"}),
    "disbursement": ("distribusi_zakat", {"recipient_id": "mustahik_id", "kind": "jenis_zakat", "amount": "jumlah",
                                          "proof_path": "bukti_foto", "staff_id": "user_id"}),
}

# Source enum values and their ledger values.
KIND_VALUES = {"beras": "rice", "uang": "cash"}
STATUS_VALUES = {"pending": "pending", "disalurkan": "dispatched", "diterima": "received", "batal": "cancelled"}
ROLE_VALUES = {"admin": "admin", "panitia": "committee"}
# Note text of the donation the intake form books automatically from change.
AUTO_DONATION_NOTE = "Kembalian zakat fitrah"


def _recode(c: Column, values: dict[str, str]) -> Column:
    m = F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[c], c)


def from_source(df: DataFrame, table: str) -> DataFrame:
    """One source table renamed, recoded and cast to the ledger's schema."""
    _, names = SOURCE_TABLES[table]
    cols = []
    for field in TABLES[table].fields:
        src = names.get(field.name, field.name)
        if field.name == "origin":
            note = F.col(names.get("note", "note"))
            c = F.when(F.rtrim(note) == AUTO_DONATION_NOTE, F.lit("auto")).otherwise(F.lit("manual"))
        elif src in df.columns:
            c = F.col(src)
        else:
            c = F.lit(None)
        if field.name == "kind":
            c = _recode(c, KIND_VALUES)
        elif field.name == "status" and table == "disbursement":
            c = _recode(c, STATUS_VALUES)
        elif field.name == "role":
            c = _recode(c, ROLE_VALUES)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_source_ledger(spark: SparkSession, root: str, fmt: str = "parquet", tables=None,
                       options: dict | None = None) -> Ledger:
    """Read tables stored under their source names (``root/muzakki.parquet`` …)
    into a Ledger."""
    names = list(tables) if tables is not None else list(SOURCE_TABLES)
    out = {}
    for t in names:
        src, _ = SOURCE_TABLES[t]
        reader = spark.read.options(**(options or {}))
        if fmt == "csv":
            reader = reader.option("header", "true")
        out[t] = from_source(reader.format(fmt).load(os.path.join(root, f"{src}.{fmt}")), t)
    return Ledger(out)

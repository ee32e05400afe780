"""Table schemas and value sets of the levy ledger.

Every stored table has a bigint ``id``; money is rupiah and rice is kilograms,
both ``decimal(18,2)``; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()

# Value sets of the ledger's enumerated columns, in declaration order.
KINDS = ["rice", "cash"]
STATUSES = ["pending", "dispatched", "received", "cancelled"]
ROLES = ["admin", "committee"]
# Recipient categories: the seven stored ones, then "riqab", which entry forms offer.
STORED_CATEGORIES = ["fakir", "miskin", "amil", "mualaf", "fisabilillah", "gharim", "ibnusabil"]
CATEGORIES = STORED_CATEGORIES + ["riqab"]
# Spellings the entry forms send for two stored categories.
CATEGORY_ALIASES = {"ibnu_sabil": "ibnusabil", "gharimin": "gharim"}


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


def _stamps(updated: bool = True) -> list[T.StructField]:
    out = [_f("created_at", TS)]
    if updated:
        out.append(_f("updated_at", TS))
    return out


L = T.LongType()
S = T.StringType()

PAYER_ENTRY = T.StructType([_f("name", S), _f("lineage", S), _f("parent_name", S)])

TABLES: dict[str, T.StructType] = {
    "district": T.StructType(
        [_f("id", L), _f("code", S), _f("head", S), _f("note", S), *_stamps()]
    ),
    "unit": T.StructType(
        [_f("id", L), _f("district_id", L), _f("code", S), _f("head", S), _f("note", S), *_stamps()]
    ),
    "staff": T.StructType(
        [_f("id", L), _f("name", S), _f("phone", S), _f("role", S), *_stamps()]
    ),
    "tariff": T.StructType(
        [
            _f("id", L), _f("name", S), _f("price", MONEY), _f("kg", MONEY),
            _f("created_by", L), _f("updated_by", L), *_stamps(),
        ]
    ),
    "payment": T.StructType(
        [
            _f("id", L), _f("unit_id", L), _f("name", S), _f("headcount", L), _f("kind", S),
            _f("tariff_id", L), _f("rice_kg", MONEY), _f("cash_due", MONEY), _f("paid", MONEY),
            _f("change_due", MONEY), _f("note", S), _f("staff_id", L), *_stamps(),
        ]
    ),
    "payer": T.StructType(
        [_f("id", L), _f("payment_id", L), _f("name", S), _f("lineage", S), _f("parent_name", S)]
    ),
    "donation": T.StructType(
        [
            _f("id", L), _f("payment_id", L), _f("amount", MONEY), _f("note", S),
            _f("origin", S), *_stamps(),
        ]
    ),
    "recipient": T.StructType(
        [_f("id", L), _f("unit_id", L), _f("name", S), _f("category", S), *_stamps()]
    ),
    "disbursement": T.StructType(
        [
            _f("id", L), _f("recipient_id", L), _f("kind", S), _f("amount", MONEY),
            _f("status", S), _f("proof_path", S), _f("staff_id", L), *_stamps(),
        ]
    ),
    "payment_audit": T.StructType(
        [
            _f("id", L), _f("payment_id", L), _f("action", S), _f("old_data", S),
            _f("new_data", S), _f("staff_id", L), *_stamps(updated=False),
        ]
    ),
}

REQUESTS: dict[str, T.StructType] = {
    "payment_submission": T.StructType(
        [
            _f("seq", L), _f("requested_at", TS), _f("id", L), _f("unit_id", L),
            _f("tariff_id", L), _f("headcount", L), _f("paid", S), _f("note", S),
            _f("staff_id", L), _f("payers", T.ArrayType(PAYER_ENTRY)),
        ]
    ),
    "disbursement_request": T.StructType(
        [
            _f("seq", L), _f("requested_at", TS), _f("action", S), _f("id", L),
            _f("recipient_id", L), _f("kind", S), _f("amount", S), _f("status", S),
            _f("proof_path", S), _f("proof_mime", S), _f("proof_bytes", L), _f("staff_id", L),
        ]
    ),
    "donation_request": T.StructType(
        [
            _f("seq", L), _f("requested_at", TS), _f("unit_id", L), _f("payment_id", L),
            _f("note", S), _f("staff_id", L),
        ]
    ),
    "dimension_request": T.StructType(
        [
            _f("seq", L), _f("requested_at", TS), _f("action", S), _f("table_name", S), _f("id", L),
            _f("staff_id", L), _f("code", S), _f("head", S), _f("note", S), _f("district_id", L),
            _f("name", S), _f("phone", S), _f("role", S), _f("unit_id", L), _f("category", S),
            _f("price", T.DecimalType(18, 2)), _f("kg", T.DecimalType(18, 2)),
        ]
    ),
}

# Counts handed in by units, kept beside the ledger.
REGISTERS = {"household_register": T.StructType([_f("unit_id", L), _f("households", L)])}

ALL_SCHEMAS = {**TABLES, **REQUESTS, **REGISTERS}

LEDGER_TABLES = [
    "district", "unit", "staff", "tariff", "payment", "payer", "donation", "recipient", "disbursement",
]

# Columns a stored row must fill (the not-null rules of the ledger).
REQUIRED = {
    "district": ["code", "head"],
    "unit": ["code", "head"],
    "staff": ["name", "phone", "role"],
    "tariff": ["name", "price", "kg"],
    "payment": ["unit_id", "headcount", "kind", "staff_id"],
    "payer": ["payment_id", "name"],
    "donation": ["payment_id", "amount"],
    "recipient": ["name", "category"],
    "disbursement": ["recipient_id", "kind", "amount", "status", "staff_id"],
}

# (child table, child column, parent table) for every reference between tables.
REFERENCES = [
    ("unit", "district_id", "district"),
    ("payment", "unit_id", "unit"),
    ("payment", "staff_id", "staff"),
    ("payment", "tariff_id", "tariff"),
    ("payer", "payment_id", "payment"),
    ("donation", "payment_id", "payment"),
    ("recipient", "unit_id", "unit"),
    ("disbursement", "recipient_id", "recipient"),
    ("disbursement", "staff_id", "staff"),
]

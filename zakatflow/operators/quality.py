"""Data quality: integrity counts, natural-key conflicts, delete blockers,
entry-form validation, and normalisation of area codes and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import area_code, category_key, is_blank, natural_key, person_key, phone_digits, phone_valid
from ..ledger import Ledger
from ..schemas import CATEGORIES, KINDS, LEDGER_TABLES, REFERENCES, REQUIRED, ROLES, STATUSES, STORED_CATEGORIES

# Stored value sets checked by the integrity report (exact comparison).
VALUE_RULES = {
    "staff": [("role", ROLES)],
    "payment": [("kind", KINDS)],
    "disbursement": [("kind", KINDS), ("status", STATUSES)],
    "recipient": [("category", STORED_CATEGORIES)],
}


def ledger_integrity_check(L: Ledger) -> DataFrame:
    """Per (table, rule): rows breaking key uniqueness, not-null rules,
    references and value sets, zero counts included.

    Each table is scanned once: id counts and the parents' id sets are joined
    on, and one aggregate counts every rule of the table.
    """
    out = None
    for t in LEDGER_TABLES:
        df = L[t]
        copies = df.groupBy("id").agg(F.count(F.lit(1)).alias("__copies"))
        j = df.join(copies, df["id"].eqNullSafe(copies["id"]), "left").drop(copies["id"])
        rules: list[tuple[str, Column]] = [("duplicate_id", F.col("__copies") > 1)]
        nulls = F.lit(False)
        for c in REQUIRED[t]:
            nulls = nulls | F.col(c).isNull()
        rules.append(("null_required", nulls))
        refs = [(c, parent) for child, c, parent in REFERENCES if child == t]
        if refs:
            broken = F.lit(False)
            for i, (c, parent) in enumerate(refs):
                ids = L[parent].select(F.col("id").alias(f"__p{i}")).distinct()
                j = j.join(ids, j[c] == ids[f"__p{i}"], "left")
                broken = broken | (F.col(c).isNotNull() & F.col(f"__p{i}").isNull())
            rules.append(("orphan", broken))
        if t in VALUE_RULES:
            bad = F.lit(False)
            for c, values in VALUE_RULES[t]:
                bad = bad | ~F.coalesce(F.col(c).isin(values), F.lit(False))
            rules.append(("bad_value", bad))
        counts = j.agg(*[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in rules])
        stacked = counts.select(
            F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("n")) for name, _ in rules]))
            .alias("r")
        ).select(F.lit(t).alias("table_name"), F.col("r.rule").alias("rule"), F.col("r.n").cast("bigint").alias("violations"))
        out = stacked if out is None else out.unionByName(stacked)
    return out


def key_conflicts(L: Ledger) -> DataFrame:
    """Rows whose natural key (unit code, district code, normalised phone)
    already belongs to a row with a lower id."""
    def groups(df: DataFrame, table: str, key: Column, shown: Column) -> DataFrame:
        k = df.select("id", key.alias("__key"), shown.alias("key_value"))
        first = k.groupBy("__key").agg(F.min("id").alias("first_id"))
        j = k.join(first, "__key").filter(F.col("id") != F.col("first_id"))
        return j.select(F.lit(table).alias("table_name"), "id", "key_value", "first_id")

    code_shown = F.lower(F.rtrim(F.col("code")))
    phone = phone_digits(F.col("phone"))
    return (
        groups(L.unit, "unit", natural_key(F.col("code")), code_shown)
        .unionByName(groups(L.district, "district", natural_key(F.col("code")), code_shown))
        .unionByName(groups(L.staff, "staff", phone, phone))
    )


def delete_blockers(L: Ledger) -> DataFrame:
    """For every district, unit, tariff and recipient: the child rows that block
    deleting it (units, payments, payments, disbursements)."""
    def blockers(parent: DataFrame, table: str, child: DataFrame, fk: str) -> DataFrame:
        counts = child.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("__n"))
        j = parent.select("id").join(counts, F.col("id") == F.col(fk), "left")
        n = F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")
        return j.select(F.lit(table).alias("table_name"), "id", n.alias("blockers"), (n > 0).alias("blocked"))

    return (
        blockers(L.district, "district", L.unit, "district_id")
        .unionByName(blockers(L.unit, "unit", L.payment, "unit_id"))
        .unionByName(blockers(L.tariff, "tariff", L.payment, "tariff_id"))
        .unionByName(blockers(L.recipient, "recipient", L.disbursement, "recipient_id"))
    )


# Entry-form length limits per column.
LIMITS = {"code": 10, "head": 100, "name": 100, "note": 100, "phone": 15}


def _too_long(df: DataFrame) -> Column:
    cond = F.lit(False)
    for c, n in LIMITS.items():
        if c in df.columns:
            cond = cond | (F.coalesce(F.length(c), F.lit(0)) > n)
    return cond


def _any_blank(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | (F.col(c).isNull() if c == "district_id" else is_blank(F.col(c)))
    return cond


def validate_rows(df: DataFrame, table: str) -> Column:
    """The first entry-form rule a row of ``table`` breaks, NULL when valid."""
    if table == "tariff":
        return (F.when(_any_blank(["name"]), "missing_field").when(F.col("price") < 0, "bad_price")
                .when(_too_long(df), "too_long"))
    if table == "unit":
        return F.when(_any_blank(["district_id", "code", "head"]), "missing_field").when(_too_long(df), "too_long")
    if table == "district":
        return F.when(_any_blank(["code", "head"]), "missing_field").when(_too_long(df), "too_long")
    if table == "recipient":
        cat = category_key(F.col("category"))
        return (F.when(_any_blank(["name"]), "missing_field")
                .when(~F.coalesce(cat.isin(CATEGORIES), F.lit(False)), "bad_category")
                .when(_too_long(df), "too_long"))
    if table == "staff":
        return (F.when(_any_blank(["name", "phone", "role"]), "missing_field")
                .when(~F.coalesce(F.col("role").isin(ROLES), F.lit(False)), "bad_role")
                .when(_too_long(df), "too_long"))
    raise ValueError(f"no entry-form rules for {table}")


DIMENSIONS = ["district", "unit", "tariff", "recipient", "staff"]


def validate_dimensions(L: Ledger) -> DataFrame:
    """Per row of the five dimension tables: the first failing entry-form rule."""
    out = None
    for t in DIMENSIONS:
        df = L[t]
        one = df.select(F.lit(t).alias("table_name"), "id", validate_rows(df, t).alias("reason"))
        out = one if out is None else out.unionByName(one)
    return out


def normalize_area_codes(L: Ledger) -> DataFrame:
    """Unit (RT) and district (RW) codes typed as bare numbers, as '<prefix> 07'."""
    def norm(df: DataFrame, table: str, prefix: str) -> DataFrame:
        n = area_code(F.col("code"), prefix)
        return df.select(F.lit(table).alias("table_name"), "id", "code", n.alias("normalized"),
                         (~n.eqNullSafe(F.col("code"))).alias("changed"))

    return norm(L.unit, "unit", "RT").unionByName(norm(L.district, "district", "RW"))


def normalize_phones(L: Ledger) -> DataFrame:
    """Staff phones as digits with a leading 0 or 62, flagged valid at 10–15 digits."""
    n = phone_digits(F.col("phone"))
    return L.staff.select(F.col("id").alias("staff_id"), "phone", n.alias("normalized"), phone_valid(n).alias("valid"))


def duplicate_recipients(L: Ledger) -> DataFrame:
    """People registered more than once as recipients of one unit, and what all their registrations received."""
    live = L.disbursement.where("status != 'cancelled'").groupBy(F.col("recipient_id").alias("id")).agg(
        *(F.sum(F.when(F.col("kind") == kind, F.col("amount"))).alias(kind) for kind in ("rice", "cash")), F.lit(1).alias("live")
    )
    named = L.recipient.select("id", "unit_id", person_key(F.col("name")).alias("person")).where("unit_id IS NOT NULL AND person IS NOT NULL")
    people = named.join(live, "id", "left").groupBy("unit_id", "person").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("registrations"),
        F.array_join(F.array_sort(F.collect_list("id")).cast("array<string>"), ",").alias("recipient_ids"), F.count("live").alias("served"),
        *(F.coalesce(F.sum(kind), F.lit(0)).cast("decimal(18,2)").alias(kind) for kind in ("rice", "cash")),
    )
    return people.where("registrations > 1").select("first_id", "unit_id", "registrations", "recipient_ids", "served", "rice", "cash")


def repeated_payers(L: Ledger) -> DataFrame:
    """People, told apart by name, lineage and parent, who are named on more than one payment.

    Rows are first reduced to one per person and payment, so a common name costs no task more than its share.
    """
    keys = ["k_name", "k_lineage", "k_parent"]
    parts = [person_key(F.col(c)).alias(k) for c, k in zip(("name", "lineage", "parent_name"), keys)]
    known = L.payer.select("id", "payment_id", "name", *parts).dropna(subset=keys)
    units = L.payment.select(F.col("id").alias("payment_id"), "unit_id")
    once = known.join(units, "payment_id").groupBy(*keys, "payment_id", "unit_id").agg(F.min(F.struct("id", "name")).alias("first"))
    people = once.groupBy(*keys).agg(
        F.min("first").alias("first"), F.count(F.lit(1)).alias("payments"), F.countDistinct("unit_id").alias("units"),
        F.min("payment_id").alias("first_payment_id"), F.max("payment_id").alias("last_payment_id"),
    )
    return people.where("payments > 1").select(
        F.col("first.id").alias("first_payer_id"), F.col("first.name").alias("name"), "payments", "units", "first_payment_id", "last_payment_id"
    )

"""Lists, look-ups and searches over the ledger.

Children (payers, donations) are aggregated per parent before any join, so a
payment's names never repeat per donation and its donations never repeat per
payer. Positions within a unit, a recipient or the whole table come from
:func:`zakatflow.functions.ordering.running`, which splits large groups across
tasks instead of sorting each group in one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import RICE_PRICE, payment_value, settlement_label
from ..functions.ordering import asc, desc, ranked, running, sort_columns, top_n
from ..functions.text import clean_param, contains_ci, name_parts, norm_lower
from ..ledger import Ledger
from .common import payer_names, scalar


def _newest_first() -> list[tuple[Column, bool]]:
    return [desc("created_at"), desc("id")]


def _check_range(start: dt.date | None, end: dt.date | None) -> None:
    if start is not None and end is not None and start > end:
        raise ValueError("start date is after end date")


def _as_date(d) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def lookup_by_key(L: Ledger) -> DataFrame:
    """For each distinct payment id named by a donation request: whether the
    payment exists and its unit, kind and change."""
    keys = L.donation_request.select("payment_id").filter(F.col("payment_id").isNotNull()).distinct()
    p = L.payment.select(F.col("id").alias("p_id"), "unit_id", "kind", "change_due")
    j = keys.join(p, keys["payment_id"] == p["p_id"], "left")
    return j.select("payment_id", F.col("p_id").isNotNull().alias("found"), "unit_id", "kind", "change_due")


def missing_keys(keys: DataFrame, table: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``keys`` whose ``key`` has no row in ``table``."""
    return keys.join(table.select(F.col("id").alias(key)), key, "left_anti")


def filter_payments(L: Ledger, text: str | None = None, start=None, end=None) -> DataFrame:
    """Payments whose joined payer names contain ``text`` (trimmed, any case) and
    whose created_at date lies in [start, end]; each condition optional."""
    start, end = _as_date(start), _as_date(end)
    _check_range(start, end)
    text = clean_param(text)
    p = L.payment
    if start is not None:
        p = p.filter(F.to_date("created_at") >= F.lit(start))
    if end is not None:
        p = p.filter(F.to_date("created_at") <= F.lit(end))
    names = payer_names(L.payer)
    j = p.join(names, p["id"] == names["payment_id"], "left")
    if text is not None:
        j = j.filter(contains_ci(F.col("payer_names"), text))
    return j.select(
        F.col("id").alias("payment_id"), "unit_id", "created_at", "payer_names", "headcount", "kind", "paid"
    )


def selection_totals(L: Ledger, text: str | None = None, start=None, end=None) -> DataFrame:
    """Per unit: count, headcount, cash due and change of the payments a roster
    search selects, over existing units."""
    sel = filter_payments(L, text, start, end).select("payment_id")
    p = L.payment.join(sel, L.payment["id"] == sel["payment_id"], "left_semi")
    p = p.join(L.unit.select(F.col("id").alias("unit_id")), "unit_id", "left_semi")
    return p.groupBy("unit_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.coalesce(F.sum("headcount"), F.lit(0)).cast("bigint").alias("headcount"),
        F.coalesce(F.sum("cash_due"), F.lit(0)).cast("decimal(18,2)").alias("cash_due"),
        F.coalesce(F.sum("change_due"), F.lit(0)).cast("decimal(18,2)").alias("change_due"),
    )


def filter_recipients(L: Ledger, text: str | None = None, category: str | None = None,
                      unit_id: int | None = None) -> DataFrame:
    """Recipients matching every given filter: name text, category, unit."""
    r = L.recipient
    text, category = clean_param(text), clean_param(category)
    if text is not None:
        r = r.filter(contains_ci(F.col("name"), text))
    if category is not None:
        r = r.filter(norm_lower(F.col("category")) == category.lower())
    if unit_id is not None:
        r = r.filter(F.col("unit_id") == F.lit(unit_id))
    return r.select(F.col("id").alias("recipient_id"), "name", "category", "unit_id")


def filter_staff(L: Ledger, text: str | None = None, role: str | None = None) -> DataFrame:
    """Staff whose name or phone contains ``text``, optionally of one role."""
    s = L.staff
    text, role = clean_param(text), clean_param(role)
    if text is not None:
        s = s.filter(contains_ci(F.col("name"), text) | contains_ci(F.col("phone"), text))
    if role is not None:
        s = s.filter(F.col("role") == role)
    return s.select(F.col("id").alias("staff_id"), "name", "phone", "role")


def _detail(L: Ledger) -> DataFrame:
    d = L.disbursement
    r = L.recipient.select(
        F.col("id").alias("r_id"), F.col("name").alias("recipient_name"), "category",
        F.col("unit_id").alias("r_unit_id"),
    )
    u = L.unit.select(F.col("id").alias("u_id"), F.col("code").alias("unit_code"))
    s = L.staff.select(F.col("id").alias("s_id"), F.col("name").alias("staff_name"))
    j = (
        d.join(r, d["recipient_id"] == r["r_id"], "left")
        .join(u, F.col("r_unit_id") == u["u_id"], "left")
        .join(s, d["staff_id"] == s["s_id"], "left")
    )
    return j.select(
        F.col("id").alias("disbursement_id"), "recipient_id", "recipient_name", "category", "unit_code",
        "staff_name", "kind", "amount", "status", "created_at", F.col("r_unit_id").alias("unit_id"),
    )


def disbursement_detail(L: Ledger) -> DataFrame:
    """Each disbursement with recipient name and category, the recipient's unit
    code and the staff member's name (NULL where that row does not exist)."""
    return _detail(L).drop("unit_id")


def period_bounds(period: str, as_of: dt.date | None, start=None, end=None):
    """(first day, last day) of a report period; None for an open end."""
    period = (period or "all").lower()
    if period == "all":
        return None, None
    if period == "custom":
        start, end = _as_date(start), _as_date(end)
        _check_range(start, end)
        return start, end
    if as_of is None:
        raise ValueError(f"period {period!r} needs as_of")
    as_of = _as_date(as_of)
    if period == "today":
        return as_of, as_of
    if period == "week":
        return as_of - dt.timedelta(days=as_of.weekday()), as_of
    if period == "month":
        return as_of.replace(day=1), as_of
    if period == "year":
        return as_of.replace(month=1, day=1), as_of
    raise ValueError(f"unknown period {period!r}")


def disbursement_selection(
    L: Ledger,
    text: str | None = None,
    status: str | None = None,
    kind: str | None = None,
    category: str | None = None,
    unit_id: int | None = None,
    period: str = "all",
    as_of=None,
    start=None,
    end=None,
) -> DataFrame:
    """Disbursement report rows matching all given filters, with recipient_id;
    cancelled rows stay unless ``status`` excludes them."""
    first, last = period_bounds(period, as_of, start, end)
    d = _detail(L)
    text = clean_param(text)
    if text is not None:
        d = d.filter(contains_ci(F.col("recipient_name"), text) | contains_ci(F.col("staff_name"), text))
    for col, val in (("status", status), ("kind", kind), ("category", category)):
        val = clean_param(val)
        if val is not None:
            d = d.filter(norm_lower(F.col(col)) == val.lower())
    if unit_id is not None:
        d = d.filter(F.col("unit_id") == F.lit(unit_id))
    if first is not None:
        d = d.filter(F.to_date("created_at") >= F.lit(first))
    if last is not None:
        d = d.filter(F.to_date("created_at") <= F.lit(last))
    return d.select(
        "disbursement_id", "created_at", "recipient_name", "category", "unit_id", "staff_name",
        "kind", "amount", "status", "recipient_id",
    )


def filter_disbursements(L: Ledger, **filters) -> DataFrame:
    """The disbursement report filtered by text (recipient or staff name),
    status, kind, category, the recipient's unit and a calendar period (all,
    today, week from Monday, month, year, or custom start/end), all together."""
    return disbursement_selection(L, **filters).drop("recipient_id")


def payment_detail(L: Ledger) -> DataFrame:
    """Each payment with unit code, recorder name and its payers in id order."""
    entries = L.payer.groupBy("payment_id").agg(
        F.array_sort(F.collect_list(F.struct("id", "name", "lineage", "parent_name"))).alias("payers")
    )
    p = L.payment
    u = L.unit.select(F.col("id").alias("u_id"), F.col("code").alias("unit_code"))
    s = L.staff.select(F.col("id").alias("s_id"), F.col("name").alias("staff_name"))
    j = (
        p.join(u, p["unit_id"] == u["u_id"], "left")
        .join(s, p["staff_id"] == s["s_id"], "left")
        .join(entries, p["id"] == entries["payment_id"], "left")
    )
    empty = F.array().cast("array<struct<id:bigint,name:string,lineage:string,parent_name:string>>")
    return j.select(
        F.col("id").alias("payment_id"), "unit_code", "staff_name", "headcount", "kind", "rice_kg",
        "cash_due", "paid", "change_due", F.coalesce("payers", empty).alias("payers"),
    )


def payment_roster(L: Ledger) -> DataFrame:
    """Per payment: recorder, payer names and count, latest donation id, and its
    position in its unit, newest first."""
    names = payer_names(L.payer)
    last_don = L.donation.groupBy("payment_id").agg(F.max("id").alias("last_donation_id"))
    s = L.staff.select(F.col("id").alias("s_id"), F.col("name").alias("staff_name"))
    p = L.payment.select("id", "unit_id", "created_at", "staff_id")
    j = (
        p.join(s, p["staff_id"] == s["s_id"], "left")
        .join(names, p["id"] == names["payment_id"], "left")
        .drop("payment_id")
        .join(last_don, p["id"] == last_don["payment_id"], "left")
    )
    j = j.select(
        "id", "unit_id", "created_at", "staff_name", "payer_names",
        F.coalesce("payer_count", F.lit(0)).cast("bigint").alias("payer_count"), "last_donation_id",
    )
    r = running(j, ["unit_id"], _newest_first(), rank="rank_in_unit")
    return r.select(
        F.col("id").alias("payment_id"), "unit_id", F.col("rank_in_unit").cast("int"), "created_at",
        "staff_name", "payer_names", "payer_count", "last_donation_id",
    )


def donation_ledger(L: Ledger) -> DataFrame:
    """Donations newest first with the payers, unit code and headcount of their payment."""
    names = payer_names(L.payer).select(F.col("payment_id").alias("n_pid"), "payer_names")
    p = L.payment.select(F.col("id").alias("p_id"), "unit_id", "headcount")
    u = L.unit.select(F.col("id").alias("u_id"), F.col("code").alias("unit_code"))
    d = L.donation.select("id", "payment_id", "amount", "origin", "created_at")
    j = (
        d.join(p, d["payment_id"] == p["p_id"], "left")
        .join(u, F.col("unit_id") == u["u_id"], "left")
        .join(names, d["payment_id"] == names["n_pid"], "left")
    )
    r = ranked(j, _newest_first(), rank="rank")
    return r.select(
        F.col("id").alias("donation_id"), "rank", "payment_id",
        F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"),
        "origin", "payer_names", "unit_code", "headcount",
    )


def recipient_directory(L: Ledger, order: str = "newest") -> DataFrame:
    """Recipients with their unit code, numbered newest first or by unit code
    (NULL first), name and id."""
    u = L.unit.select(F.col("id").alias("u_id"), F.col("code").alias("unit_code"))
    r = L.recipient.join(u, L.recipient["unit_id"] == u["u_id"], "left")
    if order == "newest":
        keys = _newest_first()
    elif order == "unit":
        keys = [asc("unit_code"), asc("name"), asc("id")]
    else:
        raise ValueError("order must be 'newest' or 'unit'")
    out = ranked(r.select("id", "name", "category", "unit_code", "created_at"), keys, rank="rank")
    return out.select(F.col("id").alias("recipient_id"), "rank", "name", "category", "unit_code")


def recipient_history(L: Ledger, recipient_ids: list[int] | None = None) -> DataFrame:
    """Disbursements of the chosen existing recipients (default all), every
    status, numbered per recipient newest first, with staff name."""
    r = L.recipient.select(F.col("id").alias("recipient_id"))
    if recipient_ids is not None:
        r = r.filter(F.col("recipient_id").isin(list(recipient_ids)))
    d = L.disbursement.join(r, "recipient_id", "left_semi")
    s = L.staff.select(F.col("id").alias("s_id"), F.col("name").alias("staff_name"))
    j = d.join(s, d["staff_id"] == s["s_id"], "left").select(
        "id", "recipient_id", "kind", "amount", "status", "staff_name", "created_at"
    )
    out = running(j, ["recipient_id"], _newest_first(), rank="rank")
    return out.select(
        F.col("id").alias("disbursement_id"), "recipient_id", "rank", "kind", "amount", "status",
        "staff_name", "created_at",
    )


def donation_candidates(L: Ledger, unit_id: int | None = None, text: str | None = None) -> DataFrame:
    """Payments with open change (> 0) and no donation at all."""
    p = L.payment.filter(F.col("change_due") > 0)
    if unit_id is not None:
        p = p.filter(F.col("unit_id") == F.lit(unit_id))
    p = p.join(L.donation.select(F.col("payment_id").alias("id")), "id", "left_anti")
    names = payer_names(L.payer)
    j = p.join(names, p["id"] == names["payment_id"], "left")
    text = clean_param(text)
    if text is not None:
        j = j.filter(contains_ci(F.col("payer_names"), text))
    return j.select(F.col("id").alias("payment_id"), "unit_id", "change_due", "payer_names")


def recent_payments(L: Ledger, n: int = 5, rice_price: int | float = RICE_PRICE) -> DataFrame:
    """The ``n`` newest payments with unit code, payer names, value and label."""
    head = top_n(L.payment, _newest_first(), n)
    chosen = L.payer.join(head.select(F.col("id").alias("payment_id")), "payment_id", "left_semi")
    names = payer_names(chosen)
    u = L.unit.select(F.col("id").alias("u_id"), F.col("code").alias("unit_code"))
    j = head.join(u, head["unit_id"] == u["u_id"], "left").join(
        names, head["id"] == names["payment_id"], "left"
    )
    value = payment_value(rice_price)
    return j.select(
        F.col("rank").cast("int"), F.col("id").alias("payment_id"), "created_at", "unit_code",
        "payer_names", value.alias("value"), settlement_label(value, F.col("paid")).alias("settlement"),
    )


# Pages up to this depth come from a bounded top-k; deeper pages number all rows.
TOP_K_PAGE_LIMIT = 10000


def page_disbursements(L: Ledger, page: int = 1, size: int = 20) -> DataFrame:
    """One page of disbursements, newest first, with total rows and page count."""
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    d = L.disbursement
    first, last = (page - 1) * size + 1, page * size
    if last <= TOP_K_PAGE_LIMIT:
        numbered = top_n(d, _newest_first(), last, rank="position")
    else:
        numbered = ranked(d, _newest_first(), rank="position")
    rows = numbered.filter(F.col("position").between(first, last))
    r = L.recipient.select(F.col("id").alias("r_id"), F.col("name").alias("recipient_name"))
    s = L.staff.select(F.col("id").alias("s_id"), F.col("name").alias("staff_name"))
    total = scalar(d, F.count(F.lit(1)))
    j = rows.join(r, rows["recipient_id"] == r["r_id"], "left").join(s, rows["staff_id"] == s["s_id"], "left")
    return j.select(
        F.col("position").cast("bigint"), F.col("id").alias("disbursement_id"), "recipient_name",
        "staff_name", "kind", "amount", "status", total.cast("bigint").alias("total"),
        F.ceil(total / F.lit(size)).cast("bigint").alias("pages"),
    )


def other_disbursements(L: Ledger, n: int = 3) -> DataFrame:
    """Per disbursement: ids of the ``n`` newest other disbursements of the same
    recipient, and how many others there are.

    Only the ``n + 1`` newest per recipient are kept (a per-task group limit runs
    before the shuffle), so a recipient with very many disbursements costs a
    bounded list, never a pairing of all its rows.
    """
    d = L.disbursement.select("id", "recipient_id", "created_at")
    w = Window.partitionBy("recipient_id").orderBy(*sort_columns(_newest_first()))
    newest = d.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= n + 1)
    lists = newest.groupBy("recipient_id").agg(
        F.reverse(F.array_sort(F.collect_list(F.struct("created_at", "id")))).alias("__top")
    )
    counts = d.groupBy("recipient_id").agg(F.count(F.lit(1)).alias("__cnt"))
    per = lists.join(counts, "recipient_id")
    j = d.join(per, d["recipient_id"].eqNullSafe(per["recipient_id"]), "left")
    others = F.slice(
        F.transform(F.filter(F.col("__top"), lambda s: s["id"] != F.col("id")), lambda s: s["id"]), 1, n
    )
    return j.select(
        F.col("id").alias("disbursement_id"),
        others.alias("others"),
        (F.col("__cnt") - 1).cast("bigint").alias("other_count"),
    )


def list_units(L: Ledger) -> DataFrame:
    """Units by code as text ignoring case, then id, with head and district code."""
    d = L.district.select(F.col("id").alias("d_id"), F.col("code").alias("district_code"))
    u = L.unit.join(d, L.unit["district_id"] == d["d_id"], "left").select("id", "code", "head", "district_code")
    out = ranked(u, [asc(F.lower(F.col("code"))), asc("id")], rank="rank")
    return out.select(F.col("id").alias("unit_id"), "rank", "code", "head", "district_code")


def list_districts(L: Ledger) -> DataFrame:
    """Districts by code as text ignoring case, then id."""
    out = ranked(L.district.select("id", "code", "head"), [asc(F.lower(F.col("code"))), asc("id")], rank="rank")
    return out.select(F.col("id").alias("district_id"), "rank", "code", "head")


def list_staff(L: Ledger) -> DataFrame:
    """Staff accounts, newest first."""
    out = ranked(L.staff, _newest_first(), rank="rank")
    return out.select(F.col("id").alias("staff_id"), "rank", "name", "phone", "role", "created_at", "updated_at")


def list_tariffs(L: Ledger, order: str = "name") -> DataFrame:
    """Tariffs with derived kind, numbered by name ignoring case then id, or by id."""
    t = L.tariff.select(
        "id", "name", "price", "kg", F.when(F.col("kg") > 0, "rice").otherwise("cash").alias("kind")
    )
    if order == "name":
        keys = [asc(F.lower(F.col("name"))), asc("id")]
    elif order == "id":
        keys = [asc("id")]
    else:
        raise ValueError("order must be 'name' or 'id'")
    out = ranked(t, keys, rank="rank")
    return out.select(F.col("id").alias("tariff_id"), "rank", "name", "price", "kg", "kind")


def payer_name_preview(L: Ledger, n: int = 4) -> DataFrame:
    """Per payment: the first ``n`` name parts of its joined payer names and how
    many more parts follow."""
    names = payer_names(L.payer)
    p = L.payment.select("id")
    j = p.join(names, p["id"] == names["payment_id"], "left")
    parts = F.when(
        F.col("payer_names").isNull() | (F.col("payer_names") == "-"), F.array().cast("array<string>")
    ).otherwise(name_parts(F.col("payer_names")))
    j = j.select(F.col("id").alias("payment_id"), parts.alias("__parts"))
    return j.select(
        "payment_id",
        F.slice("__parts", 1, n).alias("preview"),
        F.greatest(F.size("__parts") - F.lit(n), F.lit(0)).cast("int").alias("more"),
    )


def list_dimension(L: Ledger, table: str, order: str | None = None) -> DataFrame:
    """A dimension table as pick lists show it: units and districts by code as
    text ignoring case, tariffs by name (or id) with derived kind, staff and
    recipients newest first; ``rank`` from 1."""
    if table == "unit":
        return list_units(L)
    if table == "tariff":
        return list_tariffs(L, order or "name")
    df = L[table]
    if table == "district":
        keys = [asc(F.lower(F.col("code"))), asc("id")]
    elif table in ("staff", "recipient"):
        keys = _newest_first()
    else:
        raise ValueError(f"no pick list for {table}")
    return ranked(df, keys, rank="rank")

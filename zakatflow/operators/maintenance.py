"""Ledger maintenance: seeding standard tariffs, upgrading tables of an older
schema, deleting rows by the delete rules, and inserting or updating
dimension rows after validation and key checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import natural_key, phone_digits
from ..ledger import Ledger
from ..schemas import TABLES
from ..session import stored, together
from .common import dedupe_requests, scalar
from .quality import validate_rows

# The two standard tariffs seeded when missing: (name, price per person, kg per person, kind).
STANDARD_TARIFFS = [("Beras Standar", "45000.00", "2.50", "rice"), ("Uang Standar", "45000.00", "0.00", "cash")]


def _max_id(df: DataFrame) -> Column:
    return F.coalesce(scalar(df, F.max("id")), F.lit(0))


def _standards(spark: SparkSession) -> DataFrame:
    rows = [(i, n, p, k, kind) for i, (n, p, k, kind) in enumerate(STANDARD_TARIFFS)]
    schema = "pos int, name string, price string, kg string, kind string"
    return spark.createDataFrame(rows, schema).select(
        "pos", "name", F.col("price").cast("decimal(18,2)").alias("price"),
        F.col("kg").cast("decimal(18,2)").alias("kg"), "kind",
    )


def _standard_kind(name: Column) -> Column:
    """Which standard tariff a name stands for, ignoring case, accents and trailing spaces."""
    out = F.lit(None).cast("string")
    for n, _, _, kind in reversed(STANDARD_TARIFFS):
        out = F.when(natural_key(name) == F.collate(F.lit(n), "UNICODE_CI_AI"), F.lit(kind)).otherwise(out)
    return out


def backfill_tariffs(L: Ledger) -> tuple[DataFrame, Ledger]:
    """Add the standard tariffs that are missing, then give every payment
    without a tariff the lowest-id standard tariff of its kind. Amounts are
    not repriced. Returns (one row per payment filled, new ledger)."""
    spark = L.payment.sparkSession
    t = L.tariff
    present = t.select(_standard_kind(F.col("name")).alias("kind")).filter(F.col("kind").isNotNull()).distinct()
    missing = _standards(spark).join(present, "kind", "left_anti")
    # At most two rows: number them after the largest tariff id, rice first.
    added = missing.select(
        (_max_id(t) + F.dense_rank().over(Window.orderBy("pos"))).alias("id"),
        "name", "price", "kg", F.lit(None).cast("bigint").alias("created_by"),
        F.lit(None).cast("bigint").alias("updated_by"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    tariff = t.unionByName(added)
    chosen = tariff.select("id", _standard_kind(F.col("name")).alias("kind")).filter(F.col("kind").isNotNull()) \
        .groupBy("kind").agg(F.min("id").alias("std_id"))
    added_ids = added.select(F.col("id").alias("a_id"), F.lit(True).alias("tariff_added"))
    p = L.payment
    filled = p.filter(F.col("tariff_id").isNull()).select("id", "kind").join(F.broadcast(chosen), "kind", "left")
    filled = filled.join(F.broadcast(added_ids), F.col("std_id") == F.col("a_id"), "left")
    out = filled.select(
        F.col("id").alias("payment_id"), "kind", F.col("std_id").alias("tariff_id"),
        F.coalesce("tariff_added", F.lit(False)).alias("tariff_added"),
    )
    fill = out.select(F.col("payment_id").alias("f_id"), F.col("tariff_id").alias("f_tariff"))
    payment = p.join(fill, p["id"] == fill["f_id"], "left").select(
        *[F.coalesce(F.col("tariff_id"), F.col("f_tariff")).alias("tariff_id") if c == "tariff_id" else F.col(c)
          for c in p.columns]
    )
    return out, L.replace(tariff=tariff, payment=payment)


DEFAULT_DISTRICT_CODE = "RW 01"
DEFAULT_DISTRICT_HEAD = "-"


def upgrade_legacy_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Bring tables of an older schema to the current one.

    Adds district 'RW 01' (next free id) unless a district code equals it
    ignoring case and trailing spaces, sets ``district_id`` to that district on
    units that lack the column, and adds ``payment.tariff_id`` and
    ``disbursement.proof_path`` as NULL where missing. Existing columns keep
    their values, so upgrading twice changes nothing. Returns (units with
    their district, upgraded tables).
    """
    out = dict(tables)
    district = tables.get("district")
    if district is None:
        district = spark.createDataFrame([], TABLES["district"])
    key = F.upper(F.rtrim(F.col("code")))
    has_default = district.filter(key == DEFAULT_DISTRICT_CODE).select(F.min("id").alias("d")).scalar()
    new_id = _max_id(district) + 1
    add = spark.range(1).select(
        new_id.alias("id"), F.lit(DEFAULT_DISTRICT_CODE).alias("code"), F.lit(DEFAULT_DISTRICT_HEAD).alias("head"),
        F.lit(None).cast("string").alias("note"), F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    ).filter(has_default.isNull())
    out["district"] = district.unionByName(add)
    default_id = F.coalesce(has_default, new_id)
    unit = tables["unit"]
    if "district_id" not in unit.columns:
        unit = unit.withColumn("district_id", default_id.cast("bigint"))
    out["unit"] = unit.select(*[c.name for c in TABLES["unit"].fields])
    for name, col, dtype in (("payment", "tariff_id", "bigint"), ("disbursement", "proof_path", "string")):
        if name in tables:
            df = tables[name]
            if col not in df.columns:
                df = df.withColumn(col, F.lit(None).cast(dtype))
            out[name] = df.select(*[c.name for c in TABLES[name].fields])
    return out["unit"].select(F.col("id").alias("unit_id"), "code", "district_id"), out


# Parent table → (child table, reference column) whose reference a delete clears.
SET_NULL = {
    "unit": [("recipient", "unit_id")],
    "staff": [("tariff", "created_by"), ("tariff", "updated_by")],
    "tariff": [("payment", "tariff_id")],
}
DELETABLE = ["district", "unit", "staff", "tariff", "recipient", "payment"]


NEVER = 1 << 62  # removal time of a row no request removes


def _removal_times(L: Ledger, r: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Outcome of every delete request, and for every table the ``seq`` at
    which each removed row goes (directly or by cascade), as if the requests
    ran one at a time in ``seq`` order.

    Deletes only remove rows, so a request is blocked exactly when some child
    of its row is removed later than the request (or never), and the first
    request of a row that is present and not blocked removes it; later ones
    find nothing. Children are resolved before parents: staff, then payments
    and disbursements, then units, tariffs and recipients, then districts.
    """
    gone: dict[str, DataFrame] = {}
    outcomes = []

    def decide(table: str, blockers: list[tuple[str, str]]) -> None:
        rt = r.filter(F.col("table_name") == table).select("seq", "table_name", "id", "staff_id")
        ids = L[table].select(F.col("id").alias("__id")).distinct()
        rt = rt.join(ids, rt["id"] == ids["__id"], "left")
        # Latest removal time among the row's children (NEVER when one stays).
        latest = None
        for child, col in blockers:
            times = L[child].select("id", F.col(col).alias("__parent")).filter(F.col("__parent").isNotNull())
            if child in gone:
                times = times.join(gone[child], "id", "left")
            else:
                times = times.withColumn("__t", F.lit(None).cast("bigint"))
            times = times.select("__parent", F.coalesce("__t", F.lit(NEVER)).alias("__t"))
            latest = times if latest is None else latest.unionByName(times)
        if latest is not None:
            latest = latest.groupBy("__parent").agg(F.max("__t").alias("__child_gone"))
            rt = rt.join(latest, rt["id"] == latest["__parent"], "left")
        else:
            rt = rt.withColumn("__child_gone", F.lit(None).cast("bigint"))
        earlier = gone.get(table)
        if earlier is not None:
            rt = rt.join(earlier.select(F.col("id").alias("__eid"), F.col("__t").alias("__earlier")),
                         rt["id"] == F.col("__eid"), "left")
        else:
            rt = rt.withColumn("__earlier", F.lit(None).cast("bigint"))
        present = F.col("__id").isNotNull() & (F.col("__earlier").isNull() | (F.col("__earlier") > F.col("seq")))
        blocked = F.coalesce(F.col("__child_gone") > F.col("seq"), F.lit(False))
        self_delete = (F.lit(table) == "staff") & F.col("id").eqNullSafe(F.col("staff_id"))
        can = present & ~blocked & ~self_delete
        first = rt.filter(can).groupBy(F.col("id").alias("__fid")).agg(F.min("seq").alias("__first"))
        rt = rt.join(first, rt["id"] == F.col("__fid"), "left")
        outcome = (
            F.when(~present | (F.col("__first").isNotNull() & (F.col("seq") > F.col("__first"))), "not_found")
            .when(blocked, "blocked").when(self_delete, "self_delete").otherwise("deleted")
        )
        outcomes.append(rt.select("seq", "table_name", "id", outcome.alias("outcome")))
        direct = first.select(F.col("__fid").alias("id"), F.col("__first").alias("__t"))
        times = direct if earlier is None else earlier.unionByName(direct).groupBy("id").agg(F.min("__t").alias("__t"))
        # Stored, as the tables decided next and every table of the new ledger read them.
        gone[table] = stored(times, "removal_times")

    def cascade(parent: str, child: str, col: str) -> None:
        via = L[child].select("id", F.col(col).alias("__p")).join(
            gone[parent].select(F.col("id").alias("__p"), "__t"), "__p"
        ).select("id", "__t")
        gone[child] = via if child not in gone else gone[child].unionByName(via).groupBy("id").agg(
            F.min("__t").alias("__t"))

    decide("staff", [])
    cascade("staff", "payment", "staff_id")
    cascade("staff", "disbursement", "staff_id")
    decide("payment", [])
    cascade("payment", "donation", "payment_id")
    cascade("payment", "payer", "payment_id")
    decide("unit", [("payment", "unit_id")])
    decide("tariff", [("payment", "tariff_id")])
    decide("recipient", [("disbursement", "recipient_id")])
    decide("district", [("unit", "district_id")])
    out = outcomes[0]
    for o in outcomes[1:]:
        out = out.unionByName(o)
    other = r.filter(~F.col("table_name").isin(DELETABLE)).select(
        "seq", "table_name", "id", F.lit("not_found").alias("outcome"))
    return out.unionByName(other), gone


def delete_rows(L: Ledger, requests: DataFrame) -> tuple[DataFrame, Ledger]:
    """Delete requested rows (seq, table_name, id, staff_id of the actor).

    Outcome per request: not_found (no such row, or an earlier request or
    cascade removed it), blocked (children the application keeps: a
    district's units, a unit's or tariff's payments, a recipient's
    disbursements), self_delete (staff deleting their own account), else
    deleted. Deleting staff removes their payments (with payers and
    donations) and disbursements and clears tariff authorship; deleting a
    unit clears its recipients' unit. The result equals handling the
    requests one at a time in ``seq`` order.
    """
    outcomes, gone = _removal_times(L, dedupe_requests(requests))
    tables = {}
    for t in L.names:
        df = L[t]
        if t in gone:
            df = df.join(gone[t].select("id"), "id", "left_anti")
        for parent, rules in SET_NULL.items():
            for child, col in rules:
                if child == t and parent in gone:
                    flag = gone[parent].select(F.col("id").alias("__nulled"))
                    df = df.join(flag, df[col] == flag["__nulled"], "left").withColumn(
                        col, F.when(F.col("__nulled").isNotNull(), F.lit(None)).otherwise(F.col(col))
                    ).drop("__nulled")
        tables[t] = df
    return outcomes, Ledger(tables)


UPSERT_COLUMNS = {
    "district": ["code", "head", "note"],
    "unit": ["district_id", "code", "head", "note"],
    "recipient": ["unit_id", "name", "category"],
    "tariff": ["name", "price", "kg"],
    "staff": ["name", "phone", "role"],
}


def _refuse_held_keys(existing: DataFrame, r: DataFrame) -> DataFrame:
    """Requests ``r`` with ``key_conflict`` as the reason where another id holds the
    key ``__k`` when the request's turn comes.

    A decision depends on earlier decisions only. All valid requests count as granted
    at first; each round decides them anew by the grants of the round before, until
    nothing changes. The rounds needed are those of the longest chain of requests that
    turn on each other, not the number of requests.
    """
    asked = stored(r.filter(F.col("reason").isNull()).select("seq", "target_id", "__k", F.lit(True).alias("ok")), "held_keys")
    later = Window.partitionBy("target_id").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("__k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    while True:
        # A granted key is held until the next grant to the same id.
        until = F.coalesce(F.min(F.when(F.col("ok"), F.col("seq"))).over(later), F.lit(NEVER))
        held = asked.withColumn("until", until)
        taken = F.last(F.when(F.col("ok"), F.struct("until", F.col("target_id").alias("id"))), ignorenulls=True).over(earlier)
        # Stored keys are held until the first grant to their id. Of several holders, the last two to let go matter.
        first = asked.filter("ok").groupBy(F.col("target_id").alias("id")).agg(F.min("seq").alias("until"))
        holders = existing.join(first, "id", "left").select("__k", F.struct(F.coalesce("until", F.lit(NEVER)).alias("until"), "id").alias("h"))
        last = holders.groupBy("__k").agg(F.max("h").alias("h1"))
        second = holders.join(last, "__k").filter(F.col("h") != F.col("h1")).groupBy("__k").agg(F.max("h").alias("h2"))
        found = held.withColumn("h0", taken).join(last, "__k", "left").join(second, "__k", "left")
        by_other = [F.coalesce((F.col(h)["id"] != F.col("target_id")) & (F.col(h)["until"] > F.col("seq")), F.lit(False)) for h in ("h0", "h1", "h2")]
        decided = found.select("seq", "target_id", "__k", (~(by_other[0] | by_other[1] | by_other[2])).alias("ok"), F.col("ok").alias("was"))
        decided = stored(decided, "held_keys")
        asked = decided.drop("was")
        if decided.filter("ok != was").isEmpty():
            break
    refused = asked.filter("NOT ok").select(F.col("seq").alias("__refused"))
    r = r.join(refused, r["seq"] == refused["__refused"], "left")
    return r.withColumn("reason", F.when(F.col("__refused").isNotNull(), "key_conflict").otherwise(F.col("reason")))


def upsert_dimension(L: Ledger, table: str, rows: DataFrame) -> tuple[DataFrame, Ledger]:
    """Insert (NULL id) or update dimension rows after the entry-form rules and
    natural-key checks. ``rows`` carries seq, requested_at, staff_id, id and
    the table's columns. Outcome: unknown_id, the failed form rule,
    key_conflict (another id holds the key when the request's turn comes in
    ``seq`` order), else inserted or updated. Updates keep created_at; tariffs
    record their author."""
    cols = UPSERT_COLUMNS[table]
    r = dedupe_requests(rows)
    existing = L[table]
    known = existing.select(F.col("id").alias("__known"), F.col("created_at").alias("__created"),
                            *([F.col("created_by").alias("__by")] if table == "tariff" else []))
    r = r.join(known, r["id"] == known["__known"], "left")
    reason = F.when(F.col("id").isNotNull() & F.col("__known").isNull(), "unknown_id").otherwise(validate_rows(r, table))
    r = r.withColumn("reason", reason).withColumn("target_id", F.coalesce(F.col("id"), _max_id(existing) + F.col("seq")))
    if table in ("unit", "district", "staff"):
        key = phone_digits if table == "staff" else natural_key
        kcol = "phone" if table == "staff" else "code"
        r = _refuse_held_keys(existing.select("id", key(F.col(kcol)).alias("__k")), r.withColumn("__k", key(F.col(kcol))))
    ok = F.col("reason").isNull()
    outcome = F.when(~ok, F.col("reason")).when(F.col("id").isNull(), "inserted").otherwise("updated")
    r = r.withColumn("outcome", outcome)
    last = r.filter(ok).groupBy(F.col("target_id").alias("__t")).agg(F.max("seq").alias("__last"))
    final = r.join(last, (r["target_id"] == last["__t"]) & (r["seq"] == last["__last"]), "left_semi")
    extra = {}
    if table == "tariff":
        extra = {"created_by": F.coalesce(F.col("__by"), F.col("staff_id")), "updated_by": F.col("staff_id")}
    new_rows = final.select(
        F.col("target_id").alias("id"), *cols, *[v.alias(k) for k, v in extra.items()],
        F.coalesce(F.col("__created"), F.col("requested_at")).alias("created_at"),
        F.col("requested_at").alias("updated_at"),
    ).select(*[f.name for f in TABLES[table].fields])
    kept = existing.join(final.select(F.col("target_id").alias("id")), "id", "left_anti")
    outcomes = r.select("seq", F.lit(table).alias("table_name"), F.col("target_id").alias("id"), "outcome")
    return outcomes, L.replace(**{table: kept.unionByName(new_rows)})


def upsert_dimensions(L: Ledger, requests: DataFrame) -> tuple[DataFrame, Ledger]:
    """Apply the save requests among ``requests`` to all dimension tables.

    No table's saves depend on another's, so the tables are decided at the same time:
    the rounds of each are short jobs that leave most of a cluster idle.
    """
    saves = requests.filter(F.col("action") == "save")

    def save(table: str) -> tuple[DataFrame, Ledger]:
        rows = saves.filter(F.col("table_name") == table)
        return upsert_dimension(L, table, rows.select("seq", "requested_at", "staff_id", "id", *UPSERT_COLUMNS[table]))

    done = dict(zip(UPSERT_COLUMNS, together(save, UPSERT_COLUMNS, len(UPSERT_COLUMNS))))
    outcomes = reduce(DataFrame.unionByName, [found for found, _ in done.values()])
    return outcomes, L.replace(**{table: after[table] for table, (_, after) in done.items()})

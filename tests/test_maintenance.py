"""Dimension upserts, legacy upgrades and tariff backfill on rows built here
(names, codes and phones are made up for the test)."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from zakatflow.ledger import Ledger
from zakatflow.operators.intake import payment_intake
from zakatflow.operators.maintenance import backfill_tariffs, delete_rows, upgrade_legacy_tables, upsert_dimension
from zakatflow.schemas import LEDGER_TABLES, TABLES
from zakatflow.sources.tables import load_ledger

T0 = dt.datetime(2025, 3, 1)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name])


def base(spark):
    return Ledger({
        "district": frame(spark, "district", [(1, "RW 01", "Ketua", None, T0, T0)]),
        "unit": frame(spark, "unit", [(1, 1, "RT 01", "Ketua A", None, T0, T0), (2, 1, "RT 02", "Ketua B", None, T0, T0)]),
        "staff": frame(spark, "staff", [(1, "Admin", "080000000001", "admin", T0, T0)]),
        "tariff": frame(spark, "tariff", [(1, "Beras Biasa", D("45000"), D("2.5"), 1, 1, T0, T0)]),
    })


def upsert_rows(spark, rows):
    schema = "seq bigint, requested_at timestamp_ntz, staff_id bigint, id bigint, district_id bigint, " \
             "code string, head string, note string"
    return spark.createDataFrame(rows, schema)


def test_upsert_units(spark):
    L = base(spark)
    t = T0 + dt.timedelta(days=1)
    rows = [
        (1, t, 1, None, 1, "rt 01 ", "Ketua C", None),   # same code as unit 1 ignoring case and spaces
        (2, t, 1, None, 1, "RT 03", "Ketua D", None),    # new
        (3, t, 1, None, 1, "RT 03", "Ketua E", None),    # same key as the row before in this batch
        (4, t, 1, 2, 1, "RT 02A", "Ketua B", "baru"),    # update
        (5, t, 1, 9, 1, "RT 09", "Ketua F", None),       # unknown id
        (6, t, 1, None, None, "RT 07", "Ketua G", None),  # no district
    ]
    out, after = upsert_dimension(L, "unit", upsert_rows(spark, rows))
    got = {r["seq"]: r["outcome"] for r in out.collect()}
    assert got == {1: "key_conflict", 2: "inserted", 3: "key_conflict", 4: "updated", 5: "unknown_id",
                   6: "missing_field"}
    units = {r["id"]: r for r in after.unit.collect()}
    assert units[2]["code"] == "RT 02A" and units[2]["created_at"] == T0 and units[2]["updated_at"] == t
    assert len(units) == 3


def test_keys_count_as_held_at_the_time_of_the_request(spark):
    t = T0 + dt.timedelta(days=1)
    save = lambda seq, id, code: (seq, t, 1, id, 1, code, "Ketua", None)
    cases = [
        ([save(1, 1, "RT 01"), save(2, 1, "RT 01")], ["updated", "updated"]),           # the same row twice
        ([save(1, 2, "RT 01"), save(2, 1, "RT 01")], ["key_conflict", "updated"]),      # a refused request takes nothing
        ([save(1, 1, "RT 05"), save(2, None, "RT 01")], ["updated", "inserted"]),       # a key given up is free
        ([save(1, None, "RT 01"), save(2, 1, "RT 05"), save(3, 2, "RT 01"), save(4, 1, "RT 02"), save(5, None, "RT 01")],
         ["key_conflict", "updated", "updated", "updated", "key_conflict"]),
    ]
    for rows, want in cases:
        out, _ = upsert_dimension(base(spark), "unit", upsert_rows(spark, rows))
        assert [r["outcome"] for r in out.orderBy("seq").collect()] == want


def test_refusals_pass_along_a_long_chain(spark):
    """Unit n asks for the code of unit n - 1, which only the first request could have set free."""
    n, t = 16, T0 + dt.timedelta(days=1)
    units = frame(spark, "unit", [(i, 1, f"RT {i:02d}", "Ketua", None, T0, T0) for i in range(n + 1)])
    rows = [(i, t, 1, i, 1, f"RT {i - 1:02d}", "Ketua", None) for i in range(1, n + 1)]
    out, after = upsert_dimension(base(spark).replace(unit=units), "unit", upsert_rows(spark, rows))
    assert [r["outcome"] for r in out.orderBy("seq").collect()] == ["key_conflict"] * n
    assert sorted(map(tuple, after.unit.collect())) == sorted(map(tuple, units.collect()))


def test_upsert_tariff_keeps_its_author(spark):
    L = base(spark)
    t = T0 + dt.timedelta(days=2)
    rows = spark.createDataFrame(
        [(1, t, 7, 1, "Beras Biasa", D("47000"), D("2.5")), (2, t, 7, None, "Uang", D("-1"), D("0"))],
        "seq bigint, requested_at timestamp_ntz, staff_id bigint, id bigint, name string, price decimal(18,2), "
        "kg decimal(18,2)",
    )
    out, after = upsert_dimension(L, "tariff", rows)
    assert {r["seq"]: r["outcome"] for r in out.collect()} == {1: "updated", 2: "bad_price"}
    t1 = after.tariff.filter("id = 1").first()
    assert (t1["price"], t1["created_by"], t1["updated_by"]) == (D("47000.00"), 1, 7)


def test_upgrade_is_idempotent(spark):
    L = base(spark)
    legacy = {"unit": L.unit.drop("district_id")}
    units, tables = upgrade_legacy_tables(spark, legacy)
    assert {r["district_id"] for r in units.collect()} == {1}
    assert tables["district"].count() == 1
    again, tables2 = upgrade_legacy_tables(spark, tables)
    assert tables2["district"].count() == 1
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, units.collect()))
    # A current ledger already has 'RW 01' (here in lower case with a trailing space): nothing is added.
    d = frame(spark, "district", [(5, "rw 01 ", "Ketua", None, T0, T0)])
    _, tables3 = upgrade_legacy_tables(spark, {"district": d, "unit": L.unit.drop("district_id")})
    assert tables3["district"].count() == 1
    assert {r["district_id"] for r in tables3["unit"].collect()} == {5}


def test_backfill_adds_standard_tariffs_once(spark):
    L = base(spark)
    pay = spark.createDataFrame(
        [(1, 1, None, 2, "cash", None, None, D("80000"), D("80000"), D("0"), None, 1, T0, T0),
         (2, 1, None, 2, "rice", None, D("5"), None, D("90000"), D("0"), None, 1, T0, T0)],
        TABLES["payment"],
    )
    L = L.replace(payment=pay)
    out, after = backfill_tariffs(L)
    got = {r["payment_id"]: (r["tariff_id"], r["tariff_added"]) for r in out.collect()}
    assert got == {1: (3, True), 2: (2, True)}
    names = {r["id"]: r["name"] for r in after.tariff.collect()}
    assert names[2] == "Beras Standar" and names[3] == "Uang Standar"
    again, _ = backfill_tariffs(after)
    assert again.count() == 0
    assert after.payment.filter(F.col("tariff_id").isNull()).count() == 0


def test_payers_are_numbered_on_without_gaps(spark, sf001):
    """Also where request numbers are times in milliseconds, and after payers that the ledger doesn't hold yet."""
    L = load_ledger(spark, sf001, ["payment_submission", "tariff", "unit", "staff", "payment", "payer", "donation"])
    last = L.payer.agg(F.max("id")).first()[0] + 100
    late = L.payment_submission.withColumn("seq", F.col("seq") + 1_700_000_000_000)
    low, high, n, ids = payment_intake(L, late, last).new_payers.agg(F.min("id"), F.max("id"), F.count("*"), F.countDistinct("id")).first()
    assert (low, high, ids) == (last + 1, last + n, n) and n > 0


def test_removal_times_are_decided_once(spark, sf001):
    """The recipients left are read by the ids that go, not by deciding anew on the disbursements that hold them."""
    L = load_ledger(spark, sf001, [*LEDGER_TABLES, "dimension_request"])
    asked = L.dimension_request.filter("action = 'delete'").select("seq", "table_name", "id", "staff_id")
    _, after = delete_rows(L, asked)
    read = after.recipient.inputFiles()
    assert any("recipient.parquet" in f for f in read) and not any("disbursement.parquet" in f for f in read)

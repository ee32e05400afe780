"""Indonesian display formats."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from zakatflow.functions.display import first_capital, kilograms, long_date, padded_id, rupiah, short_date


def test_display_formats(spark):
    df = spark.createDataFrame(
        [(Decimal("1234567.50"), Decimal("12.45"), dt.datetime(2025, 3, 28, 10, 0), 42, "pending")],
        "money decimal(18,2), kg decimal(18,2), at timestamp_ntz, id bigint, status string",
    )
    r = df.select(
        rupiah(F.col("money")).alias("r"), rupiah(F.col("money"), "floor").alias("rf"), kilograms(F.col("kg")).alias("k"),
        short_date(F.col("at")).alias("s"), long_date(F.col("at")).alias("l"), padded_id(F.col("id")).alias("p"),
        first_capital(F.col("status")).alias("c"),
    ).first()
    assert r["r"] == "Rp 1.234.568" and r["rf"] == "Rp 1.234.567"
    assert r["k"] == "12,5 kg"
    assert r["s"] == "28/3/2025" and r["l"] == "Jumat, 28 Maret 2025"
    assert r["p"] == "#000042" and r["c"] == "Pending"


def test_normalising_twice_equals_once(spark):
    import random

    from zakatflow.functions.text import area_code, phone_digits

    rnd = random.Random(11)
    alphabet = "0123456789 +-()rtRT/:\t ١٢x"
    values = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 14))) for _ in range(400)]
    values += ["7", "007", "123", "rt 7", "", " 62 800 ", "0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select("v", area_code(F.col("v"), "RT").alias("a"), phone_digits(F.col("v")).alias("p"))
    twice = once.select("a", "p", area_code(F.col("a"), "RT").alias("a2"), phone_digits(F.col("p")).alias("p2"))
    assert twice.filter("a != a2 OR p != p2").count() == 0

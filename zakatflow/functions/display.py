"""Indonesian display formats for reports: rupiah, kilograms, dates, labels, ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indonesian month names, January to December.
MONTHS = ["Januari", "Februari", "Maret", "April", "Mei", "Juni", "Juli", "Agustus", "September", "Oktober",
          "November", "Desember"]
# Indonesian day names, Sunday to Saturday.
DAYS = ["Minggu", "Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu"]


def local_number(c: Column, decimals: int = 0) -> Column:
    """A number with '.' grouping thousands and ',' before decimals: 1.234.567,5."""
    return F.translate(F.format_number(c, decimals), ",.", ".,")


def rupiah(c: Column, mode: str = "round") -> Column:
    """'Rp 1.234.567', the amount rounded (half up) or floored to whole rupiah."""
    whole = F.floor(c) if mode == "floor" else F.round(c, 0)
    return F.when(c.isNotNull(), F.concat(F.lit("Rp "), local_number(whole, 0)))


def kilograms(c: Column) -> Column:
    """'12,5 kg': one decimal, Indonesian separators."""
    return F.when(c.isNotNull(), F.concat(local_number(F.round(c, 1), 1), F.lit(" kg")))


def short_date(c: Column) -> Column:
    """'28/3/2025'."""
    return F.date_format(c, "d/M/yyyy")


def long_date(c: Column) -> Column:
    """'Jumat, 28 Maret 2025'."""
    month = F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(c))
    day = F.element_at(F.array(*[F.lit(d) for d in DAYS]), F.dayofweek(c))
    return F.when(c.isNotNull(), F.concat(day, F.lit(", "), F.dayofmonth(c).cast("string"), F.lit(" "), month,
                                          F.lit(" "), F.year(c).cast("string")))


def first_capital(c: Column) -> Column:
    """First letter upper-cased, the rest unchanged: 'pending' → 'Pending'."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def padded_id(c: Column, width: int = 6) -> Column:
    """'#000042'; longer ids keep all their digits."""
    return F.format_string(f"#%0{width}d", c)


def label_or(c: Column, fallback: str = "-") -> Column:
    """The text, or a fallback label when NULL or empty."""
    return F.when(c.isNull() | (c == ""), F.lit(fallback)).otherwise(c)

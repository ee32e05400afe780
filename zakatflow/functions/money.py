"""Money and quantity expressions: valuing payments, parsing typed-in amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY

# Report price of one kilogram of rice, in rupiah. Intake prices rice by the
# tariff instead; reports value collected rice at this flat rate.
RICE_PRICE = 12000


def zero() -> Column:
    """0 as ``decimal(18,2)``."""
    return F.lit(0).cast(MONEY)


def money(c: Column) -> Column:
    """Cast to ``decimal(18,2)``."""
    return c.cast(MONEY)


def payment_value(rice_price: int | float = RICE_PRICE, prefix: str = "") -> Column:
    """Value of a payment: ``cash_due`` for cash, else ``rice_kg × rice_price``.

    NULL when the input it needs is NULL.
    """
    p = prefix
    return money(
        F.when(F.col(f"{p}kind") == "cash", F.col(f"{p}cash_due")).otherwise(
            F.col(f"{p}rice_kg") * F.lit(rice_price).cast("decimal(18,2)")
        )
    )


def settled_flag(value: Column, paid: Column) -> Column:
    """True when paid covers value, false when it does not, NULL when either is NULL."""
    return paid >= value


def settlement_label(value: Column, paid: Column) -> Column:
    """'settled' when ``paid >= value``; 'unsettled' otherwise, NULL inputs included."""
    return F.when(paid >= value, F.lit("settled")).otherwise(F.lit("unsettled"))


def surplus(value: Column, paid: Column) -> Column:
    """``paid - value`` when positive, else 0 (NULL inputs give 0)."""
    return money(F.when(paid > value, paid - value).otherwise(F.lit(0)))


def sum0(c: Column) -> Column:
    """Sum with 0 for no rows (or only NULLs), as ``decimal(18,2)``."""
    return money(F.coalesce(F.sum(c), F.lit(0)))


def sum_when(cond: Column, c: Column) -> Column:
    """Sum of ``c`` over rows meeting ``cond``; 0 when none."""
    return sum0(F.when(cond, c))


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false); 0 when none."""
    return F.count(F.when(cond, F.lit(1)))


def rupiah_digits(text: Column) -> Column:
    """Integer of the digits of a typed rupiah text: "Rp 150.000" gives 150000.

    Everything but ASCII digits is dropped, so signs and decimal commas are lost;
    no digits gives 0, NULL stays NULL.
    """
    digits = F.regexp_replace(text, "[^0-9]", "")
    return money(
        F.when(text.isNull(), F.lit(None))
        .when(digits == "", F.lit(0))
        .otherwise(digits.try_cast(MONEY))
    )


PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def plain_decimal(text: Column) -> Column:
    """Parse a plain decimal with '.' as the point; NULL when unparsable.

    Exponents, thousands separators and decimal commas are rejected.
    """
    return F.when(text.rlike(PLAIN_DECIMAL), F.regexp_replace(text, r"^\s+|\s+$", "").try_cast(MONEY))

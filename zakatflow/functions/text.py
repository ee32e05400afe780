"""Text cleansing and normalisation expressions for names, codes, phones and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import CATEGORIES, CATEGORY_ALIASES

# White space as browsers trim it: ASCII spaces and controls plus the Unicode
# space characters (no-break space, en/em spaces, ideographic space, BOM).
WS = r"[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def is_blank(c: Column) -> Column:
    """True when NULL or only white space."""
    return c.isNull() | (trim_ws(c) == "")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, NULL when blank."""
    t = trim_ws(c)
    return F.when(t != "", t)


def person_key(c: Column) -> Column:
    """Key for names of people: case, accents and the amount of white space don't count; NULL when blank."""
    t = F.trim(F.regexp_replace(c, r"(?U)\s+", " "))
    return F.collate(F.when(t != "", t), "UNICODE_CI_AI")


def norm_lower(c: Column) -> Column:
    """Trimmed and lower-cased."""
    return F.lower(trim_ws(c))


def category_key(c: Column) -> Column:
    """Recipient category as forms mean it: trimmed, lower-cased, aliases resolved,
    '' for anything outside the known categories (NULL stays NULL)."""
    v = norm_lower(c)
    for alias, target in CATEGORY_ALIASES.items():
        v = F.when(v == alias, F.lit(target)).otherwise(v)
    return F.when(v.isin(CATEGORIES), v).when(v.isNotNull(), F.lit(""))


def category_order(cat: Column) -> Column:
    """Position of a normalised category: 0 for '', 1..8 for the known values."""
    return F.coalesce(F.array_position(F.array(*[F.lit(x) for x in CATEGORIES]), cat), F.lit(0)).cast("int")


def case_insensitive(c: Column) -> Column:
    """Sort key for 'compared ignoring case'."""
    return F.lower(c)


def natural_key(c: Column) -> Column:
    """Key for codes compared ignoring case, accents and trailing spaces."""
    return F.collate(F.rtrim(c), "UNICODE_CI_AI")


def phone_digits(c: Column) -> Column:
    """Normalised phone: ASCII digits only, a leading 0 added unless empty or
    already starting with 0 or 62."""
    d = F.regexp_replace(c, "[^0-9]", "")
    return F.when(
        (d == "") | d.startswith("0") | d.startswith("62"), d
    ).otherwise(F.concat(F.lit("0"), d))


def phone_valid(normalized: Column) -> Column:
    """A normalised phone is valid with 10 to 15 digits."""
    return F.length(normalized).between(10, 15)


def area_code(c: Column, prefix: str) -> Column:
    """'7' or '007' become '<prefix> 07'; longer numbers keep their digits; any
    code that is not all ASCII digits after trimming stays as it is."""
    t = F.trim(c)
    stripped = F.regexp_replace(t, "^0+", "")
    number = F.when(F.length(stripped) < 2, F.lpad(stripped, 2, "0")).otherwise(stripped)
    return F.when(t.rlike("^[0-9]+$"), F.concat(F.lit(prefix + " "), number)).otherwise(c)


TRUNCATE_AT = 30000
TRUNCATED_SUFFIX = "... (truncated)"


def sanitize_text(c: Column) -> Column:
    """Export-safe text: NULL becomes '', ASCII control characters other than tab,
    LF and CR are removed, and text past 30,000 characters is cut with a marker."""
    t = F.regexp_replace(F.coalesce(c, F.lit("")), r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]", "")
    return F.when(
        F.length(t) > TRUNCATE_AT, F.concat(F.substring(t, 1, TRUNCATE_AT), F.lit(TRUNCATED_SUFFIX))
    ).otherwise(t)


def contains_ci(haystack: Column, needle: str) -> Column:
    """Case-insensitive substring test of a Python-side parameter."""
    return F.lower(haystack).contains(needle.lower())


def clean_param(text: str | None) -> str | None:
    """A text filter parameter, trimmed; None when empty."""
    if text is None:
        return None
    t = text.strip()
    return t or None


def name_parts(names: Column) -> Column:
    """Split a joined name text on commas and line breaks into trimmed, non-blank parts."""
    parts = F.split(names, "[,\r\n]")
    trimmed = F.transform(parts, lambda p: trim_ws(p))
    return F.filter(trimmed, lambda p: p != "")

"""Text cleaners: trimming, case, codes and null tokens.

All functions take and return a ``Column`` and compile to built-in
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "no value" in the extracts, in any case. "na" is one too, also
# with one space, dot, slash or dash inside; an empty string and "n.a." are not.
NULL_TOKENS = [
    "nan", "null", "none", "nil", "missing", "unknown",
    "err", "error", "errors", "fail", "failed", "invalid",
]


def text_lower(c: Column) -> Column:
    """Trim spaces and lower-case."""
    return F.lower(F.trim(c))


def text_title(c: Column) -> Column:
    """Trim, then capitalise each space-separated word and lower-case the rest."""
    return F.initcap(F.trim(c))


def null_tokens(c: Column) -> Column:
    """Trim; a value that is wholly a null token becomes NULL."""
    trimmed = F.trim(c)
    word = F.lower(F.regexp_replace(trimmed, r"^\s+|\s+$", ""))
    return F.when(~(word.isin(*NULL_TOKENS) | word.rlike(r"^n[\s./-]?a$")), trimmed)


def postal_code(c: Column) -> Column:
    """First run of digits; no digits gives '' and NULL stays NULL."""
    return F.regexp_extract(c, r"(\d+)", 1)


def region_text(c: Column) -> Column:
    """Trim, lower-case and delete every 'be-' (a country prefix on provinces)."""
    return F.replace(text_lower(c), F.lit("be-"), F.lit(""))


def customer_code(c: Column) -> Column:
    """Trim; every '000' becomes 'T-D00', so 'CUS0001' gives 'CUST-D001'."""
    return F.replace(F.trim(c), F.lit("000"), F.lit("T-D00"))


def product_sku(c: Column) -> Column:
    """Trim; every 'SKU' becomes 'SKU-' (case-sensitive, applied once to raw text)."""
    return F.replace(F.trim(c), F.lit("SKU"), F.lit("SKU-"))


def supplier_code(c: Column) -> Column:
    """Trim; every 'SUP' becomes 'SUP-' (case-sensitive, applied once to raw text)."""
    return F.replace(F.trim(c), F.lit("SUP"), F.lit("SUP-"))


def supplier_email(c: Column) -> Column:
    """Trim, lower-case, and write ' at ' as '@'. No format check."""
    return F.replace(text_lower(c), F.lit(" at "), F.lit("@"))


def location_type(c: Column) -> Column:
    """Trim, lower-case; each run of non-letters between two letters becomes one space."""
    return F.regexp_replace(
        text_lower(c), r"(?<=[a-zA-Z])[^a-zA-Z]+(?=[a-zA-Z])", " "
    )


def label_code(c: Column, width: int = 3) -> Column:
    """First ``width`` characters in upper case (codes of label dimensions)."""
    return F.upper(F.substring(c, 1, width))


def location_code(cleaned_type: Column, cleaned_city: Column) -> Column:
    """'WH' for regional warehouses, else 'LOC', then '-' and the city's first
    3 characters in upper case. A NULL city leaves only the prefix."""
    prefix = F.when(cleaned_type == F.lit("regional warehouse"), F.lit("WH")).otherwise(
        F.lit("LOC")
    )
    return F.concat_ws("-", prefix, label_code(cleaned_city))


def group_code(group: Column, group_id: Column) -> Column:
    """First 3 characters of the group in upper case, '-', and the id.

    A NULL group leaves the id alone."""
    return F.concat_ws("-", label_code(group), group_id.cast("string"))

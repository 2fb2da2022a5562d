"""Column -> Column functions used by the cleaning rules and the star schema."""

from stockmart.functions.dates import (
    month_start,
    date_key,
    parse_date,
    parse_timestamp,
)
from stockmart.functions.numbers import (
    parse_decimal,
    parse_flag,
    parse_boolean,
    parse_id,
    parse_integer,
    number_words,
)
from stockmart.functions.text import (
    product_sku,
    supplier_code,
    customer_code,
    group_code,
    label_code,
    location_code,
    location_type,
    null_tokens,
    postal_code,
    region_text,
    supplier_email,
    text_lower,
    text_title,
)

__all__ = [
    "customer_code",
    "date_key",
    "group_code",
    "label_code",
    "location_code",
    "location_type",
    "month_start",
    "null_tokens",
    "number_words",
    "parse_boolean",
    "parse_date",
    "parse_decimal",
    "parse_flag",
    "parse_id",
    "parse_integer",
    "parse_timestamp",
    "postal_code",
    "product_sku",
    "supplier_code",
    "region_text",
    "supplier_email",
    "text_lower",
    "text_title",
]

"""Scalar column functions built from Spark's built-in expressions."""

from landfall.functions.dates import (
    date_key_to_date,
    date_text_parts,
    date_text_to_key,
    sas_days_to_date,
    sas_days_to_text,
    stay_days,
)
from landfall.functions.values import (
    empty_to_null,
    int_or_sentinel,
    remove_apostrophes,
    replace_placeholders,
    strip_whitespace,
    utf8_length,
)

__all__ = [
    "date_key_to_date",
    "date_text_parts",
    "date_text_to_key",
    "empty_to_null",
    "int_or_sentinel",
    "remove_apostrophes",
    "replace_placeholders",
    "sas_days_to_date",
    "sas_days_to_text",
    "stay_days",
    "strip_whitespace",
    "utf8_length",
]

"""Scalar value cleaning: sentinel casts, whitespace, apostrophes, placeholders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace Python's str.strip() removes at the ends of a line: spaces, tabs,
# line breaks, vertical tab, form feed and carriage return.
_EDGE_WHITESPACE = r"^[\s\x0B]+|[\s\x0B]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_or_sentinel(value: Column | str, sentinel: int) -> Column:
    """Truncate a number toward zero to a 32-bit int; null, NaN and overflow give the sentinel.

    `try_cast` returns null instead of raising on NaN or out-of-range values,
    which a plain cast would do under ANSI mode.
    """
    return F.coalesce(_col(value).try_cast("int"), F.lit(sentinel))


def strip_whitespace(text: Column | str) -> Column:
    """Remove surrounding white space, tabs and carriage returns included."""
    return F.regexp_replace(_col(text), _EDGE_WHITESPACE, "")


def remove_apostrophes(text: Column | str) -> Column:
    """Delete every apostrophe."""
    return F.translate(_col(text), "'", "")


def replace_placeholders(text: Column | str, placeholders: Iterable[str], default: str = "unknown") -> Column:
    """Replace null and any of the placeholder strings by `default`; keep other text."""
    c = _col(text)
    tokens = list(placeholders)
    return F.when(c.isNull() | c.isin(tokens), F.lit(default)).otherwise(c)


def empty_to_null(text: Column | str) -> Column:
    """Turn an empty string into null."""
    c = _col(text)
    return F.when(c != "", c)


def utf8_length(text: Column | str) -> Column:
    """Length of the text in UTF-8 bytes."""
    return F.octet_length(_col(text))

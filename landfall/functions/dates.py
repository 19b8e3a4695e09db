"""Date conversions between SAS day numbers, yyyyMMdd text and integer keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation instead of calling back into Python per row.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.model import MISSING_DATE_TEXT

SAS_EPOCH = datetime.date(1960, 1, 1)

# Day numbers whose date has a four-digit year; others have no yyyyMMdd text.
_FIRST_DAY = (datetime.date(1, 1, 1) - SAS_EPOCH).days
_LAST_DAY = (datetime.date(9999, 12, 31) - SAS_EPOCH).days


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sas_days_to_text(days: Column | str) -> Column:
    """SAS day number (days since 1960-01-01, an int) to yyyyMMdd text.

    The missing-value sentinel -1 gives '19000101' rather than 1959-12-31, so a
    missing date stays recognisable. A null, or a day number whose date falls
    outside years 1 to 9999, also gives '19000101': it has no yyyyMMdd form.
    """
    d = _col(days)
    as_text = F.date_format(F.date_add(F.lit(SAS_EPOCH), d), "yyyyMMdd")
    in_calendar = d.between(_FIRST_DAY, _LAST_DAY) & (d != -1)
    return F.when(in_calendar, as_text).otherwise(F.lit(MISSING_DATE_TEXT))


def sas_days_to_date(days: Column | str) -> Column:
    """SAS day number (any numeric type) to a DATE; null when not a whole day in range."""
    d = _col(days).try_cast("int")
    return F.when(d.between(_FIRST_DAY, _LAST_DAY), F.date_add(F.lit(SAS_EPOCH), d))


def date_text_to_key(text: Column | str) -> Column:
    """yyyyMMdd text to its integer key, e.g. '20160401' -> 20160401."""
    return _col(text).cast("int")


def date_text_parts(text: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and day integers from characters 1-4, 5-6 and 7-8 of yyyyMMdd text."""
    t = _col(text)
    return (
        F.substring(t, 1, 4).cast("int"),
        F.substring(t, 5, 2).cast("int"),
        F.substring(t, 7, 2).cast("int"),
    )


def date_key_to_date(key: Column | str) -> Column:
    """Integer yyyyMMdd key to a DATE (null when the key is not a real day)."""
    return F.try_to_date(F.lpad(_col(key).cast("string"), 8, "0"), "yyyyMMdd")


def stay_days(arrival_key: Column | str, departure_key: Column | str) -> Column:
    """Whole days from the arrival to the departure, both given as yyyyMMdd keys."""
    return F.datediff(date_key_to_date(departure_key), date_key_to_date(arrival_key))

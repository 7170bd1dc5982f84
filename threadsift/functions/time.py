"""UTC calendar dates of epoch seconds, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Epoch seconds of the first moment of year 1 and the last of year 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def utc_date(seconds: Column) -> Column:
    """The date as ``YYYY-MM-DD``; null for null and outside years 1 to 9999."""
    held = F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(held / 86400).cast("int")).cast("string")


def utc_month(seconds: Column) -> Column:
    """The month as ``YYYY-MM``; null as for ``utc_date``."""
    return F.substring(utc_date(seconds), 1, 7)

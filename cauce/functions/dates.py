"""Text to date conversion over a list of accepted layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts accepted for activity session dates, tried in this order.
ACTIVITY_DATE_FORMATS = ("yyyy-M-d", "d-M-yyyy", "yyyy/M/d", "d/M/yyyy")
# The game catalogue also accepts month-first dates after the four above.
CATALOG_DATE_FORMATS = ACTIVITY_DATE_FORMATS + ("M/d/yyyy",)


def parse_date(col: Column | str, formats=ACTIVITY_DATE_FORMATS) -> Column:
    """The first layout that matches the whole text wins; otherwise null.

    ``try_to_date`` returns null for text that does not match or names an
    impossible day, so junk and nulls flow through as null dates.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))

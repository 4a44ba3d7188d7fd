"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_SPACE_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_UTC_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c) -> Column:
    """Parse text as a strict ``yyyy-MM-dd`` calendar date; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_event_ts(c) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ssZ`` (UTC) as a wall-clock
    ``timestamp_ntz``; other layouts and impossible times are null."""
    c = _col(c)
    # The cast alone would also take shorter and longer layouts.
    return F.when(c.rlike(_SPACE_TS) | c.rlike(_ISO_UTC_TS), c.try_cast("timestamp_ntz"))


def date_key(c) -> Column:
    """Integer ``YYYYMMDD`` key of a date; null for a null date."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_of_key(c) -> Column:
    """Date of an integer ``YYYYMMDD`` key; null when it is not a real date."""
    c = _col(c)
    text = F.when(c.between(0, 99999999), F.lpad(c.cast("string"), 8, "0"))
    return F.try_to_date(text, "yyyyMMdd")


def month_of_key(c) -> Column:
    """First day of the month of an integer ``YYYYMMDD`` key."""
    c = _col(c)
    return F.make_date(F.floor(c / 10000).cast("int"), (F.floor(c / 100) % 100).cast("int"), F.lit(1))

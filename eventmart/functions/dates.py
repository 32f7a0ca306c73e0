"""Date conversions between epoch values, local calendar days and shard suffixes.

Functions ending in ``_sql`` return Spark SQL expression text (so a whole
projection can be handed to Spark in one call); the others return Columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.functions.sql import ident, lit

_UNITS = {"us": "timestamp_micros", "ms": "timestamp_millis", "s": "timestamp_seconds"}


def local_date_sql(epoch: str, zone: str = "+07:00", unit: str = "us") -> str:
    """Calendar day of an epoch value in ``zone`` (an offset such as ``+07:00`` or an IANA name).

    The instant is read as a wall clock in the session zone and then moved to
    ``zone``, so the answer does not depend on ``spark.sql.session.timeZone``.
    """
    return f"to_date(convert_timezone({lit(zone)}, {_UNITS[unit]}({epoch})))"


def local_date(epoch: Column | str, zone: str = "+07:00", unit: str = "us") -> Column:
    """Column form of :func:`local_date_sql` for a column name or Column."""
    if isinstance(epoch, str):
        return F.expr(local_date_sql(ident(epoch), zone, unit))
    return F.to_date(F.convert_timezone(None, F.lit(zone), getattr(F, _UNITS[unit])(epoch)))


def local_date_in_zone(epoch: Column | str, zone: Column, unit: str = "us") -> Column:
    """As :func:`local_date`, with the zone taken from a column (one zone per row)."""
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.to_date(F.convert_timezone(None, zone, getattr(F, _UNITS[unit])(e)))


def parse_day_sql(text: str) -> str:
    """``yyyyMMdd`` text to a date; NULL unless it is eight digits naming a real day."""
    return f"CASE WHEN {text} RLIKE '^[0-9]{{8}}$' THEN try_to_date({text}, 'yyyyMMdd') END"


def parse_day(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike("^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def is_bad_day(text: Column | str) -> Column:
    """True for non-NULL text that :func:`parse_day` cannot read (empty text included)."""
    t = F.col(text) if isinstance(text, str) else text
    return t.isNotNull() & parse_day(t).isNull()


def day_suffix(day: dt.date, days_back: int = 0) -> str:
    """The shard suffix ``yyyyMMdd`` of ``day`` minus ``days_back`` days."""
    return (day - dt.timedelta(days=days_back)).strftime("%Y%m%d")

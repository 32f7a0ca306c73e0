"""Event identity hash used by the keyed load profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.functions.sql import ident


def surrogate_key_sql(user: str = "user_pseudo_id", ts: str = "event_timestamp", name: str = "event_name") -> str:
    """Lowercase hex MD5 of user, decimal timestamp and name, joined with no separator.

    A NULL user or name hashes as the text ``'null'``; a NULL timestamp gives a NULL
    key. The formula is kept exactly, collisions included, so that keys stay
    compatible with tables already loaded under it.
    """
    return f"md5(concat(coalesce({ident(user)}, 'null'), CAST({ident(ts)} AS STRING), coalesce({ident(name)}, 'null')))"


def surrogate_key(user: str = "user_pseudo_id", ts: str = "event_timestamp", name: str = "event_name") -> Column:
    return F.expr(surrogate_key_sql(user, ts, name))

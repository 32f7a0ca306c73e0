"""Reading key/value bags (``event_params``, ``user_properties``) without exploding them.

A bag is an array of ``struct<key, value struct<slots...>>``. Keys may repeat and
come in no fixed order, so a bag is not a map: a field is the greatest non-NULL
value of one slot over the entries with a given key. Everything here works
inside the row with Spark's array functions, so no shuffle or row identity is
needed and repeats in the source are never blended.

The greatest value of a key is read without lambda functions (which Spark
evaluates outside generated code): the bag's ``(key, slot)`` pairs are sorted
in descending order once per bag and slot, which puts each key's greatest
non-NULL value first among its entries, and each field is then one
``array_position`` lookup into that sorted array. The sort expression is the
same text in every field of a projection, so Spark evaluates it once per row.

The ``_sql`` builders return Spark SQL expression text; converters passed as
``before``/``after`` are functions from expression text to expression text.
The Column forms wrap the same text with ``F.expr``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.functions.sql import ident, lit

SqlFn = Callable[[str], str]

_SLOTS = ("string_value", "int_value", "float_value", "double_value")


def values_for_sql(bag: str, key: str, slot: str) -> str:
    """Array of ``slot`` values of the entries whose key equals ``key`` exactly (case-sensitive)."""
    return f"transform(filter({ident(bag)}, e -> e.key = {lit(key)}), e -> e.value.{slot})"


def values_like_sql(bag: str, pattern: str, slot: str) -> str:
    """Array of ``slot`` values of entries whose key matches SQL LIKE ``pattern`` (``_`` is any one character)."""
    return f"transform(filter({ident(bag)}, e -> e.key LIKE {lit(pattern)}), e -> e.value.{slot})"


def pairs_desc_sql(bag: str, slot: str) -> str:
    """The bag's ``struct<key, slot>`` pairs sorted descending by key, then by value.

    Within one key the non-NULL values come first, greatest first, so the first
    pair with a key holds its greatest non-NULL value (or NULL when it has none).
    """
    b = ident(bag)
    return f"sort_array(arrays_zip({b}.key, {b}.value.{slot}), false)"


def bag_max_sql(bag: str, key: str, slot: str, before: SqlFn | None = None, after: SqlFn | None = None) -> str:
    """Greatest non-NULL ``slot`` value for ``key``; NULL when the key is absent.

    ``before`` converts each value before the maximum is taken (so ``'9'``, ``'10'``
    compare as numbers); ``after`` converts the maximum (so they compare as text).
    """
    if before is not None:
        out = f"array_max(transform({values_for_sql(bag, key, slot)}, v -> {before('v')}))"
    else:
        pairs = pairs_desc_sql(bag, slot)
        # array_position is 1-based and 0 when absent; get() is 0-based and NULL out of range.
        out = f"get(({pairs}).{slot}, CAST(array_position(({pairs}).key, {lit(key)}) AS INT) - 1)"
    return after(out) if after is not None else out


def bag_min_sql(bag: str, key: str, slot: str) -> str:
    return f"array_min({values_for_sql(bag, key, slot)})"


def bag_max_like_sql(bag: str, pattern: str, slot: str) -> str:
    """Greatest non-NULL ``slot`` value over every key matching ``pattern``; the source key is lost."""
    return f"array_max({values_like_sql(bag, pattern, slot)})"


def concat_keys_sql(bag: str, keys: Sequence[str], sep: str = "|") -> str:
    """Join the per-key maxima of ``keys`` (string slot) in the given order, skipping NULLs; ``''`` if none."""
    parts = ", ".join(bag_max_sql(bag, k, "string_value") for k in keys)
    return f"concat_ws({lit(sep)}, {parts})"


def concat_like_sql(bag: str, pattern: str, sep: str = "|") -> str:
    """Join every non-NULL string value of keys matching ``pattern``, ordered by key text.

    Repeats are kept, keys sort as text (``_1``, ``_10``, ``_2``), and the result is
    NULL when there is nothing to join.
    """
    b = ident(bag)
    pairs = (
        f"filter(arrays_zip({b}.key, {b}.value.string_value), "
        f"e -> e.key LIKE {lit(pattern)} AND e.string_value IS NOT NULL)"
    )
    values = f"(sort_array({pairs})).string_value"
    return f"CASE WHEN size({values}) > 0 THEN array_join({values}, {lit(sep)}) END"


def has_key_like_sql(bag: str, pattern: str) -> str:
    """True when some entry's key matches the LIKE ``pattern``; False for an empty or NULL bag."""
    return f"coalesce(exists({ident(bag)}, e -> e.key LIKE {lit(pattern)}), false)"


def flatten_entries_sql(bag: str) -> str:
    """Bag entries as flat ``(key, string_value, int_value, float_value, double_value)`` structs; ``[]`` for NULL.

    Zipping the bag's key and slot arrays keeps entry order and names each field
    after its slot, without a per-entry lambda.
    """
    b = ident(bag)
    slots = ", ".join(f"{b}.value.{s}" for s in _SLOTS)
    empty = "CAST(array() AS array<struct<key:string,string_value:string,int_value:bigint,float_value:double,double_value:double>>)"
    return f"coalesce(arrays_zip({b}.key, {slots}), {empty})"


def values_for(bag: str, key: str, slot: str) -> Column:
    return F.expr(values_for_sql(bag, key, slot))


def values_like(bag: str, pattern: str, slot: str) -> Column:
    return F.expr(values_like_sql(bag, pattern, slot))


def bag_max(bag: str, key: str, slot: str, before: SqlFn | None = None, after: SqlFn | None = None) -> Column:
    return F.expr(bag_max_sql(bag, key, slot, before, after))


def bag_max_like(bag: str, pattern: str, slot: str) -> Column:
    return F.expr(bag_max_like_sql(bag, pattern, slot))


def concat_keys(bag: str, keys: Sequence[str], sep: str = "|") -> Column:
    return F.expr(concat_keys_sql(bag, keys, sep))


def concat_like(bag: str, pattern: str, sep: str = "|") -> Column:
    return F.expr(concat_like_sql(bag, pattern, sep))


def has_key_like(bag: str, pattern: str) -> Column:
    return F.expr(has_key_like_sql(bag, pattern))


def flatten_entries(bag: str) -> Column:
    return F.expr(flatten_entries_sql(bag))

"""Column-level building blocks.

Everything compiles to Spark's own expressions (no Python UDFs), so it runs in
the JVM. Builders ending in ``_sql`` return Spark SQL expression text, which
lets a profile hand its whole wide projection to Spark in a single call; the
other functions return Columns built from the same text.
"""

from eventmart.functions.arms import FOUR_WAY_ARMS, TWO_WAY_ARMS, recode_arm, recode_arm_sql
from eventmart.functions.bags import (
    bag_max,
    bag_max_like,
    bag_max_like_sql,
    bag_max_sql,
    bag_min_sql,
    concat_keys,
    concat_keys_sql,
    concat_like,
    concat_like_sql,
    flatten_entries,
    flatten_entries_sql,
    has_key_like,
    has_key_like_sql,
    values_for,
    values_for_sql,
    values_like,
    values_like_sql,
)
from eventmart.functions.dates import (
    day_suffix,
    is_bad_day,
    local_date,
    local_date_in_zone,
    local_date_sql,
    parse_day,
    parse_day_sql,
)
from eventmart.functions.keys import surrogate_key, surrogate_key_sql
from eventmart.functions.numbers import round_int, round_int_sql, safe_int, safe_int_sql

__all__ = [
    "FOUR_WAY_ARMS",
    "TWO_WAY_ARMS",
    "bag_max",
    "bag_max_like",
    "bag_max_like_sql",
    "bag_max_sql",
    "bag_min_sql",
    "concat_keys",
    "concat_keys_sql",
    "concat_like",
    "concat_like_sql",
    "day_suffix",
    "flatten_entries",
    "flatten_entries_sql",
    "has_key_like",
    "has_key_like_sql",
    "is_bad_day",
    "local_date",
    "local_date_in_zone",
    "local_date_sql",
    "parse_day",
    "parse_day_sql",
    "recode_arm",
    "recode_arm_sql",
    "round_int",
    "round_int_sql",
    "safe_int",
    "safe_int_sql",
    "surrogate_key",
    "surrogate_key_sql",
    "values_for",
    "values_for_sql",
    "values_like",
    "values_like_sql",
]

"""Safe numeric conversions: bad input gives NULL instead of failing the run.

Each takes the converted value once, so an expensive argument (a bag lookup)
is evaluated a single time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_int_sql(x: str) -> str:
    """Text to bigint when, trimmed of spaces, it is optionally signed digits within 64 bits."""
    return f"try_cast(regexp_extract(trim({x}), '^[+-]?[0-9]+$', 0) AS BIGINT)"


def round_int_sql(x: str) -> str:
    """Round half away from zero to a bigint; NaN, infinities and out-of-range values give NULL.

    ``try_cast`` already rejects NaN, infinities and overflow except a rounded value of
    exactly 2^63, which it would saturate; ``nullif`` removes that one.
    """
    return f"try_cast(nullif(round({x}), 9.223372036854775807E18) AS BIGINT)"


def safe_int(x: Column) -> Column:
    return F.regexp_extract(F.trim(x), r"^[+-]?[0-9]+$", 0).try_cast("long")


def round_int(x: Column) -> Column:
    return F.nullif(F.round(x), F.lit(9.223372036854775807e18)).try_cast("long")

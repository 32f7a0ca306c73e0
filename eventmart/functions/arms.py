"""Recoding of raw experiment values into arm labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.functions.sql import lit

# Raw experiment values (compared lowercased, untrimmed) and the arm each maps to.
FOUR_WAY_ARMS: Mapping[str, Sequence[str]] = {"B": ("1", "true", "t"), "A": ("0", "false", "f"), "C": ("2",), "D": ("3",)}
TWO_WAY_ARMS: Mapping[str, Sequence[str]] = {"B": ("1", "true", "t"), "A": ("0", "false", "f")}


def _case(v: str, arms: Mapping[str, Sequence[str]]) -> str:
    whens = " ".join(
        f"WHEN lower({v}) IN ({', '.join(lit(x) for x in values)}) THEN {lit(label)}" for label, values in arms.items()
    )
    return f"CASE {whens} ELSE {v} END"


def recode_arm_sql(raw: str, arms: Mapping[str, Sequence[str]]) -> str:
    """Label ``raw`` by the first arm whose values hold its lowercase form, else keep it as is.

    The value is bound once through a one-element array, so an expensive ``raw``
    expression is evaluated a single time.
    """
    return f"element_at(transform(array({raw}), v -> {_case('v', arms)}), 1)"


def recode_arm(raw: Column, arms: Mapping[str, Sequence[str]]) -> Column:
    low = F.lower(raw)
    out = None
    for label, values in arms.items():
        cond = low.isin(*values)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(raw) if out is not None else raw

"""Flatten raw events into one wide row per event, by a profile's column rules."""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventmart.functions.sql import ident
from eventmart.plans.profiles import Profile
from eventmart.schema import RAW_EVENTS


def field_exprs(profile: Profile) -> list[str]:
    """The profile's flatten columns as ``<expression> AS <name>`` SQL text, in output order."""
    return [f"{b()} AS {ident(n)}" for n, b in profile.flatten]


def event_fields(raw: DataFrame, profile: Profile, keep: tuple[str, ...] = ()) -> DataFrame:
    """Derive the profile's flatten columns, in order, for every raw row (plus raw columns ``keep``).

    Row-local only: no window, filter or deduplication, so repeated rows stay
    repeated. The whole projection is handed to Spark as one list of SQL
    expressions, one pass over each row.
    """
    return raw.selectExpr(*field_exprs(profile), *[ident(k) for k in keep])


_SCHEMAS: dict[tuple[str, str], str] = {}
_LOCK = threading.Lock()


def _schema_json(spark: SparkSession, profile: Profile, part: str) -> str:
    """The derived schema as JSON, computed once per process (analysis of the wide projection is not free)."""
    key = (profile.name, part)
    with _LOCK:
        if key not in _SCHEMAS:
            flat = event_fields(spark.createDataFrame([], RAW_EVENTS), profile)
            if part == "base":
                flat = flat.select(*[flat[src].alias(name) for name, src in profile.base])
            _SCHEMAS[key] = flat.schema.json()
        return _SCHEMAS[key]


def flatten_schema(spark: SparkSession, profile: Profile) -> T.StructType:
    """The flatten table schema of ``profile``, derived from the column rules themselves."""
    return T.StructType.fromJson(json.loads(_schema_json(spark, profile, "flatten")))


def base_schema(spark: SparkSession, profile: Profile) -> T.StructType:
    return T.StructType.fromJson(json.loads(_schema_json(spark, profile, "base")))

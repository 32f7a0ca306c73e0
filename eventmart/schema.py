"""Declared schemas for the raw export, the catalogue tables and the loaded tables.

Raw shards are always read with these schemas rather than inferred ones, so a
shard that lacks a field, or a folder holding a single malformed file, cannot
change the shape of a load.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", S),
        T.StructField("int_value", L),
        T.StructField("float_value", D),
        T.StructField("double_value", D),
    ]
)
PROPERTY_VALUE = T.StructType(PARAM_VALUE.fields + [T.StructField("set_timestamp_micros", L)])

EVENT_PARAMS = T.ArrayType(T.StructType([T.StructField("key", S), T.StructField("value", PARAM_VALUE)]))
USER_PROPERTIES = T.ArrayType(T.StructType([T.StructField("key", S), T.StructField("value", PROPERTY_VALUE)]))

DEVICE = _strings(
    "category",
    "mobile_brand_name",
    "mobile_model_name",
    "mobile_marketing_name",
    "operating_system",
    "operating_system_version",
    "advertising_id",
    "language",
    "is_limited_ad_tracking",
)
GEO = _strings("continent", "sub_continent", "country", "region", "city")
APP_INFO = _strings("id", "version", "install_source", "firebase_app_id")
TRAFFIC_SOURCE = _strings("name", "medium", "source")

RAW_EVENTS = T.StructType(
    [
        T.StructField("event_date", S),
        T.StructField("event_timestamp", L),
        T.StructField("event_name", S),
        T.StructField("event_params", EVENT_PARAMS),
        T.StructField("event_previous_timestamp", L),
        T.StructField("event_value_in_usd", D),
        T.StructField("user_id", S),
        T.StructField("user_pseudo_id", S),
        T.StructField("user_properties", USER_PROPERTIES),
        T.StructField("user_first_touch_timestamp", L),
        T.StructField("device", DEVICE),
        T.StructField("geo", GEO),
        T.StructField("app_info", APP_INFO),
        T.StructField("traffic_source", TRAFFIC_SOURCE),
        T.StructField("stream_id", S),
        T.StructField("platform", S),
        T.StructField("shard_suffix", S),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

APP_STREAMS = T.StructType(
    [
        T.StructField("stream_id", S),
        T.StructField("property_id", S),
        T.StructField("app_package", S),
        T.StructField("app_title", S),
        T.StructField("platform", S),
        T.StructField("load_profile", S),
        T.StructField("reporting_zone", S),
        T.StructField("added_on", T.DateType()),
    ]
)

RUN_SCHEDULE = T.StructType(
    [
        T.StructField("run_id", L),
        T.StructField("property_id", S),
        T.StructField("command", S),
        T.StructField("as_of", T.DateType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("full_refresh", T.BooleanType()),
    ]
)

# One entry of the flattened parameter copy kept on every flatten row.
PARAM_ENTRY = T.StructType(
    [
        T.StructField("key", S),
        T.StructField("string_value", S),
        T.StructField("int_value", L),
        T.StructField("float_value", D),
        T.StructField("double_value", D),
    ]
)
PARAM_ENTRIES = T.ArrayType(PARAM_ENTRY)

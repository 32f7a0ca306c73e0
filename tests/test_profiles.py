"""The two load profiles: output columns, and every rule on which they deliberately differ."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from eventmart.plans.flatten import base_schema, event_fields, flatten_schema
from eventmart.plans.profiles import DAILY, KEYED
from rawrows import param, prop, raw_frame

KEYED_COLUMNS = (
    "surrogate_key event_date event_timestamp event_name user_pseudo_id platform app_version mobile_marketing_name "
    "mobile_model_name operating_system_version language country city continent current_level first_open_date campaign "
    "adset firebase_exp ga_session_id ga_session_number level start_type play_index play_duration lose_by action_sequence "
    "result_by ad_format ad_network ad_platform ad_source ad_duration value currency event_value_in_usd placement "
    "current_screen feature_placement feature_name feature_duration button_name button_placement ad_type ad_unit_name "
    "reason resource_type engagement_time_msec resource_amount event_params_json"
).split()
DAILY_COLUMNS = (
    "event_date event_timestamp event_name user_pseudo_id platform app_version mobile_marketing_name mobile_model_name "
    "operating_system_version advertising_id language country city continent current_level first_open_date campaign adset "
    "firebase_exp ga_session_id ga_session_number level start_type play_index play_duration lose_by action_sequence "
    "result_by ad_format ad_network ad_platform ad_duration value currency event_value_in_usd placement current_screen "
    "feature_placement feature_name feature_duration button_name button_placement ad_type ad_unit_name reason "
    "resource_type engagement_time_msec resource_amount event_params_json"
).split()


def test_flatten_columns_in_order(spark):
    assert flatten_schema(spark, KEYED).fieldNames() == KEYED_COLUMNS
    assert flatten_schema(spark, DAILY).fieldNames() == DAILY_COLUMNS


def test_types(spark):
    k = {f.name: f.dataType for f in flatten_schema(spark, KEYED).fields}
    assert k["event_date"] == T.DateType() and k["first_open_date"] == T.DateType()
    assert k["level"] == T.LongType() and k["play_duration"] == T.LongType() and k["value"] == T.DoubleType()
    assert k["event_params_json"].elementType.fieldNames() == ["key", "string_value", "int_value", "float_value", "double_value"]


def test_base_columns(spark):
    assert base_schema(spark, KEYED).fieldNames()[:4] == ["surrogate_key", "event_name", "event_timestamp", "event_date"]
    assert "device_mobile_model_name" in base_schema(spark, KEYED).fieldNames()
    assert "mobile_model_name" in base_schema(spark, DAILY).fieldNames()
    assert len(base_schema(spark, KEYED).fieldNames()) == 21 and len(base_schema(spark, DAILY).fieldNames()) == 21


def both(spark, row):
    raw = raw_frame(spark, [row])
    return event_fields(raw, KEYED).first().asDict(), event_fields(raw, DAILY).first().asDict()


def test_event_date_rules(spark):
    k, d = both(spark, {"event_timestamp": 1704128400000000, "event_date": "20240101"})
    assert k["event_date"] == dt.date(2024, 1, 2) and d["event_date"] == dt.date(2024, 1, 1)
    k, d = both(spark, {"event_timestamp": 1704128400000000, "event_date": "20240230"})
    assert k["event_date"] == dt.date(2024, 1, 2) and d["event_date"] is None


@pytest.mark.parametrize(
    "entries,keyed,daily",
    [([param("level", s="12")], 12, None), ([param("level", i=12)], None, 12)],
)
def test_level_slot(spark, entries, keyed, daily):
    k, d = both(spark, {"event_timestamp": 1, "event_params": entries})
    assert (k["level"], d["level"]) == (keyed, daily)


@pytest.mark.parametrize("values,keyed,daily", [(["9", "10"], 9, 10), (["7", "x"], None, 7)])
def test_current_level_order_of_max_and_cast(spark, values, keyed, daily):
    k, d = both(spark, {"event_timestamp": 1, "user_properties": [prop("current_level", s=v) for v in values]})
    assert (k["current_level"], d["current_level"]) == (keyed, daily)


@pytest.mark.parametrize("x,daily", [(2.5, 3), (-2.5, -3), (float("nan"), None)])
def test_play_duration(spark, x, daily):
    k, d = both(spark, {"event_timestamp": 1, "event_params": [param("play_time", d=x)]})
    assert k["play_duration"] is None and d["play_duration"] == daily


def test_ad_platform_and_screen_sources(spark):
    k, d = both(spark, {
        "event_timestamp": 1,
        "event_params": [param("ad_platform", s="p"), param("network_name", s="n"), param("current_screen", s="e")],
        "user_properties": [prop("current_screen", s="u")],
    })
    assert (k["ad_platform"], d["ad_platform"]) == ("p", "n")
    assert (k["current_screen"], d["current_screen"]) == ("u", "e")


@pytest.mark.parametrize(
    "raw,keyed,daily",
    [("TRUE", "B", "B"), ("f", "A", "A"), ("2", "C", "2"), ("3", "D", "3"), ("Holdout", "Holdout", "Holdout")],
)
def test_experiment_arms(spark, raw, keyed, daily):
    k, d = both(spark, {"event_timestamp": 1, "user_properties": [prop("firebase_exp_1", s=raw)]})
    assert (k["firebase_exp"], d["firebase_exp"]) == (keyed, daily)


def test_experiment_key_pattern(spark):
    k, _ = both(spark, {"event_timestamp": 1, "user_properties": [prop("firebase_experiment", s="1")]})
    assert k["firebase_exp"] == "B"
    k, _ = both(spark, {"event_timestamp": 1, "user_properties": [prop("firebase_exp", s="1")]})
    assert k["firebase_exp"] is None


def test_first_open_date_and_empty_bags(spark):
    k, d = both(spark, {"event_timestamp": 1, "user_properties": [prop("first_open_time", i=1704128400000)], "event_params": None})
    assert k["first_open_date"] == d["first_open_date"] == dt.date(2024, 1, 2)
    assert k["event_params_json"] == [] and d["event_params_json"] == []
    assert k["action_sequence"] == "" and d["action_sequence"] is None


def test_value_only_in_double_slot(spark):
    k, d = both(spark, {"event_timestamp": 1, "event_params": [param("value", i=5), param("value", f=2.0)]})
    assert k["value"] is None and d["value"] is None


def test_profiles_keep_repeats(spark):
    raw = raw_frame(spark, [{"event_timestamp": 1, "event_name": "a"}] * 3)
    assert event_fields(raw, KEYED).count() == 3 and event_fields(raw, DAILY).count() == 3

"""Column rules on small hand-built rows, including the awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.functions import (
    bag_max,
    concat_keys,
    concat_like,
    flatten_entries,
    local_date,
    parse_day,
    recode_arm,
    round_int,
    safe_int,
    surrogate_key,
)
from eventmart.functions.arms import FOUR_WAY_ARMS, TWO_WAY_ARMS
from eventmart.schema import EVENT_PARAMS

BAG = "array<struct<key:string,value:struct<string_value:string,int_value:bigint,float_value:double,double_value:double>>>"


def entry(key, s=None, i=None, f=None, d=None):
    return (key, (s, i, f, d))


def one(spark, rows, col):
    return [r[0] for r in spark.createDataFrame(rows).select(col).collect()]


def test_surrogate_key_known_value(spark):
    df = spark.createDataFrame([("u1", 1704128400000000, "level_start")], "user_pseudo_id string, event_timestamp bigint, event_name string")
    assert df.select(surrogate_key()).first()[0] == "5ba4a41e39bf2c0dcc8a4b41c0dfcfc0"


def test_surrogate_key_nulls(spark):
    schema = "user_pseudo_id string, event_timestamp bigint, event_name string"
    df = spark.createDataFrame([(None, 5, "a"), ("null", 5, "a"), ("u", None, "a")], schema)
    keys = [r[0] for r in df.select(surrogate_key()).collect()]
    assert keys[0] == keys[1]
    assert keys[2] is None


def test_local_date_turns_at_17_utc(spark):
    df = spark.createDataFrame([(1704128399999999,), (1704128400000000,), (None,)], "t bigint")
    assert [r[0] for r in df.select(local_date("t")).collect()] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), None]


def test_parse_day(spark):
    df = spark.createDataFrame([("20240101",), ("20240230",), ("2024031",), ("2024-03-12",), ("",), (None,)], "d string")
    assert [r[0] for r in df.select(parse_day("d")).collect()] == [dt.date(2024, 1, 1), None, None, None, None, None]


@pytest.mark.parametrize(
    "text,expected",
    [("12", 12), (" 12", 12), ("+7", 7), ("-3", -3), ("12.0", None), ("boss", None), ("", None), ("0x1A", None),
     ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None), (None, None)],
)
def test_safe_int(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(safe_int(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize(
    "x,expected",
    [(2.5, 3), (-2.5, -3), (2.4, 2), (float("nan"), None), (float("inf"), None), (9.3e18, None),
     (9.223372036854775807e18, None), (-9.223372036854775808e18, -9223372036854775808), (None, None)],
)
def test_round_int(spark, x, expected):
    df = spark.createDataFrame([(x,)], "x double")
    assert df.select(round_int(F.col("x"))).first()[0] == expected


def test_arms(spark):
    values = ["TRUE", "f", "2", "3", "Holdout", " 1", "t", "0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    four = [r[0] for r in df.select(recode_arm(F.col("v"), FOUR_WAY_ARMS)).collect()]
    two = [r[0] for r in df.select(recode_arm(F.col("v"), TWO_WAY_ARMS)).collect()]
    assert four == ["B", "A", "C", "D", "Holdout", " 1", "B", "A"]
    assert two == ["B", "A", "2", "3", "Holdout", " 1", "B", "A"]


def bag_frame(spark, bags):
    return spark.createDataFrame([(b,) for b in bags], f"event_params {BAG}")


def test_bag_max_repeats_and_slots(spark):
    df = bag_frame(spark, [
        [entry("level", s="9"), entry("level", s="10")],
        [entry("level", i=12)],
        [entry("level", s="7"), entry("level", s="x")],
        [],
        None,
    ])
    text = [r[0] for r in df.select(bag_max("event_params", "level", "string_value")).collect()]
    assert text == ["9", None, "x", None, None]
    ints = [r[0] for r in df.select(bag_max("event_params", "level", "int_value")).collect()]
    assert ints == [None, 12, None, None, None]


def test_max_then_convert_versus_convert_then_max(spark):
    from eventmart.functions import safe_int_sql

    df = bag_frame(spark, [[entry("level", s="9"), entry("level", s="10")], [entry("level", s="7"), entry("level", s="x")]])
    after = [r[0] for r in df.select(bag_max("event_params", "level", "string_value", after=safe_int_sql)).collect()]
    before = [r[0] for r in df.select(bag_max("event_params", "level", "string_value", before=safe_int_sql)).collect()]
    assert after == [9, None]
    assert before == [10, 7]


def test_action_sequences(spark):
    keys = ("action_seq_1", "action_seq_2", "action_seq_3", "action_seq_4", "action_seq_5")
    df = bag_frame(spark, [
        [entry("action_seq_2", s="b"), entry("action_seq_10", s="j"), entry("action_seq_1", s="a")],
        [entry("action_seq_1", s="a"), entry("action_seq_1", s="z")],
        [entry("level", s="1")],
        None,
    ])
    keyed = [r[0] for r in df.select(concat_keys("event_params", keys)).collect()]
    daily = [r[0] for r in df.select(concat_like("event_params", "action_seq_%")).collect()]
    assert keyed == ["a|b", "z", "", ""]
    assert daily == ["a|j|b", "a|z", None, None]


def test_flatten_entries_keeps_slots_and_empty(spark):
    df = bag_frame(spark, [[entry("k", s="v", i=1, f=2.0, d=3.0)], [], None])
    out = [r[0] for r in df.select(flatten_entries("event_params")).collect()]
    assert [tuple(e) for e in out[0]] == [("k", "v", 1, 2.0, 3.0)]
    assert out[1] == [] and out[2] == []


def test_experiment_pattern_wildcard(spark):
    from eventmart.functions import bag_max_like

    up = "array<struct<key:string,value:struct<string_value:string,int_value:bigint>>>"
    rows = [([("firebase_exp_3", ("0", None)), ("firebase_exp_12", ("1", None))],), ([("firebase_experiment_2", ("1", None))],), ([("firebase_exp", ("1", None))],)]
    df = spark.createDataFrame(rows, f"user_properties {up}")
    got = [r[0] for r in df.select(bag_max_like("user_properties", "firebase_exp_%", "string_value")).collect()]
    assert got == ["1", "1", None]


def test_event_params_schema_is_not_a_map():
    assert EVENT_PARAMS.elementType.fieldNames() == ["key", "value"]


def test_bag_max_matches_brute_force_on_random_bags(spark):
    import math
    import random

    # Made-up bags: few keys so repeats are common, NULL keys, NULL slots, NaN, negative values.
    rng = random.Random(11)
    keys = ["a", "b", "c", None]
    strings = ["", "9", "10", "x", "X", " 7", None]
    numbers = [-3, 0, 5, 12, None]
    doubles = [-1.5, 0.0, 2.25, float("nan"), None]
    bags = []
    for _ in range(400):
        n = rng.choice([0, 1, 2, 3, 6])
        bag = [entry(rng.choice(keys), s=rng.choice(strings), i=rng.choice(numbers), d=rng.choice(doubles)) for _ in range(n)]
        bags.append(None if rng.random() < 0.05 else bag)
    df = bag_frame(spark, bags)
    cols = [bag_max("event_params", k, slot).alias(f"{k}_{slot}") for k in ("a", "b", "z") for slot in ("string_value", "int_value", "double_value")]
    got = [tuple(r) for r in df.select(*cols).collect()]

    def greatest(values):
        values = [v for v in values if v is not None]
        if any(isinstance(v, float) and math.isnan(v) for v in values):
            return "nan"
        return max(values) if values else None

    def norm(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v

    slot_index = {"string_value": 0, "int_value": 1, "double_value": 3}
    for bag, row in zip(bags, got):
        want = tuple(
            greatest([e[1][slot_index[slot]] for e in (bag or []) if e[0] == k])
            for k in ("a", "b", "z")
            for slot in ("string_value", "int_value", "double_value")
        )
        assert tuple(norm(v) for v in row) == want, (bag, row, want)

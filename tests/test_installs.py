"""Hand-worked installs: their states over time, their first steps and their experiments. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import Row

from eventmart.plans import installs
from rawrows import param, prop, write_export

# 2024-03-08 23:59 at UTC+7, in epoch microseconds
T = 1709917140000000
MINUTE = 60_000_000


def seen(user, minute, version=None, country=None, campaign=None, **kw):
    props = [prop("campaign", s=campaign)] if campaign else []
    geo = Row(continent=None, sub_continent=None, country=country, region=None, city=None)
    info = Row(id=None, version=version, install_source=None, firebase_app_id=None)
    return {"user_pseudo_id": user, "event_timestamp": T + minute * MINUTE, "event_name": "x", "app_info": info, "geo": geo, "user_properties": props} | kw


def test_states_follow_each_other(spark, tmp_path):
    rows = [
        seen("a", 0), seen("a", 1, "1.0"), seen("a", 2, None, "VN"), seen("a", 70, "1.0", "VN"), seen("a", 70, "1.1", "VN"),
        seen("a", 200), seen("a", 300, "1.0"), seen("a", 300, "1.0"), seen("a", 400, "1.0", "VN", "c"),
        seen("b", 5, "2.0"), seen("b", 600, "2.0"), seen(None, 5, "2.0"),
    ]
    root = write_export(spark, tmp_path, rows[::-1])
    got = sorted(tuple(r)[1:] for r in installs.install_state_history(spark, root).collect())
    a = [(0, None, None, None), (1, "1.0", None, None), (2, "1.0", "VN", None), (70, "1.1", "VN", None), (300, "1.0", "VN", None), (400, "1.0", "VN", "c")]
    ends = [minute for minute, *_ in a[1:]] + [None]
    expected = [("a", T + m * MINUTE, e and T + e * MINUTE, *state) for (m, *state), e in zip(a, ends)]
    assert got == [*expected, ("b", T + 5 * MINUTE, None, "2.0", None, None)]


def test_steps_count_in_order(spark, tmp_path):
    def step(user, minute, name, **kw):
        return seen(user, minute, event_name=name, **kw)

    won, lost = ([param("result", s=s)] for s in ("win", "lose"))
    rows = [
        step("a", -5, "tutorial_begin"), step("a", 0, "first_open"), step("a", 0, "tutorial_begin"), step("a", 2, "tutorial_complete"),
        step("a", 1, "level_start"), step("a", 4, "level_start"), step("a", 3, "level_end", event_params=won),
        step("a", 5, "level_end", event_params=lost), step("a", 6, "level_end", event_params=won), step("a", 6, "level_end", event_params=won),
        step("b", 0, "first_open"), step("b", 9, "first_open"), step("b", 4, "tutorial_begin"), step("b", 3, "tutorial_complete"),
        step("c", 0, "tutorial_begin"), step("d", 1, "first_open"), step("d", 8, "level_start"),
    ]
    got = sorted(tuple(r)[1:] for r in installs.onboarding_funnel(spark, write_export(spark, tmp_path, rows)).collect())
    first, second = dt.date(2024, 3, 8), dt.date(2024, 3, 9)  # one minute after T it is the next day
    assert got == [
        (first, 1, 2, 0.0), (first, 2, 2, 120.0), (first, 3, 1, 120.0), (first, 4, 1, 240.0), (first, 5, 1, 360.0),
        (second, 1, 1, 0.0), (second, 2, 0, None), (second, 3, 0, None), (second, 4, 0, None), (second, 5, 0, None),
    ]


@pytest.mark.parametrize("profile", ["keyed", "daily"])
def test_arms_are_compared_with_arm_a(spark, tmp_path, profile):
    def paid(user, minute, arm, usd=None, key="firebase_exp_1"):
        return seen(user, minute, user_properties=[prop(key, s=arm), prop("firebase_exp", s="1")], event_value_in_usd=usd)

    rows = [
        paid("a1", 0, "0", 1.0), paid("a1", 1, "False", 2.0), paid("a2", 0, "f", 5.0), paid("a2", 0, "f", 5.0),
        paid("b1", 0, "1", 10.0), paid("b2", 0, "TRUE"), paid("b3", 0, "t", 2.0), paid("c1", 0, "2", 7.0),
        paid("both", 0, "0", 100.0), paid("both", 1, "1", 100.0), paid("x", 0, "1", 3.0, "firebase_experiment_9"),
    ]
    got = sorted(tuple(r)[1:] for r in installs.experiment_revenue_test(spark, write_export(spark, tmp_path, rows, profile)).collect())
    # Arm A earned 3 and 5 (variance 2), arm B 10, 0 and 2 (variance 28).
    expected = [
        ("firebase_exp_1", "2" if profile == "daily" else "C", 1, 7.0, None, 3.0, None),
        ("firebase_exp_1", "A", 2, 4.0, 2.0, None, None),
        ("firebase_exp_1", "B", 3, 4.0, 28.0, 0.0, pytest.approx((28 / 3 + 2 / 2) ** 0.5)),
        ("firebase_experiment_9", "B", 1, 3.0, None, None, None),
    ]
    assert got == sorted(expected, key=lambda r: r[:2])

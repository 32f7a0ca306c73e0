"""Screens, action patterns and revenue forecasts on small tables. All rows are made up for the tests."""

import datetime as dt
import itertools
import random

import pytest

from eventmart.plans import forecast
from rawrows import prop, write_export

T = 1709917140000000  # 2024-03-08 23:59 at UTC+7, in epoch microseconds
MINUTE = 60_000_000


def test_forecast_learns_from_what_is_known(spark, tmp_path):
    day = dt.date(2024, 3, 20)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone(dt.timedelta(hours=7)))

    def event(user, cohort, offset, usd, landed=None):
        at = start + dt.timedelta(days=cohort + offset, hours=5)
        opened = int((start + dt.timedelta(days=cohort)).timestamp() * 1000)
        return {
            "user_pseudo_id": user, "event_timestamp": int(at.timestamp() * 1e6), "event_name": "x", "event_value_in_usd": usd,
            "user_properties": [prop("first_open_time", i=opened)], "landed_at": landed or at, "shard_suffix": f"{at:%Y%m%d}",
        }

    # Of each day's installs one plays and pays daily, one is gone after its first day.
    rows = [event(f"stays{c:02}", c, o, 1.0) for c in range(19) for o in range(19 - c)]
    rows += [event(f"leaves{c:02}", c, 0, None) for c in range(19)]
    late = [event("leaves10", 10, 1, 500.0, start + dt.timedelta(days=19)), event("stays10", 10, 10, 9.0)]
    known, more = (write_export(spark, tmp_path / name, r) for name, r in (("known", rows), ("more", rows + late)))
    got = {r.user_pseudo_id: r for r in forecast.install_revenue_forecast(spark, known, day).collect()}
    assert {r.cohort_date for r in got.values()} == {day - dt.timedelta(days=n) for n in range(3, 14)}
    assert got["stays10"].revenue_so_far == 9.0 and got["leaves10"].revenue_so_far == 0.0
    assert all(got[f"stays{c:02}"].forecast_usd > got[f"leaves{c:02}"].forecast_usd >= 0 for c in range(6, 17))
    assert got["stays16"].forecast_usd > got["stays07"].forecast_usd
    again = {r.user_pseudo_id: r for r in forecast.install_revenue_forecast(spark, more, day).collect()}
    assert {u: r.revenue_so_far for u, r in again.items()} == {u: r.revenue_so_far for u, r in got.items()}
    assert all(r.forecast_usd == pytest.approx(got[u].forecast_usd) for u, r in again.items())

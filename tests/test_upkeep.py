"""Repairing, erasing and widening stored tables, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from eventmart.operators.sinks import read_table
from eventmart.plans import upkeep
from eventmart.plans.loads import flatten_daily, flatten_keyed
from eventmart.plans.profiles import DAILY, KEYED
from eventmart.schema import RAW_EVENTS
from rawrows import param, raw_frame, write_export
from test_loads import DAY_US, T8, D, ev, tables

DAY = dt.timedelta(days=1)


def at(day, hour=12):
    return dt.datetime(2024, 3, day, hour)


def daily_rows():
    """Shards of the 8th to the 10th, of which the 9th has a date that stops its load."""

    def row(user, day, landed, **kw):
        return ev(user, T8 + (day - 8) * DAY_US, f"202403{day:02d}", landed=landed, **({"event_date": f"202403{day:02d}"} | kw))

    return [
        row("a", 8, at(8)), row("a", 8, at(8, 13)),
        row("late", 8, at(10)),  # landed after the run that read its shard
        row("b", 9, at(9)), row("bad", 9, at(9), event_date="2024-03-09"),
        row("b", 9, at(10), event_date=""),  # a repeat that can't be read
        row(None, 10, at(10)), row("undated", 10, at(10), event_date=None),
    ]


def test_repair_adds_missed_events_and_drops_repeats(spark, tmp_path):
    # The run for the 8th comes twice, the one for the 9th fails, and the 10th is never loaded.
    runs = [(dt.date(2024, 3, 9), at(9, 14)), (dt.date(2024, 3, 9), at(9, 15)), (dt.date(2024, 3, 10), at(10, 14))]
    root = write_export(spark, tmp_path, daily_rows(), "daily", runs)
    got = [(r.user_pseudo_id, r.recovered) for r in upkeep.repair_daily_history(spark, root).collect()]
    assert sorted(got, key=str) == sorted([("a", False), ("late", True), ("b", True), (None, True), ("undated", True)], key=str)


def test_scheduled_loads_before_a_repair_open_only_files_of_their_shards(spark, tmp_path, monkeypatch):
    opened = []
    monkeypatch.setattr(upkeep, "flatten_daily", lambda tables, raw, *_, **__: opened.extend(raw.inputFiles()))
    root = write_export(spark, tmp_path, daily_rows(), "daily", [(dt.date(2024, 3, 9), at(9, 14))])
    upkeep.repair_daily_history(spark, root)
    assert opened and all("/shard_suffix=" in path for path in opened)


def test_second_repair_changes_nothing(spark):
    t, raw = tables(spark, DAILY), raw_frame(spark, daily_rows())
    flatten_daily(t, raw, dt.date(2024, 3, 9))
    flatten_daily(t, raw, dt.date(2024, 3, 9))
    assert upkeep.repair_daily(t, raw).rows_added == 3
    before = sorted(map(str, t.flatten().collect()))
    assert upkeep.repair_daily(t, raw).rows_added == 0
    assert sorted(map(str, t.flatten().collect())) == before and len(before) == 5
    aside = read_table(spark, t.set_aside_path, RAW_EVENTS).collect()
    assert {(r.user_pseudo_id, r.event_date) for r in aside} == {("bad", "2024-03-09"), ("b", "")} and len(aside) == 2


def test_repair_of_a_game_never_loaded(spark):
    t = tables(spark, DAILY)
    assert upkeep.repair_daily(t, raw_frame(spark, daily_rows())).rows_added == 5 == t.flatten().count()


def test_erased_players_stay_out(spark, tmp_path):
    rows = [
        ev("a", T8, "20240308", user_id="u1"), ev("a", T8 + 1, "20240308"),  # one login erases the whole install
        ev("b", T8, "20240308", user_id="u2"), ev(None, T8, "20240308", user_id="u1"), ev("null", T8 + 2, "20240308", user_id="u1"),
        ev("a", T8 + DAY_US, "20240310"), ev("c", T8 + DAY_US, "20240310"), ev("c", T8 - 9 * DAY_US, "20240228", user_id="u1"),
        ev("d", T8 + DAY_US, "20240310", user_id="U1"),
    ]
    root = write_export(spark, tmp_path, rows, runs=[(D, at(10))])
    got = {}
    for erased in ("u1", "nobody"):
        asked = spark.createDataFrame([(erased,)], "user_id string")
        got[erased] = [tuple(r) for r in upkeep.erase_players(spark, root, asked, as_of=D).collect()]
    every = raw_frame(spark, rows).where("user_pseudo_id IN ('a', 'c')").selectExpr("md5(concat(user_pseudo_id, event_timestamp, event_name))")
    gone = {r[0] for r in every.collect()}
    assert sorted(got["u1"]) == sorted(pair for pair in got["nobody"] if pair[1] not in gone)
    assert [sum(name == table for name, _ in got["u1"]) for table in ("flatten", "base")] == [4, 4]  # b, the unnamed two, and d


def test_new_columns_come_from_the_stored_parameters(spark):
    bag = [param("price", d=1.5), param("price", d=2.5), param("quantity", s="7"), param("quantity", i=3), param("Fatal", i=1), param("product_id", s=" Gem")]
    t = tables(spark, KEYED)
    flatten_keyed(t, raw_frame(spark, [ev("a", T8, "20240308", event_params=bag), ev("b", T8, "20240308"), ev("n", None, "20240308")]), D)
    old = t.flatten().collect()
    wide = upkeep.promote_params(t, upkeep.FURTHER_PARAMS)
    rows = wide.flatten().collect()
    assert len(wide.flatten().columns) == 56
    assert sorted(str(tuple(r)[:50]) for r in rows) == sorted(str(tuple(r)) for r in old)
    values = {r.user_pseudo_id: tuple(r)[50:] for r in rows}
    assert values == {"a": (" Gem", None, 2.5, 3, None, None), "b": (None,) * 6, "n": (None,) * 6}
    # The next load fills the new columns too.
    flatten_keyed(wide, raw_frame(spark, [ev("c", T8 + DAY_US, "20240309", event_params=bag)]), D)
    assert wide.flatten().where(F.col("user_pseudo_id") == "c").first().price == 2.5

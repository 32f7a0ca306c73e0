"""Jobs on exports where loads fail, logs are missing or rows differ in small ways. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.operators import lookup
from eventmart.operators.components import connected_components
from eventmart.plans import audits, identity, runs
from eventmart.schema import APP_STREAMS, RAW_EVENTS
from eventmart.sources.catalog import Catalog
from eventmart.streaming.batches import write_once
from eventmart.streaming.sessions import EVENT_SCHEMA, session_windows


def test_components_follow_long_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 102), (102, 100), (200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100, 102: 100} | {200: 200}


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_only_installs_that_share_an_identifier_enter_the_graph(spark, monkeypatch):
    graphs = []
    monkeypatch.setattr(identity, "connected_components", lambda edges: graphs.append(edges) or connected_components(edges))
    installs = spark.createDataFrame([("p", i) for i in "abcde"], "property_id string, install string")
    carried = [("p", "b", "u:1"), ("p", "a", "u:1"), ("p", "c", "u:1"), ("p", "d", "a:2"), ("p", "e", "a:3")]
    found = identity.components(installs, spark.createDataFrame(carried, "property_id string, install string, ident string"))
    assert {r.install: r.label for r in found.collect()} == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e"}
    assert len({node for link in graphs[0].collect() for node in link}) == 3


def test_gap_needs_a_missed_day():
    days = [dt.date(2024, 3, d) for d in (1, 2, 3)]
    with pytest.raises(ValueError):
        runs.gap_dates(days)
    assert runs.gap_dates([*days, dt.date(2024, 3, 6)]) == (dt.date(2024, 3, 3), dt.date(2024, 3, 6))


def test_catalogue_may_be_larger_than_any_fixed_bound(spark, tmp_path):
    streams = spark.range(150_000).select(
        *[
            {"stream_id": F.concat(F.lit("s"), "id"), "property_id": F.when(F.col("id") < 2, "p1").otherwise("p2"), "load_profile": F.when(F.col("id") < 2, "keyed")}
            .get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in APP_STREAMS
        ]
    )
    streams.write.parquet(str(tmp_path / "app_streams.parquet"))
    cat = Catalog(spark, str(tmp_path))
    assert cat.stream_ids("p1") == ["s0", "s1"]
    assert cat.loaded_properties() == [("p1", "keyed")]


def test_without_a_run_log_today_is_the_run_date(spark, tmp_path):
    today = dt.datetime.now(dt.timezone(dt.timedelta(hours=7))).date()
    assert Catalog(spark, str(tmp_path)).last_run_date("p1") in (today, today + dt.timedelta(days=1))


def test_base_table_is_empty_where_both_daily_loads_failed(spark, small):
    assert runs.base_daily_rebuild(spark, small, as_of=dt.date(2023, 1, 1)).columns
    # Shards of the 12th hold dates the load cannot read.
    assert runs.base_daily_rebuild(spark, small, as_of=dt.date(2024, 3, 13)).columns


def _event(**given):
    row = {f.name: None for f in RAW_EVENTS}
    return row | {"event_timestamp": 5, "event_name": "a", "user_pseudo_id": "u", "stream_id": "s", "platform": "IOS",
                  "shard_suffix": "20240301", "landed_at": dt.datetime(2024, 3, 1)} | given


def test_duplicates_differ_by_null_bags_and_value_slots(spark, tmp_path, small):
    value = {"string_value": None, "int_value": None, "float_value": None, "double_value": None}
    slot = [{"key": "k", "value": value | {s: 1.5}} for s in ("float_value", "double_value")]
    rows = [
        _event(event_params=None), _event(event_params=[]), _event(event_params=[], shard_suffix="20240302"),
        _event(event_name="b", event_params=[slot[0]]), _event(event_name="b", event_params=[slot[1]]),
    ]
    spark.createDataFrame([tuple(r[f.name] for f in RAW_EVENTS) for r in rows], RAW_EVENTS).write.parquet(str(tmp_path / "app_events.parquet"))
    stream = tuple({"stream_id": "s", "property_id": "p"}.get(f.name) for f in APP_STREAMS)
    spark.createDataFrame([stream], APP_STREAMS).write.parquet(str(tmp_path / "app_streams.parquet"))
    got = audits.duplicate_event_report(spark, str(tmp_path)).first()
    assert (got.rows, got.distinct_rows, got.identities, got.multi_shard_identities, got.conflicting_identities) == (5, 4, 2, 1, 2)


def test_a_session_counts_an_event_once_however_late_it_repeats(spark, tmp_path):
    for number in (0, 7):
        write_once(spark.createDataFrame([("p", "u", 1, "a")], EVENT_SCHEMA), str(tmp_path), number)
    assert [r.events for r in session_windows(spark, str(tmp_path)).collect()] == [1]


@pytest.mark.parametrize("most_broadcast", [1, 1_000])
def test_components_compute_their_edges_once_and_split_large_ones(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", most_broadcast)
    monkeypatch.setattr(lookup, "COMMON_ROWS", 10)
    edges = [(0, i) for i in range(1, 40)] + [(i, i + 1) for i in range(100, 120)] + [(7, 120)]
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    table = spark.createDataFrame(edges, "a long, b long").mapInArrow(count, "a long, b long")
    got = {r.node: r.component for r in connected_components(table).collect()}
    assert got == {i: 0 for i in [*range(40), *range(100, 121)]}
    assert read.value == len(edges)

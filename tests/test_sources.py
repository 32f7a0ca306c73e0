"""Reading shards: folder-per-day exports, shard windows and validation on read."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventmart.functions import bag_max
from eventmart.plans import runs
from eventmart.sources.shards import read_events, read_shard_folders, select_shards, split_by_shard
from eventmart.sources.validate import split_valid
from rawrows import param, raw_frame


def test_read_shard_folders_takes_suffix_from_path(spark, tmp_path):
    root = str(tmp_path)
    for day in ("20240301", "20240302", "20240303"):
        raw_frame(spark, [{"event_timestamp": 1, "event_name": day}]).drop("shard_suffix").write.parquet(f"{root}/events_intraday_{day}")
    df = read_shard_folders(spark, root)
    got = sorted((r.shard_suffix, r.event_name) for r in df.collect())
    assert got == [("20240301", "20240301"), ("20240302", "20240302"), ("20240303", "20240303")]
    window = select_shards(df, dt.date(2024, 3, 4), 2, 1)
    assert sorted(r.shard_suffix for r in window.collect()) == ["20240302", "20240303"]


def test_a_window_lists_only_its_own_shard_folders(spark, tmp_path):
    for day in ("20230301", "20240302", "20240303"):
        raw_frame(spark, [{"event_name": day}]).drop("shard_suffix").write.parquet(f"{tmp_path}/events_intraday_{day}")
    window = read_events(spark, f"{tmp_path}/events_intraday_*", since="20240302")
    assert {f.split("/")[-2] for f in window.inputFiles()} == {"events_intraday_20240302", "events_intraday_20240303"}
    assert read_events(spark, f"{tmp_path}/events_intraday_*", since="20250101").count() == 0


def test_loads_from_shard_folders_equal_loads_from_one_table(spark, small, tmp_path):
    for table in ("app_streams", "run_schedule"):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    events = spark.read.parquet(f"{small}/app_events.parquet").cache()
    for (day,) in events.select("shard_suffix").distinct().collect():
        events.where(F.col("shard_suffix") == day).drop("shard_suffix").coalesce(1).write.parquet(f"{tmp_path}/events_intraday_{day}")
    events.unpersist()
    # A made-up broken file: opening a shard outside the window would fail.
    (tmp_path / "events_intraday_20200101").mkdir()
    (tmp_path / "events_intraday_20200101" / "part-0.parquet").write_text("not Parquet")
    for job in (runs.flatten_keyed_incremental, runs.flatten_daily_load):
        want, got = (sorted(r[0] for r in job(spark, root).select(F.to_json(F.struct("*"))).collect()) for root in (small, str(tmp_path)))
        assert want and got == want


def test_events_split_by_shard_are_the_same_rows_in_files_of_one_shard_each(spark, tmp_path):
    rows = [{"event_timestamp": i, "shard_suffix": f"2024030{i % 3}", "stream_id": "s1" if i < 8 else "s2"} for i in (1, 1, 2, 3, 4, 5, 8)]
    raw_frame(spark, rows).coalesce(1).write.parquet(str(tmp_path / "app_events.parquet"))
    events = read_events(spark, str(tmp_path / "app_events.parquet"), ["s1"])
    split = split_by_shard(spark, str(tmp_path / "app_events.parquet"), ["s1"], str(tmp_path / "split"))
    assert split.columns == events.columns and sorted(map(str, split.collect())) == sorted(map(str, events.collect()))
    per_file = split.groupBy("_metadata.file_path").agg(F.count_distinct("shard_suffix").alias("shards")).collect()
    assert len(per_file) == 3 and {r.shards for r in per_file} == {1}


def test_shard_windows(spark):
    raw = raw_frame(spark, [{"shard_suffix": s} for s in ("20240307", "20240308", "20240309", "20240310", "20240311")])
    d = dt.date(2024, 3, 10)
    assert sorted(r.shard_suffix for r in select_shards(raw, d, 2, 1).collect()) == ["20240308", "20240309"]
    assert sorted(r.shard_suffix for r in select_shards(raw, d, 2, None).collect()) == ["20240308", "20240309", "20240310", "20240311"]
    assert [r.shard_suffix for r in select_shards(raw, d, 1, 1).collect()] == ["20240309"]


def test_split_valid(spark):
    raw = raw_frame(spark, [
        {"event_timestamp": 1, "event_date": "20240301"},
        {"event_timestamp": None, "event_date": "20240301"},
        {"event_timestamp": 1, "event_date": None},
        {"event_timestamp": 1, "event_date": ""},
        {"event_timestamp": 1, "event_date": "2024-03-12"},
    ])
    valid, failing = split_valid(raw)
    assert valid.count() == 1 and failing.count() == 4


entries = st.lists(
    st.tuples(st.sampled_from(["level", "value", "other", None]), st.one_of(st.none(), st.text(alphabet="ab9 ", max_size=3))),
    max_size=6,
)


@settings(max_examples=25, deadline=None)
@given(st.lists(entries, min_size=1, max_size=5))
def test_bag_max_matches_python_and_ignores_order(spark, bags):
    rows = [{"event_timestamp": i, "event_params": [param(k, s=v) for k, v in bag]} for i, bag in enumerate(bags)]
    rows += [{"event_timestamp": i, "event_params": [param(k, s=v) for k, v in reversed(bag)]} for i, bag in enumerate(bags)]
    df = raw_frame(spark, rows).select("event_timestamp", bag_max("event_params", "level", "string_value").alias("m"))
    got = df.collect()
    assert len(got) == 2 * len(bags)
    for r in got:
        vals = [v for k, v in bags[r.event_timestamp] if k == "level" and v is not None]
        want = max(vals, key=lambda s: s.encode()) if vals else None
        assert r.m == want
    assert df.where(F.col("m").isNull()).count() % 2 == 0

"""Physical plans: filters reach the Parquet scan and no Python UDF runs in the hot path."""

import contextlib
import datetime as dt
import io

from eventmart.plans import analytics, audits
from eventmart.plans.loads import keyed_batch, keyed_window, recent_for_base
from eventmart.sources.catalog import Catalog
from eventmart.sources.shards import read_events


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_shard_window_and_streams_pushed_to_scan(spark, small):
    cat = Catalog(spark, small)
    pid = cat.default_property("keyed")
    raw = read_events(spark, cat.events_path, cat.stream_ids(pid))
    text = plan(keyed_batch(keyed_window(raw, dt.date(2024, 3, 20), first=True), first=True))
    assert "PushedFilters" in text
    assert "GreaterThanOrEqual(shard_suffix,20240318)" in text
    assert "In(stream_id" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_base_reads_only_recent_flatten_partitions(spark, tmp_path):
    from eventmart.plans.flatten import event_fields, flatten_schema
    from eventmart.plans.profiles import KEYED
    from rawrows import raw_frame

    path = str(tmp_path / "flat")
    day_us = 86_400_000_000
    rows = [{"event_timestamp": 1710738000000000 + i * day_us, "user_pseudo_id": "a"} for i in range(-3, 3)]
    event_fields(raw_frame(spark, rows), KEYED).write.partitionBy("event_date").parquet(path)
    flat = spark.read.schema(flatten_schema(spark, KEYED)).parquet(path)
    text = plan(recent_for_base(flat, dt.date(2024, 3, 20)))
    assert "PartitionFilters: [isnotnull(event_date" in text and "2024-03-18" in text


def test_reports_stay_in_the_jvm_and_prune_columns(spark, small):
    for df in (analytics.level_funnel(spark, small), audits.param_key_profile(spark, small), analytics.user_sessions(spark, small)):
        text = plan(df)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    text = plan(analytics.daily_active_users(spark, small))
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "event_params" not in scan and "user_properties" not in scan


def test_rolling_actives_read_three_columns_and_never_copy_into_windows(spark, small):
    text = plan(analytics.active_users_rolling(spark, small))
    scans = [line for line in text.splitlines() if "ReadSchema: struct<event_timestamp" in line]
    assert scans and all(
        line.split("ReadSchema: ")[1].strip() == "struct<event_timestamp:bigint,user_pseudo_id:string,stream_id:string>"
        for line in scans
    )
    # Each install-day turns into three changes; no join fans it out over window days.
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_one_row_per_key_reduces_copies_before_the_shuffle(spark, small):
    from eventmart.plans.events import dedup_events

    cat = Catalog(spark, small)
    raw = read_events(spark, cat.events_path, cat.stream_ids(cat.default_property("keyed")))
    for df in (keyed_batch(keyed_window(raw, dt.date(2024, 3, 20), first=True), first=True), dedup_events(spark, small)):
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
        shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
        # A group limit on each side of the key shuffle: copies of a hot key collapse map-side.
        assert any(a < s < b for s in shuffles for a in limits for b in limits)


def test_null_key_branch_of_first_load_reaches_scan_statistics(spark, small):
    cat = Catalog(spark, small)
    raw = read_events(spark, cat.events_path, cat.stream_ids(cat.default_property("keyed")))
    text = plan(keyed_batch(keyed_window(raw, dt.date(2024, 3, 20), first=True), first=True))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("IsNull(event_timestamp)" in line for line in pushed)


def test_whole_events_are_not_sorted_before_they_are_grouped_by_key(spark, small):
    cat = Catalog(spark, small)
    raw = read_events(spark, cat.events_path, cat.stream_ids(cat.default_property("keyed")))
    for first in (True, False):
        lines = keyed_batch(keyed_window(raw, dt.date(2024, 3, 20), first), first)._jdf.queryExecution().executedPlan().toString().splitlines()
        limit = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line)
        shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and i > limit)
        scan = next(i for i, line in enumerate(lines) if "FileScan" in line)
        assert shuffle < scan and not any("Sort" in line or "WindowGroupLimit" in line for line in lines[shuffle:scan])

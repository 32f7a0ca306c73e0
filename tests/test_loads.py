"""Load sequences on hand-built shards: windows, key checks, reruns, failures and merges."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from eventmart.operators import keys as keys_module
from eventmart.operators.sinks import Layout, LoadInterrupted, append, merge_by_key, read_table, replace_table, replaced_loads
from eventmart.plans.flatten import event_fields, flatten_schema
from eventmart.plans.loads import ERASED, PropertyTables, base_keyed, flatten_daily, flatten_keyed
from eventmart.plans.profiles import DAILY, KEYED
from rawrows import LANDED, param, raw_frame

D = dt.date(2024, 3, 10)
DAY_US = 86_400_000_000
# 2024-03-08 12:00 at UTC+7, in epoch microseconds
T8 = 1709874000000000


def tables(spark, profile):
    return PropertyTables(spark, tempfile.mkdtemp(prefix="eventmart-wh-"), "p1", profile)


def ev(user, ts, shard, name="level_start", landed=LANDED, **kw):
    return {"user_pseudo_id": user, "event_timestamp": ts, "event_name": name, "shard_suffix": shard, "landed_at": landed, **kw}


def keys(df):
    return sorted(r.surrogate_key for r in df.select("surrogate_key").collect() if r.surrogate_key is not None)


def test_keyed_first_load_reads_two_shards_one_row_per_key(spark):
    raw = raw_frame(spark, [
        ev("a", T8, "20240308"), ev("a", T8, "20240308", landed=LANDED + dt.timedelta(hours=1), event_params=[param("level", s="3")]),
        ev("b", T8 + DAY_US, "20240309"),
        ev("c", T8 - DAY_US, "20240307"),
        ev("d", T8 + 2 * DAY_US, "20240310"),
        ev("n1", None, "20240308"), ev("n2", None, "20240309"),
    ])
    t = tables(spark, KEYED)
    flatten_keyed(t, raw, D, full_refresh=True)
    flat = t.flatten()
    assert flat.count() == 3  # a, b and one NULL-key row
    a = flat.where(F.col("user_pseudo_id") == "a").first()
    assert a.level is None  # the earliest landed copy, never a blend
    assert flat.where(F.col("surrogate_key").isNull()).count() == 1


def test_keyed_incremental_inserts_unseen_keys_only_and_is_idempotent(spark):
    first = [ev("a", T8 - DAY_US, "20240307"), ev("b", T8, "20240308")]
    later = [
        ev("b", T8, "20240308", landed=LANDED + dt.timedelta(days=1), event_params=[param("level", s="9")]),
        ev("c", T8 + DAY_US, "20240309"),
        ev("d", T8 + 3 * DAY_US, "20240311"),  # today's shard: no upper bound
        ev("e", T8 - 2 * DAY_US, "20240306"),  # before the lookback
        ev("z", None, "20240309"),
    ]
    raw = raw_frame(spark, first + later)
    t = tables(spark, KEYED)
    flatten_keyed(t, raw, D - dt.timedelta(days=1), full_refresh=True)
    before = keys(t.flatten())
    res = flatten_keyed(t, raw, D)
    added = t.added_rows(res)
    assert res.rows_added == 2
    assert set(keys(added)).isdisjoint(before)
    assert t.flatten().where(F.col("user_pseudo_id") == "b").first().level is None  # stored row wins
    again = flatten_keyed(t, raw, D)
    assert again.rows_added == 0
    assert t.flatten().count() == 4


def test_keyed_base_skips_events_before_lookback(spark):
    raw = raw_frame(spark, [
        ev("a", T8, "20240308"),
        ev("late", T8 - 5 * DAY_US, "20240309"),  # dated D-7, landed in a recent shard
        ev("c", T8 + DAY_US, "20240309"),
    ])
    t = tables(spark, KEYED)
    flatten_keyed(t, raw, D - dt.timedelta(days=1), full_refresh=True)
    base_keyed(t, D - dt.timedelta(days=1), full_refresh=True)
    flatten_keyed(t, raw, D)
    res = base_keyed(t, D)
    got = sorted(r.user_pseudo_id for r in t.added_rows(res).collect())
    assert got == ["c"]
    assert t.flatten().where(F.col("user_pseudo_id") == "late").count() == 1


def test_daily_load_dedups_within_shard_and_reruns_append_again(spark):
    rows = [ev("a", T8, "20240309", event_date="20240309"), ev("a", T8, "20240309", event_date="20240309"),
            ev(None, T8, "20240309", event_date="20240309"), ev("null", T8, "20240309", event_date="20240309")]
    raw = raw_frame(spark, rows)
    t = tables(spark, DAILY)
    assert flatten_daily(t, raw, D).rows_added == 3  # NULL and 'null' users are different identities
    assert flatten_daily(t, raw, D).rows_added == 3  # a plain rerun duplicates the day
    assert t.flatten().count() == 6
    assert flatten_daily(t, raw, D, guarded=True).rows_added == 0


def test_daily_load_fails_on_malformed_date_and_leaves_table(spark):
    good = raw_frame(spark, [ev("a", T8, "20240308", event_date="20240308")])
    bad = raw_frame(spark, [ev("b", T8, "20240309", event_date="20240230"), ev("c", T8, "20240309", event_date="20240309")])
    t = tables(spark, DAILY)
    flatten_daily(t, good, D - dt.timedelta(days=1))
    res = flatten_daily(t, bad, D)
    assert res.failed and res.rows_added == 0
    assert t.flatten().count() == 1


def test_merge_moves_a_key_between_partitions_and_is_idempotent(spark):
    raw = raw_frame(spark, [ev("a", T8, "20240308"), ev("b", T8, "20240308")])
    t = tables(spark, KEYED)
    flatten_keyed(t, raw, D - dt.timedelta(days=1), full_refresh=True)
    moved = raw_frame(spark, [ev("a", T8, "20240309", event_params=[param("level", s="4")])]).withColumn("surrogate_key", F.lit(None))
    batch = event_fields(moved.drop("surrogate_key"), KEYED)
    # same key as the stored 'a', but now a different level
    schema = flatten_schema(spark, KEYED)
    merge_by_key(batch, t.flatten_path, "surrogate_key", t.flatten_layout, schema)
    merge_by_key(batch, t.flatten_path, "surrogate_key", t.flatten_layout, schema)
    flat = t.flatten()
    assert flat.count() == 2
    assert flat.where(F.col("user_pseudo_id") == "a").first().level == 4


def test_interrupted_insert_then_rerun_equals_one_run(spark):
    rows = [ev(f"u{i}", T8 + (i % 3) * DAY_US, "20240309") for i in range(30)]
    raw = raw_frame(spark, [ev("x", T8, "20240308")] + rows)
    once = tables(spark, KEYED)
    flatten_keyed(once, raw, D - dt.timedelta(days=1), full_refresh=True)
    flatten_keyed(once, raw, D)
    t = tables(spark, KEYED)
    flatten_keyed(t, raw, D - dt.timedelta(days=1), full_refresh=True)
    with pytest.raises(LoadInterrupted):
        flatten_keyed(t, raw, D, interrupt=True)
    assert t.flatten().count() == 1
    flatten_keyed(t, raw, D)
    assert keys(t.flatten()) == keys(once.flatten())
    assert t.flatten().count() == once.flatten().count()


def test_merge_clears_a_partition_left_empty(spark):
    raw = raw_frame(spark, [ev("a", T8, "20240308"), ev("b", T8 + DAY_US, "20240309")])
    t = tables(spark, KEYED)
    flatten_keyed(t, raw, D, full_refresh=True)
    key_b = t.flatten().where(F.col("user_pseudo_id") == "b").first().surrogate_key
    stored_b = t.flatten().where(F.col("surrogate_key") == key_b)
    moved = stored_b.withColumn("event_date", F.lit(dt.date(2024, 3, 1)))
    schema = flatten_schema(spark, KEYED)
    merge_by_key(moved, t.flatten_path, "surrogate_key", t.flatten_layout, schema)
    flat = t.flatten()
    assert flat.count() == 2
    assert flat.where(F.col("surrogate_key") == key_b).first().event_date == dt.date(2024, 3, 1)
    assert flat.where(F.col("event_date") == dt.date(2024, 3, 9)).count() == 0


def test_stopped_replace_and_merge_leave_the_old_table(spark):
    t = tables(spark, KEYED)
    flatten_keyed(t, raw_frame(spark, [ev("a", T8, "20240308"), ev("b", T8, "20240308")]), D, full_refresh=True)
    before = keys(t.flatten())
    moved = t.flatten().where("user_pseudo_id = 'a'").withColumn("event_date", F.lit(dt.date(2024, 3, 1)))
    flatten_keyed(t, raw_frame(spark, [ev("c", T8, "20240308")]), D, full_refresh=True)
    unfinish(t.flatten_path)
    merge_by_key(moved, t.flatten_path, "surrogate_key", t.flatten_layout, flatten_schema(spark, KEYED))
    unfinish(t.flatten_path)
    assert keys(t.flatten()) == before and t.flatten().where("event_date < '2024-03-08'").count() == 0
    assert len(replaced_loads(spark, t.flatten_path)) == 2


def unfinish(path):
    """Take the newest load's completion mark away, as if its write had stopped just before the end."""
    os.remove(os.path.join(path, max(os.listdir(path)), "_SUCCESS"))


def test_replaced_loads_can_be_deleted(spark):
    t = tables(spark, KEYED)
    flatten_keyed(t, raw_frame(spark, [ev("a", T8, "20240308")]), D, full_refresh=True)
    assert replaced_loads(spark, t.flatten_path) == []
    replace_table(t.flatten(), t.flatten_path, t.flatten_layout)  # from the table itself
    (old,) = replaced_loads(spark, t.flatten_path)
    shutil.rmtree(old)
    assert t.flatten().count() == 1


def test_merges_follow_each_other_and_keep_null_keys(spark):
    t = tables(spark, KEYED)
    raw = raw_frame(spark, [ev("a", T8, "20240308"), ev("b", T8, "20240308"), ev("n", None, "20240308")])
    flatten_keyed(t, raw, D, full_refresh=True)
    schema = flatten_schema(spark, KEYED)
    row = t.flatten().where("user_pseudo_id = 'a'")
    for level in (5, 3):
        merge_by_key(row.withColumn("level", F.lit(level).cast("long")), t.flatten_path, "surrogate_key", t.flatten_layout, schema)
    flatten_keyed(t, raw_frame(spark, [ev("a", T8, "20240308"), ev("c", T8, "20240308")]), D)
    assert {(r.user_pseudo_id, r.level) for r in t.flatten().collect()} == {("a", 3), ("b", None), ("n", None), ("c", None)}
    with pytest.raises(ValueError):
        read_table(spark, t.flatten_path, schema)


@pytest.mark.parametrize("most_broadcast", [1, 1_000])
def test_insert_reads_its_window_once(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(keys_module, "KEY_BROADCAST_MAX_ROWS", most_broadcast)
    t = tables(spark, KEYED)
    flatten_keyed(t, raw_frame(spark, [ev("a", T8, "20240308")]), D, full_refresh=True)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    raw = raw_frame(spark, [ev(u, T8, "20240309") for u in "aabcd"])
    assert flatten_keyed(t, raw.mapInArrow(count, raw.schema), D).rows_added == 3
    assert read.value == 5
    assert len(keys(t.flatten())) == 4


def test_run_without_new_keys_writes_nothing(spark):
    t = tables(spark, KEYED)
    raw = raw_frame(spark, [ev("a", T8, "20240308"), ev("a", T8, "20240309"), ev(None, None, "20240309")])
    flatten_keyed(t, raw, D, full_refresh=True)
    before = os.listdir(t.flatten_path)
    again = flatten_keyed(t, raw, D, keys_first=True)
    assert again.rows_added == 0 and os.listdir(t.flatten_path) == before
    assert flatten_keyed(t, raw_frame(spark, [ev("b", T8, "20240309")] * 2), D, keys_first=True).rows_added == 1


def test_rows_of_one_merge_are_read_without_sorting(spark):
    t = tables(spark, KEYED)
    flatten_keyed(t, raw_frame(spark, [ev("a", T8, "20240308"), ev("b", T8, "20240308")]), D, full_refresh=True)
    merge_by_key(t.flatten().where("user_pseudo_id = 'a'"), t.flatten_path, "surrogate_key", t.flatten_layout, flatten_schema(spark, KEYED))
    merged = t.flatten()
    assert merged.count() == 2
    assert "Window" not in merged._jdf.queryExecution().optimizedPlan().toString()


def test_a_table_as_it_was_does_not_see_later_loads(spark):
    t, raw = tables(spark, KEYED), raw_frame(spark, [ev("a", T8, "20240308"), ev("b", T8 + 2 * DAY_US, "20240310")])
    flatten_keyed(t, raw, D)
    then = t.as_now()
    flatten_keyed(t, raw, D + dt.timedelta(days=1))
    assert (then.flatten().count(), t.flatten().count()) == (1, 2)
    assert base_keyed(then, D).rows_added == 1
    assert base_keyed(t, D + dt.timedelta(days=1)).rows_added == 1


def test_many_erased_installs_do_not_make_loads_sort_whole_events(spark, monkeypatch):
    t = tables(spark, KEYED)
    append(spark.createDataFrame([("a", D)], ERASED), t.erased_path, Layout("erased_on"))
    monkeypatch.setattr(keys_module, "KEY_BROADCAST_MAX_ROWS", 0)
    kept = t.without_erased(raw_frame(spark, [ev("a", T8, "20240308"), ev("b", T8, "20240308"), ev(None, T8, "20240308")]))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    assert {r.user_pseudo_id for r in kept.collect()} == {"b", None}

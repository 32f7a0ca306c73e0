"""Building raw export rows for tests; every row here is made up for the test."""

import datetime as dt

from pyspark.sql import Row

from eventmart.schema import APP_STREAMS, RAW_EVENTS, RUN_SCHEDULE

LANDED = dt.datetime(2024, 3, 10, 12, 0, 0)


def param(key, s=None, i=None, f=None, d=None):
    return Row(key=key, value=Row(string_value=s, int_value=i, float_value=f, double_value=d))


def prop(key, s=None, i=None):
    return Row(key=key, value=Row(string_value=s, int_value=i, float_value=None, double_value=None, set_timestamp_micros=None))


def raw_frame(spark, rows):
    """A raw events DataFrame from dicts naming only the fields a test cares about."""
    defaults = {
        "stream_id": "s1",
        "platform": "ANDROID",
        "shard_suffix": "20240310",
        "landed_at": LANDED,
        "event_params": [],
        "user_properties": [],
    }
    full = []
    for r in rows:
        d = {**defaults, **r}
        full.append(tuple(d.get(f.name) for f in RAW_EVENTS.fields))
    return spark.createDataFrame(full, RAW_EVENTS)


def write_export(spark, folder, rows, profile="keyed", runs=()):
    """An export of one game ``p1`` with these raw rows and scheduled runs (run date and start time)."""
    raw_frame(spark, rows).write.parquet(f"{folder}/app_events.parquet")
    stream = {"stream_id": "s1", "property_id": "p1", "load_profile": profile}
    spark.createDataFrame([tuple(stream.get(f.name) for f in APP_STREAMS)], APP_STREAMS).write.parquet(f"{folder}/app_streams.parquet")
    logged = [
        {"run_id": i, "property_id": "p1", "command": "run", "as_of": as_of, "started_at": started, "full_refresh": False}
        for i, (as_of, started) in enumerate(runs)
    ]
    table = spark.createDataFrame([tuple(r[f.name] for f in RUN_SCHEDULE) for r in logged], RUN_SCHEDULE)
    table.write.parquet(f"{folder}/run_schedule.parquet")
    return str(folder)

"""Streams over landing folders whose files are in no order. All rows are made up for the tests."""

import datetime as dt

from eventmart.schema import APP_STREAMS
from eventmart.session import folder_writer, stored
from eventmart.streaming import dedup_landing, landing_stream, run_to_end, start_dedup, start_raw_ingest
from eventmart.streaming.dedup import OUTPUT, first_arrivals
from rawrows import raw_frame


def landed(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def row(user, when, name="a"):
    return {"user_pseudo_id": user, "event_timestamp": 5, "event_name": name, "landed_at": when, "shard_suffix": f"{when:%Y%m%d}"}


def test_first_arrival_is_kept_whatever_file_it_is_in(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / p) for p in ("landing", "table", "checkpoint"))
    stream = tuple({"stream_id": "s1", "property_id": "p"}.get(f.name) for f in APP_STREAMS)
    streams = spark.createDataFrame([stream], APP_STREAMS)
    batches = [
        [row("u", landed(3)), row("u", landed(1)), row(None, landed(2)), row("u", landed(2)), row(None, landed(1)), row("v", landed(4), None)],
        [row("u", landed(8)), row("u", landed(8, 1)), row("v", landed(6)), row("u", landed(7)), row("v", landed(7), None)],
        [row("u", landed(20)), row("u", landed(19)), row(None, landed(9))],
    ]
    for rows in batches:
        for part in (rows[::2], rows[1::2]):
            raw_frame(spark, part).coalesce(1).write.mode("append").parquet(landing)
        run_to_end(start_dedup(dedup_landing(landing_stream(spark, landing), streams), table, checkpoint))
    got = {(r.user_pseudo_id, r.event_name, r.landed_at) for r in spark.read.parquet(table).collect()}
    # u: the copy of the 8th at one o'clock is more than seven days after that of the 1st, the one at midnight is not.
    assert got == {
        ("u", "a", landed(1)), ("u", "a", landed(8, 1)), ("u", "a", landed(19)),
        (None, "a", landed(1)), (None, "a", landed(9)), ("v", None, landed(4)), ("v", "a", landed(6)),
    }


def test_first_arrivals_need_no_python_for_each_identity(spark):
    def frame(*days):
        return spark.createDataFrame([("p", None, 5, "a", "s", landed(day)) for day in days], OUTPUT)

    found = first_arrivals(frame(8, 9, 10, 16, 17, 18), frame(1))
    # The 9th is more than seven days after the 1st, and the 17th more than seven days after the 9th.
    assert sorted(r.landed_at.day for r in found.collect()) == [9, 17]
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


def test_raw_ingest_writes_shards_without_sorting_events(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / p) for p in ("landing", "table", "checkpoint"))
    rows = [row(str(i), landed(1 + i % 3)) for i in range(9)]
    raw_frame(spark, rows).coalesce(1).write.parquet(landing)
    query = start_raw_ingest(landing_stream(folder_writer(spark), landing), table, checkpoint)
    run_to_end(query)
    assert spark.read.parquet(table).count() == 9
    assert query._jsq.streamingQuery().sparkSession().conf().get("spark.sql.maxConcurrentOutputFileWriters") == "64"


def test_stored_rows_are_compressed_as_well_as_the_export(spark):
    assert all(path.endswith(".zstd.parquet") for path in stored(spark.range(3)).inputFiles())

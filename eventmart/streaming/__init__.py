"""Structured Streaming forms of the loads and reports, fed by newly landed export files.

Each ``start_*`` function takes a streaming DataFrame of raw rows (see
:func:`landing_stream`) and starts a query with a checkpoint, so a stopped
query resumes after its last committed micro-batch. Sinks are either Spark's
exactly-once file sink or a ``foreachBatch`` writer whose work is idempotent
per batch id, so a batch replayed after a failure changes nothing twice.
"""

from eventmart.streaming.counts import hourly_counts, start_hourly_counts
from eventmart.streaming.dedup import dedup_landing, start_dedup
from eventmart.streaming.flatten import start_keyed_flatten
from eventmart.streaming.ingest import start_raw_ingest
from eventmart.streaming.sessions import session_windows, start_session_events
from eventmart.streaming.source import landing_stream, run_to_end

__all__ = [
    "dedup_landing",
    "hourly_counts",
    "landing_stream",
    "run_to_end",
    "session_windows",
    "start_dedup",
    "start_hourly_counts",
    "start_keyed_flatten",
    "start_raw_ingest",
    "start_session_events",
]

"""Table-level operators: projections, deduplication, key checks, long forms and sinks."""

from eventmart.operators.dedup import latest_per_identity, one_per_key
from eventmart.operators.keys import only_new, only_new_null_safe

__all__ = ["latest_per_identity", "one_per_key", "only_new", "only_new_null_safe"]

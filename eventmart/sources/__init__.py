"""Reading the raw export and its catalogue tables."""

from eventmart.sources.catalog import Catalog
from eventmart.sources.shards import read_events, read_shard_folders, select_shards, shard_bounds

__all__ = ["Catalog", "read_events", "read_shard_folders", "select_shards", "shard_bounds"]

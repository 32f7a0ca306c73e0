"""Anti joins that let only unseen keys into a stored table.

The stored side is read as its key columns only. When the incoming batch has
few enough distinct keys, those keys are broadcast and the stored keys stream
past them in a semi join, so the stored history is never shuffled; the handful
of hits is then broadcast back against the batch. Above the bound both sides
are shuffled in an ordinary anti join. The batch is gone over up to three times, so
callers that write one pass it through :func:`computed_once`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most distinct batch keys broadcast for the stored-key check; above it the check shuffles, which is
# faster from there on, and keeps many loads in a row from passing gigabytes of keys through Spark's driver.
KEY_BROADCAST_MAX_ROWS = 200_000


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Hold ``batch`` on the executors while the key checks below go over it several times.

    Meant for narrow rows such as keys: whole events would fill the executors' memory.
    What a lost executor held is computed again from the source.
    """
    held = batch.persist()
    try:
        yield held
    finally:
        held.unpersist()


def fits(keys: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``keys`` are few enough to be broadcast."""
    max_rows = KEY_BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return keys.limit(max_rows + 1).count() <= max_rows


def only_new(batch: DataFrame, stored: DataFrame | None, key: str, max_rows: int | None = None) -> DataFrame:
    """Rows of ``batch`` with a non-NULL ``key`` that ``stored`` lacks.

    Stored NULL keys are ignored rather than blocking every insert, and incoming
    NULL keys are dropped.
    """
    batch = batch.where(F.col(key).isNotNull())
    if stored is None:
        return batch
    stored_keys = stored.select(key).where(F.col(key).isNotNull())
    batch_keys = batch.select(key).distinct()
    if not fits(batch_keys, max_rows):
        return batch.join(stored_keys, key, "left_anti")
    hits = stored_keys.join(F.broadcast(batch_keys), key, "left_semi").distinct()
    return batch.join(F.broadcast(hits), key, "left_anti")


@contextmanager
def unseen_keys(batch: DataFrame, stored: DataFrame, key: str) -> Iterator[tuple[DataFrame, int]]:
    """The different non-NULL keys of ``batch`` that ``stored`` lacks, and how many they are.

    Only the key columns are read, so a batch without new rows costs little.
    """
    with computed_once(batch.select(key).where(F.col(key).isNotNull()).distinct()) as keys:
        with computed_once(only_new(keys, stored, key)) as unseen:
            yield unseen, unseen.count()


def with_keys(rows: DataFrame, keys: DataFrame, key: str, n: int) -> DataFrame:
    """The ``rows`` whose ``key`` is one of the ``n`` in ``keys``; above the broadcast bound both are shuffled by key, and only keys are held."""
    return rows.join(F.broadcast(keys) if n <= KEY_BROADCAST_MAX_ROWS else keys.hint("shuffle_hash"), key, "left_semi")


def _null_safe_on(left: str, right: str, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def only_new_null_safe(
    batch: DataFrame, stored: DataFrame | None, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Rows of ``batch`` whose ``keys`` tuple, comparing NULLs as equal, is absent from ``stored``."""
    if stored is None:
        return batch
    stored_keys = stored.select(*keys).alias("s")
    batch_keys = batch.select(*keys).distinct().alias("b")
    b = batch.alias("b")
    if not fits(batch_keys, max_rows):
        return b.join(stored_keys, _null_safe_on("b", "s", keys), "left_anti")
    hits = stored_keys.join(F.broadcast(batch_keys), _null_safe_on("s", "b", keys), "left_semi").distinct().alias("s")
    return b.join(F.broadcast(hits), _null_safe_on("b", "s", keys), "left_anti")

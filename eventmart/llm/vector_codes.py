"""Compression of vectors to a few bytes: each is cut into parts, and each part becomes the number of its nearest codebook entry.

All arithmetic is on integers, so results don't depend on how the rows are spread. To
find the nearest entry, each dimension gets a dictionary of the distinct integers in it,
and a table of their squared differences to all entries. The distances of a part are then
sums of looked-up table rows; no difference is computed twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.operators.lookup import look_up

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Integers are held within this, so that sums of squares fit 64 bits: components beyond +-65,536 count as that.
LARGEST = 2**26
# Vectors handled at once, so that their distances stay in the processor's cache.
BLOCK = 1024


class Codebooks(NamedTuple):
    """Entries by part, number and position within the part."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Digest of all entries as decimal numbers, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def integer_rows(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and those as rows of ``width`` integers, filled with zeros on the right."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    finite = np.isfinite(values)
    usable = column.is_valid().to_numpy(zero_copy_only=False).copy()
    usable[row[~finite]] = False
    whole = np.zeros((len(column), width), dtype=np.int64)
    whole[row[finite], place[finite]] = np.clip(np.floor(values[finite] * SCALE), -LARGEST, LARGEST)
    return usable, whole[usable]


def assign(vectors: np.ndarray, codebooks: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part of each vector (the first of equals), and its squared distance."""
    parts, entries, width = codebooks.entries.shape
    spread = int(max(np.abs(vectors).max(initial=0), np.abs(codebooks.entries).max(initial=0))) * 2
    kind = np.int32 if spread * spread * width < 2**31 else np.int64
    dictionaries = [np.unique(column, return_inverse=True) for column in vectors.T]
    nearest = np.empty((len(vectors), parts), dtype=np.int64)
    distance = np.empty((len(vectors), parts), dtype=np.int64)
    looked_up = np.empty((BLOCK, entries), dtype=kind)
    for part in range(parts):
        own = dictionaries[part * width : (part + 1) * width]
        tables = [((values[:, None] - codebooks.entries[part, :, i]) ** 2).astype(kind) for i, (values, _) in enumerate(own)]
        for at in range(0, len(vectors), BLOCK):
            n = min(BLOCK, len(vectors) - at)
            total = np.zeros((n, entries), dtype=kind)
            for table, (_, codes) in zip(tables, own):
                total += np.take(table, codes[at : at + n], axis=0, out=looked_up[:n], mode="clip")
            nearest[at : at + n, part] = found = total.argmin(axis=1)
            distance[at : at + n, part] = total[np.arange(n), found]
    return nearest, distance


def _part_sums(vectors: DataFrame, codebooks: Codebooks, vector: str) -> DataFrame:
    """For each entry, how many parts are nearest to it and their sums by position; one row per entry and task at most."""
    parts, entries, width = codebooks.entries.shape
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ["part", "entry", "n", *(f"s{i}" for i in range(width))]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((parts * entries), dtype=np.int64)
        sums = np.zeros((parts * entries, width), dtype=np.int64)
        for batch in batches:
            _, rows = integer_rows(batch.column(0), parts * width)
            nearest, _ = assign(rows, codebooks)
            for part in range(parts):
                at = nearest[:, part] + part * entries
                counts += np.bincount(at, minlength=parts * entries)
                for i, column in enumerate(rows[:, part * width : (part + 1) * width].T):
                    # Weights are added as doubles, which hold the sums of one batch exactly.
                    sums[:, i] += np.bincount(at, weights=column, minlength=parts * entries).astype(np.int64)
        used = np.flatnonzero(counts)
        columns = [used // entries, used % entries, counts[used], *sums[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns], names=schema.fieldNames())

    found = vectors.select(vector).mapInArrow(run, schema)
    return found.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in schema.fieldNames()[2:]))


def fit_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, vector: str = "embedding", key: str = "vec_id"
) -> Codebooks:
    """Learn ``parts`` codebooks from all usable vectors: begin with those of least ``key``, then move entries to their parts' mean.

    A vector is usable unless it is NULL or holds a NULL, NaN or infinite component. Of
    vectors of different lengths, or of a length that ``parts`` doesn't divide, each is
    filled up with zeros. With fewer usable vectors than ``entries`` the codebooks are shorter;
    equal keys are taken in the order of their vectors, NULL keys last. The table is read once a round. Only the
    codebooks reach Spark's driver.
    """
    usable = vectors.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    longest = usable.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = usable.select(vector, key).orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).collect()
    start = pa.array([r[0] for r in first], type=pa.list_(pa.float64()))
    _, rows = integer_rows(start, parts * width)
    books = np.ascontiguousarray(rows.reshape(len(rows), parts, width).transpose(1, 0, 2))
    for _ in range(rounds if len(rows) else 0):
        moved = books.copy()
        for part, entry, n, *sums in _part_sums(vectors, Codebooks(books), vector).collect():
            moved[part, entry] = [total // n for total in sums]
        books = moved
    return Codebooks(books)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks, keep=("vec_id",), vector: str = "embedding") -> DataFrame:
    """``code`` (one byte per part) and ``error`` (sum of squared distances) of every usable vector; other rows go.

    Repeated rows are encoded each. ``keep`` names the columns to carry along.
    """
    kept = [c for c in keep if c not in ("code", "error")]
    narrow = vectors.select(*dict.fromkeys([*kept, vector]))
    schema = T.StructType([*(narrow.schema[c] for c in kept), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    parts, entries, width = codebooks.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if entries else ():
            usable, rows = integer_rows(batch.column(vector), parts * width)
            nearest, distance = assign(rows, codebooks)
            codes = [code.tobytes() for code in nearest.astype(np.uint8 if entries <= 256 else ">u2")]
            columns = [batch.column(c).filter(pa.array(usable)) for c in kept]
            columns += [pa.array(codes, type=pa.binary()), pa.array(distance.sum(axis=1), type=pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return narrow.mapInArrow(run, schema)


def with_group_total(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """Add ``total``, the sum of ``value`` over all rows of the same ``group``; NULLs are one group. ``rows`` is read twice."""
    return look_up(rows, rows.groupBy(group).agg(F.sum(value).alias(total)), group)

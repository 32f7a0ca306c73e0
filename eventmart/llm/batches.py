"""Running plain Python over whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Texts handed to a function at once hold at most this many bytes, unless one text alone is longer.
SLICE_BYTES = 4_000_000


def slices(sizes: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges of texts, given by their sizes, that together stay within ``SLICE_BYTES``."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > SLICE_BYTES:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[list[str]], dict[str, Iterable]],
    fields: T.StructType,
    keep: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Add the columns ``compute`` derives from each text.

    ``compute`` gets a list of texts (NULL as the empty string) and returns one
    sequence per field. ``keep`` names the input columns to carry along (all by
    default); an input column with the name of a new one is replaced.
    """
    new = set(fields.fieldNames())
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    narrow = docs.select(*dict.fromkeys([*kept, text]))
    schema = T.StructType([narrow.schema[c] for c in kept] + list(fields))
    arrow = [to_arrow_type(f.dataType) for f in fields]
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text)
            for a, b in slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
                got = compute([t or "" for t in texts.slice(a, b - a).to_pylist()])
                own = [pa.array(got[f.name], type=kind) for f, kind in zip(fields, arrow)]
                yield pa.RecordBatch.from_arrays([batch.column(c).slice(a, b - a) for c in kept] + own, names=names)

    return narrow.mapInArrow(run, schema)
